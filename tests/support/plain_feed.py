"""Plain Python reference implementation of the feed stages, processing one record at a time."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from types import SimpleNamespace

from obsmill.operators.ingest import SURFACE_REPORTS_SUBSCRIPTION
from obsmill.schemas import FLAT_OBSERVATION
from tests.support.plain_json import (
    ABSENT,
    HASH_METHODS,
    as_list,
    as_number,
    as_text,
    as_time,
    get_path,
    canonical_links,
    parse_host,
    is_object,
    is_text,
    is_valid,
    parse,
    typed,
)
from tests.support.plain_reports import Decoder

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def position(row):
    return row["partition_id"], row["koffset"]


def arrival(record):
    return record["logged_at"], *position(record)


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def topic_matches(topic, pattern):
    levels, pattern_levels = topic.split("/"), pattern.split("/")
    if pattern_levels[-1] == "#":
        pattern_levels.pop()
        levels = levels[: len(pattern_levels)]
    return len(levels) == len(pattern_levels) and all(
        p in ("+", level) for p, level in zip(pattern_levels, levels)
    )


@cache
def records(data, log):
    """Return the records of a log with the parsed `value` and `data_id` added."""
    parsed = [row | {"value": parse(row["record_json"])} for row in data[log]]
    return [
        row | {"data_id": as_text(get_path(row["value"], "properties", "data_id"))}
        for row in parsed
    ]


@cache
def valid_notices(data):
    valid_rows = (
        row for row in records(data, "notification_log") if is_valid(row["value"])
    )
    return sorted(valid_rows, key=arrival)


def merge_canonical_links(duplicates):
    return sorted(
        {link for record in duplicates for link in canonical_links(record["value"])}
    )


@cache
def messages(data):
    """Return all raw messages with the parsed `value`, ingest `outcome` and `data_id` added."""
    rows = []
    for row in data["raw_messages"]:
        text = row["payload"].decode(errors="ignore")
        value = parse(text)
        properties = value.get("properties", {}) if is_object(value) else None
        if not any(
            topic_matches(row["topic"], pattern)
            for pattern in SURFACE_REPORTS_SUBSCRIPTION.split(",")
        ):
            outcome = "off_topic"
        elif value is ABSENT:
            outcome = "bad_json" if text.strip() else "empty"
        elif not is_object(value):
            outcome = "not_object"
        else:
            is_missing_id = is_object(properties) and "data_id" not in properties
            outcome = "id_generated" if is_missing_id else "forwarded"
        data_id = as_text(get_path(properties, "data_id"))
        rows.append(
            row | {"text": text, "value": value, "outcome": outcome, "data_id": data_id}
        )
    return rows


def decode_inline_content(notification):
    """Return the lowercase encoding and the decoded bytes; either is None if unavailable."""
    content = get_path(notification, "properties", "content")
    if not is_object(content) or not is_text(content.get("encoding", "")):
        return None, None
    encoding = content.get("encoding", "base64").lower()
    value = content.get("value")
    decoders = {
        "base64": base64.b64decode,
        "utf-8": str.encode,
        "utf8": str.encode,
        "gzip": lambda text: gzip.decompress(base64.b64decode(text)),
    }
    try:
        return encoding, decoders[encoding](value) if is_text(value) else None
    except (KeyError, ValueError, OSError, EOFError, zlib.error):
        return encoding, None


def digest(payload, method):
    return base64.b64encode(
        hashlib.new(method.replace("-", "_"), payload).digest()
    ).decode()


def get_declared_checksum(notification):
    method, checksum = (
        as_text(get_path(notification, "properties", "integrity", k))
        for k in ("method", "value")
    )
    return method and method.lower(), checksum


def cache_links(notification):
    return [
        link
        for link in as_list(get_path(notification, "_meta", "cache_links"))
        if is_text(link)
    ]


@cache
def _get_responses_by_url(data):
    return {row["url"]: row for row in data["mirror_responses"]}


def simulate_request(data, url):
    response = _get_responses_by_url(data).get(url, {})
    status = response.get("http_status")
    latency_ms = response.get("latency_ms")
    ok = status is not None and status < 400 and latency_ms <= 10_000
    body = (response["response_body"] or b"") if ok else None
    result = {"ok": ok, "body": body, "http_status": status, "latency_ms": latency_ms}
    return result | {"url": url, "host": parse_host(url)}


def fetch_content(data, notification, links):
    """Return the content stage's route, download attempts, payload and outcome for a notification."""
    properties = get_path(notification, "properties")
    attempts = []
    payload = None
    if not is_object(properties):
        route = "none"
    elif "content" in properties:
        route = "inline"
        payload = decode_inline_content(notification)[1]
    else:
        route = "fetched"
        for url in links:
            attempts.append(
                simulate_request(data, url) | {"attempt_no": len(attempts) + 1}
            )
            if (payload := attempts[-1]["body"]) is not None:
                break
    outcome = _verify_content(notification, route, payload)
    return {
        "route": route,
        "tries": attempts,
        "payload": payload,
        "outcome": outcome,
        "source_url": attempts[-1]["url"] if attempts and attempts[-1]["ok"] else None,
        "size_bytes": len(payload) if outcome == "ok" else None,
    }


def _verify_content(notification, route, payload):
    method, checksum = get_declared_checksum(notification)
    if route == "none":
        return "unreadable"
    if route == "fetched" and payload is None:
        return "no_mirror"
    if method is None or checksum is None:
        return "no_integrity"
    if method not in HASH_METHODS:
        return "bad_method"
    if payload is None:
        return "undecodable"
    if route == "inline" and as_number(
        get_path(notification, "properties", "content", "size")
    ) != len(payload):
        return "size_mismatch"
    return "ok" if digest(payload, method) == checksum else "checksum_mismatch"


@cache
def verified(data):
    pending = records(data, "pending_log")
    return [
        row | fetch_content(data, row["value"], cache_links(row["value"]))
        for row in pending
    ]


@cache
def reports(data):
    """Return the content log records with the decoded `payload` and `subsets` added."""
    decoder = Decoder(data)
    rows = [
        r | {"payload": decode_inline_content(r["value"])[1]}
        for r in records(data, "content_log")
    ]
    return [row | {"subsets": decoder.subsets(row["payload"])} for row in rows]


@cache
def features(data):
    decoder = Decoder(data)
    return [
        r | measurement
        for r in reports(data)
        for measurement in decoder.measurements(r["subsets"] or [])
    ]


def extract_notification_fields(notification):
    properties = get_path(notification, "properties")
    return {
        "notification_data_id": as_text(get_path(properties, "data_id")),
        "notification_pubtime": as_time(get_path(properties, "pubtime")),
        "notification_datetime": as_time(get_path(properties, "datetime")),
        "notification_wigos_id": as_text(
            get_path(properties, "wigos_station_identifier")
        ),
    }


def flatten(feature_record):
    coordinates = as_list(get_path(feature_record, "data", "geometry", "coordinates"))
    if len(coordinates) != 3:
        return None
    properties = get_path(feature_record, "data", "properties")
    metadata = get_path(feature_record, "notification", "_meta")
    row = {
        "wigos_id": as_text(get_path(properties, "wigos_station_identifier")),
        "result_time": as_time(get_path(properties, "resultTime")),
        "phenomenon_time": as_text(get_path(properties, "phenomenonTime")),
        **dict(zip(("longitude", "latitude", "altitude"), map(as_number, coordinates))),
        "observed_property": as_text(get_path(properties, "name")),
        "observed_value": as_number(get_path(properties, "value")),
        "observed_unit": as_text(get_path(properties, "units")),
        **extract_notification_fields(get_path(feature_record, "notification")),
        "meta_broker": as_text(get_path(metadata, "broker")),
        "meta_topic": as_text(get_path(metadata, "topic")),
        "meta_time_received": as_time(get_path(metadata, "time_received")),
    }
    raw_result_time = as_text(get_path(properties, "resultTime"))
    return row | {
        "flat_key": f"{row['wigos_id']}-{row['notification_data_id']}-{raw_result_time}"
    }


@cache
def flat_rows(data):
    """Return the readable observation log records, typed according to `FLAT_OBSERVATION`."""
    return [
        row
        | {"ktimestamp": (row["logged_at"] - EPOCH) // timedelta(milliseconds=1)}
        | {
            name: typed(row["value"].get(name), data_type)
            for name, data_type in FLAT_OBSERVATION.items()
        }
        for row in records(data, "observation_log")
        if is_object(row["value"])
    ]


def marks(data):
    return {row["partition_id"]: row["max_offset"] for row in data["load_offsets"]}


def filter_unloaded_rows(data, rows):
    max_offsets = marks(data)
    return [
        row
        for row in rows
        if row["koffset"] > max_offsets.get(row["partition_id"], -float("inf"))
    ]


@cache
def whole_run(data, poll=None):
    """Simulate a full run and return its stored `rows`, message outcomes (`fates`) and `counts`."""
    run = SimpleNamespace(rows=[], fates={}, survivors={}, counts=Counter())
    dedup_groups = defaultdict(list)
    for message in sorted(
        messages(data), key=lambda row: (row["received_at"], row["message_id"])
    ):
        notification = message["value"]
        dedup_key = message["data_id"]
        outcome = message["outcome"]
        if outcome == "id_generated":
            dedup_key = message["message_id"]
            notification = notification | {
                "properties": notification.get("properties", {}) | {"data_id": "new"}
            }
        if outcome in ("off_topic", "empty", "bad_json"):
            run.fates[message["message_id"]] = outcome
        elif not is_valid(notification):
            run.fates[message["message_id"]] = "invalid"
        else:
            dedup_groups[
                dedup_key, poll and (message["received_at"] - EPOCH) // poll
            ].append(message)
    decoder = Decoder(data)
    for first, *duplicates in dedup_groups.values():
        for message in duplicates:
            run.fates[message["message_id"]] = "merged"
            run.survivors[message["message_id"]] = first["message_id"]
        content = fetch_content(
            data, first["value"], merge_canonical_links([first, *duplicates])
        )
        run.counts["failed_tries"] += sum(
            not attempt["ok"] for attempt in content["tries"]
        )
        run.fates[first["message_id"]] = _store(first, content, decoder, run)
    return run


def _store(message, content, decoder, run):
    if content["outcome"] != "ok":
        return "no_mirror" if content["outcome"] == "no_mirror" else "integrity_error"
    subsets = decoder.subsets(content["payload"])
    if subsets is None:
        return "undecodable"
    measurements = decoder.measurements(subsets)
    geolocated = [
        m
        for m in measurements
        if None not in (m["latitude"], m["longitude"], m["altitude"])
    ]
    metadata = {
        "message_id": message["message_id"],
        "meta_broker": message["broker"],
        "meta_topic": message["topic"],
        "meta_time_received": message["received_at"],
    }
    run.rows += [
        row | extract_notification_fields(message["value"]) | metadata
        for row in geolocated
    ]
    run.counts["unplaced"] += len(measurements) - len(geolocated)
    return (
        "stored" if geolocated else "no_position" if measurements else "no_measurements"
    )


def compute_run_counters(data, poll=None):
    run = whole_run(data, poll)
    final_outcomes = Counter(run.fates.values())
    ingest_outcomes = Counter(message["outcome"] for message in messages(data))
    return {
        "nr_emptymessages_total": final_outcomes["empty"],
        "nr_invalidjson_total": final_outcomes["bad_json"],
        "nr_messageswithoutdataid_total": ingest_outcomes["id_generated"],
        "invalid_messages_total": final_outcomes["invalid"],
        "duplicate_messages_total": final_outcomes["merged"],
        "content_fetching_errors_total": run.counts["failed_tries"],
        "integrity_errors_total": final_outcomes["integrity_error"],
        "decoding_errors_total": final_outcomes["undecodable"],
        "records_not_parsed_total": run.counts["unplaced"],
        "records_committed_total": len(run.rows),
    }
