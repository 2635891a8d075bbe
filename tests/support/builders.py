"""Builders for valid baseline test data. The stations, hosts and IDs are synthetic."""

import base64
import gzip
import json
from datetime import UTC, datetime, timedelta

from tests.support.plain_feed import digest
from tests.support.plain_reports import bits_of, encode_bufr_report

START = datetime(2024, 2, 27, tzinfo=UTC)
TOPIC = "cache/a/wxnet/xx-test/data/core/weather/surface-based-observations/synop"

HEADER_DESCRIPTORS = ["301150", "301011", "301012", "301021", "007030"]


def after_start(**duration):
    return START + timedelta(**duration)


def encode_header_bits(
    station="ALPHA", date=(2024, 2, 27), latitude=13_017_028, height=7639
):
    """The bits for `HEAD`: station 0-31001-0-ALPHA at 06:00, at 40.17028, -80.64444 and 363.9 m."""
    values = (0, 31001, 0, station, *date, 6, 0, latitude, 9_935_556, height)
    return "".join(map(bits_of, values, (4, 16, 16, 128, 12, 4, 6, 5, 6, 25, 26, 17)))


def make_temperature_report(centikelvin=28_535, **header_fields):
    return encode_bufr_report(
        [*HEADER_DESCRIPTORS, "012101"],
        encode_header_bits(**header_fields) + bits_of(centikelvin, 16),
    )


def make_notification(
    data_id="report-1", payload=None, links=("https://a.example/1",), **options
):
    """Build a valid notification. Pass `encoding=None` to omit the inline content."""
    payload = make_temperature_report() if payload is None else payload
    method = options.get("method", "sha512")
    encoding = options.get("encoding", "base64")
    properties = {
        "data_id": data_id,
        "pubtime": options.get("pubtime", "2024-02-27T06:01:00Z"),
        "datetime": "2024-02-27T06:00:00Z",
        "wigos_station_identifier": "0-31001-0-ALPHA",
        "integrity": {"method": method, "value": digest(payload, method.lower())},
    }
    if encoding:
        content_bytes = (
            gzip.compress(payload, mtime=0) if encoding == "gzip" else payload
        )
        value = (
            content_bytes if encoding == "utf-8" else base64.b64encode(content_bytes)
        ).decode()
        properties["content"] = {
            "encoding": encoding,
            "value": value,
            "size": len(payload),
        }
    return {
        "id": "notice-1",
        "type": "Feature",
        "version": "v04",
        "geometry": {"type": "Point", "coordinates": [-80.6, 40.2]},
        "properties": properties,
        "links": [
            {"rel": "canonical", "href": url, "length": len(payload)} for url in links
        ]
        + [{"rel": "via", "href": "https://stations.example/alpha"}],
        "_meta": {
            "time_received": "2024-02-27T06:01:02.345678",
            "broker": "broker.example",
            "topic": TOPIC,
            "cache_links": list(links),
        },
    }


def as_json(value):
    """Serialize to JSON, passing strings and None through so tests can supply malformed input."""
    return (
        value
        if isinstance(value, str | None)
        else json.dumps(value, ensure_ascii=False)
    )


def make_log_record(offset, value, logged_at=START, partition=0, key=None):
    return {
        "partition_id": partition,
        "koffset": offset,
        "logged_at": logged_at,
        "record_key": key,
        "record_json": as_json(value),
    }


def make_raw_message(message_id, value, received_at=START, topic=TOPIC):
    return {
        "message_id": message_id,
        "topic": topic,
        "payload": (
            value if isinstance(value, bytes) else (as_json(value) or "").encode()
        ),
        "broker": f"broker-{message_id % 2}.example",
        "received_at": received_at,
    }


def make_response(url, body, status=200, latency_ms=50.0, requested_at=START):
    return {
        "url": url,
        "requested_at": requested_at,
        "http_status": status,
        "latency_ms": latency_ms,
        "response_body": body,
    }


def make_observation(offset, station, time, value, name="air_temperature", **overrides):
    return {
        "partition_id": offset % 3,
        "koffset": offset,
        "ktimestamp": int(time.timestamp() * 1000) + 120_000,
        "wigos_id": station,
        "result_time": time,
        "phenomenon_time": f"{time:%Y-%m-%dT%H:%M:%SZ}",
        "latitude": 10.0,
        "longitude": 20.0,
        "altitude": 100.0,
        "observed_property": name,
        "observed_value": value,
        "observed_unit": "Celsius",
        "notification_data_id": f"{station}/{time:%d%H%M}",
        "notification_pubtime": time + timedelta(seconds=60),
        "notification_datetime": time,
        "notification_wigos_id": station,
        "meta_broker": "broker.example",
        "meta_topic": TOPIC,
        "meta_time_received": time + timedelta(seconds=61),
    } | overrides
