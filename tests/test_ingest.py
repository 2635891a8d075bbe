import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from obsmill.functions.text import is_subscribed, decode_utf8
from obsmill.operators.ingest import ingest_stage
from obsmill.operators.stage import run_stage
from obsmill.plans import monitoring, stages
from obsmill.sources.captures import read_capture
from obsmill.sources.logs import FolderSink, read_dead_letters
from tests.support import plain_feed as plain
from tests.support.awkward import TOPICS
from tests.support.builders import TOPIC, after_start, make_raw_message
from tests.support.tables import assert_rows, make_df, collect_rows


def test_outcomes_and_generated_ids(spark, data):
    result_df = stages.ingest_messages(spark, data.path)
    subscribed = [row for row in plain.messages(data) if row["outcome"] != "off_topic"]
    assert_rows(result_df.drop("generated_id"), subscribed)
    outcome_by_generated_id = {
        row["generated_id"]: row["outcome"] for row in collect_rows(result_df)
    }
    del outcome_by_generated_id[None]
    missing_id_count = sum(row["outcome"] == "id_generated" for row in subscribed)
    assert list(outcome_by_generated_id.values()) == ["id_generated"] * missing_id_count


def test_throughput_counts_accepted_messages(spark, data):
    counts = Counter(
        (row["broker"], row["received_at"].replace(second=0, microsecond=0))
        for row in plain.messages(data)
        if row["outcome"] in ("forwarded", "id_generated")
    )
    expected = [
        {
            "broker": broker,
            "window_start": start,
            "messages": count,
            "per_second": count / 60,
        }
        for (broker, start), count in counts.items()
    ]
    assert_rows(monitoring.broker_throughput(spark, data.path), expected)


def test_adds_metadata_and_preserves_unknown_and_null_members(spark, folder):
    notification = {
        "properties": {"data_id": "a", "datetime": None},
        "extra": [1, {"b": None}],
        "_meta": 1,
    }
    # The last two payloads are intentionally malformed.
    payloads = [
        notification,
        {"properties": {"pubtime": "kept"}},
        {"topic": "not the transport's"},
        " ",
        "{",
    ]
    received_at = after_start(microseconds=7)
    rows = [
        make_raw_message(message_id, payload, received_at)
        for message_id, payload in enumerate(payloads)
    ]
    messages_df = make_df(spark, "raw_messages", rows)
    sink = FolderSink(folder)

    counters = run_stage(ingest_stage(), messages_df, sink)

    assert counters == {
        "accepted": 3,
        "rejected": 2,
        "nr_emptymessages_total": 1,
        "nr_invalidjson_total": 1,
        "nr_messageswithoutdataid_total": 2,
    }
    records = collect_rows(sink.accepted().orderBy("koffset"))
    keys = [record["record_key"] for record in records]
    metadata = {"time_received": "2024-02-27T00:00:00.000007", "topic": TOPIC}
    assert keys[0] == "a"
    assert [json.loads(record["record_json"]) for record in records] == [
        payload
        | {"properties": payload.get("properties", {}) | {"data_id": key}}
        | {"_meta": metadata | {"broker": f"broker-{message_id % 2}.example"}}
        for message_id, (payload, key) in enumerate(zip(payloads, keys))
    ]
    dead_letters_df = read_dead_letters(sink.rejected()).select("reason", "data")
    assert sorted(map(tuple, dead_letters_df.collect())) == [
        ("bad_json", "{"),
        ("empty", " "),
    ]
    rerun_df = ingest_stage().apply(messages_df.repartition(3)).filter("reason IS NULL")
    assert_rows(rerun_df.select("partition_id", "koffset", "record_key"), records)


def test_read_capture_parses_lines_into_raw_messages(spark, tmp_path):
    payloads = [b'{"a":\n\t"\xff"}', b""]
    capture_path = tmp_path / "capture.txt"
    capture_path.write_text(
        "".join(f"1708992000.000007999\t{TOPIC}\t{p.hex()}\n" for p in payloads)
    )
    messages_df = read_capture(spark, str(capture_path), "broker.example", first_id=10)
    expected = [
        make_raw_message(message_id, payload, after_start(microseconds=7))
        | {"broker": "broker.example"}
        for message_id, payload in enumerate(payloads, start=10)
    ]
    assert_rows(messages_df, expected)


def test_decode_utf8_drops_only_invalid_bytes(spark):
    boundary_bytes = bytes.fromhex("41 80 8F 90 9F A0 BD BF C1 C2 E0 ED EF F0 F4")
    payloads = [
        bytes([a, b, c, 0x80, 0x42])
        for a in boundary_bytes
        for b in boundary_bytes
        for c in boundary_bytes
    ]
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload binary")
    for payload, text in df.withColumn("text", decode_utf8(F.col("payload"))).collect():
        assert text == payload.decode(errors="ignore")


@pytest.mark.parametrize(
    "subscription", ["#", "+/#", "+", " cache/+/wxnet , origin/#", "c.che/#"]
)
def test_subscription_patterns(spark, subscription):
    topics_df = spark.createDataFrame([(topic,) for topic in TOPICS], "topic string")
    matched_df = topics_df.filter(is_subscribed(F.col("topic"), subscription))
    patterns = [pattern.strip() for pattern in subscription.split(",")]
    assert {row.topic for row in matched_df.collect()} == {
        topic
        for topic in TOPICS
        for pattern in patterns
        if plain.topic_matches(topic, pattern)
    }
