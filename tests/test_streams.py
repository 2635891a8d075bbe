"""Test each stream on full tables and on shuffled micro-batches with restarts and replays."""

import json
import random
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import chain, pairwise
from operator import itemgetter
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from obsmill.plans import stages, streams
from obsmill.plans.inputs import build_feed_config, load_recorded_mirrors
from obsmill.sources.leases import LeaseHeldError
from obsmill.sources.logs import read_dead_letters
from obsmill.sources.stored import HourlyAppendTable
from obsmill.sources.tables import read_table, stream_table
from obsmill.streaming.cache_delay import CacheDelays
from obsmill.streaming.conditions import HourlyStatistics, LatestConditions
from obsmill.streaming.feed import POLL_INTERVAL, FeedStream
from obsmill.streaming.health import ContentHealth, TopicSilences
from obsmill.streaming.loading import start_loading
from obsmill.streaming.runner import AVAILABLE_NOW, run_concurrently, start
from obsmill.streaming.sessions import DedupSessions
from obsmill.warehouse.loader import Warehouse
from tests.support import plain_feed as plain
from tests.support.builders import (
    after_start,
    make_log_record,
    make_notification,
    make_raw_message,
)
from tests.support.tables import assert_rows, make_df, append_file, collect_rows

TEN_MINUTES = timedelta(minutes=10)


@pytest.fixture
def pieces(spark, awkward, tmp_path):
    """Write a shuffled table in three batches, yielding a new stream over it after each one.

    Before the last batch, delete the previous batch's checkpoint commit to simulate a crash
    just before it was written. Spark then replays that batch.
    """

    def stream_batches(name):
        rows = random.Random(0).sample(awkward[name], len(awkward[name]))
        for batch_id in range(3):
            append_file(tmp_path, name, rows[batch_id::3])
            if batch_id == 2:
                (commits_dir,) = Path(tmp_path).rglob("commits")
                for commit_file in (commits_dir / "1", commits_dir / ".1.crc"):
                    commit_file.unlink()
            yield stream_table(spark, str(tmp_path), name)

    return stream_batches


def sessions_of(data):
    sessions = []
    for notifications in plain.group_by(
        plain.valid_notices(data), itemgetter("data_id")
    ).values():
        for previous, current in pairwise([None, *notifications]):
            if (
                previous is None
                or current["logged_at"] - previous["logged_at"] > TEN_MINUTES
            ):
                sessions.append([])
            sessions[-1].append(current)
    return [
        session[0]
        | {"first_seen": session[0]["logged_at"], "last_seen": session[-1]["logged_at"]}
        | {"copies": len(session), "cache_links": plain.merge_canonical_links(session)}
        for session in sessions
    ]


def content_counts(data):
    rows = [
        row | {"hour_start": plain.truncate_to_hour(row["logged_at"])}
        for row in plain.verified(data)
    ]
    return [
        group[0]
        | {
            "records": len(group),
            "verified_bytes": sum(row["size_bytes"] or 0 for row in group),
        }
        for group in plain.group_by(
            rows, itemgetter("hour_start", "route", "outcome")
        ).values()
    ]


def get_complete_rows(data, *extra_columns):
    get_required = itemgetter(
        "wigos_id", "observed_property", "result_time", "observed_value", *extra_columns
    )
    return [row for row in plain.flat_rows(data) if None not in get_required(row)]


def latest_conditions(data):
    rows_by_sensor = plain.group_by(
        get_complete_rows(data), itemgetter("wigos_id", "observed_property")
    )
    recency_key = itemgetter("result_time", "ktimestamp", "partition_id", "koffset")
    return [max(group, key=recency_key) for group in rows_by_sensor.values()]


def hourly_statistics(data):
    series_columns = ("meta_topic", "observed_property")
    dedup_key = itemgetter(
        *series_columns, "wigos_id", "result_time", "observed_value", "phenomenon_time"
    )
    duplicate_groups = plain.group_by(
        get_complete_rows(data, "meta_topic"), dedup_key
    ).values()
    deduplicated = [
        min(group, key=itemgetter("logged_at")) for group in duplicate_groups
    ]
    hourly = [
        row | {"hour_start": plain.truncate_to_hour(row["result_time"])}
        for row in deduplicated
    ]
    expected = []
    for group in plain.group_by(
        hourly, itemgetter(*series_columns, "hour_start")
    ).values():
        values = [row["observed_value"] for row in group]
        late_count = sum(
            row["logged_at"] - row["result_time"] > timedelta(hours=3) for row in group
        )
        stats = {
            "min_value": min(values),
            "max_value": max(values),
            "mean_value": fmean(values),
        }
        expected.append(
            group[0] | stats | {"measurements": len(group), "late": late_count}
        )
    return expected


def silences(data):
    max_received_at = max(row["received_at"] for row in data["raw_messages"])
    return [
        {
            "topic": topic,
            "silent_since": since,
            "resumed_at": until,
            "silent_s": duration,
        }
        for topic, group in plain.group_by(
            data["raw_messages"], itemgetter("topic")
        ).items()
        for since, until in pairwise(
            [*sorted({row["received_at"] for row in group}), None]
        )
        if (duration := ((until or max_received_at) - since).total_seconds()) > 300
    ]


def cache_delays(data):
    expected = []
    for data_id, group in plain.group_by(
        plain.messages(data), itemgetter("data_id")
    ).items():
        cached_at = [
            row["received_at"] for row in group if row["topic"].startswith("cache/")
        ]
        for origin in (
            row for row in group if data_id and row["topic"].startswith("origin/")
        ):
            gaps = [
                (time - origin["received_at"]).total_seconds() for time in cached_at
            ]
            delays = [gap for gap in gaps if -60 <= gap <= 600]
            stats = {
                "cache_copies": len(delays),
                "first_delay_s": min(delays, default=None),
            }
            expected.append(origin | stats)
    return expected


def destinations(data):
    null_fields = dict.fromkeys(["flat_key", "observed_property", "observed_value"])
    return [
        row
        | (flattened or null_fields)
        | {"destination": "flat" if flattened else "dead_letter"}
        for row in plain.records(data, "feature_log")
        for flattened in [plain.flatten(row["value"])]
    ]


EXPECTED_ROWS_BY_STREAM = {
    streams.stream_messages_to_observations: lambda data: plain.whole_run(
        data, POLL_INTERVAL
    ).rows,
    streams.stream_load_observations: lambda data: plain.filter_unloaded_rows(
        data, plain.flat_rows(data)
    ),
    streams.stream_resume_after_stop: destinations,
    streams.stream_dedup_sessions: sessions_of,
    streams.stream_content_health: content_counts,
    streams.stream_latest_conditions: latest_conditions,
    streams.stream_hourly_statistics: hourly_statistics,
    streams.stream_topic_silences: silences,
    streams.stream_origin_cache_delay: cache_delays,
}


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_STREAM)
def test_stream_over_full_table(spark, data, job):
    assert_rows(job(spark, data.path), EXPECTED_ROWS_BY_STREAM[job](data))


def test_stages_run_concurrently(spark, data, folder):
    counts = Counter()
    for row in streams.run_on_live_logs(spark, data.path, output=folder.uri).collect():
        counts[row.stage, row.channel] += row.records
    assert counts["validate", "accepted"] == len(
        {r["data_id"] for r in plain.valid_notices(data)}
    )
    assert counts["content", "rejected"] == sum(
        r["outcome"] != "ok" for r in plain.verified(data)
    )
    assert counts["decode", "accepted"] == len(plain.features(data))
    assert counts["flatten", "accepted"] + counts["flatten", "rejected"] == len(
        data["feature_log"]
    )
    assert counts["load", "accepted"] == len(plain.flat_rows(data))
    assert not spark.streams.active
    dead_letters = read_dead_letters(
        spark.read.parquet((folder / streams.ERROR_LOG).uri)
    )
    assert_rows(dead_letters, collect_rows(stages.dead_letter_log(spark, data.path)))


def test_chained_streams_match_single_job(spark, sample):
    loaded = streams.stream_through_logs(spark, sample.path)
    # The single job stores null for a generated data id, while the logs contain the id itself.
    assert_rows(loaded.drop("notification_data_id"), plain.whole_run(sample).rows)


def test_stream_failure_stops_other_streams(spark, folder, tmp_path):
    def fail(batch_df, batch_id):
        raise InterruptedError

    append_file(tmp_path, "pending_log", [make_log_record(0, {})])
    log = stream_table(spark, str(tmp_path), "pending_log")
    handlers = {"healthy": lambda batch_df, batch_id: None, "failing": fail}
    with pytest.raises(StreamingQueryException):
        run_concurrently(
            partial(start, log, handler, folder / name)
            for name, handler in handlers.items()
        )
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("job_type", "table", "result", "expected"),
    [
        (
            LatestConditions,
            "observation_log",
            LatestConditions.conditions,
            latest_conditions,
        ),
        (
            HourlyStatistics,
            "observation_log",
            HourlyStatistics.statistics,
            hourly_statistics,
        ),
        (TopicSilences, "raw_messages", TopicSilences.alerts, silences),
        (CacheDelays, "raw_messages", CacheDelays.delays, cache_delays),
    ],
)
def test_result_is_independent_of_batching(
    folder, awkward, pieces, job_type, table, result, expected
):
    for stream in pieces(table):
        job_type(folder).follow(stream)
    assert_rows(result(job_type(folder)), expected(awkward))


def test_batch_reads_only_matching_hour_partitions_as_history_grows(
    spark, folder, monkeypatch
):
    def make_message(message_id, hour, source):
        notification = make_notification(f"report-{hour}")
        return make_raw_message(
            message_id, notification, after_start(hours=hour, minutes=30), f"{source}/a"
        )

    def read_and_count_files(table, slots, before):
        history_df = original_read(table, slots, before)
        files_read.append(len(history_df.inputFiles()))
        return history_df

    # Each batch has an origin notification and the cache copy of one from five hours earlier.
    batches = [
        [make_message(n, n, "origin"), make_message(100 + n, n - 5, "cache")]
        for n in range(20)
    ]
    single_batch_job = CacheDelays(folder / "at_once")
    job = CacheDelays(folder / "in_batches")
    single_batch_job.process(make_df(spark, "raw_messages", chain(*batches)), 0)
    original_read = HourlyAppendTable.read
    files_read = []
    monkeypatch.setattr(HourlyAppendTable, "read", read_and_count_files)
    for batch_id, rows in enumerate(batches):
        job.process(make_df(spark, "raw_messages", rows), batch_id)
    assert files_read == [0] * 5 + [1] * 15
    assert_rows(job.delays(), collect_rows(single_batch_job.delays()))
    assert job.delays().filter("cache_copies = 1").count() == 15


def test_content_health_does_not_double_count(spark, folder, awkward, pieces):
    job = ContentHealth(folder, load_recorded_mirrors(spark, awkward.path))
    for stream in pieces("pending_log"):
        job.follow(stream)
    assert_rows(job.counts(), content_counts(awkward))


def test_feed_updates_poll_windows_on_late_duplicates(spark, folder, awkward, pieces):
    job = FeedStream(folder, build_feed_config(spark, awkward.path))
    for stream in pieces("raw_messages"):
        job.follow(stream)
    expected = plain.whole_run(awkward, POLL_INTERVAL)
    assert_rows(job.observations(), expected.rows)
    assert dict(job.counters().collect()) == plain.compute_run_counters(
        awkward, POLL_INTERVAL
    )
    non_error_outcomes = (
        "off_topic",
        "merged",
        "stored",
        "no_measurements",
        "no_position",
    )
    rejected = [
        {"message_id": n}
        for n, outcome in expected.fates.items()
        if outcome not in non_error_outcomes
    ]
    assert_rows(
        job.dead_letters().filter("stage != 'flatten'").select("message_id"), rejected
    )


def test_feed_rewrites_deduplicated_record_only_on_change(spark, folder, awkward):
    job = FeedStream(folder, build_feed_config(spark, awkward.path))

    def process_and_get_ids(batch_id, second):
        message = make_raw_message(
            second, make_notification(), after_start(seconds=second)
        )
        job.process(make_df(spark, "raw_messages", [message]), batch_id)
        stored_df = spark.read.orc(f"{folder.uri}/output/*/observations")
        return sorted(row.message_id for row in stored_df.collect())

    assert process_and_get_ids(0, second=5) == process_and_get_ids(1, second=7) == [5]
    assert process_and_get_ids(2, second=1) == [1, 5]
    job.compact()
    for df in job.observations(), spark.read.orc(job.compacted.folder.uri):
        assert [row.message_id for row in df.collect()] == [1]
    assert dict(job.counters().collect())["duplicate_messages_total"] == 2


def test_loading_accepts_out_of_order_offsets(spark, folder, awkward, pieces):
    warehouse = Warehouse(folder)
    warehouse.set_marks(read_table(spark, awkward.path, "load_offsets"))
    for stream in pieces("observation_log"):
        start_loading(stream, warehouse, AVAILABLE_NOW).awaitTermination()
    new_rows = plain.filter_unloaded_rows(awkward, awkward["observation_log"])
    parsed_rows = plain.filter_unloaded_rows(awkward, plain.flat_rows(awkward))
    assert_rows(warehouse.observations(), parsed_rows)
    assert warehouse.quarantine.read().count() == len(new_rows) - len(parsed_rows)
    marks = dict(warehouse.marks().drop("insert_time").collect())
    assert marks == plain.marks(awkward) | dict(sorted(map(plain.position, new_rows)))
    with pytest.raises(LeaseHeldError):
        warehouse.load(read_table(spark, awkward.path, "observation_log"))


def test_alert_opens_on_inactivity_and_is_retracted_by_late_message(spark, folder):
    job = TopicSilences(folder)

    def process_and_get_alerts(batch_id, *arrivals):
        rows = [
            make_raw_message(0, "", after_start(minutes=minute), topic)
            for topic, minute in arrivals
        ]
        job.process(make_df(spark, "raw_messages", rows), batch_id)
        alerts = collect_rows(job.alerts().filter("topic = 'a'"))
        return [(alert["resumed_at"], alert["silent_s"]) for alert in alerts]

    assert process_and_get_alerts(0, ("a", 0), ("b", 6)) == [(None, 360)]
    assert process_and_get_alerts(1, ("a", 9)) == [(after_start(minutes=9), 540)]
    assert process_and_get_alerts(2, ("a", 5)) == []


def parse_cache_links(row):
    return json.loads(row.record_json)["_meta"]["cache_links"]


def test_deduplicated_records_match_sessions_after_restarts(
    spark, folder, awkward, pieces, tmp_path
):
    for _ in pieces("notification_log"):
        sessions = streams.stream_dedup_sessions(
            spark, str(tmp_path), output=folder.uri
        )
    expected = sessions_of(awkward)
    job = DedupSessions(folder)
    assert_rows(sessions, expected)
    expected_records = sorted(
        (*plain.position(row), row["data_id"], row["cache_links"]) for row in expected
    )
    rows_before_finish = job.survivors().collect()
    job.finish()
    for rows in rows_before_finish, job.survivors(closed_only=True).collect():
        actual_records = (
            (*plain.position(row), row.record_key, parse_cache_links(row))
            for row in rows
        )
        assert sorted(actual_records) == expected_records


def test_late_duplicate_supersedes_records_of_overlapping_sessions(spark, folder):
    job = DedupSessions(folder)

    def process_and_get_links(batch_id, *arrivals):
        rows = [
            make_log_record(
                minute,
                make_notification(key, links=[str(minute)]),
                after_start(minutes=minute),
            )
            for key, minute in arrivals
        ]
        job.process(make_df(spark, "notification_log", rows), batch_id)
        return {
            row.koffset: parse_cache_links(row)
            for row in job.survivors(closed_only=True).collect()
        }

    assert process_and_get_links(0, ("a", 50)) == {}
    assert process_and_get_links(1, ("a", 48), ("a", 65), ("b", 300)) == {
        48: ["48", "50"],
        65: ["65"],
    }
    assert process_and_get_links(2, ("a", 58)) == {48: ["48", "50", "58", "65"]}
    job.finish()
    job.finish()
    assert job.survivors(closed_only=True).count() == job.sessions().count() == 2
