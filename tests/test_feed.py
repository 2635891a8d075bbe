from collections import Counter
from operator import itemgetter

from obsmill.monitoring.traffic import OUTCOME_GROUPS
from obsmill.operators.ingest import ingest_stage
from obsmill.operators.stage import run_stage
from obsmill.plans import feed
from obsmill.plans.inputs import build_feed_config, build_stages_by_input
from obsmill.schemas import FLAT_OBSERVATION
from obsmill.sources.logs import FolderSink
from obsmill.sources.tables import read_table
from obsmill.warehouse.feed_runs import FeedRuns
from obsmill.warehouse.loader import Warehouse
from tests.support import plain_feed as plain
from tests.support.builders import START
from tests.support.tables import assert_rows, collect_rows


def expected_message_lineage(data):
    run = plain.whole_run(data)
    stored_counts = Counter(row["message_id"] for row in run.rows)
    return [
        message
        | {"fate": run.fates[message_id], "survivor_id": run.survivors.get(message_id)}
        | {"stored_rows": stored_counts[message_id]}
        for message in data["raw_messages"]
        for message_id in [message["message_id"]]
    ]


def test_stored_observations(spark, data):
    assert_rows(
        feed.messages_to_observations(spark, data.path), plain.whole_run(data).rows
    )


def test_every_message_has_one_outcome(spark, data):
    assert_rows(feed.message_fates(spark, data.path), expected_message_lineage(data))


def test_counters(spark, data):
    assert dict(
        feed.stage_counters(spark, data.path).collect()
    ) == plain.compute_run_counters(data)


def test_summary_per_station_and_property(spark, data):
    expected = []
    rows = plain.whole_run(data).rows
    for group in plain.group_by(
        rows, itemgetter("wigos_id", "observed_property")
    ).values():
        values = [row["observed_value"] for row in group]
        times = [row["result_time"] for row in group if row["result_time"]]
        summary = {
            "observation_count": len(group),
            "message_count": len({row["message_id"] for row in group}),
            "min_value": min(values),
            "max_value": max(values),
            "mean_value": sum(values) / len(values),
            "first_time": min(times, default=None),
            "last_time": max(times, default=None),
        }
        expected.append(group[0] | summary)
    assert_rows(feed.station_property_summary(spark, data.path), expected)


def test_publisher_scorecard(spark, data):
    subscribed = [
        row for row in expected_message_lineage(data) if row["fate"] != "off_topic"
    ]
    by_topic_and_day = plain.group_by(
        subscribed, lambda row: (row["topic"], row["received_at"].date())
    )
    expected = []
    for (topic, day), group in by_topic_and_day.items():
        row = {
            name: sum(m["fate"] in outcomes for m in group)
            for name, outcomes in OUTCOME_GROUPS.items()
        }
        distinct_count = len(group) - row["merged"]
        row["yield_share"] = row["stored"] / distinct_count if distinct_count else None
        row["stored_rows"] = sum(message["stored_rows"] for message in group)
        expected.append(
            row | {"topic": topic, "received_date": day, "messages": len(group)}
        )
    assert_rows(feed.publisher_scorecard(spark, data.path), expected)


def test_rerun_is_idempotent(spark, awkward, folder):
    runs = FeedRuns(folder)
    config = build_feed_config(spark, awkward.path)
    messages_df = read_table(spark, awkward.path, "raw_messages")
    runs.run(messages_df, config)

    counters = runs.run(messages_df.repartition(5), config, clock=START)

    expected_run = plain.whole_run(awkward)
    assert counters == plain.compute_run_counters(awkward)
    assert {row["run_at"] for row in collect_rows(runs.counters())} == {START}
    assert_rows(runs.observations(), expected_run.rows)
    rejection_by_outcome = {
        "empty": ("ingest", "empty"),
        "bad_json": ("ingest", "bad_json"),
        "invalid": ("validate", "non valid"),
        "no_mirror": ("content", "download error"),
        "integrity_error": ("content", "integrity error"),
        "undecodable": ("decode", "decoding error"),
    }
    rejected = [
        message
        | dict(
            zip(("stage", "reason"), rejection_by_outcome[outcome]),
            data=message["text"],
        )
        for message in plain.messages(awkward)
        if (outcome := expected_run.fates[message["message_id"]])
        in rejection_by_outcome
    ]
    dead_letters_df = runs.dead_letters()
    assert_rows(dead_letters_df.filter("stage != 'flatten'").drop("detail"), rejected)
    assert (
        dead_letters_df.filter("stage = 'flatten'").count()
        == expected_run.counts["unplaced"]
    )


def test_stages_chained_through_logs_match_single_job(spark, sample, folder):
    log_df = read_table(spark, sample.path, "raw_messages")
    for stage in (
        ingest_stage(log_partitions=1),
        *build_stages_by_input(spark, sample.path).values(),
    ):
        sink = FolderSink(folder / stage.name)
        run_stage(stage, log_df, sink)
        log_df = sink.accepted()
    warehouse = Warehouse(folder / "warehouse")

    warehouse.load(log_df)

    # The single job stores null for a generated data id, while the logs contain the id itself.
    loaded_df = (
        warehouse.observations().select(*FLAT_OBSERVATION).drop("notification_data_id")
    )
    assert_rows(loaded_df, plain.whole_run(sample).rows)
