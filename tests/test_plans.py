"""Check physical plans for operations that would be too expensive on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from obsmill.operators.content import fetch_and_verify
from obsmill.operators.decode import decode_stage
from obsmill.plans import feed, inspection
from obsmill.plans.inputs import load_recorded_mirrors
from obsmill.sources.descriptors import DescriptorTables
from obsmill.sources.tables import read_table
from obsmill.warehouse.compaction import compact


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def count_workers_per_task(plan):
    """Return the maximum number of Python operators in a stage; each uses one worker process."""
    stages = re.split(r"\n\(\d+\) (?:Exchange|Scan)", plan)
    return max(
        len(re.findall(r"\n\(\d+\) (?:ArrowEval|MapInArrow)", stage))
        for stage in stages
    )


def test_content_stage_parses_log_once(spark, sample, plan_of):
    log_df = read_table(spark, sample.path, "pending_log")
    plan = plan_of(fetch_and_verify(log_df, load_recorded_mirrors(spark, sample.path)))
    assert "pending_log" not in plan and "claims-" in plan


def test_micro_batch_filters_responses_with_broadcast_semi_join(spark, sample, plan_of):
    links_df = spark.createDataFrame([("https://a.example/1",)], "url string")
    plan = plan_of(
        load_recorded_mirrors(spark, sample.path)
        .for_small_batches()
        .request_each(links_df)
    )
    assert "BroadcastHashJoin LeftSemi" in plan


def test_station_summary_shuffles_one_row_per_series_and_task(spark, sample, plan_of):
    shuffles = get_shuffled_columns(
        plan_of(feed.station_property_summary(spark, sample.path))
    )
    (summary_columns,) = (
        columns for columns in shuffles if "observed_property" in columns
    )
    assert "message_id" not in summary_columns


def test_compaction_shuffles_full_rows_once(spark, sample, plan_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(compact(read_table(spark, sample.path, "observations")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        sum("observed_value" in columns for columns in get_shuffled_columns(plan)) == 1
    )


def test_descriptors_are_looked_up_by_index(spark, sample, plan_of):
    tables = DescriptorTables.read(spark, sample.path)
    names_df = spark.range(12_101, 70_000, 57_000).select(
        tables.name_of(F.col("id").cast("int"))
    )
    assert [row[0] for row in names_df.collect()] == ["air_temperature", None]
    assert "element_at" not in plan_of(names_df)


def test_both_report_decodings_share_a_worker(spark, awkward, plan_of):
    assert (
        count_workers_per_task(
            plan_of(inspection.table_version_corrections(spark, awkward.path))
        )
        == 2
    )


def test_station_summary_uses_two_workers_per_task(spark, awkward, plan_of):
    assert (
        count_workers_per_task(
            plan_of(feed.station_property_summary(spark, awkward.path))
        )
        == 2
    )


def test_oversized_bulletin_scan_starts_no_decoder_workers(spark, awkward, plan_of):
    assert (
        count_workers_per_task(
            plan_of(inspection.decode_any_template(spark, awkward.path))
        )
        == 2
    )


def test_content_stage_decodes_and_hashes_in_one_worker(spark, awkward, plan_of):
    log_df = read_table(spark, awkward.path, "pending_log")
    plan = plan_of(fetch_and_verify(log_df, load_recorded_mirrors(spark, awkward.path)))
    udf_nodes = re.findall(r"\) ArrowEvalPython\n.*\nArguments: (.*)", plan)
    assert udf_nodes and all(
        "_unpack_texts(" in node and "_sha3(" in node for node in udf_nodes
    )


def test_decode_stage_uses_one_worker_per_task(spark, awkward, plan_of):
    stage = decode_stage(DescriptorTables.read(spark, awkward.path, meanings=True))
    log_df = read_table(spark, awkward.path, "content_log")
    assert count_workers_per_task(plan_of(stage.apply(log_df))) == 1
