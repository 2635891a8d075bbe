"""A hot key with a third of the rows must be distributed across tasks, with broadcast joins off."""

import pytest
from pyspark.sql import functions as F

from obsmill.operators.skew import SaltedGroups
from obsmill.warehouse import compaction
from obsmill.warehouse.positions import find_missing_records, build_position_bitmaps
from tests.support.builders import START, after_start, make_observation
from tests.support.tables import assert_rows, make_df

ROW_COUNT = 30_000
NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    for name, value in NO_OPTIMIZATIONS_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in NO_OPTIMIZATIONS_CONF:
        spark.conf.unset(name)


def test_salting_distributes_hot_key_and_preserves_group_totals(spark):
    df = spark.range(ROW_COUNT).selectExpr("id", "if(id % 3 = 0, -1, id div 3) AS key")
    groups = SaltedGroups(df, ["key"], piece=F.expr("id div 10"))

    totals = groups.with_totals(least=(F.min, "id"), size=(F.sum, F.lit(1)))

    is_correct = f"if(key = -1, least = 0 AND size = {ROW_COUNT // 3}, least = 3 * key + 1 AND size = 2)"
    assert totals.count() == totals.filter(is_correct).count() == ROW_COUNT
    rows_per_task = (
        totals.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(size for _, size in rows_per_task.collect()) < ROW_COUNT / 5


def test_hot_key_duplicates_are_removed_before_shuffle(spark, capsys):
    original = make_observation(1, "a", START, 1.0)
    duplicate = make_observation(2, "b", START, 2.0)
    correction = make_observation(
        1 << 30, "a", START, 3.0, notification_pubtime=after_start(days=1)
    )
    rows = [original, correction, *[duplicate] * (compaction.HOT_WORD_THRESHOLD + 1)]

    compacted = compaction.compact(make_df(spark, "observations", rows))

    compacted.explain()
    assert (
        "WindowGroupLimit" in capsys.readouterr().out.partition("REPARTITION_BY_COL")[2]
    )
    assert_rows(compacted, [correction, duplicate])


def test_position_comparison_is_exact_at_bitmap_word_boundaries(spark):
    offsets = [-65, -64, -1, 0, 1, 62, 63, 64, 127, (1 << 40) + 63, (1 << 63) - 1]
    records = [(partition, offset) for partition in (0, 1) for offset in offsets]
    schema = "partition_id bigint, koffset bigint"
    table = spark.createDataFrame(records[::2] * 2, schema)

    missing = find_missing_records(table, spark.createDataFrame(records, schema))

    assert sorted(missing.collect()) == records[1::2]
    counts = build_position_bitmaps(table).selectExpr(
        "sum(bit_count(bits))", "sum(row_count)"
    )
    assert counts.first() == (len(offsets), 2 * len(offsets))
