"""Test that block-wise operations match a single window per key, for any block size."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from obsmill.functions.columns import floor_div
from obsmill.operators.components import connected_components
from obsmill.operators.ordered import (
    find_consecutive_runs,
    with_adjacent_rows,
    with_preceding_aggregate,
)
from tests.support.plain_weather import find_connected_components
from tests.support.tables import assert_rows, collect_rows

RNG = random.Random(21)
ROWS = [
    (key, step, RNG.choice([1, 1, 1, 1, 2, None]))
    for key, size in (("hot", 200), ("rare", 3), ("single", 1), (None, 20))
    for step in sorted(RNG.sample(range(-150, 150), size))
]


@pytest.fixture
def series(spark):
    return spark.createDataFrame(
        ROWS, "key string, step bigint, value int"
    ).repartition(4)


@pytest.fixture(params=[1, 16, 1000])
def block(request, spark):
    return floor_div(F.col("step"), request.param)


@pytest.mark.parametrize("fold", [F.sum, F.max])
def test_preceding_aggregate_matches_window(series, block, fold):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = collect_rows(
        series.withColumn("preceding", fold("value").over(preceding_window))
    )
    assert_rows(
        with_preceding_aggregate(series, ["key"], block, ["step"], fold, "value"),
        expected,
    )


def test_adjacent_rows_match_lag_and_lead(series, block):
    window = Window.partitionBy("key").orderBy("step")
    row_struct = F.struct("step", "value")
    adjacent_cols = {
        "previous": F.lag(row_struct).over(window),
        "next": F.lead(row_struct).over(window),
    }
    result_df = with_adjacent_rows(series, ["key"], block, ["step", "value"])
    assert_rows(result_df, collect_rows(series.withColumns(adjacent_cols)))


def test_finds_consecutive_runs(series, block):
    runs = [list(run) for _, run in groupby(ROWS, key=lambda row: (row[0], row[2]))]
    expected = [
        {
            "key": run[0][0],
            "value": run[0][2],
            "run_length": len(run),
            "run_first": {"step": run[0][1]},
            "run_last": {"step": run[-1][1]},
            "run_next": (
                {"step": next_run[0][1]}
                if next_run and next_run[0][0] == run[0][0]
                else None
            ),
        }
        for run, next_run in zip(runs, [*runs[1:], None])
    ]
    assert_rows(
        find_consecutive_runs(series, ["key"], block, ["step"], "value"), expected
    )


@pytest.mark.parametrize("edges_per_task", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(22)
    chain = rng.sample(range(80), 80)
    edges = [*zip(chain, chain[1:]), *((100, leaf) for leaf in range(101, 140))]
    edges += [(rng.randrange(200, 260), rng.randrange(260, 320)) for _ in range(50)]
    edges_df = spark.createDataFrame(
        [*edges, (7, 7), (999, 999), (None, 7)], "a bigint, b bigint"
    )

    labels = dict(connected_components(edges_df, edges_per_task).collect())

    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        n: {m for m in labels if labels[m] == label} for n, label in labels.items()
    } == expected
    assert all(label in expected[node] for node, label in labels.items())
