"""Daily temperature fields on a one-degree grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.analytics.readings import report_date, get_temperatures
from obsmill.functions.columns import alias_columns, snap_to_zero
from obsmill.functions.geo import degree_cell, is_valid_position

DAILY_CELL_KEYS = ("report_date", "cell_lat", "cell_lon")


def build_temperature_grid(observations: DataFrame) -> DataFrame:
    """Average the station means per day and cell, so reporting frequency adds no extra weight."""
    station_means = (
        get_temperatures(observations, ["latitude", "longitude"])
        .filter(is_valid_position())
        .groupBy(report_date(), *degree_cell(), "wigos_id")
        .agg(*alias_columns(readings=F.count("*"), temperature=F.avg("temperature")))
    )
    mean = snap_to_zero(F.avg("temperature"))
    return station_means.groupBy(*DAILY_CELL_KEYS).agg(
        *alias_columns(
            readings=F.sum("readings"), stations=F.count("*"), temperature=mean
        )
    )


def fill_grid(grid: DataFrame, iterations: int = 5) -> DataFrame:
    """Iteratively fill empty cells with the mean of their populated edge-adjacent neighbours.

    `round_no` is the iteration in which a cell was filled. A day has at most 64,800 cells, so the
    grid is repartitioned by date once and all iterations run without another shuffle.
    """
    cells = grid.selectExpr(
        *DAILY_CELL_KEYS, "0 AS round_no", "temperature"
    ).repartition("report_date")
    offsets = (
        "array(struct(0, 0), struct(1, 0), struct(-1, 0), struct(0, 1), struct(0, -1))"
    )
    for iteration in range(1, iterations + 1):
        # Only cells filled in the previous iteration can have empty neighbours.
        shifts = f"inline(slice({offsets}, 1, if(round_no = {iteration - 1}, 5, 1))) AS (north, east)"
        candidates = cells.selectExpr("*", shifts).selectExpr(
            "report_date",
            "cell_lat + north AS cell_lat",
            "pmod(cell_lon + east + 180, 360) - 180 AS cell_lon",
            f"if(north = 0 AND east = 0, round_no, {iteration}) AS ring",
            "temperature AS offer",
        )
        filled_value = F.expr(
            f"coalesce(max(if(ring < {iteration}, offer, NULL)), avg(offer))"
        )
        cells = (
            candidates.filter("cell_lat BETWEEN -90 AND 89")
            .groupBy(*DAILY_CELL_KEYS)
            .agg(*alias_columns(round_no=F.min("ring"), temperature=filled_value))
        )
    return cells.withColumn("temperature", snap_to_zero(F.col("temperature")))
