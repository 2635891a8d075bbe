"""Precipitation, wind and present weather analytics."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.analytics.readings import (
    get_latest_records,
    get_latest_readings,
    report_date,
    pivot_readings,
)
from obsmill.functions.columns import is_finite, alias_columns
from obsmill.functions.geo import degree_cell, is_valid_position
from obsmill.functions.times import (
    HOUR,
    parse_timestamp,
    seconds_between,
    slot_number,
    slot_start,
)
from obsmill.operators.components import with_component
from obsmill.operators.ordered import with_preceding_aggregate
from obsmill.sources.folders import materialize

CALM_THRESHOLD = 0.5
SECTORS = 12
PRESENT_WEATHER = "020003"
GREATEST_WEATHER_CODE = 510
RAIN_SLOT = 3 * HOUR

_ISO_SECONDS_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"


def compute_precipitation_totals(observations: DataFrame) -> DataFrame:
    """Sum daily precipitation per station, excluding nested periods to avoid double counting."""
    phenomenon_time = F.col("phenomenon_time")
    valid_df = observations.filter(
        F.expr("observed_property = 'precipitation' AND wigos_id IS NOT NULL")
        & is_finite("observed_value")
        & phenomenon_time.rlike(rf"\A{_ISO_SECONDS_PATTERN}/{_ISO_SECONDS_PATTERN}\z")
    )
    periods_df = get_latest_records(
        valid_df, ["wigos_id", "phenomenon_time"], ["observed_value"]
    ).select(
        "wigos_id",
        "observed_value",
        parse_timestamp(F.substring_index(phenomenon_time, "/", 1)).alias("began"),
        parse_timestamp(F.substring_index(phenomenon_time, "/", -1)).alias("ended"),
    )
    # In this sort order, a period is nested if and only if a preceding one ends at least as late.
    running_max_df = with_preceding_aggregate(
        materialize(periods_df, "periods").filter("began < ended"),
        keys=["wigos_id"],
        block=slot_number("began", HOUR),
        order=["began", F.desc("ended")],
        fold=F.max,
        value="ended",
    )
    return (
        running_max_df.filter("preceding IS NULL OR preceding < ended")
        .groupBy("wigos_id", F.expr("date(ended - INTERVAL 1 SECOND) AS report_date"))
        .agg(
            F.count("*").alias("periods"),
            (F.sum(seconds_between("began", "ended")) / 3600).alias("covered_hours"),
            F.expr("sum(greatest(observed_value, 0)) AS total_mm"),
            F.expr("count_if(observed_value < 0) AS traces"),
        )
    )


def wind_roses(observations: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per station and sector; 0 is north and -1 is calm."""
    width = 360 / SECTORS
    sector_sql = f"""CASE
        WHEN wind_speed < {CALM_THRESHOLD} THEN -1
        WHEN wind_direction BETWEEN 0 AND 360
        THEN int(floor((wind_direction + {width / 2}) / {width}) % {SECTORS}) END AS sector"""
    speed_aggs = alias_columns(
        mean_speed=F.avg("wind_speed"), max_speed=F.max("wind_speed")
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("wigos_id"))
    return (
        pivot_readings(observations, ["wind_speed", "wind_direction"])
        .selectExpr("wigos_id", "wind_speed", sector_sql)
        .filter("wind_speed >= 0 AND sector IS NOT NULL")
        .groupBy("wigos_id", "sector")
        .agg(F.count("*").alias("readings"), *speed_aggs)
        .select(
            "wigos_id",
            "sector",
            "readings",
            share.alias("share"),
            "mean_speed",
            "max_speed",
        )
    )


def compute_present_weather_frequency(
    observations: DataFrame, code_table: DataFrame
) -> DataFrame:
    """Compute the daily frequency of each present weather code and look up its meaning."""
    valid_df = get_latest_readings(observations, ["present_weather"]).filter(
        f"observed_value BETWEEN 0 AND {GREATEST_WEATHER_CODE} AND observed_value % 1 = 0"
    )
    code_figure = F.col("observed_value").try_cast("int").alias("code_figure")
    counts_df = valid_df.groupBy(report_date(), code_figure).agg(
        *alias_columns(readings=F.count("*"), stations=F.count_distinct("wigos_id"))
    )
    share = F.col("readings") / F.sum("readings").over(
        Window.partitionBy("report_date")
    )
    lookup_df = code_table.filter(F.col("fxxyyy") == PRESENT_WEATHER)
    return counts_df.join(lookup_df, "code_figure", "left").select(
        "report_date",
        "code_figure",
        "meaning",
        "readings",
        "stations",
        share.alias("share"),
    )


def find_rain_systems(observations: DataFrame) -> DataFrame:
    """Find connected components of precipitation on a grid of three-hour, one-degree boxes.

    Each system is identified by its first box. A box has 26 neighbours, so edges are found with an
    equi-join, and the edge count doesn't depend on how many stations share a box.
    """

    def box_id_sql(slot: str, lat: str, lon: str) -> str:
        """Build SQL for a numeric box ID that sorts by time slot, latitude and longitude."""
        return f"(({slot}) * 180 + {lat} + 90) * 360 + pmod({lon} + 180, 360)"

    rain_df = (
        get_latest_readings(observations, ["precipitation"], ["latitude", "longitude"])
        .filter(F.expr("observed_value > 0") & is_valid_position())
        .groupBy(
            slot_number("result_time", RAIN_SLOT).alias("slot"),
            *degree_cell(),
            "wigos_id",
        )
        .agg(F.max("observed_value").alias("max_value"))
        .selectExpr("*", f"{box_id_sql('slot', 'cell_lat', 'cell_lon')} AS box")
    )
    rain_df = materialize(rain_df, "wet-boxes")
    boxes_df = rain_df.select("box", "slot", "cell_lat", "cell_lon").distinct()
    offsets = (
        f"struct{offset}"
        for offset in product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    )
    neighbour_sql = box_id_sql("slot + later", "cell_lat + north", "cell_lon + east")
    edges_df = (
        boxes_df.selectExpr(
            "*", f"inline(array({', '.join(offsets)})) AS (later, north, east)"
        )
        .filter("cell_lat + north BETWEEN -90 AND 89")
        .selectExpr("box AS a", f"{neighbour_sql} AS b")
        .join(boxes_df.selectExpr("box AS b"), "b", "left_semi")
    )
    systems_df = (
        with_component(rain_df, "box", edges_df)
        .groupBy("component")
        .agg(
            slot_start(F.min("slot"), RAIN_SLOT).alias("first_slot"),
            *(F.min_by(name, "box").alias(name) for name in ("cell_lat", "cell_lon")),
            slot_start(F.max("slot"), RAIN_SLOT).alias("last_slot"),
            F.count_distinct("box").alias("boxes"),
            F.count_distinct("wigos_id").alias("stations"),
            F.max("max_value").alias("max_value"),
        )
    )
    return systems_df.drop("component")
