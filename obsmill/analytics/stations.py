"""Station identity resolution, position history and reporting availability."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.analytics.readings import (
    POSITION_COLUMNS,
    STATION_AND_TIME,
    get_latest_records,
    report_date,
)
from obsmill.functions.columns import floor_div, not_null, snap_to_zero
from obsmill.functions.geo import is_valid_position
from obsmill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    slot_number,
    slot_start,
)
from obsmill.operators.components import with_component
from obsmill.operators.ordered import (
    find_consecutive_runs,
    with_adjacent_rows,
    with_preceding_aggregate,
)
from obsmill.operators.skew import SaltedGroups
from obsmill.sources.folders import materialize


def summarise_properties(observations: DataFrame) -> DataFrame:
    """Compute row and message counts, value and time ranges, and the mean per station and property.

    `first_of_message` marks one row per message, station and property. Counting these flags
    aggregates before the shuffle, which a distinct count of messages would not.
    """
    return observations.groupBy("wigos_id", "observed_property").agg(
        F.count("*").alias("observation_count"),
        F.count_if("first_of_message").alias("message_count"),
        F.min("observed_value").alias("min_value"),
        F.max("observed_value").alias("max_value"),
        snap_to_zero(F.avg("observed_value")).alias("mean_value"),
        F.min("result_time").alias("first_time"),
        F.max("result_time").alias("last_time"),
    )


def build_position_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station dimension with a new version for each position change."""
    geolocated = observations.filter(not_null(*STATION_AND_TIME) & is_valid_position())
    positions = get_latest_records(
        geolocated, STATION_AND_TIME, POSITION_COLUMNS
    ).withColumn("place", F.struct(*POSITION_COLUMNS))
    runs = find_consecutive_runs(
        positions,
        ["wigos_id"],
        slot_number("result_time", HOUR),
        ["result_time"],
        "place",
    )
    versions = runs.selectExpr(
        "wigos_id",
        "place.*",
        "run_first.result_time AS valid_from",
        "run_next.result_time AS valid_to",
        "run_length AS report_times",
    )
    numbered = with_preceding_aggregate(
        materialize(versions, "stays").withColumn("one", F.lit(1)),
        keys=["wigos_id"],
        block=slot_number("valid_from", HOUR),
        order=["valid_from"],
        fold=F.sum,
        value="one",
    )
    version_no = "int(coalesce(preceding, 0) + 1) AS version_no"
    return numbered.selectExpr("wigos_id", version_no, *versions.columns[1:])


def compute_availability(
    observations: DataFrame, max_latency: timedelta = HOUR
) -> DataFrame:
    """Count the six-hour periods with any report, and with a timely one, per station and day.

    From its first day on, a station also gets a row for each day on which only others reported.
    """
    reports = (
        observations.filter(not_null(*STATION_AND_TIME))
        .groupBy(*STATION_AND_TIME)
        .agg(F.min("ktimestamp").alias("logged_ms"))
    )
    period_bit = "shiftleft(1, int(hour(result_time) div 6))"
    is_timely = (
        f"logged_ms * 1000 - unix_micros(result_time) <= {to_micros(max_latency)}"
    )
    active_days = reports.groupBy("wigos_id", report_date()).agg(
        F.count("*").alias("report_times"),
        F.expr(f"bit_count(bit_or({period_bit})) AS periods"),
        F.expr(
            f"bit_count(bit_or(if({is_timely}, {period_bit}, 0))) AS timely_periods"
        ),
    )
    active_days = materialize(active_days, "active-days")
    # The set of distinct dates is small, so every task receives it through a scalar subquery.
    report_dates = active_days.agg(F.collect_set("report_date")).scalar()
    expected_days = (
        active_days.groupBy("wigos_id")
        .agg(F.min("report_date").alias("since"))
        .withColumn("calendar", report_dates)
        .selectExpr(
            "wigos_id", "explode(filter(calendar, day -> day >= since)) AS report_date"
        )
    )
    status = (
        "CASE periods WHEN 4 THEN 'complete' WHEN 0 THEN 'silent' ELSE 'partial' END"
    )
    station_days = expected_days.join(
        active_days, ["wigos_id", "report_date"], "left"
    ).fillna(0)
    return station_days.withColumn("status", F.expr(status))


def find_reporting_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps between reports that are at least twice the station's most frequent interval."""
    report_minutes = (
        observations.filter(not_null(*STATION_AND_TIME))
        .select("wigos_id", slot_number("result_time", MINUTE).alias("minute_no"))
        .distinct()
    )
    day = floor_div(F.col("minute_no"), DAY // MINUTE)
    intervals = (
        with_adjacent_rows(report_minutes, ["wigos_id"], day, ["minute_no"])
        .filter("next IS NOT NULL")
        .selectExpr("wigos_id", "minute_no", "next.minute_no - minute_no AS minutes")
    )
    modal_intervals = (
        intervals.groupBy("wigos_id", "minutes")
        .count()
        .groupBy("wigos_id")
        .agg(F.expr("min_by(minutes, struct(-count, minutes)) AS usual_minutes"))
    )
    return (
        intervals.join(modal_intervals, "wigos_id")
        .filter("minutes >= 2 * usual_minutes")
        .select(
            "wigos_id",
            slot_start(F.col("minute_no"), MINUTE).alias("gap_start"),
            slot_start(F.expr("minute_no + minutes"), MINUTE).alias("gap_end"),
            "usual_minutes",
            F.expr("minutes div usual_minutes - 1 AS missed_reports"),
        )
    )


def group_station_ids(observations: DataFrame) -> DataFrame:
    """Group station aliases by linking the station ids in each report and its notification."""
    pairs = observations.groupBy(
        F.expr("nullif(wigos_id, '') AS a"),
        F.expr("nullif(notification_wigos_id, '') AS b"),
    ).agg(F.count("*").alias("row_count"))
    pairs = materialize(pairs, "id-pairs")
    ids = (
        pairs.selectExpr("stack(2, a, row_count, b, 0L) AS (station_id, stored_rows)")
        .filter("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(F.sum("stored_rows").alias("stored_rows"))
    )
    grouped = label_components(
        with_component(ids, "station_id", pairs), "station_id", "group"
    )
    return grouped.select("station_id", "group_id", "group_size", "stored_rows")


def label_components(members: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Add `<prefix>_id`, the minimum member id of each `component`, and `<prefix>_size`."""
    aggregations = {
        f"{prefix}_id": (F.min, id_col),
        f"{prefix}_size": (F.sum, F.lit(1)),
    }
    groups = SaltedGroups(materialize(members, "members"), ["component"], piece=id_col)
    return groups.with_totals(**aggregations)
