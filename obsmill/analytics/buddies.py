"""Buddy check: compare each temperature with the median of simultaneous nearby readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.analytics.readings import get_geolocated_temperatures
from obsmill.functions.geo import (
    AXES,
    bounding_box,
    grid_cell,
    arc_to_chord,
    norm,
    with_cartesian,
    explode_nearby_cells,
)
from obsmill.sources.folders import materialize

LAPSE_RATE_PER_METRE = 0.0065
MIN_BUDDIES = 2
PATCHES_PER_RADIUS = 32

_PATCH_KEYS = ["result_time", "patch"]


def buddy_check(
    observations: DataFrame, radius_m: float = 100_000, tolerance: float = 5
) -> DataFrame:
    """Compare each reading with the exact median of its buddies, adjusted to its altitude.

    Avoids joining every reading to all its buddies. Readings in one patch (a small grid cell) share
    most buddies, and the altitude adjustment preserves their order. Shared buddies are therefore
    ranked once per patch, and each reading is joined only to the median candidates and to buddies
    near the boundary of its search radius.
    """
    max_chord = arc_to_chord(radius_m)
    readings = with_cartesian(get_geolocated_temperatures(observations)).withColumns(
        {
            "patch": grid_cell(max_chord / PATCHES_PER_RADIUS),
            "standing": F.expr(
                f"struct(temperature + {LAPSE_RATE_PER_METRE}D * altitude, wigos_id)"
            ),
        }
    )
    readings = materialize(readings, "temperatures")
    candidates = _prune_median_candidates(_join_patches_to_buddies(readings, max_chord))

    reading_keys = [*_PATCH_KEYS, "wigos_id"]
    window = Window.partitionBy(*reading_keys).orderBy("buddy.standing")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Exclude the reading itself: it is one of its patch's shared buddies and may have been trimmed.
    ranked = (
        readings.join(candidates, _PATCH_KEYS)
        .filter(F.col("shared") | (norm("{0} - buddy.{0}") <= max_chord))
        .filter("buddy.wigos_id != wigos_id")
        .withColumns(
            {
                "place": F.row_number().over(window),
                "met": F.count("*").over(full_window),
            }
        )
        .selectExpr(
            *reading_keys,
            "temperature",
            "met + 2 * trimmed - int(standing NOT BETWEEN lowest AND highest) AS buddies",
            "place + trimmed - int(standing < lowest) AS place",
            f"buddy.temperature + {LAPSE_RATE_PER_METRE}D * (buddy.altitude - altitude) AS adjusted",
        )
    )
    return (
        ranked.filter(
            f"buddies >= {MIN_BUDDIES} AND 2 * place BETWEEN buddies AND buddies + 2"
        )
        .groupBy(*reading_keys, "temperature", "buddies")
        .agg(F.avg("adjusted").alias("expected"))
        .withColumn(
            "suspect", F.expr(f"round(abs(temperature - expected), 6) > {tolerance}")
        )
        .select(
            "wigos_id", "result_time", "temperature", "buddies", "expected", "suspect"
        )
    )


def _join_patches_to_buddies(readings: DataFrame, max_chord: float) -> DataFrame:
    """Join each patch to every `buddy` in range; `shared` means in range of the entire patch."""
    patches = (
        readings.groupBy(*_PATCH_KEYS)
        .agg(*bounding_box())
        .select(
            *_PATCH_KEYS,
            *(F.expr(f"(low_{axis} + high_{axis}) / 2 AS {axis}") for axis in AXES),
            # Add a 1 mm margin to absorb rounding errors.
            (norm("(high_{0} - low_{0}) / 2") + 0.001).alias("spread"),
        )
    )
    cell_size = 2 * max_chord
    buddy = F.struct("wigos_id", "temperature", "altitude", "standing", *AXES).alias(
        "buddy"
    )
    buddies = readings.select("result_time", grid_cell(cell_size).alias("cell"), buddy)
    return (
        explode_nearby_cells(patches, f"({max_chord} + spread)", cell_size)
        .join(buddies, ["result_time", "cell"])
        .withColumn("apart", norm("{0} - buddy.{0}"))
        .filter(F.expr("apart - spread") <= max_chord)
        .select(
            *_PATCH_KEYS,
            "buddy",
            (F.expr("apart + spread") <= max_chord).alias("shared"),
        )
    )


def _prune_median_candidates(patch_buddies: DataFrame) -> DataFrame:
    """Drop the `trimmed` lowest and highest shared buddies, which cannot be any reading's median.

    Each unshared buddy shifts the median by at most half a rank, as does excluding the reading
    itself. `lowest` and `highest` are the min and max `standing` of the remaining shared buddies.
    """
    window = Window.partitionBy(*_PATCH_KEYS).orderBy("buddy.standing")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shared_minus_unshared = F.sum(F.expr("if(shared, 1, -1)")).over(full_window)
    rank_columns = {
        "shared_place": F.count_if("shared").over(window),
        "shared_count": F.count_if("shared").over(full_window),
        "trimmed": F.greatest(F.floor(shared_minus_unshared / 2) - 2, F.lit(0)),
    }
    sort_key = F.expr("if(shared, buddy.standing, NULL)")
    bounds = {
        "lowest": F.min(sort_key).over(full_window),
        "highest": F.max(sort_key).over(full_window),
    }
    return (
        patch_buddies.withColumns(rank_columns)
        .filter(
            "NOT shared OR shared_place BETWEEN trimmed + 1 AND shared_count - trimmed"
        )
        .withColumns(bounds)
    )
