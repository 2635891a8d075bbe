"""Backfill for stored coordinates with swapped axes or longitudes in the 0-360 convention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import not_null
from obsmill.functions.geo import is_valid_position
from obsmill.schemas import POSITION_COLUMNS


def _with_fixes(observations: DataFrame) -> DataFrame:
    valid_if_wrapped = F.expr("longitude <= 360") & is_valid_position(
        "latitude", "longitude - 360"
    )
    fix_type = (
        F.when(~not_null("latitude", "longitude") | is_valid_position(), None)
        .when(is_valid_position("longitude", "latitude"), "swapped")
        .when(valid_if_wrapped, "wrapped")
        .otherwise("unfixable")
    )
    lat_sql = "CASE fix WHEN 'unfixable' THEN NULL WHEN 'swapped' THEN longitude ELSE latitude END"
    lon_sql = """CASE fix WHEN 'unfixable' THEN NULL WHEN 'swapped' THEN latitude
        WHEN 'wrapped' THEN longitude - 360 ELSE longitude END"""
    return observations.withColumn("fix", fix_type).withColumns(
        {"latitude": F.expr(lat_sql), "longitude": F.expr(lon_sql)}
    )


def repair_positions(observations: DataFrame) -> DataFrame:
    """Return all rows, with invalid coordinates fixed or set to null and valid ones unchanged."""
    return _with_fixes(observations).drop("fix")


def get_position_fixes(observations: DataFrame) -> DataFrame:
    """Return the fix type and new coordinates per log position that `repair_positions` changes."""
    fixes = _with_fixes(observations.filter(~is_valid_position())).filter(
        "fix IS NOT NULL"
    )
    return fixes.select(
        *POSITION_COLUMNS, "wigos_id", "fix", "latitude", "longitude"
    ).distinct()
