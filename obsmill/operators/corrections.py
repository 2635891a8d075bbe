"""Find measurements that change when reports are decoded with version-specific tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import typed_literal, evaluate_once
from obsmill.operators.framing import split_sections, table_keys
from obsmill.operators.measurements import extract_measurements, explode_measurements
from obsmill.operators.reports import (
    ELEMENT_KEY,
    STANDARD_DIALECT,
    unpack_with_both_dialects,
)
from obsmill.schemas import POSITION_COLUMNS
from obsmill.sources.descriptors import DescriptorTables

TOLERANCE = 1e-6


def diff_table_versions(payloads_df: DataFrame, tables: DescriptorTables) -> DataFrame:
    """Return one row per measurement added, withdrawn or changed by version-specific tables.

    Only reports that the standard decoder accepts are compared, and only those whose table version
    has its own entries are decoded at all. If the version-specific tables can't decode a report,
    all its measurements are withdrawn.
    """
    has_version_entries = F.arrays_overlap(
        table_keys(), typed_literal(list(tables.versions), "array<int>")
    )
    origin_columns = ("centre", "table_version")
    is_eligible = has_version_entries & F.expr(STANDARD_DIALECT.condition)
    sections_df = evaluate_once(
        split_sections(payloads_df), takes_part=is_eligible
    ).filter("takes_part")
    decoded_versions_sql = (
        "if(report.ordinary IS NULL, NULL, array(report.ordinary, report.extended))"
    )
    decoded_df = (
        evaluate_once(sections_df, report=unpack_with_both_dialects(tables))
        .select(
            *POSITION_COLUMNS,
            *origin_columns,
            table_keys().alias("table_keys"),
            "report",
        )
        .selectExpr("*", f"posexplode({decoded_versions_sql}) AS (is_new, subsets)")
        .withColumn("table_keys", F.expr("if(is_new = 1, table_keys, NULL)"))
        .drop("report")
    )
    measurement_sql = "struct(observed_value AS value, observed_property AS name)"
    paired_df = (
        explode_measurements(extract_measurements(decoded_df), tables)
        .filter("decoded")
        .groupBy(*ELEMENT_KEY, "fxxyyy", *origin_columns)
        .agg(
            F.expr(f"max(if(is_new = 0, {measurement_sql}, NULL)) AS old"),
            F.expr(f"max(if(is_new = 1, {measurement_sql}, NULL)) AS new"),
        )
    )
    return paired_df.filter(
        f"(abs(new.value - old.value) <= {TOLERANCE}) IS NOT TRUE"
    ).selectExpr(
        *ELEMENT_KEY,
        "fxxyyy",
        *origin_columns,
        "coalesce(new.name, old.name) AS observed_property",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'changed' END
            AS change""",
        "old.value AS old_value",
        "new.value AS new_value",
    )
