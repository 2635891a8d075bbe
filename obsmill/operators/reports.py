"""Decode binary BUFR reports into subsets and elements.

Each subset stores its elements in three parallel arrays: `codes`, `numbers` and `texts`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.bits import (
    MAX_VALUES_PER_ROW,
    SUBSETS_TYPE,
    Table,
    make_dual_unpacker,
    make_range_planner,
    unpack_ranges,
    make_unpacker,
)
from obsmill.functions.columns import evaluate_once
from obsmill.functions.templates import Field
from obsmill.operators.framing import (
    ALL_EDITIONS,
    CURRENT_EDITION,
    IS_COMPRESSED,
    SUBSET_COUNT,
    split_sections,
    table_keys,
)
from obsmill.schemas import POSITION_COLUMNS
from obsmill.session import get_shuffle_partitions
from obsmill.sources.descriptors import DescriptorTables

# Units with a special meaning in the BUFR standard.
TEXT_UNIT = "CCITT IA5"
CODED_UNITS = ("CODE TABLE", "FLAG TABLE")

ELEMENT_KEY = (*POSITION_COLUMNS, "subset_no", "element_index")


@dataclass(frozen=True)
class Dialect:
    """Selects the reports to decode; `condition` is a SQL predicate over their sections.

    An `extended` dialect applies BUFR operators and uses the table versions each report declares.
    """

    editions: tuple[int, ...]
    condition: str
    extended: bool = False


STANDARD_DIALECT = Dialect(CURRENT_EDITION, f"NOT {IS_COMPRESSED}")
COMPRESSED_DIALECT = Dialect(CURRENT_EDITION, IS_COMPRESSED)
EXTENDED_DIALECT = Dialect(ALL_EDITIONS, "true", extended=True)


def unpack_reports(
    payloads_df: DataFrame,
    tables: DescriptorTables,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Replace `payload` with the decoded `subsets`, or with a `fault` reason if decoding fails.

    With an extended dialect, `table_keys` is also populated for each report.
    """
    passthrough_columns = [name for name in payloads_df.columns if name != "payload"]
    sections_df = split_sections(payloads_df, dialect.editions)
    return evaluate_once(sections_df, report=unpack_sections(tables, dialect)).select(
        *passthrough_columns,
        "report.subsets",
        F.expr("if(status = 'ok', report.fault, status) AS fault"),
        _keys(dialect).alias("table_keys"),
    )


def unpack_oversized(
    payloads_df: DataFrame, tables: DescriptorTables, dialect: Dialect
) -> DataFrame:
    """Decode logged bulletins that are too large for `unpack_reports`, in ranges of `subsets`.

    Returns one row per range, with the record's log position, `table_keys` and `first_subset`.
    """
    layouts_by_version = {
        key: _build_layout_table(version) for key, version in tables.versions.items()
    }
    decoder_args = _build_layout_table(tables), layouts_by_version, dialect.extended
    # Upper bound on the value count: every field takes more than its six-bit increment width.
    max_values_sql = f"{SUBSET_COUNT} * (bit_length(data_bits) DIV 6)"
    is_oversized_sql = f"({dialect.condition}) AND {IS_COMPRESSED} AND {max_values_sql} > {MAX_VALUES_PER_ROW}"
    sections_df = split_sections(payloads_df, dialect.editions).withColumn(
        "table_keys", _keys(dialect)
    )
    report_columns = F.col("description"), F.col("data_bits"), F.col("table_keys")
    range_size = make_range_planner(*decoder_args)(*report_columns).alias("range_size")
    ranges_df = (
        evaluate_once(sections_df, large=F.expr(is_oversized_sql))
        .filter("large")
        # Oversized bulletins are rare, so shuffle first to avoid starting Python workers in the scan.
        .repartition(
            get_shuffle_partitions(payloads_df.sparkSession), *POSITION_COLUMNS
        )
        .select(
            *POSITION_COLUMNS,
            "table_keys",
            F.struct(*report_columns).alias("report"),
            range_size,
            "description",
        )
        .selectExpr(
            "*", f"explode(sequence(0, {SUBSET_COUNT} - 1, range_size)) AS first_subset"
        )
        .drop("description")
    )
    schema = f"{ranges_df.drop('report').schema.toDDL()}, subsets {SUBSETS_TYPE}"
    return ranges_df.mapInArrow(partial(unpack_ranges, *decoder_args), schema)


def unpack_sections(tables: DescriptorTables, dialect: Dialect) -> Column:
    """Decode a report's sections into a struct of `subsets` and `fault`."""
    layouts_by_version = {
        key: _build_layout_table(version) for key, version in tables.versions.items()
    }
    unpack = make_unpacker(
        _build_layout_table(tables), layouts_by_version, dialect.extended
    )
    matching_description = F.expr(f"if({dialect.condition}, description, NULL)")
    return unpack(matching_description, F.col("data_bits"), _keys(dialect))


def unpack_with_both_dialects(tables: DescriptorTables) -> Column:
    """Decode a report's sections into `ordinary` and `extended` subsets, each null on failure."""
    layouts_by_version = {
        key: _build_layout_table(version) for key, version in tables.versions.items()
    }
    unpack = make_dual_unpacker(_build_layout_table(tables), layouts_by_version)
    return unpack(F.col("description"), F.col("data_bits"), table_keys())


def _keys(dialect: Dialect) -> Column:
    return table_keys() if dialect.extended else F.lit(None).cast("array<int>")


def _build_layout_table(tables: DescriptorTables) -> Table:
    fields = {
        code: Field(
            code,
            row.bit_width,
            row.decimal_scale,
            row.reference_value,
            is_text=row.element_unit == TEXT_UNIT,
            is_coded=row.element_unit in CODED_UNITS,
        )
        for code, row in tables.elements.items()
    }
    return Table(fields, tables.sequences)


def elements(reports_df: DataFrame, first_subset: Column | int = 0) -> DataFrame:
    """Explode unpacked reports to one row per element, including missing values and repeat counts."""
    return (
        reports_df.select(
            "*", F.posexplode_outer("subsets").alias("subset_no", "subset")
        )
        .select(
            *POSITION_COLUMNS,
            (F.col("subset_no") + first_subset).alias("subset_no"),
            "subset",
        )
        .select("*", F.posexplode("subset.codes").alias("element_index", "code"))
        .select(
            *ELEMENT_KEY,
            format_descriptor(F.col("code")).alias("fxxyyy"),
            F.expr("subset.numbers[element_index] AS number_value"),
            F.expr("subset.texts[element_index] AS text_value"),
        )
    )


def format_descriptor(code: Column) -> Column:
    return F.lpad(code.cast("string"), 6, "0")
