"""Descriptor lookup tables for decoding BUFR reports."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from obsmill.functions.columns import typed_literal
from obsmill.sources.folders import Folder
from obsmill.sources.tables import read_table

# Descriptors are 16 bits, so the format bounds the size of these tables regardless of feed volume.
MAX_TABLE_ROWS = 65_536
ALL_CENTRES = -1


def table_key(centre: int | Column, version: int | Column) -> int | Column:
    """Pack a centre and a one-byte table version into a single integer key."""
    return centre * 256 + version


@dataclass(frozen=True)
class DescriptorTables:
    """Elements, sequences and code meanings, keyed by the descriptor FXXYYY as an integer.

    `versions` holds centre- and version-specific overrides, keyed by `table_key`. If there are
    any, names and units are looked up by a row's `table_keys` first.
    """

    elements: dict[int, Row]
    sequences: dict[int, list[int]]
    meanings: dict[int, dict[int, str]] = field(default_factory=dict)
    versions: dict[int, DescriptorTables] = field(default_factory=dict)

    @classmethod
    def collect(
        cls,
        elements: DataFrame,
        sequences: DataFrame,
        codes: DataFrame | None = None,
        versions: DataFrame | None = None,
    ) -> DescriptorTables:
        """Collect the tables to the driver for use in every task, raising if any is too large."""
        tables = cls({}, {})
        for row in (*_collect_bounded(elements), *_collect_bounded(sequences)):
            tables._add(row)
        for row in _collect_bounded(codes):
            tables.meanings.setdefault(int(row.fxxyyy), {})[
                row.code_figure
            ] = row.meaning
        for row in _collect_bounded(versions):
            key = table_key(row.centre, row.table_version)
            tables.versions.setdefault(key, cls({}, {}))._add(row)
        return tables

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        meanings: bool = False,
        versions: bool = False,
    ) -> DescriptorTables:
        """Read the tables from `data_dir`, optionally with code `meanings` and any `versions`."""
        versions = (
            versions and Folder(spark, f"{data_dir}/bufr_versions.parquet").exists()
        )
        return cls.collect(
            read_table(spark, data_dir, "bufr_elements"),
            read_table(spark, data_dir, "bufr_sequences"),
            read_table(spark, data_dir, "bufr_codes") if meanings else None,
            read_table(spark, data_dir, "bufr_versions") if versions else None,
        )

    def name_of(self, descriptor: Column) -> Column:
        return self._described(descriptor, "element_name")

    def unit_of(self, descriptor: Column) -> Column:
        return self._described(descriptor, "element_unit")

    def meaning_of(self, descriptor: Column, value: Column) -> Column:
        """Look up the meaning of a code figure, returning null if there is no match."""
        figure = F.when(value % 1 == 0, value.try_cast("int").cast("string"))
        return F.try_element_at(
            _lookup_by_descriptor(self.meanings, descriptor, "map<string,string>"),
            figure,
        )

    def _add(self, row: Row) -> None:
        if row.fxxyyy.startswith("3"):
            self.sequences[int(row.fxxyyy)] = list(map(int, row.members))
        else:
            self.elements[int(row.fxxyyy)] = row

    def _described(self, descriptor: Column, column: str) -> Column:
        default = _lookup_by_descriptor(
            {fxxyyy: row[column] for fxxyyy, row in self.elements.items()}, descriptor
        )
        if not self.versions:
            return default
        overrides = defaultdict(dict)
        for key, version in self.versions.items():
            for fxxyyy, row in version.elements.items():
                overrides[fxxyyy][key] = row[column]
        overrides_by_key = _lookup_by_descriptor(
            overrides, descriptor, "map<string,string>"
        )
        keys = (F.get("table_keys", index).cast("string") for index in (0, 1))
        return F.coalesce(
            *(F.try_element_at(overrides_by_key, key) for key in keys), default
        )


def _collect_bounded(df: DataFrame | None) -> list[Row]:
    rows = [] if df is None else df.limit(MAX_TABLE_ROWS + 1).collect()
    if len(rows) > MAX_TABLE_ROWS:
        raise ValueError(f"a descriptor table has more than {MAX_TABLE_ROWS} rows")
    return rows


def _lookup_by_descriptor(
    values: Mapping[int, object], descriptor: Column, value_type: str = "string"
) -> Column:
    """Index an array literal by element class and number, avoiding a map literal's linear scan."""
    classes = [[] for _ in range(max(values, default=0) // 1000 + 1)]
    for fxxyyy in sorted(values):
        entries = classes[fxxyyy // 1000]
        entries += [None] * (fxxyyy % 1000 - len(entries)) + [values[fxxyyy]]
    entries = F.get(
        typed_literal(classes, f"array<array<{value_type}>>"),
        (descriptor / 1000).cast("int"),
    )
    return F.get(entries, descriptor % 1000)
