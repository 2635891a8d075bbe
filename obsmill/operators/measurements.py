"""Extract measurements from unpacked reports, with station, location, time, period and qualifiers.

Values inherited from other elements are resolved by array lookups within the measurement's own
subset, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.functions.times import ISO_SECONDS
from obsmill.operators.reports import ELEMENT_KEY, format_descriptor
from obsmill.sources.descriptors import DescriptorTables

# Descriptors (FXXYYY as integers) with a fixed role in the BUFR standard.
BLOCK_AND_STATION = (1001, 1002)
STATION_ID_NUMBERS = (1125, 1126, 1127)
STATION_ID_TEXT = 1128
YEAR_TO_MINUTE = (4001, 4002, 4003, 4004, 4005)
PERIOD_HOURS, PERIOD_MINUTES = 4024, 4025
COORDINATES = {"latitude": 5001, "longitude": 6001, "altitude": 7030}
TEMPERATURE_CHANGE = 12049
QUALIFIER_CLASSES = (1, 2, 3, 5, 6, 7, 8, 9)
FIRST_MEASUREMENT = 10_000
LAST_MEASUREMENT = 30_999

ZERO_CELSIUS = 273.15


def extract_measurements(
    reports: DataFrame, with_qualifiers: bool = False
) -> DataFrame:
    """Replace `subsets` with `measured`, an ordered array of measurements, and a `decoded` flag.

    Most elements of a report are missing, so the array is much smaller than the subsets.
    """
    station_prefix = ", '-', ".join(
        f"bigint({first_value_sql(code)})" for code in STATION_ID_NUMBERS
    )
    year, *month_to_minute = (
        f"int({first_value_sql(code)})" for code in YEAR_TO_MINUTE
    )
    shared_fields = {
        "subset_no": "subset_no",
        "wigos_id": f"concat({station_prefix}, '-', {first_value_sql(STATION_ID_TEXT, 'texts')})",
        "result_time": f"try_make_timestamp(nullif({year}, 0), {', '.join(month_to_minute)}, 0)",
        **{name: first_value_sql(code) for name, code in COORDINATES.items()},
    }
    subset_fields = {
        **shared_fields,
        "codes": "s.codes",
        "numbers": "s.numbers",
        "periods": _periods_sql(),
    }
    measurement_fields = {
        **{name: f"s.{name}" for name in shared_fields},
        "element_index": "i",
        "code": "s.codes[i]",
        "number": "s.numbers[i]",
        "shifts": "try_element_at(filter(s.periods, each -> each.since < i), -1).shifts",
    }
    if with_qualifiers:
        subset_fields["qualifiers"] = _qualifiers()
        measurement_fields["qualifiers"] = (
            "filter(s.qualifiers, q -> q.since < i AND i < q.until)"
        )
    indexes = _matching_indexes_sql(f"""get(s.numbers, i) IS NOT NULL
        AND s.codes[i] >= {FIRST_MEASUREMENT} AND s.codes[i] <= {LAST_MEASUREMENT}""")
    measurements_sql = f"""flatten(transform(
        transform(subsets, (s, subset_no) -> {_struct_sql(subset_fields)}),
        s -> transform({indexes}, i -> {_struct_sql(measurement_fields)})))"""
    with_measurements = reports.selectExpr(
        "*", "subsets IS NOT NULL AS decoded", f"{measurements_sql} AS measured"
    )
    return with_measurements.drop("subsets")


def explode_measurements(reports: DataFrame, tables: DescriptorTables) -> DataFrame:
    """Explode `measured` into rows numbered by `feature_no`, adding name, unit and period.

    An undecodable report keeps one row, with `decoded` false and null measurement columns.
    """
    report_columns = [name for name in reports.columns if name != "measured"]
    measurements = (
        reports.select(
            *report_columns,
            F.posexplode_outer("measured").alias("feature_no", "measurement"),
        )
        .filter("feature_no IS NOT NULL OR NOT decoded")
        .select(*report_columns, "feature_no", "measurement.*")
    )
    return _with_period(measurements).withColumns(_measurement_columns(tables))


def count_measurements(has_coordinates: bool) -> Column:
    """Count the `measured` items with complete coordinates, or incomplete if not `has_coordinates`."""
    is_complete = " AND ".join(f"each.{name} IS NOT NULL" for name in COORDINATES)
    return F.expr(
        f"coalesce(array_size(filter(measured, each -> ({is_complete}) = {has_coordinates})), 0L)"
    )


def describe_qualifiers(tables: DescriptorTables) -> Column:
    """Enrich a measurement's `qualifiers` with names, units and descriptions, in report order."""

    def describe_qualifier(qualifier: Column) -> Column:
        code = qualifier["code"]
        number = qualifier["number"]
        fields = alias_columns(
            code=code,
            name=tables.name_of(code),
            value=number,
            units=tables.unit_of(code),
            description=F.coalesce(qualifier["text"], tables.meaning_of(code, number)),
        )
        return F.struct(*fields)

    return F.transform("qualifiers", describe_qualifier)


def explode_qualifiers(reports: DataFrame, tables: DescriptorTables) -> DataFrame:
    """Return one row per measurement and active qualifier in the unpacked log records."""
    measurements = explode_measurements(
        extract_measurements(reports, with_qualifiers=True), tables
    )
    return measurements.select(
        *ELEMENT_KEY, F.inline(describe_qualifiers(tables))
    ).select(
        *ELEMENT_KEY,
        format_descriptor(F.col("code")).alias("qualifier"),
        F.col("name").alias("qualifier_name"),
        F.col("value").alias("qualifier_value"),
        F.col("units").alias("qualifier_unit"),
        "description",
    )


def first_value_sql(code: int, value_field: str = "numbers") -> str:
    """Build SQL for the value at a descriptor's first occurrence in subset `s`; null if absent."""
    return f"get(s.{value_field}, int(array_position(s.codes, {code})) - 1)"


def _matching_indexes_sql(condition: str) -> str:
    # The range extends one past the end because `sequence` cannot return an empty array.
    return f"filter(sequence(0, size(s.codes)), i -> {condition})"


def _struct_sql(fields: dict[str, str]) -> str:
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def _periods_sql() -> str:
    """Build SQL listing a subset's period elements, each with two time offsets in minutes.

    An element sets one bound as an offset from the report time. The other bound comes from the
    immediately preceding element if that is also a period, and is otherwise the report time.
    """

    def offset_minutes_sql(index: str) -> str:
        return f"""CASE get(s.codes, {index})
            WHEN {PERIOD_HOURS} THEN s.numbers[{index}] * 60
            WHEN {PERIOD_MINUTES} THEN s.numbers[{index}]
            ELSE 0 END"""

    indexes = _matching_indexes_sql(
        f"get(s.codes, i) IN ({PERIOD_HOURS}, {PERIOD_MINUTES})"
    )
    offsets = _struct_sql(
        {"one": offset_minutes_sql("i"), "other": offset_minutes_sql("i - 1")}
    )
    return (
        f"transform({indexes}, i -> {_struct_sql({'since': 'i', 'shifts': offsets})})"
    )


def _qualifiers() -> str:
    """Build SQL listing a subset's qualifiers, each active until its descriptor occurs again."""
    excluded_codes = (
        *BLOCK_AND_STATION,
        *STATION_ID_NUMBERS,
        STATION_ID_TEXT,
        *COORDINATES.values(),
    )
    indexes = _matching_indexes_sql(
        f"""(get(s.numbers, i) IS NOT NULL OR get(s.texts, i) IS NOT NULL)
        AND s.codes[i] div 1000 IN {QUALIFIER_CLASSES} AND s.codes[i] NOT IN {excluded_codes}"""
    )
    # Append the descriptor as a sentinel so the end of the subset counts as an occurrence.
    remaining_codes = "array_append(slice(s.codes, i + 2, size(s.codes)), s.codes[i])"
    fields = {
        "since": "i",
        "until": f"i + array_position({remaining_codes}, s.codes[i])",
        "code": "s.codes[i]",
        "number": "s.numbers[i]",
        "text": "s.texts[i]",
    }
    return f"transform({indexes}, i -> {_struct_sql(fields)})"


def _with_period(measurements: DataFrame) -> DataFrame:
    """Add the period bounds and `phenomenon_time`, using the report time if either offset is null."""

    def period_bound(sql_function: str) -> Column:
        offset = f"if(shifts.one + shifts.other IS NULL, 0, {sql_function}(shifts.one, shifts.other))"
        return F.expr(
            f"timestamp_seconds(unix_seconds(result_time) + bigint(60 * {offset}))"
        )

    with_bounds = measurements.withColumns(
        {"period_start": period_bound("least"), "period_end": period_bound("greatest")}
    )
    start, end = (
        F.date_format(name, ISO_SECONDS) for name in ("period_start", "period_end")
    )
    is_instant = F.expr("period_start = period_end")
    return with_bounds.withColumn(
        "phenomenon_time",
        F.when(is_instant, start).otherwise(F.concat(start, F.lit("/"), end)),
    )


def _measurement_columns(tables: DescriptorTables) -> dict[str, Column]:
    code, number = F.col("code"), F.col("number")
    unit = tables.unit_of(code)
    is_absolute_temperature = (unit == "K") & (code != TEMPERATURE_CHANGE)
    return {
        "fxxyyy": format_descriptor(code),
        "observed_property": tables.name_of(code),
        "observed_value": F.when(
            is_absolute_temperature, F.round(number - ZERO_CELSIUS, 2)
        ).otherwise(number),
        "observed_unit": F.when(is_absolute_temperature, "Celsius").otherwise(unit),
        "description": tables.meaning_of(code, number),
    }
