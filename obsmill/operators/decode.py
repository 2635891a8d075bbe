"""Stage 4: decode each binary report into one GeoJSON feature per measurement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.functions.json_text import to_json_text
from obsmill.functions.times import ISO_SECONDS
from obsmill.operators.framing import logged_payloads
from obsmill.operators.measurements import (
    describe_qualifiers,
    extract_measurements,
    explode_measurements,
)
from obsmill.operators.reports import (
    STANDARD_DIALECT,
    Dialect,
    unpack_oversized,
    unpack_reports,
)
from obsmill.operators.stage import SMALL_ARROW_BATCHES, Stage
from obsmill.schemas import POSITION_COLUMNS
from obsmill.session import defaults
from obsmill.sources.descriptors import DescriptorTables
from obsmill.sources.folders import materialize

PROFILE = "urn:example:measurement:1"

COUNTERS = {"decoding_errors_total": "count(reason)"}
FEATURE_SCHEMA = {
    "subset_no": "int",
    "element_index": "int",
    "feature_no": "int",
    "feature_id": "string",
    "fxxyyy": "string",
    "wigos_id": "string",
    "result_time": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "altitude": "double",
    "observed_property": "string",
    "observed_value": "double",
    "observed_unit": "string",
    "description": "string",
}
REPORT_SCHEMA = {
    "source": "struct<partition_id:bigint,koffset:bigint>",
    **FEATURE_SCHEMA,
}


def features(
    log_df: DataFrame,
    tables: DescriptorTables,
    dialect: Dialect,
    with_qualifiers: bool = False,
    store_payloads: bool = False,
) -> DataFrame:
    """Decode a log's reports into measurements, each with a `report_id` and `feature_id`.

    Content decoding and binary parsing each need a Python worker. With `store_payloads`, payloads
    are materialized between the two steps so that a task uses only one worker.
    """
    payloads_df = logged_payloads(log_df)
    if store_payloads:
        with defaults(log_df.sparkSession, SMALL_ARROW_BATCHES):
            payloads_df = materialize(payloads_df, "payloads")
    reports_df = unpack_reports(payloads_df, tables, dialect)
    return _explode_with_feature_ids(
        extract_measurements(reports_df, with_qualifiers), tables
    )


def decode_oversized_features(
    log_df: DataFrame, tables: DescriptorTables, dialect: Dialect
) -> DataFrame:
    """Decode measurements from bulletins that are too large for `features` to fit in one row."""
    chunks_df = extract_measurements(
        unpack_oversized(logged_payloads(log_df), tables, dialect)
    )
    report_window = Window.partitionBy(*POSITION_COLUMNS).orderBy("first_subset")
    feature_offset = F.sum(F.size("measured")).over(report_window) - F.size("measured")
    return _explode_with_feature_ids(
        chunks_df.withColumn("first_feature", feature_offset), tables
    ).withColumns(
        {
            "subset_no": F.expr("first_subset + subset_no"),
            "feature_no": F.expr("int(first_feature + feature_no)"),
        }
    )


def _explode_with_feature_ids(
    measurements_df: DataFrame, tables: DescriptorTables
) -> DataFrame:
    formatted_time = F.date_format("result_time", "yyyyMMdd'T'HHmmss")
    return (
        explode_measurements(measurements_df, tables)
        .withColumn(
            "report_id",
            F.concat(F.lit("WIGOS_"), "wigos_id", F.lit("_"), formatted_time),
        )
        .withColumn("feature_id", F.expr("concat(report_id, '-', element_index)"))
    )


def decode_stage(
    tables: DescriptorTables,
    dialect: Dialect = STANDARD_DIALECT,
    profile: str = PROFILE,
) -> Stage:
    """Build the stage that emits each feature, conforming to `profile`, with its notification.

    A decoding failure rejects only the affected record. An extended dialect has no further
    fallback, so its dead-letter records include the error detail.
    """

    def apply(log_df: DataFrame) -> DataFrame:
        is_decoded = F.col("decoded")
        envelope_json = F.concat(
            *(F.lit('{"notification":'), "record_json"),
            *(
                F.lit(',"data":'),
                to_json_text(_build_geojson(tables, profile)),
                F.lit("}"),
            ),
        )
        output_columns = alias_columns(
            record_key=F.expr("concat(data_id, '-', feature_no)"),
            record_json=F.when(is_decoded, envelope_json).otherwise(
                F.col("record_json")
            ),
            reason=F.when(~is_decoded, "decoding error"),
            detail=F.when(F.lit(dialect.extended), F.col("fault")),
            source=F.struct(*POSITION_COLUMNS),
        )
        features_df = features(
            log_df, tables, dialect, with_qualifiers=True, store_payloads=True
        )
        return features_df.select(
            *POSITION_COLUMNS, "logged_at", *output_columns, *FEATURE_SCHEMA
        )

    return Stage("decode", apply, COUNTERS, numbered_by="feature_no")


def _build_geojson(tables: DescriptorTables, profile: str) -> Column:
    """Build a feature, omitting null coordinates so that flattening can reject incomplete Points."""
    coordinates = F.expr("""CASE
        WHEN longitude IS NULL OR latitude IS NULL THEN array()
        WHEN altitude IS NULL THEN array(longitude, latitude)
        ELSE array(longitude, latitude, altitude) END""")
    property_fields = alias_columns(
        wigos_station_identifier=F.col("wigos_id"),
        phenomenonTime=F.col("phenomenon_time"),
        resultTime=F.date_format("result_time", ISO_SECONDS),
        name=F.col("observed_property"),
        value=F.col("observed_value"),
        units=F.col("observed_unit"),
        description=F.col("description"),
        metadata=F.transform(
            describe_qualifiers(tables), lambda qualifier: qualifier.dropFields("code")
        ),
        index=F.col("element_index"),
        fxxyyy=F.col("fxxyyy"),
    )
    feature_fields = alias_columns(
        id=F.col("feature_id"),
        conformsTo=F.array(F.lit(profile)),
        reportId=F.col("report_id"),
        type=F.lit("Feature"),
        geometry=F.struct(*alias_columns(type=F.lit("Point"), coordinates=coordinates)),
        properties=F.struct(*property_fields),
    )
    return F.struct(*feature_fields)
