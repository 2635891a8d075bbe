"""Log inspection jobs: typed views, schema validation, payloads and binary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmill.monitoring.fields import profile_json_fields
from obsmill.monitoring.reports import count_decoding_errors
from obsmill.operators import (
    content,
    decode,
    framing,
    measurements,
    reports,
    validation,
)
from obsmill.operators.corrections import diff_table_versions
from obsmill.operators.flatten import parse_observations
from obsmill.operators.notifications import parse_notification_log
from obsmill.schemas import POSITION_COLUMNS
from obsmill.sources.descriptors import DescriptorTables
from obsmill.sources.tables import read_for_parsing


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the notification log into a typed table, including invalid records."""
    return parse_notification_log(read_for_parsing(spark, data_dir, "notification_log"))


def notification_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fields and types per topic, to detect schema drift before it nulls out a column."""
    return profile_json_fields(read_for_parsing(spark, data_dir, "notification_log"))


def scan_observation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flattened log into the observation table schema."""
    return parse_observations(read_for_parsing(spark, data_dir, "observation_log"))


def check_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level rule violations for each notification."""
    return validation.find_envelope_violations(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def check_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type of each notification's geometry and whether it is valid."""
    return validation.validate_geometries(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def check_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, timestamp and optional property rule violations for each notification."""
    return validation.find_property_violations(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def check_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checksum and inline content rule violations for each notification."""
    return validation.find_payload_violations(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def check_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations for each link in each notification."""
    return validation.find_link_violations(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def check_link_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the security schemes declared by each link."""
    return validation.validate_link_security(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def schema_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notifications that violate each schema rule, per topic."""
    return validation.summarize_violations(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def decode_inline_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 of each inline payload, regardless of encoding."""
    return content.inspect_inline_content(
        read_for_parsing(spark, data_dir, "pending_log")
    )


def content_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inline payload's checksum for comparison with the declared value."""
    return content.compare_inline_checksums(
        read_for_parsing(spark, data_dir, "pending_log")
    )


def inspect_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the framing status, originating centre and template of each binary report."""
    return framing.parse_report_headers(
        read_for_parsing(spark, data_dir, "content_log")
    )


def _read_unpacked_reports(
    spark: SparkSession,
    data_dir: str,
    tables: DescriptorTables,
    dialect: reports.Dialect,
) -> DataFrame:
    payloads_df = framing.logged_payloads(
        read_for_parsing(spark, data_dir, "content_log")
    )
    return reports.unpack_reports(payloads_df, tables, dialect)


def decode_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every element of each uncompressed report, in the descriptor table's units."""
    tables = DescriptorTables.read(spark, data_dir)
    return reports.elements(
        _read_unpacked_reports(spark, data_dir, tables, reports.STANDARD_DIALECT)
    )


def decode_compressed_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every element of each compressed multi-station bulletin."""
    tables = DescriptorTables.read(spark, data_dir)
    payloads_df = framing.logged_payloads(
        read_for_parsing(spark, data_dir, "content_log")
    )
    regular_df = reports.unpack_reports(payloads_df, tables, reports.COMPRESSED_DIALECT)
    oversized_df = reports.unpack_oversized(
        payloads_df, tables, reports.COMPRESSED_DIALECT
    )
    return reports.elements(regular_df).union(
        reports.elements(oversized_df, oversized_df["first_subset"])
    )


def measurement_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active qualifiers for each measurement, such as station name and sensor height."""
    tables = DescriptorTables.read(spark, data_dir, meanings=True)
    return measurements.explode_qualifiers(
        _read_unpacked_reports(spark, data_dir, tables, reports.STANDARD_DIALECT),
        tables,
    )


def measurement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp or period that each measurement covers."""
    tables = DescriptorTables.read(spark, data_dir)
    extracted_df = measurements.extract_measurements(
        _read_unpacked_reports(spark, data_dir, tables, reports.STANDARD_DIALECT)
    )
    measurements_df = measurements.explode_measurements(extracted_df, tables).filter(
        "element_index IS NOT NULL"
    )
    return measurements_df.select(
        *reports.ELEMENT_KEY,
        "observed_property",
        "period_start",
        "period_end",
        "phenomenon_time",
    )


def _decode_extended_features(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    tables = DescriptorTables.read(spark, data_dir, meanings=True, versions=True)
    log_df = read_for_parsing(spark, data_dir, name)
    columns = *POSITION_COLUMNS, *decode.FEATURE_SCHEMA, "phenomenon_time"
    regular_df = decode.features(log_df, tables, reports.EXTENDED_DIALECT).select(
        *columns
    )
    oversized_df = decode.decode_oversized_features(
        log_df, tables, reports.EXTENDED_DIALECT
    ).select(*columns)
    return regular_df.union(oversized_df).filter("element_index IS NOT NULL")


def decode_any_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode features from editions 2 to 4, supporting compression, operators and table versions."""
    return _decode_extended_features(spark, data_dir, "content_log")


def decode_mixed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode features from the log of centres that use other encoders and local tables."""
    return _decode_extended_features(spark, data_dir, "mixed_content_log")


def mixed_decoding_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports that fail even with the extended decoder, by centre, table version and reason."""
    tables = DescriptorTables.read(spark, data_dir, versions=True)
    return count_decoding_errors(
        read_for_parsing(spark, data_dir, "mixed_content_log"), tables
    )


def table_version_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that the standard decoder misreads because it ignores table versions."""
    payloads_df = framing.logged_payloads(
        read_for_parsing(spark, data_dir, "mixed_content_log")
    )
    return diff_table_versions(
        payloads_df, DescriptorTables.read(spark, data_dir, versions=True)
    )
