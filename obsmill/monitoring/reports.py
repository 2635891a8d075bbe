"""Consistency checks of binary reports against descriptor tables and their notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import evaluate_once, alias_columns, not_null
from obsmill.functions.documents import parse_json
from obsmill.functions.geo import distance_between
from obsmill.operators.content import payload_metadata_columns, decode_inline_payload
from obsmill.operators.framing import (
    logged_payloads,
    parse_report_headers,
    split_sections,
)
from obsmill.operators.measurements import COORDINATES, first_value_sql
from obsmill.operators.reports import EXTENDED_DIALECT, unpack_reports, unpack_sections
from obsmill.sources.descriptors import DescriptorTables


def find_unknown_descriptors(
    log_df: DataFrame, elements_df: DataFrame, sequences_df: DataFrame
) -> DataFrame:
    """Find elements and sequences used in reports but not in the tables, per originating centre.

    Each row is a missing table entry, and `reports` counts the reports that reference it.
    """
    referenced_df = (
        parse_report_headers(log_df)
        .selectExpr(
            "centre", "explode_outer(array_distinct(split(descriptors, ','))) AS fxxyyy"
        )
        # Descriptors that start with 1 or 2 are replications and operators, which no table lists.
        .filter("fxxyyy RLIKE '^[03]'")
        .groupBy("centre", "fxxyyy")
        .agg(F.count("*").alias("reports"))
    )
    known_df = elements_df.select("fxxyyy").union(sequences_df.select("fxxyyy"))
    return referenced_df.join(known_df, "fxxyyy", "left_anti").select(
        *referenced_df.columns
    )


def count_decoding_errors(log_df: DataFrame, tables: DescriptorTables) -> DataFrame:
    """Count the records that the extended decoder rejects, by centre, table versions and error."""
    sections_df = split_sections(logged_payloads(log_df), EXTENDED_DIALECT.editions)
    error = F.coalesce(
        F.nullif("status", F.lit("ok")),
        unpack_sections(tables, EXTENDED_DIALECT)["fault"],
    )
    aggregations = alias_columns(
        reports=F.count("*"),
        first_seen=F.min("logged_at"),
        last_seen=F.max("logged_at"),
    )
    rejected_df = evaluate_once(sections_df, fault=error).filter("fault IS NOT NULL")
    return rejected_df.groupBy("centre", "table_version", "local_version", "fault").agg(
        *aggregations
    )


def count_position_mismatches(
    log_df: DataFrame, tables: DescriptorTables, tolerance_m: float = 1000
) -> DataFrame:
    """Count single-station reports whose position differs from the notification's Point, per topic.

    Subscribers filter on that Point, so they miss a report if the Point has `swapped` axes or is
    located `elsewhere`.
    """
    records_df, notification = parse_json(log_df)
    geometry = notification["geometry"]
    notification_columns = alias_columns(
        topic=notification["_meta"]["topic"].text(),
        east=geometry["coordinates"][0].number(),
        north=geometry["coordinates"][1].number(),
    )
    points_df = records_df.filter(geometry["type"].text() == "Point").withColumns(
        payload_metadata_columns(notification)
    )
    payloads_df = points_df.select(
        *notification_columns, decode_inline_payload().alias("payload")
    )
    coordinate_exprs = (
        f"{first_value_sql(COORDINATES[name])} AS {name}"
        for name in ("latitude", "longitude")
    )
    positions_df = (
        unpack_reports(payloads_df, tables, EXTENDED_DIALECT)
        .selectExpr("*", "explode(if(size(subsets) = 1, subsets, NULL)) AS s")
        .selectExpr("topic", "east", "north", *coordinate_exprs)
        .filter(not_null("east", "north", "latitude", "longitude"))
    )
    distance_m = distance_between(("latitude", "longitude"), ("north", "east"))
    swapped_distance_m = distance_between(("latitude", "longitude"), ("east", "north"))
    counts = alias_columns(
        reports=F.count("*"),
        agreeing=F.count_if(distance_m <= tolerance_m),
        swapped=F.count_if(
            (distance_m > tolerance_m) & (swapped_distance_m <= tolerance_m)
        ),
        elsewhere=F.count_if(F.least(distance_m, swapped_distance_m) > tolerance_m),
    )
    return positions_df.groupBy("topic").agg(*counts)
