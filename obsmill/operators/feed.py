"""Stages 1 to 5 combined into one job, from raw messages to flat observations.

The stages exchange typed columns instead of JSON logs. The job has two phases: `screen` validates
each message independently, and `process_screened_messages` deduplicates the valid messages, then
fetches, verifies and decodes their payloads.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import all_of, evaluate_once, floor_div, not_null
from obsmill.functions.documents import parse_json
from obsmill.functions.json_text import to_json_text
from obsmill.functions.text import is_subscribed
from obsmill.functions.times import slot_number
from obsmill.operators import content, ingest
from obsmill.operators.measurements import (
    COORDINATES,
    count_measurements,
    extract_measurements,
    explode_measurements,
)
from obsmill.operators.notifications import canonical_links
from obsmill.operators.reports import STANDARD_DIALECT, Dialect, unpack_reports
from obsmill.operators.skew import SaltedGroups
from obsmill.operators.validation import is_valid_notification
from obsmill.schemas import DEAD_LETTER, FLAT_OBSERVATION, NOTIFICATION_JSON
from obsmill.sources.descriptors import DescriptorTables
from obsmill.sources.folders import materialize
from obsmill.sources.mirrors import Mirrors

SCREENED_SCHEMA = {
    "message_id": "bigint",
    "topic": "string",
    "broker": "string",
    "received_at": "timestamp",
    "text": "string",
    "outcome": "string",
    "valid": "boolean",
    "data_id": "string",
    "generated": "boolean",
    "poll": "bigint",
    "inline": "boolean",
    "links": "array<string>",
}
OUTCOME_SCHEMA = {
    "message_id": "bigint",
    "fate": "string",
    "copies": "bigint",
    "failed_tries": "bigint",
    "stored_rows": "bigint",
    "unplaced_rows": "bigint",
}
STORED_ROW_SCHEMA = {
    "message_id": "bigint",
    "subset_no": "int",
    "element_index": "int",
    **FLAT_OBSERVATION,
}
REJECT_SCHEMA = {"message_id": "bigint", **DEAD_LETTER}

# Duplicates match on these columns. A generated id never matches a publisher-supplied one.
DEDUP_KEY = ["data_id", "generated", "poll"]
ARRIVAL_ORDER = ("received_at", "message_id")
MESSAGES_PER_SALT_BUCKET = 256

MESSAGE_COUNTERS = {
    **ingest.COUNTERS,
    "invalid_messages_total": "count_if(NOT valid AND outcome NOT IN ('empty', 'bad_json'))",
}
SURVIVOR_COUNTERS = {
    "duplicate_messages_total": "sum(copies - 1)",
    "content_fetching_errors_total": "sum(failed_tries)",
    "integrity_errors_total": "count_if(fate = 'integrity_error')",
    "decoding_errors_total": "count_if(fate = 'undecodable')",
    "records_not_parsed_total": "sum(unplaced_rows)",
    "records_committed_total": "sum(stored_rows)",
}


@dataclass(frozen=True)
class FeedConfig:
    """Dependencies and settings for a feed run."""

    mirrors: Mirrors
    tables: DescriptorTables
    subscription: str = ingest.SURFACE_REPORTS_SUBSCRIPTION
    dialect: Dialect = STANDARD_DIALECT


def screen(
    messages: DataFrame, config: FeedConfig, poll_interval: timedelta | None = None
) -> DataFrame:
    """Parse and validate the subscribed messages, returning the `SCREENED_SCHEMA` columns.

    Later deduplication is scoped to receipt-time windows of `poll_interval`, or is global if unset.
    """
    subscribed = ingest.filter_by_subscription(messages, config.subscription)
    parsed, notification = ingest.read_messages(subscribed, NOTIFICATION_JSON.parse)
    with_ids = parsed.withColumn("data_id", F.coalesce("data_id", "generated_id"))
    return with_ids.withColumns(
        {
            "valid": is_valid_notification(notification, id_column="data_id"),
            "generated": F.isnotnull("generated_id"),
            "poll": (
                slot_number("received_at", poll_interval)
                if poll_interval
                else F.lit(0).cast("bigint")
            ),
            "inline": notification["properties"]["content"].is_object(),
            "links": canonical_links(notification),
        }
    ).select(*SCREENED_SCHEMA)


def process_screened_messages(screened: DataFrame, config: FeedConfig) -> DataFrame:
    """Return one row per deduplicated message, with `measured` and the `OUTCOME_SCHEMA` columns.

    `screened` is scanned several times, so it should be materialized.
    """
    valid = screened.filter("valid")
    deduplicated = _survivors(valid, "inline", "topic", "broker", "text")
    downloads = materialize(_download_payloads(valid, config.mirrors), "downloads")
    deduplicated, notification = parse_json(
        deduplicated.join(downloads, DEDUP_KEY, "left"), "text"
    )
    properties = notification["properties"]
    metadata = {
        "notification_data_id": F.expr("if(generated, NULL, data_id)"),
        "notification_pubtime": properties["pubtime"].timestamp(),
        "notification_datetime": properties["datetime"].timestamp(),
        "notification_wigos_id": properties["wigos_station_identifier"].text(),
        "meta_broker": F.col("broker"),
        "meta_topic": F.col("topic"),
        "meta_time_received": F.col("received_at"),
    }
    route = F.expr("if(inline, 'inline', 'fetched')")
    enriched = deduplicated.withColumns(
        metadata | content.payload_metadata_columns(notification) | {"route": route}
    )
    verified = content.verify_payloads(
        enriched.withColumnRenamed("body", "payload")
    ).selectExpr(
        *(
            "message_id",
            *DEDUP_KEY,
            "text",
            "copies",
            "failed_tries",
            "outcome",
            *metadata,
        ),
        "if(outcome = 'ok', payload, NULL) AS payload",
    )
    reports = extract_measurements(
        unpack_reports(verified, config.tables, config.dialect)
    )
    final_status_sql = """CASE
        WHEN outcome = 'no_mirror' THEN 'no_mirror'
        WHEN outcome != 'ok' THEN 'integrity_error'
        WHEN NOT decoded THEN 'undecodable'
        WHEN stored_rows > 0 THEN 'stored'
        WHEN unplaced_rows > 0 THEN 'no_position'
        ELSE 'no_measurements' END"""
    counts = {
        "stored_rows": count_measurements(True),
        "unplaced_rows": count_measurements(False),
    }
    # Downstream, the message text is only needed for dead-letter records.
    return reports.withColumns(counts).withColumns(
        {"fate": F.expr(final_status_sql), "text": F.expr("if(decoded, NULL, text)")}
    )


def observations(processed: DataFrame, config: FeedConfig) -> DataFrame:
    """Return the measurements with complete coordinates, using the `STORED_ROW_SCHEMA` columns."""
    return (
        explode_measurements(processed, config.tables)
        .filter(not_null(*COORDINATES))
        .select(*STORED_ROW_SCHEMA)
    )


def observations_with_first_flag(processed: DataFrame, config: FeedConfig) -> DataFrame:
    """Return `observations` with a `first_of_message` flag.

    The flag marks each message's first row per station and property.
    """

    def series_key(measurement: Column) -> Column:
        has_coordinates = all_of(measurement[name].isNotNull() for name in COORDINATES)
        return F.struct(
            config.tables.name_of(measurement["code"]),
            measurement["wigos_id"],
            has_coordinates,
        )

    first_flags = F.expr(
        "transform(series, (each, at) -> array_position(series, each) = at + 1)"
    )
    with_series = evaluate_once(processed, series=F.transform("measured", series_key))
    measurements = explode_measurements(
        evaluate_once(with_series, firsts=first_flags), config.tables
    )
    geolocated = measurements.filter(not_null(*COORDINATES))
    return geolocated.selectExpr(
        *STORED_ROW_SCHEMA, "firsts[feature_no] AS first_of_message"
    )


def get_rejected_records(
    screened: DataFrame, processed: DataFrame, config: FeedConfig
) -> DataFrame:
    """Return the records rejected by any stage, using the `REJECT_SCHEMA` columns."""
    reached_validation = "outcome NOT IN ('empty', 'bad_json')"
    invalid = screened.filter("NOT valid").selectExpr(
        "message_id",
        f"if({reached_validation}, 'validate', 'ingest')",
        f"if({reached_validation}, 'non valid', outcome)",
        "string(NULL)",
        "text",
    )
    payload_failures = (
        processed.filter("NOT decoded")
        .withColumns(content.rejection_columns())
        .selectExpr(
            "message_id",
            "if(outcome = 'ok', 'decode', 'content')",
            "coalesce(reason, 'decoding error')",
            "detail",
            "text",
        )
    )
    missing_coordinates = (
        explode_measurements(processed.filter("unplaced_rows > 0"), config.tables)
        .filter(~not_null(*COORDINATES))
        .withColumn("row", to_json_text(F.struct(*STORED_ROW_SCHEMA)))
        .selectExpr("message_id", "'flatten'", "'not parsed'", "string(NULL)", "row")
    )
    return reduce(
        DataFrame.union, [invalid, payload_failures, missing_coordinates]
    ).toDF(*REJECT_SCHEMA)


def counters(screened: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the operational counters as `metric` and `total` rows, with totals defaulting to 0."""

    def compute_totals(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        columns = (f"coalesce({sql}, 0) AS {name}" for name, sql in aggregates.items())
        return df.selectExpr(*columns).unpivot([], list(aggregates), "metric", "total")

    return compute_totals(screened, MESSAGE_COUNTERS).union(
        compute_totals(outcomes, SURVIVOR_COUNTERS)
    )


def fates(screened: DataFrame, processed: DataFrame) -> DataFrame:
    """Return each screened message with its final status (`fate`) and `stored_rows` count.

    For a duplicate, `survivor_id` identifies the message that was retained.
    """
    receipt_columns = ("message_id", "topic", "received_at")
    invalid = screened.filter("NOT valid").selectExpr(
        *receipt_columns,
        "if(outcome IN ('empty', 'bad_json'), outcome, 'invalid') AS fate",
    )
    duplicates = (
        _group_duplicates(screened.filter("valid"))
        .with_totals(first=(F.min, F.struct(*ARRIVAL_ORDER)))
        .filter("message_id != first.message_id")
        .selectExpr(
            *receipt_columns, "'merged' AS fate", "first.message_id AS survivor_id"
        )
    )
    column_renames = {"meta_topic": "topic", "meta_time_received": "received_at"}
    retained = processed.withColumnsRenamed(column_renames).select(
        *receipt_columns, "fate", "stored_rows"
    )
    return _union_outcomes(invalid, duplicates, retained)


def append_unsubscribed_messages(
    outcomes: DataFrame, messages: DataFrame, config: FeedConfig
) -> DataFrame:
    """Append the messages outside the subscription to the output of `fates`."""
    unsubscribed = messages.filter(~is_subscribed(F.col("topic"), config.subscription))
    return _union_outcomes(
        outcomes,
        unsubscribed.selectExpr(
            "message_id", "topic", "received_at", "'off_topic' AS fate"
        ),
    )


def _union_outcomes(*dfs: DataFrame) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.fillna({"stored_rows": 0})


def _survivors(valid: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate messages, keeping the earliest per key.

    Partial aggregation combines duplicates before the shuffle, however many a key has.
    """
    earliest = F.min(F.struct(*ARRIVAL_ORDER, *columns)).alias("first")
    deduplicated = valid.groupBy(*DEDUP_KEY).agg(earliest, F.count("*").alias("copies"))
    return deduplicated.select(*DEDUP_KEY, "copies", "first.*")


def _group_duplicates(valid: DataFrame) -> SaltedGroups:
    return SaltedGroups(
        valid, DEDUP_KEY, piece=floor_div(F.col("message_id"), MESSAGES_PER_SALT_BUCKET)
    )


def _download_payloads(valid: DataFrame, mirrors: Mirrors) -> DataFrame:
    """Return `body` and `failed_tries` for each key whose earliest message has no inline content.

    Links from all duplicates are tried in sorted order. They are kept as rows, not collected into
    an array, because a hot key such as the empty id can have an unbounded number of them.
    """
    duplicate_groups = _group_duplicates(valid)
    keys_to_fetch = duplicate_groups.totals(
        first=(F.min, F.struct(*ARRIVAL_ORDER, "inline"))
    ).filter("NOT first.inline")
    links = duplicate_groups.join(keys_to_fetch, "left_semi").select(
        *DEDUP_KEY, F.explode("links").alias("url")
    )
    responses = mirrors.request_in_turn(links.distinct(), DEDUP_KEY, "url")
    return (
        SaltedGroups(responses, DEDUP_KEY, piece="url")
        .with_totals(served_by=(F.min, F.expr("if(ok, url, NULL)")))
        .filter("served_by IS NULL OR url <= served_by")
        .groupBy(*DEDUP_KEY)
        .agg(F.max("body").alias("body"), F.expr("count_if(NOT ok) AS failed_tries"))
    )
