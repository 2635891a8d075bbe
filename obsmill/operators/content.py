"""Stage 3: load each notification's payload, inline or from a mirror, and verify its integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import evaluate_once, is_true, alias_columns
from obsmill.functions.documents import Json, parse_json
from obsmill.functions.json_text import with_member
from obsmill.functions.payloads import (
    DIGEST_METHODS,
    encode_base64,
    checksum,
    content_checksum,
    decode_content,
    raw_digest,
)
from obsmill.operators.downloads import (
    download,
    select_first_successful_links,
    explode_links,
)
from obsmill.operators.stage import Stage
from obsmill.schemas import POSITION_COLUMNS
from obsmill.sources.folders import materialize
from obsmill.sources.logs import FolderSink
from obsmill.sources.mirrors import Mirrors

REPLAYABLE_OUTCOMES = ("undecodable", "size_mismatch", "checksum_mismatch")

COUNTERS = {
    "content_fetching_errors_total": "sum(failed_tries)",
    "integrity_errors_total": "count_if(outcome NOT IN ('ok', 'no_mirror', 'unreadable'))",
}
REPORT_SCHEMA = {
    "data_id": "string",
    "route": "string",
    "source_url": "string",
    "outcome": "string",
    "size_bytes": "bigint",
}
REPLAY_REPORT_SCHEMA = {
    "data_id": "string",
    "first_outcome": "string",
    "recovered": "boolean",
    "source_url": "string",
    "size_bytes": "bigint",
}


def payload_metadata_columns(notification: Json) -> dict[str, Column]:
    """Return columns for a notification's inline content and announced checksum."""
    content = notification["properties"]["content"]
    integrity = notification["properties"]["integrity"]
    is_encoding_missing = content["encoding"].is_absent() & content.is_object()
    return {
        "encoding": F.when(is_encoding_missing, "base64").otherwise(
            F.lower(content["encoding"].text())
        ),
        "content_value": content["value"].text(),
        "content_size": content["size"].number(),
        "method": F.lower(integrity["method"].text()),
        "announced": integrity["value"].text(),
    }


def read_payload_metadata(log_df: DataFrame) -> DataFrame:
    """Return records with payload metadata, mirror `links` and `route`: inline, fetched or none."""
    records_df, notification = parse_json(log_df)
    properties = notification["properties"]
    metadata_columns = alias_columns(
        route=F.when(properties["content"].is_present(), "inline")
        .when(properties.is_object(), "fetched")
        .otherwise("none"),
        data_id=properties["data_id"].text(),
        links=notification["_meta"]["cache_links"].gather(Json.text),
        **payload_metadata_columns(notification),
    )
    return records_df.select(
        *POSITION_COLUMNS, "logged_at", "record_json", *metadata_columns
    )


def get_pending_downloads(log_df: DataFrame) -> DataFrame:
    return read_payload_metadata(log_df).filter("route = 'fetched'")


def decode_inline_payload() -> Column:
    """Decode the inline content to bytes, or null if it is missing or undecodable."""
    return decode_content(F.col("encoding"), F.col("content_value"))


def verify_payloads(metadata_df: DataFrame) -> DataFrame:
    """Verify each `payload` against its metadata; `outcome` names the first check that fails.

    Records without a fetched `payload` fall back to their inline content.
    """
    payload = F.col("payload")
    method = F.col("method")
    actual_checksum = content_checksum(
        payload, F.col("encoding"), F.col("content_value"), method
    )
    payloads_df = metadata_df.withColumns(
        {
            "payload": F.coalesce(payload, decode_inline_payload()),
            "found": actual_checksum,
        }
    )
    outcome = (
        F.when(F.expr("route = 'none'"), "unreadable")
        .when(F.expr("route = 'fetched' AND payload IS NULL"), "no_mirror")
        .when(F.expr("method IS NULL OR announced IS NULL"), "no_integrity")
        .when(~method.isin(*DIGEST_METHODS), "bad_method")
        .when(payload.isNull(), "undecodable")
        .when(
            F.expr("route = 'inline' AND NOT content_size <=> length(payload)"),
            "size_mismatch",
        )
        .when(F.expr("found != announced"), "checksum_mismatch")
        .otherwise("ok")
    )
    return evaluate_once(payloads_df, outcome=outcome).drop("found")


def fetch_and_verify(log_df: DataFrame, mirrors: Mirrors) -> DataFrame:
    """Return every record with its `payload` and verification `outcome`.

    Both routes read the same materialized metadata, so the log is parsed once. Inline records are
    never shuffled.
    """
    metadata_df = materialize(read_payload_metadata(log_df), "claims")
    no_download_df = metadata_df.filter("route != 'fetched'").withColumn(
        "payload", F.expr("binary(NULL)")
    )
    fetched_df = download(metadata_df.filter("route = 'fetched'"), mirrors)
    verified_df = verify_payloads(
        no_download_df.drop("links").unionByName(fetched_df, allowMissingColumns=True)
    )
    size_bytes = F.expr("CASE WHEN outcome = 'ok' THEN bigint(length(payload)) END")
    return verified_df.withColumn("size_bytes", size_bytes)


def rejection_columns() -> dict[str, Column]:
    """Derive the dead-letter `reason` and `detail` columns from `outcome`."""
    outcome = F.col("outcome")
    is_corrupt = ~outcome.isin("ok", "no_mirror", "unreadable")
    reason = (
        F.when(is_corrupt, "integrity error")
        .when(outcome == "no_mirror", "download error")
        .when(outcome == "unreadable", "unreadable")
    )
    return {"reason": reason, "detail": F.when(is_corrupt, outcome)}


def content_stage(mirrors: Mirrors) -> Stage:
    """Build the stage that forwards notifications with verified payloads, embedding downloads."""

    def apply(log_df: DataFrame) -> DataFrame:
        output_columns = alias_columns(
            record_key=F.col("data_id"),
            record_json=_embed_payload(F.expr("route = 'fetched' AND outcome = 'ok'")),
            **rejection_columns(),
        )
        verified_df = fetch_and_verify(log_df, mirrors)
        return verified_df.select(
            *POSITION_COLUMNS,
            "logged_at",
            *output_columns,
            *REPORT_SCHEMA,
            "failed_tries",
        )

    return Stage("content", apply, COUNTERS)


def read_outcomes(sink: FolderSink) -> DataFrame:
    """Read the route and outcome of each readable record that the content stage wrote to `sink`."""
    return (
        sink.read(REPORT_SCHEMA)
        .filter("route != 'none'")
        .select(*POSITION_COLUMNS, *REPORT_SCHEMA)
    )


def replay_stage(mirrors: Mirrors) -> Stage:
    """Build the stage that retries corrupt payloads, using a mirror whose checksum matches."""

    def apply(log_df: DataFrame) -> DataFrame:
        failures_df = fetch_and_verify(log_df, mirrors).filter(
            F.col("outcome").isin(*REPLAYABLE_OUTCOMES)
        )
        failures_df, notification = parse_json(failures_df)
        failures_df = failures_df.select(
            *POSITION_COLUMNS,
            *("logged_at", "record_json", "data_id", "outcome", "method", "announced"),
            notification["_meta"]["cache_links"].gather(Json.text).alias("links"),
        )
        responses_df = mirrors.request_each(
            explode_links(failures_df, on_each=["method", "announced"])
        )
        checksum_matches = is_true(
            checksum(F.col("body"), F.col("method")) == F.col("announced")
        )
        is_recovered = F.isnotnull("payload")
        output_columns = alias_columns(
            record_key=F.col("data_id"),
            record_json=_embed_payload(is_recovered),
            **{
                name: F.when(~is_recovered, column)
                for name, column in rejection_columns().items()
            },
            first_outcome=F.col("outcome"),
            recovered=is_recovered,
            size_bytes=F.length("payload").cast("bigint"),
        )
        retried_df = select_first_successful_links(
            responses_df.withColumn("ok", checksum_matches)
        )
        return retried_df.select(
            *POSITION_COLUMNS, "logged_at", *output_columns, "data_id", "source_url"
        )

    return Stage("replay", apply)


def inspect_inline_content(log_df: DataFrame) -> DataFrame:
    """Return the decoding status, size and SHA-256 of each inline payload."""
    inline_df = (
        read_payload_metadata(log_df)
        .filter("route = 'inline'")
        .withColumn("payload", decode_inline_payload())
    )
    return inline_df.selectExpr(
        *POSITION_COLUMNS,
        "encoding",
        "payload IS NOT NULL AS decoded",
        "bigint(length(payload)) AS size_bytes",
        "sha2(payload, 256) AS sha256_hex",
    )


def compare_inline_checksums(log_df: DataFrame) -> DataFrame:
    """Compute each inline payload's checksum and compare it with the announced checksum."""
    metadata_df = (
        read_payload_metadata(log_df)
        .filter("route = 'inline'")
        .filter(F.col("method").isin(*DIGEST_METHODS))
    )
    decoded_df = metadata_df.withColumn("payload", decode_inline_payload())
    digests_df = evaluate_once(
        decoded_df, raw=raw_digest(F.col("payload"), F.col("method"))
    )
    match_status = (
        F.when(F.expr("announced = digest"), "match")
        .when(F.expr("lower(announced) = lower(hex(raw))"), "hex")
        .otherwise("mismatch")
    )
    return (
        digests_df.filter("raw IS NOT NULL")
        .withColumn("digest", encode_base64(F.col("raw")))
        .select(*POSITION_COLUMNS, "method", "digest", match_status.alias("verdict"))
    )


def _embed_payload(condition: Column) -> Column:
    """Return `record_json`, embedding the payload as base64 content where `condition` is true."""
    content_fields = alias_columns(
        encoding=F.lit("base64"),
        value=encode_base64(F.col("payload")),
        size=F.length("payload"),
    )
    record_json = F.col("record_json")
    json_with_payload = with_member(
        record_json, "content", F.struct(*content_fields), parent="properties"
    )
    return F.when(condition, json_with_payload).otherwise(record_json)
