"""Stage 1: ingest subscribed broker messages into a keyed notification log with receipt metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import evaluate_once, alias_columns
from obsmill.functions.documents import Json, Parser, parse_json
from obsmill.functions.json_text import with_member
from obsmill.functions.text import is_blank, is_subscribed, decode_utf8
from obsmill.functions.times import ISO_MICROS
from obsmill.operators.stage import Stage

# Surface reports from any publisher. A publisher name spans one or two topic levels.
SURFACE_REPORTS_SUBSCRIPTION = (
    "cache/a/wxnet/+/data/core/weather/surface-based-observations/synop,"
    "cache/a/wxnet/+/+/data/core/weather/surface-based-observations/synop"
)
FORWARDED_OUTCOMES = ("forwarded", "id_generated")

COUNTERS = {
    "nr_emptymessages_total": "count_if(outcome = 'empty')",
    "nr_invalidjson_total": "count_if(outcome = 'bad_json')",
    "nr_messageswithoutdataid_total": "count_if(outcome = 'id_generated')",
}
REPORT = {
    "message_id": "bigint",
    "outcome": "string",
    "data_id": "string",
    "generated_id": "string",
    "topic": "string",
    "broker": "string",
    "received_at": "timestamp",
}


def filter_by_subscription(
    messages: DataFrame, subscription: str = SURFACE_REPORTS_SUBSCRIPTION
) -> DataFrame:
    """Return the messages whose topic matches any pattern in a comma-separated list."""
    return messages.filter(is_subscribed(F.col("topic"), subscription))


def read_messages(
    messages: DataFrame, parser: Parser = parse_json
) -> tuple[DataFrame, Json]:
    """Parse each payload, adding `text`, `outcome`, `data_id` and a fallback `generated_id`."""
    decoded = messages.withColumn("text", decode_utf8(F.col("payload"))).drop("payload")
    parsed, message = parser(decoded, "text")
    properties = message["properties"]
    is_missing_id = properties["data_id"].is_absent() & (
        properties.is_object() | properties.is_absent()
    )
    outcome = (
        F.when(
            message.is_object(),
            F.when(is_missing_id, "id_generated").otherwise("forwarded"),
        )
        .when(message.is_present(), "not_object")
        .when(is_blank(F.col("text")), "empty")
        .otherwise("bad_json")
    )
    parsed = evaluate_once(
        parsed, outcome=outcome, data_id=properties["data_id"].text()
    )
    generated_id = F.when(F.col("outcome") == "id_generated", _receipt_id())
    return parsed.withColumn("generated_id", generated_id), message


def ingest_stage(
    subscription: str = SURFACE_REPORTS_SUBSCRIPTION, log_partitions: int = 8
) -> Stage:
    """Build the stage that adds receipt metadata, keys by data id and rejects malformed messages.

    The offset is the landing sequence number (`message_id`), so positions are stable across reruns.
    """

    def apply(messages: DataFrame) -> DataFrame:
        parsed, _ = read_messages(filter_by_subscription(messages, subscription))
        text = F.col("text")
        generated_id = F.col("generated_id")
        text_with_id = with_member(text, "data_id", generated_id, parent="properties")
        parsed = parsed.withColumn(
            "text", F.when(generated_id.isNull(), text).otherwise(text_with_id)
        )
        time_received = F.date_format("received_at", ISO_MICROS).alias("time_received")
        text_with_metadata = with_member(
            text, "_meta", F.struct(time_received, "broker", "topic")
        )
        is_forwarded = F.col("outcome").isin(*FORWARDED_OUTCOMES)
        key = F.coalesce("data_id", "generated_id")
        record_columns = alias_columns(
            partition_id=F.pmod(F.xxhash64(key), F.lit(log_partitions)),
            koffset=F.col("message_id"),
            logged_at=F.col("received_at"),
            record_key=key,
            record_json=F.when(is_forwarded, text_with_metadata).otherwise(text),
            reason=F.when(~is_forwarded, F.col("outcome")),
        )
        return parsed.select(*record_columns, *REPORT)

    return Stage("ingest", apply, COUNTERS)


def _receipt_id() -> Column:
    """Hash the receipt metadata into a UUID-formatted id. A random id would change on task retry."""
    receipt_key = F.concat_ws("/", "broker", F.unix_micros("received_at"), "message_id")
    return F.regexp_replace(
        F.md5(receipt_key), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
