"""Mirror failover: try each record's links in order until one succeeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.functions.text import link_host
from obsmill.schemas import POSITION_COLUMNS
from obsmill.sources.mirrors import Mirrors


def explode_links(records: DataFrame, on_each: Sequence[str] = ()) -> DataFrame:
    """Explode `links` into rows numbered by `attempt_no`; a record without links gets a null url.

    The `record` struct is set on the first row only, so it is shuffled once regardless of the link
    count and can be restored without a join. The `on_each` columns are repeated on every row.
    """
    record_columns = [
        name for name in records.columns if name not in (*POSITION_COLUMNS, "links")
    ]
    return records.select(
        "*", F.posexplode_outer("links").alias("link_no", "url")
    ).select(
        *POSITION_COLUMNS,
        *on_each,
        "url",
        F.expr("link_no + 1").alias("attempt_no"),
        F.when(F.expr("coalesce(link_no, 0) = 0"), F.struct(*record_columns)).alias(
            "record"
        ),
    )


def select_first_successful_links(responses: DataFrame) -> DataFrame:
    """Aggregate the responses for `explode_links` rows per record, keeping the first `ok` link."""
    success = F.when(F.col("ok"), F.struct("attempt_no", "url", "body"))
    records = responses.groupBy(*POSITION_COLUMNS).agg(
        F.first("record", ignorenulls=True).alias("record"),
        F.min(success).alias("success"),
        F.count("url").alias("link_count"),
    )
    return records.selectExpr(
        *POSITION_COLUMNS,
        "record.*",
        "success.attempt_no",
        "success.url AS source_url",
        "success.body AS payload",
        "coalesce(success.attempt_no - 1, link_count) AS failed_tries",
    )


def download(records: DataFrame, mirrors: Mirrors) -> DataFrame:
    """Add `failed_tries`, plus `payload`, `source_url` and `attempt_no` (null if no link succeeds)."""
    return select_first_successful_links(
        mirrors.request_in_turn(explode_links(records), POSITION_COLUMNS, "attempt_no")
    )


def list_download_attempts(records: DataFrame, mirrors: Mirrors) -> DataFrame:
    """Return one row per download attempt, up to and including each record's first success."""
    links = explode_links(records).drop("record").filter("url IS NOT NULL")
    success_no = F.min(F.when(F.col("ok"), F.col("attempt_no"))).over(
        Window.partitionBy(*POSITION_COLUMNS)
    )
    return (
        mirrors.request_in_turn(links, POSITION_COLUMNS, "attempt_no")
        .withColumns({"success_no": success_no, "host": link_host("url")})
        .filter("success_no IS NULL OR attempt_no <= success_no")
        .select(
            *POSITION_COLUMNS,
            "attempt_no",
            "url",
            "host",
            "ok",
            "http_status",
            "latency_ms",
        )
    )
