"""Mirrors that serve report payloads from a table of recorded responses or over live HTTP.

Both take one row per link, with a `url` column, and add the columns of `RESPONSE_SCHEMA`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.sources.folders import materialize

TIMEOUT_MS = 10_000
MIN_ERROR_STATUS = 400

RESPONSE_SCHEMA = {
    "http_status": "int",
    "latency_ms": "double",
    "ok": "boolean",
    "body": "binary",
}


class Mirrors(Protocol):
    def request_each(self, links: DataFrame) -> DataFrame:
        """Fetch a response for every link."""

    def request_in_turn(
        self, links: DataFrame, keys: Sequence[str], order: str
    ) -> DataFrame:
        """Fetch each key's links, sorted by `order`, at least until the first success."""

    def for_small_batches(self) -> Mirrors:
        """Return these mirrors optimized for micro-batches that request only a few links."""


def is_request_successful() -> Column:
    """Return whether a response arrived within the timeout with a non-error status; never null."""
    success_condition = (
        f"http_status < {MIN_ERROR_STATUS} AND latency_ms <= {TIMEOUT_MS}"
    )
    return F.expr(f"({success_condition}) IS TRUE")


@dataclass(frozen=True)
class RecordedMirrors:
    """Looks up responses in a table with one row per URL. Missing URLs are treated as unreachable.

    The table grows with the feed, so the lookup is a regular join, and adaptive query execution
    handles the skew when many records share a link. If `selective`, the table is first filtered to
    the requested URLs. These are materialized so that Spark can broadcast a small set and avoid
    shuffling unrequested response bodies.
    """

    responses: DataFrame
    selective: bool = False

    def for_small_batches(self) -> RecordedMirrors:
        return replace(self, selective=True)

    def request_each(self, links: DataFrame) -> DataFrame:
        ok = is_request_successful()
        body = F.when(ok, F.coalesce("response_body", F.lit(b""))).alias("body")
        responses = self.responses.select("url", "http_status", "latency_ms", body)
        if self.selective:
            requested_urls = materialize(links.select("url").distinct(), "links")
            responses = responses.join(requested_urls, "url", "left_semi")
        return links.join(responses, "url", "left").withColumn("ok", ok)

    def request_in_turn(
        self, links: DataFrame, keys: Sequence[str], order: str
    ) -> DataFrame:
        return self.request_each(links)
