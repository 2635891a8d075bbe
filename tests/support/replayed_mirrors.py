"""Run the library's HTTP downloads offline by replaying recorded responses.

The links in the tables point to reserved `.example` hosts. Spark rewrites each link to a URL that
encodes its `mirror_responses` row, and a transport adapter builds the response from that URL.
Sessions, threading, failover and verification use the library's code; only the transport is stubbed.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass

import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmill.operators import content
from obsmill.operators.stage import run_stage
from obsmill.session import register_module_by_value
from obsmill.sources.folders import create_scratch_folder
from obsmill.sources.http_mirrors import HttpMirrors
from obsmill.sources.logs import FolderSink
from obsmill.sources.tables import read_for_parsing, read_table

register_module_by_value(__name__)

SCHEME = "replay:"


class ReplayAdapter(requests.adapters.BaseAdapter):
    """Serve `replay:<status>,<latency in ms>,<body in hex>` URLs.

    An empty status simulates a connection error.
    """

    def send(self, request, timeout=None, **_):
        status, latency_ms, body = request.url.removeprefix(SCHEME).split(",")
        if not status:
            raise requests.ConnectionError(request=request)
        if float(latency_ms) > timeout * 1000:
            raise requests.Timeout(request=request)
        response = requests.Response()
        response.status_code, response.raw = int(status), io.BytesIO(
            bytes.fromhex(body)
        )
        return response

    def close(self):
        pass


def replay_session() -> requests.Session:
    session = requests.Session()
    session.trust_env = False
    session.mount(SCHEME, ReplayAdapter())
    return session


@dataclass(frozen=True)
class ReplayedMirrors:
    responses: DataFrame

    def request_in_turn(
        self, links_df: DataFrame, key_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        field_exprs = (
            "string(http_status)",
            "string(latency_ms)",
            "hex(response_body)",
        )
        encoded_response = F.concat_ws(
            ",", *(F.expr(f"coalesce({expr}, '')") for expr in field_exprs)
        )
        replay_links_df = (
            links_df.join(self.responses, "url", "left")
            .withColumn("link", F.col("url"))
            .withColumn(
                "url",
                F.when(F.isnotnull("url"), F.concat(F.lit(SCHEME), encoded_response)),
            )
            .select(*links_df.columns, "link")
        )
        attempts_df = HttpMirrors(open_session=replay_session).request_in_turn(
            replay_links_df, key_cols, order_col
        )
        return attempts_df.withColumn("url", F.col("link")).drop("link")


def fetch_from_replayed_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the equivalent of `stages.fetch_from_live_mirrors` against the recorded responses."""
    responses_df = read_table(spark, data_dir, "mirror_responses")
    stage = content.content_stage(ReplayedMirrors(responses_df))
    sink = FolderSink(create_scratch_folder(spark, "content"))
    run_stage(stage, read_for_parsing(spark, data_dir, "pending_log"), sink)
    return content.read_outcomes(sink)
