"""HTTP downloads from live mirrors, executed inside Spark tasks."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
import requests
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from obsmill.schemas import to_ddl
from obsmill.session import register_module_by_value
from obsmill.sources.folders import materialize
from obsmill.sources.mirrors import RESPONSE_SCHEMA, MIN_ERROR_STATUS, TIMEOUT_MS

register_module_by_value(__name__)

_RESPONSE_TYPE = pa.struct(
    {
        "http_status": pa.int32(),
        "latency_ms": pa.float64(),
        "ok": pa.bool_(),
        "body": pa.binary(),
    }
)
_SKIPPED_RESPONSE = {"ok": False}
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class HttpMirrors:
    """Requests each link at most once, with up to `tasks * connections` concurrent requests.

    Defaults to one task per core. Lower `tasks` on a large cluster to avoid overloading mirrors.

    Recomputation would repeat the downloads and could return different results, so responses are
    materialized to the shared folder before they are read.
    """

    tasks: int | None = None
    connections: int = 8
    open_session: Callable[[], requests.Session] = requests.Session

    def for_small_batches(self) -> HttpMirrors:
        return self

    def request_each(self, links: DataFrame) -> DataFrame:
        return self._request(self._spread(links), keys=())

    def request_in_turn(
        self, links: DataFrame, keys: Sequence[str], order: str
    ) -> DataFrame:
        return self._request(
            self._spread(links, *keys).sortWithinPartitions(*keys, order), keys
        )

    def _spread(self, links: DataFrame, *keys: str) -> DataFrame:
        num_partitions = (
            self.tasks or links.sparkSession.sparkContext.defaultParallelism
        )
        return links.repartition(num_partitions, *keys)

    def _request(self, links: DataFrame, keys: Sequence[str]) -> DataFrame:
        open_session = self.open_session
        connections = self.connections
        schema = StructType(
            [*links.schema, *StructType.fromDDL(to_ddl(RESPONSE_SCHEMA))]
        )
        responses = links.mapInArrow(
            lambda batches: _fetch_batches(batches, keys, open_session, connections),
            schema,
        )
        return materialize(responses, "downloads")


def _fetch_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    open_session: Callable[[], requests.Session],
    connections: int,
) -> Iterator[pa.RecordBatch]:
    """Fetch records concurrently, trying each record's links sequentially."""
    with open_session() as session, ThreadPoolExecutor(connections) as pool:
        last_served_id = None
        for batch in batches:
            links = batch.select([*keys, "url"]).to_pylist()
            ids = (
                [[link[key] for key in keys] for link in links]
                if keys
                else range(len(links))
            )
            records = [
                (record_id, [link["url"] for _, link in rows])
                for record_id, rows in groupby(zip(ids, links), key=lambda row: row[0])
            ]
            futures = [
                pool.submit(
                    _fetch_with_fallback,
                    session,
                    urls,
                    served=record_id == last_served_id,
                )
                for record_id, urls in records
            ]
            responses = [future.result() for future in futures]
            # The last record's links may continue in the next batch.
            if keys and records and any(response["ok"] for response in responses[-1]):
                last_served_id = records[-1][0]
            columns = pa.array(chain.from_iterable(responses), _RESPONSE_TYPE).flatten()
            yield pa.record_batch(
                [*batch.columns, *columns], [*batch.schema.names, *RESPONSE_SCHEMA]
            )


def _fetch_with_fallback(
    session: requests.Session, urls: list[str | None], served: bool
) -> list[dict]:
    responses = []
    for url in urls:
        responses.append(
            _SKIPPED_RESPONSE if served or url is None else _fetch_url(session, url)
        )
        served = served or responses[-1]["ok"]
    return responses


def _fetch_url(session: requests.Session, url: str) -> dict:
    started = time.monotonic()
    timeout = TIMEOUT_MS / 1000
    try:
        with session.get(url, timeout=timeout, stream=True) as response:
            status = response.status_code
            body = (
                _read_body(response, started + timeout)
                if status < MIN_ERROR_STATUS
                else None
            )
    except (requests.RequestException, ValueError):
        status, body = None, None
    latency_ms = (time.monotonic() - started) * 1000
    return {
        "http_status": status,
        "latency_ms": latency_ms,
        "ok": body is not None,
        "body": body,
    }


def _read_body(response: requests.Response, deadline: float) -> bytes:
    """Read the body with an overall deadline, as the `requests` timeout only limits idle time."""
    body = bytearray()
    for chunk in response.iter_content(_CHUNK_BYTES):
        if time.monotonic() > deadline:
            raise requests.Timeout(response.url)
        body += chunk
    return bytes(body)
