"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

    <folder>/batch=N/deltas    one row per added count (sign 1) or retracted count (sign -1)
    <folder>/batch=N/totals    the previous totals plus this batch's deltas

Both are committed atomically by a single rename, and each batch number is committed only once.
Totals are never fully recomputed, and only new or changed texts are tokenized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.llm.batches import annotate, doc_id, broadcast_with_code
from obsmill.llm.tokenizer import Tokenizer
from obsmill.sources.folders import Folder, materialize, scratch_scope
from obsmill.sources.stored import BatchTable

GROUP_FIELDS = {"source": "string", "lang": "string", "tokenizer": "string"}
MEASURE_FIELDS = {"n_bytes": "bigint", "n_tokens": "bigint"}
ENTRY_FIELDS = {
    "doc_id": "bigint",
    "revision": "bigint",
    **GROUP_FIELDS,
    **MEASURE_FIELDS,
}


class TokenRollup:
    """Maintains token totals for documents with `doc_id`, `text`, `source` and `lang`.

    A null or empty text counts as a document with zero tokens. A null source or language forms its
    own group. Duplicate rows count once. Distinct rows that share an id, including a null id, are
    counted separately but updated or deleted together. Other columns are ignored.
    """

    def __init__(self, folder: Folder, tokenizers: Sequence[Tokenizer]):
        self._tokenizers = tokenizers
        self._deltas = BatchTable(folder, ENTRY_FIELDS | {"sign": "int"}, part="deltas")
        self._totals = BatchTable(
            folder, GROUP_FIELDS | {"n_docs": "bigint"} | MEASURE_FIELDS, part="totals"
        )

    def totals(self) -> DataFrame:
        """Return `n_docs`, `n_bytes` and `n_tokens` for each non-empty group."""
        return self._totals.latest()

    def deltas(self, batch_id: int) -> DataFrame:
        return self._deltas.read_batch(batch_id)

    def next_batch(self) -> int:
        return self._totals.next_batch()

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Commit a batch of upserts and deletes, keyed by `doc_id`.

        An id present in both is upserted, and deleting an unknown id is a no-op. An already
        committed batch is skipped, so it is safe to retry after a failure.
        """
        affected_ids = upserts.select(doc_id())
        if deletes is not None:
            affected_ids = affected_ids.union(deletes.select(doc_id()))

        def filter_affected(deltas: DataFrame) -> DataFrame:
            # Use literal bounds so that predicate pushdown can skip batches outside the id range.
            in_range = F.col("doc_id").between(
                *affected_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
            )
            return _filter_by_keys(
                deltas.filter(in_range | F.isnull("doc_id")),
                affected_ids.distinct(),
                "semi",
            )

        self._commit(batch_id, upserts, filter_affected)

    def synchronize(self, batch_id: int, docs: DataFrame) -> None:
        """Commit the inserts, updates and deletes needed to match the full snapshot `docs`."""
        self._commit(batch_id, docs, lambda deltas: deltas)

    def _commit(
        self,
        batch_id: int,
        docs: DataFrame,
        filter_affected: Callable[[DataFrame], DataFrame],
    ) -> None:
        if self._totals.has(batch_id):
            return
        if batch_id < self.next_batch():
            raise ValueError(
                f"batch {batch_id} comes before one that is already committed"
            )
        with scratch_scope(docs.sparkSession), self._totals.staged(batch_id) as staging:
            net_entries = (
                filter_affected(self._deltas.read())
                .groupBy(*ENTRY_FIELDS)
                .agg(F.sum("sign").alias("net"))
            )
            deltas = materialize(
                self._changes(net_entries.filter("net > 0"), docs), "token_deltas"
            )
            self._deltas.save(deltas, staging)
            self._totals.save(_add(self._totals.latest(), deltas), staging)

    def _changes(self, active_entries: DataFrame, docs: DataFrame) -> DataFrame:
        """Return deltas that retract entries no longer in `docs` and add the missing ones."""
        content_cols = [
            F.col(name).cast("string") for name in ("source", "lang", "text")
        ]
        docs = docs.select(
            doc_id(), *content_cols, _revision_hash(content_cols).alias("revision")
        )
        stale_entries = _filter_by_keys(
            active_entries, docs.select("doc_id", "revision").distinct(), "anti"
        )
        changes = [stale_entries.select(*ENTRY_FIELDS, F.lit(-1).alias("sign"))]
        for tokenizer in self._tokenizers:
            already_counted = active_entries.filter(
                F.col("tokenizer") == tokenizer.version
            )
            new_docs = _filter_by_keys(
                docs, already_counted.select("doc_id", "revision"), "anti"
            )
            changes.append(
                _count_tokens(new_docs, tokenizer).select(
                    *ENTRY_FIELDS, F.lit(1).alias("sign")
                )
            )
        return reduce(DataFrame.union, changes).distinct()


def _revision_hash(content_cols: list[Column]) -> Column:
    """Hash the content for change detection. Spark's hash skips nulls, so null flags are added."""
    return F.xxhash64(*content_cols, *(column.isNull() for column in content_cols))


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join on all columns of `keys`."""
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in keys.columns
    ]
    return df.join(
        keys.toDF(*(f"other_{name}" for name in keys.columns)), join_conditions, how
    )


def _count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)

    def count_bytes_and_tokens(texts):
        return pc.binary_length(texts), pc.list_value_length(
            broadcast_tokenizer.value.encode(texts)
        )

    with_counts = annotate(docs, "n_bytes long, n_tokens long", count_bytes_and_tokens)
    return with_counts.withColumn("tokenizer", F.lit(tokenizer.version))


def _add(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    signed_measures = (f"sign * {name} AS {name}" for name in MEASURE_FIELDS)
    combined = totals.unionByName(
        deltas.selectExpr(*GROUP_FIELDS, "sign AS n_docs", *signed_measures)
    )
    sums = (F.sum(name).alias(name) for name in ("n_docs", *MEASURE_FIELDS))
    return combined.groupBy(*GROUP_FIELDS).agg(*sums).filter("n_docs > 0")
