"""Folder and scratch space utilities for the cluster's shared file system.

Output is written once to a hidden staging folder, then published by renaming it. Readers never see
partial output, and output from earlier runs is never overwritten. This requires a file system with
atomic folder renames, such as HDFS or a POSIX file system.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from obsmill.session import is_local, get_shuffle_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_parent: ContextVar[Folder | None] = ContextVar("scratch_parent", default=None)
# Folders written and published by this run. No other published folders may be deleted.
_published_paths: set[str] = set()


class Folder:
    """A path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._is_new = False

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.uri}/{name}")
        child._is_new = self._is_new
        return child

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def qualified_uri(self) -> str:
        """Return the fully qualified, escaped URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def modified_ms(self) -> int:
        """Return the modification time in epoch milliseconds, from the file system's clock."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def children(self, prefix: str) -> list[Folder]:
        """Return entries whose names start with `prefix`, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM: one Py4J call per entry is slow once a stream has many batches.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        lines = jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()
        names = sorted(line.rpartition("/")[2] for line in lines)
        return [self / name for name in names if name.startswith(prefix)]

    def publish_as(self, target: Folder) -> None:
        """Rename this folder to `target`. If two writers race, one gets `FileExistsError`."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")
        # If the target was created concurrently, Hadoop moves the source into it instead of failing.
        nested_source = target / self.name
        if nested_source.exists():
            self._fs.rename(nested_source._path, self._path)
            raise FileExistsError(target.uri)
        if self._is_new or self.uri in _published_paths:
            _published_paths.discard(self.uri)
            _published_paths.add(target.uri)

    def remove_if_own(self) -> bool:
        """Delete this folder if this run wrote and published it, and return whether it was deleted."""
        if self.uri not in _published_paths:
            return False
        self._fs.delete(self._path, True)
        _published_paths.discard(self.uri)
        return True

    def new_child(self, prefix: str) -> Folder:
        """Return a child path with a unique name."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._is_new = True
        return child

    @contextmanager
    def temporary_child(self, prefix: str = "_staging") -> Iterator[Folder]:
        """Yield a unique child path that is deleted on exit unless it was published.

        The default prefix hides it from Spark's readers.
        """
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)

    def session_child(self, prefix: str) -> Folder:
        """Create a child folder that is deleted when the application exits."""
        child = self.new_child(prefix).create()
        self._fs.deleteOnExit(child._path)
        return child


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, which must be configured except in local mode."""
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return Folder(spark, checkpoint_dir)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="obsmill-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty scratch folder under the shared folder.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    if parent := _scratch_parent.get():
        return parent.new_child(prefix).create()
    return get_shared_folder(spark).session_child(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in this context, so streams don't leak them."""
    with get_shared_folder(spark).temporary_child("scope") as parent:
        token = _scratch_parent.set(parent)
        try:
            yield
        finally:
            _scratch_parent.reset(token)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so the result survives executor loss.

    This also gives the planner the table's actual size, so it is broadcast only if it is small.
    """
    table_folder = create_scratch_folder(rows.sparkSession, prefix) / "rows"
    rows.write.parquet(table_folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_folder.uri)


def materialize_bucketed(
    rows: DataFrame, prefix: str, key: str, **options: str
) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so a join on that key shuffles only the other side."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, prefix)
    name = folder.name.replace("-", "_")
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = rows.write.bucketBy(
        min(get_shuffle_partitions(spark), max_buckets), key
    ).options(**options)
    writer.saveAsTable(name, format="parquet", path=(folder / "rows").uri)
    bucketed_df = spark.table(name)
    # Bucketing metadata requires a catalog entry. The plan has already captured it, and dropping
    # an external table keeps its files.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
