"""Directory access on Spark's configured file system, and scratch space for intermediate data."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_open_stages: ContextVar[list[str] | None] = ContextVar("open_stages", default=None)


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the given relative path exists."""
        return self._files.exists(self._path_of(self._path, name))

    def touch(self, name: str) -> None:
        """Create an empty file at the given relative path."""
        self._files.create(self._path_of(self._path, name), False).close()

    def _remove(self) -> None:
        self._files.delete(self._path, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory.

    Only a local session may fall back to a temporary directory, because other nodes in a cluster
    could not read it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellarscope-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/cellarscope/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back.

    This truncates lineage, survives executor loss and gives downstream joins accurate size
    statistics. Pass ``target_session`` to read the result in another session, for example to move
    it out of a streaming query's session.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    if (staging_paths := _open_stages.get()) is not None:
        staging_paths.append(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging directories that ``materialize`` created inside the block."""
    staging_paths: list[str] = []
    token = _open_stages.set(staging_paths)
    try:
        yield
    finally:
        _open_stages.reset(token)
        for path in staging_paths:
            Folder(spark, path)._remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in the block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
