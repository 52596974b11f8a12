"""Scratch storage for intermediate results, in the shared directory set by ``spark.checkpoint.dir``."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import overridden
from txrisk.sources.files import ManagedCheckpoint, ManagedPath

# Upstream shuffle files are never read again once a table is written, so they can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="txrisk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage."""
    return ManagedPath(spark, _get_scratch_root(spark), prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, which survives executor loss."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def _write(rows: DataFrame, path: str, reader_session: SparkSession) -> DataFrame:
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return reader_session.read.schema(rows.schema).parquet(path)


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for compression, pruning and planner size statistics."""
    return _write(rows, new_scratch_path(rows.sparkSession, prefix), rows.sparkSession)


class Scratch:
    """Context manager for temporary directories and tables on shared storage, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = ManagedPath(spark, _get_scratch_root(spark), "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._root.discard()

    def folder(self, prefix: str) -> str:
        return ManagedPath(self._spark, self._root.path, prefix).path

    def table(self, rows: DataFrame, prefix: str) -> DataFrame:
        """Write ``rows`` and read them back. Materializing an aggregate also lets Spark optimize skew joins with it."""
        return _write(rows, self.folder(prefix), self._spark)

    def replace(self, rows: DataFrame, prefix: str) -> DataFrame:
        """Like :meth:`table`, but delete all earlier scratch data in this context after writing ``rows``."""
        previous_root, self._root = self._root, ManagedPath(
            self._spark, _get_scratch_root(self._spark), "scratch"
        )
        try:
            return self.table(rows, prefix)
        finally:
            previous_root.discard()


class Evolving:
    """Context manager for an iteratively updated DataFrame. Only the latest checkpoint is retained."""

    def __init__(self, rows: DataFrame):
        _get_scratch_root(rows.sparkSession)
        self.rows, self._stored = rows, None

    def __enter__(self) -> "Evolving":
        return self

    def __exit__(self, *_) -> None:
        if self._stored:
            self._stored.discard()

    def become(self, rows: DataFrame) -> None:
        previous_checkpoint, self._stored = self._stored, ManagedCheckpoint(rows)
        self.rows = self._stored.rows
        if previous_checkpoint:
            previous_checkpoint.discard()
