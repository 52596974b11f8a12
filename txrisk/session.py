"""SparkSession setup, parallelism and broadcast settings, and helpers for creating local DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_TASK_ROWS_KEY = "spark.txrisk.minTaskRows"
BROADCAST_BYTES_KEY = "spark.txrisk.broadcastBytes"

# Range boundaries and hot-key lists are embedded in query plans, so their length is capped.
_MAX_SLICES = 20_000
_COSTLY_ROWS_PER_TASK = 5_000


def build_session(
    app_name: str = "txrisk", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; master and resources normally come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use small batches so that rows with several hundred columns fit in the CPU cache.
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        # Let AQE replace a sort-merge join with a shuffled hash join when one side's partitions are small enough.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # A micro-batch runs more distinct stages than the default codegen cache can hold.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping) -> Iterator[None]:
    """Temporarily override the session config with ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices for ordered or skewed data: two per shuffle partition, up to a fixed cap."""
    return min(2 * get_shuffle_partitions(spark), _MAX_SLICES)


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for narrow, compute-heavy rows, which Spark would otherwise coalesce based on byte size."""
    return min(get_shuffle_partitions(spark), row_count // _COSTLY_ROWS_PER_TASK + 2)


def get_min_task_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a group across tasks is not worth the overhead."""
    return int(spark.conf.get(MIN_TASK_ROWS_KEY, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a lookup table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def choose_shuffle_join_hint(spark: SparkSession, size_bytes: int) -> str:
    """Choose shuffled hash join if a side of ``size_bytes`` in memory has small partitions, otherwise sort-merge join.

    Without a hint, Spark estimates from file sizes and would broadcast data that is 40 times as large in memory.
    """
    return (
        "shuffle_hash"
        if size_bytes / get_shuffle_partitions(spark) <= get_broadcast_threshold(spark)
        else "merge"
    )


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_df_from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records as a local relation, which avoids starting Python workers.

    Fields not in ``schema`` are ignored, and fields missing from a record are null.
    """
    schema = to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Like :func:`create_df_from_records`, but for rows whose values are in ``schema`` order."""
    schema = to_struct_type(schema)
    return create_df_from_records(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )
