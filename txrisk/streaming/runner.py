"""Helpers for starting streaming queries that process each micro-batch as a batch DataFrame."""

import math
import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txrisk.session import get_min_task_rows, get_shuffle_partitions, get_task_count
from txrisk.sources import files
from txrisk.sources.logs import PARTITION_EXPRESSIONS, add_partition_columns
from txrisk.sources.scratch import new_scratch_path


class BatchId(NamedTuple):
    """Micro-batch identifier that is stable across restarts. ``stream`` is an ID unique to the checkpoint."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"batch-{self.stream}-{self.number:08d}"


class ReconfigurableStream:
    """A streaming query that restarts when the settings its plan depends on change, such as the input schema.

    Spark fixes the plan when a query starts, so the query created by ``start(settings, check_settings)`` must call
    ``check_settings`` before reading each micro-batch. The check fails the query if ``get_settings`` returns a new
    value, and ``processAllAvailable`` or ``awaitTermination`` restarts it. Spark then replays the uncommitted batch
    from the checkpoint with the new plan.
    """

    def __init__(
        self,
        get_settings: Callable[[], Any],
        start: Callable[[Any, Callable[[], None]], StreamingQuery],
    ):
        self._current, self._start = get_settings, start
        self._plan()

    def processAllAvailable(self) -> None:
        self._wait(lambda query: query.processAllAvailable())

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        return self._wait(lambda query: query.awaitTermination(timeout))

    def stop(self) -> None:
        self._query.stop()
        self._is_outdated = False

    def _plan(self) -> None:
        self._settings, self._is_outdated = self._current(), False
        self._query = self._start(self._settings, self._confirm)

    def _confirm(self) -> None:
        if self._current() != self._settings:
            self._is_outdated = True
            raise InterruptedError(
                "the stream's settings have changed; it resumes with a new plan"
            )

    def _wait(self, wait_fn: Callable[[StreamingQuery], Any]) -> Any:
        while True:
            try:
                return wait_fn(self._query)
            except StreamingQueryException:
                if not self._is_outdated:
                    raise
                self._query.stop()
                self._plan()


Stream = StreamingQuery | ReconfigurableStream


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **rate_limits: int,
) -> DataFrame:
    """Read the files at or under ``path`` as a stream, applying ``rate_limits`` such as ``maxBytesPerTrigger``."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, **rate_limits)
    )
    # Use a glob pattern so the path can be a single file or a directory that does not exist yet.
    return reader.load(re.sub(r"([^/]+)/*$", r"{\1}", path))


def read_ordered_stream(
    df: DataFrame, order_by: Sequence[str], min_batches: int
) -> DataFrame:
    """Replay a stored table as a rate-limited stream whose micro-batches are consecutive ranges of ``order_by``.

    The file source reads the oldest files first, so the table is range-partitioned and the files' modification
    times are set in the same order.
    """
    spark = df.sparkSession
    row_count = df.count()
    staging_dir = new_scratch_path(df.sparkSession, "ranges")
    num_batches = max(
        math.ceil(
            row_count / (get_min_task_rows(spark) * get_shuffle_partitions(spark))
        ),
        min_batches,
    )
    files_per_batch = get_task_count(spark, row_count // num_batches)
    df.repartitionByRange(num_batches * files_per_batch, *order_by).write.parquet(
        staging_dir
    )
    files.set_mtimes_in_name_order(spark, staging_dir)
    return read_stream(
        spark, staging_dir, df.schema, maxFilesPerTrigger=files_per_batch
    )


def catch_up(streams: Sequence[Stream]) -> None:
    """Process all available input in each stream in order, since one may feed the next, then stop them all."""
    try:
        for stream in streams:
            # The first call may return based on a source listing that started before the last file arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()


def _configure_writer(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, which must be idempotent for a given :class:`BatchId`.

    With a trigger ``interval`` such as ``"10 seconds"`` the query keeps running. Without one, it stops after
    processing all available input.
    """
    spark = stream_df.sparkSession
    id_path = f"{checkpoint}/stream.json"
    stream_id = files.read_json(spark, id_path)
    if stream_id is None:
        stream_id = uuid.uuid4().hex[:12]
        files.write_json(spark, id_path, stream_id)
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda df, n: handler(df, BatchId(stream_id, n))
    )
    return _configure_writer(writer, checkpoint, interval).start()


def start_append(
    predictions: DataFrame, log_dir: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a partitioned prediction log exactly once. Readers see only committed files."""
    writer = (
        add_partition_columns(predictions)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_EXPRESSIONS)
    )
    return _configure_writer(writer, checkpoint, interval).start(log_dir)
