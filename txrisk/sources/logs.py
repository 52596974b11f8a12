"""Append-only Parquet logs."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import create_df_from_tuples
from txrisk.sources import files

# Prediction log partition columns. They are derived, so reading files without partition discovery loses no data.
PARTITION_EXPRESSIONS = {
    "logged_hour": "coalesce(floor(unix_seconds(logged_at) / 3600), -1)",
    "event_day": "coalesce(transaction_dt div 86400, -1)",
    "served_by": "concat('v', coalesce(model_version, ''))",
}


def append_once(
    df: DataFrame, log_dir: str, entry_name: str, partition_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to a log as the subdirectory ``entry_name``. The write is atomic and idempotent."""
    spark = df.sparkSession
    entry_dir = f"{log_dir}/{entry_name}"
    if not files.exists(spark, entry_dir):
        staging_dir = f"{log_dir}/_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
        files.publish(spark, staging_dir, entry_dir)


def _has_file_sink_metadata(spark: SparkSession, log_dir: str) -> bool:
    """Return whether Spark's file sink writes the log. If so, readers use its commit log, not directory listings."""
    return files.exists(spark, f"{log_dir}/_spark_metadata")


def read_log(
    spark: SparkSession, log_dir: str, schema: str, extra_columns: bool = False
) -> DataFrame:
    """Read all committed files of a log, matching columns by name. A missing or empty log yields no rows.

    The result has the columns of ``schema``. With ``extra_columns`` it also has every other column
    found in any file, such as features that only some model versions log.
    """
    reader = spark.read.option(
        "recursiveFileLookup", not _has_file_sink_metadata(spark, log_dir)
    )
    try:
        if not extra_columns:
            return reader.schema(schema).parquet(log_dir).drop(*PARTITION_EXPRESSIONS)
        merged_df = (
            reader.option("mergeSchema", True)
            .parquet(log_dir)
            .drop(*PARTITION_EXPRESSIONS)
        )
        return create_df_from_tuples(spark, [], schema).unionByName(
            merged_df, allowMissingColumns=True
        )
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return create_df_from_tuples(spark, [], schema)


def add_partition_columns(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in PARTITION_EXPRESSIONS.items())
    )


class _Partition(NamedTuple):
    hour: int
    day: int
    version: str


class PredictionLog:
    """A prediction log in ``log_dir``, partitioned by logging hour, event day and model version.

    Partition paths alone identify the hours that can hold a version's latest events, so drift checks prune the rest.
    """

    def __init__(self, spark: SparkSession, log_dir: str, schema: str):
        self._spark = spark
        self._folder = log_dir
        self._schema = schema
        self._staging = f"{log_dir}/_entries"

    def append_once(self, predictions: DataFrame, entry_name: str) -> None:
        """Stage an entry idempotently, then move its files into their partitions. A retry completes pending moves."""
        append_once(
            add_partition_columns(predictions).hint(
                "rebalance", *PARTITION_EXPRESSIONS
            ),
            self._staging,
            entry_name,
            PARTITION_EXPRESSIONS,
        )
        for partition_path in files.glob_relative_paths(
            self._spark, f"{self._staging}/{entry_name}", "*=*/*=*/*=*"
        ):
            files.publish(
                self._spark,
                f"{self._staging}/{entry_name}/{partition_path}",
                f"{self._folder}/{partition_path}/{entry_name}",
            )

    def entries(self, prefix: str) -> list[str]:
        return files.glob_relative_paths(self._spark, self._staging, f"{prefix}*")

    def read(self, from_hour: int | None = None) -> DataFrame:
        """Read at least the rows logged since epoch hour ``from_hour``. Unpartitioned files are always included."""
        if from_hour is None:
            return read_log(self._spark, self._folder, self._schema)
        reader = self._spark.read.schema(self._schema)
        if _has_file_sink_metadata(self._spark, self._folder):
            return (
                reader.parquet(self._folder)
                .where(f"logged_hour >= {from_hour}")
                .drop(*PARTITION_EXPRESSIONS)
            )
        paths = [
            f"{self._folder}/{name}"
            for name, hour in self._hours().items()
            if hour is None or hour >= from_hour
        ]
        if not paths:
            return create_df_from_tuples(self._spark, [], self._schema)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def covering(
        self, version: str, num_events: int, since: datetime | None = None
    ) -> DataFrame:
        """Read a log tail containing the current rows of the latest ``num_events`` events scored by ``version``.

        This holds now and at every point in time from ``since`` onward. A row can only be superseded by one logged
        later, so the tail alone determines which of its rows are current. The tail is extended until it has enough
        current rows on event days for which the version logged nothing before the tail.
        """
        if None in self._hours().values():
            return self.read()
        version_partitions = [
            partition
            for partition in self._partitions()
            if partition.version == version
        ]
        if not version_partitions:
            return create_df_from_tuples(self._spark, [], self._schema)
        days = sorted({partition.day for partition in version_partitions}, reverse=True)
        num_days = 1
        while num_days < len(days):
            first_day, num_days = days[num_days - 1], 2 * num_days
            first_hour = min(
                partition.hour
                for partition in version_partitions
                if partition.day >= first_day
            )
            if first_hour == min(version_partitions).hour:
                break
            if since is None or first_hour * 3_600 < since.timestamp():
                tail_df = self.read(first_hour)
                if (
                    tail_df.count() >= num_events
                    and _count_stable_transactions(tail_df, version, first_day, since)
                    >= num_events
                ):
                    return tail_df
        return self.read(min(version_partitions).hour)

    def _hours(self) -> dict[str, int | None]:
        names = files.list_names(self._spark, self._folder)
        return {
            name: (
                int(name.partition("=")[2]) if name.startswith("logged_hour=") else None
            )
            for name in names
        }

    def _partitions(self) -> list[_Partition]:
        paths = files.glob_relative_paths(
            self._spark,
            self._folder,
            "/".join(f"{name}=*" for name in PARTITION_EXPRESSIONS),
        )
        partition_values = (
            [unquote(name.partition("=")[2]) for name in path.split("/")]
            for path in paths
        )
        return [
            _Partition(int(hour), int(day), served_by[1:])
            for hour, day, served_by in partition_values
        ]


def _count_stable_transactions(
    tail_df: DataFrame, version: str, first_day: int, since: datetime | None
) -> int:
    """Count transactions first logged before ``since`` whose rows all have ``version`` and a day >= ``first_day``."""
    all_rows_match = F.bool_and(
        (F.col("model_version") == version)
        & F.expr(f"{PARTITION_EXPRESSIONS['event_day']} >= {first_day}")
    )
    is_stable = (
        all_rows_match & (F.min("logged_at") < since) if since else all_rows_match
    )
    return (
        tail_df.groupBy("transaction_id")
        .agg(is_stable.alias("steady"))
        .where("steady")
        .count()
    )
