"""Range-bucketed tables, where each bucket holds a contiguous range of the sort key."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.sql import count_leading, numeric_array_literal, text
from txrisk.session import get_min_task_rows, overridden, get_shuffle_partitions
from txrisk.sources import files

TIME_SLICE_COLUMN = "time_slice"

# These settings let a join on the bucket and sort columns avoid shuffling or sorting a bucketed table.
BUCKETED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

_MIN_BUCKET_ROWS = 2_000
_SAMPLES_PER_BUCKET = 200
# With this many candidate keys per bucket, the probability that a given bucket gets no key is e^-64.
_KEYS_PER_BUCKET = 64


def _find_bucket_keys(spark: SparkSession, num_buckets: int) -> list[int]:
    """Return one integer key per bucket that Spark hashes to that bucket, in bucket order."""
    keys_df = spark.range(_KEYS_PER_BUCKET * num_buckets).selectExpr("int(id) AS key")
    hashed_df = keys_df.selectExpr("key", f"pmod(hash(key), {num_buckets}) AS bucket")
    return [key for _, key in sorted(hashed_df.groupBy("bucket").min("key").collect())]


class RangeBucketer:
    """Range-partitions about ``count`` rows by the numeric columns in ``order``, with one range per bucket.

    Boundaries are sampled from ``sort_keys_df``, which only needs those columns. Buckets are evenly sized regardless
    of skew, and a larger table gets more buckets rather than larger ones.
    """

    def __init__(self, sort_keys_df: DataFrame, order: Sequence[str], count: int):
        spark = sort_keys_df.sparkSession
        dtypes = dict(sort_keys_df.dtypes)
        target_buckets = max(
            get_shuffle_partitions(spark), math.ceil(count / get_min_task_rows(spark))
        )
        max_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        self.order = list(order)
        self.buckets = max(min(math.ceil(count / _MIN_BUCKET_ROWS), max_buckets), 1)
        fraction = min(_SAMPLES_PER_BUCKET * self.buckets / max(count, 1), 1.0)
        sample = sorted(
            sort_keys_df.select(*order).dropna().sample(fraction, seed=0).collect()
        )
        boundaries = (
            [sample[i * len(sample) // self.buckets] for i in range(1, self.buckets)]
            if sample
            else []
        )
        boundary_template = ", ".join(
            f"{numeric_array_literal([row[name] for row in boundaries], dtypes[name])}[{{0}}]"
            for name in order
        )
        bucket_index_sql = count_leading(
            len(boundaries), f"({boundary_template}) <= ({', '.join(order)})"
        )
        self._key = f"{numeric_array_literal(_find_bucket_keys(spark, self.buckets), 'int')}[{bucket_index_sql}]"

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``time_slice`` bucket column."""
        return df.selectExpr("*", f"{self._key} AS {TIME_SLICE_COLUMN}")

    def gather(self, bucketed_df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, in range order. Spark skips the shuffle if already partitioned."""
        return bucketed_df.repartition(self.buckets, TIME_SLICE_COLUMN)

    def store(self, bucketed_df: DataFrame, path: str) -> DataFrame:
        """Overwrite the table at ``path`` with one sorted file per bucket."""
        spark = bucketed_df.sparkSession
        table_name = f"txrisk_buckets_{uuid.uuid4().hex}"
        writer = (
            self.gather(bucketed_df)
            .write.bucketBy(self.buckets, TIME_SLICE_COLUMN)
            .sortBy(TIME_SLICE_COLUMN, *self.order)
        )
        with overridden(spark, BUCKETED_JOIN_CONF):
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
            )
        files.write_json(
            spark,
            f"{path}/_buckets.json",
            {"table": table_name, "buckets": self.buckets, "order": self.order},
        )
        return spark.table(table_name)


def write_bucketed(
    df: DataFrame, path: str, order: Sequence[str], count: int
) -> DataFrame:
    """Overwrite the table at ``path`` with about ``count`` rows, sorted by ``order`` within and across files.

    Each file is also a bucket of the added ``time_slice`` column. Derived data that keeps this column can be joined
    back without shuffling the stored rows, however wide they are.
    """
    bucketer = RangeBucketer(df, order, count)
    return bucketer.store(bucketer.label(df), path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``, registering its bucket spec in the session catalog if it has one."""
    parquet_df = spark.read.parquet(path)
    bucket_spec = files.read_json(spark, f"{path}/_buckets.json")
    if bucket_spec is None:
        return parquet_df
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {bucket_spec["table"]} ({parquet_df.schema.toDDL()}) USING parquet CLUSTERED BY ({TIME_SLICE_COLUMN})
        SORTED BY ({", ".join([TIME_SLICE_COLUMN, *bucket_spec["order"]])}) INTO {bucket_spec["buckets"]:d} BUCKETS
        LOCATION {text(files.qualify_path(spark, path))}"""
    )
    return spark.table(bucket_spec["table"])
