"""Read and write the Parquet tables in a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. A declared schema avoids inference from file footers and upcasts narrowed column types."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def store(
    df: DataFrame, path: str, stats_columns: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    Parquet updates its statistics for every value it writes. For a wide table, pass the columns used in filters
    as ``stats_columns`` to collect statistics for those only.
    """
    options = {}
    if stats_columns is not None:
        options = {
            "parquet.size.statistics.enabled": False,
            "parquet.column.statistics.enabled": False,
        }
        options |= {
            f"parquet.column.statistics.enabled#{name}": True for name in stats_columns
        }
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core before a CPU-heavy step, unless ``df`` already has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
