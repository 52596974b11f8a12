"""Parquet tables that support streaming upserts and concurrent reads."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.session import to_struct_type, create_df_from_tuples
from txrisk.sources import files
from txrisk.streaming.runner import BatchId

_MAX_PARTS = 32
_MAX_PENDING_RATIO = 0.25


class UpsertTable:
    """A merge-on-read table made of a snapshot and subsequent deltas, combined by ``merge_fn``.

    Each micro-batch writes only its own delta. Deltas are compacted into a new snapshot once they reach a fraction
    of its size, which amortises the rewrite cost over many batches. The ``parts.json`` manifest lists the current
    directories and the last applied batch; replacing it commits the write. Only a single writer is supported.

    Writes alternate between two sets of directory names, so a new snapshot overwrites the one before the last. This
    lets in-flight reads finish and keeps orphaned files from accumulating across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = table_dir
        self._schema = schema
        self._merge = merge_fn

    def _manifest(self) -> dict:
        return files.read_json(self._spark, f"{self._folder}/parts.json") or {
            "bytes": {},
            "applied": {},
        }

    def _read(self, part_names: Sequence[str]) -> DataFrame:
        if not part_names:
            return create_df_from_tuples(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/{name}" for name in part_names)
        )

    def _write(self, df: DataFrame, part_name: str) -> dict[str, int]:
        df.write.mode("overwrite").parquet(f"{self._folder}/{part_name}")
        return {
            part_name: files.get_size_bytes(self._spark, f"{self._folder}/{part_name}")
        }

    def _snapshot(self, df: DataFrame) -> dict[str, int]:
        return self._write(
            self._merge(df),
            f"snapshot-{int('snapshot-0' in self._manifest()['bytes'])}",
        )

    def _commit(
        self, part_sizes: dict[str, int], applied_batches: dict[str, int]
    ) -> None:
        files.write_json(
            self._spark,
            f"{self._folder}/parts.json",
            {"bytes": part_sizes, "applied": applied_batches},
        )

    def read(self) -> DataFrame:
        part_names = list(self._manifest()["bytes"])
        return (
            self._merge(self._read(part_names))
            if len(part_names) > 1
            else self._read(part_names)
        )

    def has(self, batch_id: BatchId) -> bool:
        return self._manifest()["applied"].get(batch_id.stream, -1) >= batch_id.number

    def progress(self) -> int:
        """Return a sequence number that increases with every applied micro-batch, even across new checkpoints."""
        return sum(
            batch_number + 1 for batch_number in self._manifest()["applied"].values()
        )

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and clear the record of applied batches."""
        self._commit(self._snapshot(df), {})

    def upsert(self, changes_df: DataFrame, batch_id: BatchId) -> None:
        """Apply a micro-batch, skipping it if it has already been applied."""
        if self.has(batch_id):
            # An upstream stateful operator commits its state only if its output is consumed.
            changes_df.write.format("noop").mode("append").save()
            return
        manifest = self._manifest()
        if not manifest["bytes"]:
            part_sizes = self._snapshot(changes_df)
        else:
            snapshot_name, *delta_names = manifest["bytes"]
            part_sizes = manifest["bytes"] | self._write(
                changes_df, f"changes-{len(delta_names)}-to-{snapshot_name}"
            )
            snapshot_size, *delta_sizes = part_sizes.values()
            if (
                len(part_sizes) > _MAX_PARTS
                or sum(delta_sizes) >= _MAX_PENDING_RATIO * snapshot_size
            ):
                part_sizes = self._snapshot(self._read(list(part_sizes)))
        self._commit(
            part_sizes, manifest["applied"] | {batch_id.stream: batch_id.number}
        )


class LastWriteWinsTable:
    """An :class:`UpsertTable` that keeps the row from the latest micro-batch for each ``key``."""

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: StructType | str, key: str
    ):
        schema = to_struct_type(schema)
        value_cols_sql = ", ".join(
            name for name in (*schema.names, "batch_no") if name != key
        )

        def keep_latest(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(key)
                .agg(F.expr(f"max_by(struct({value_cols_sql}), batch_no) AS row"))
                .select(key, "row.*")
            )

        self._table = UpsertTable(
            spark,
            table_dir,
            StructType(list(schema)).add("batch_no", "long"),
            keep_latest,
        )

    def upsert(self, changes_df: DataFrame, batch_id: BatchId) -> None:
        self._table.upsert(
            changes_df.selectExpr("*", f"{self._table.progress()}L AS batch_no"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")
