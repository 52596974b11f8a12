"""Drift and live performance metrics as time series, with one summary per five-minute tick.

Each micro-batch is appended to a narrow copy of the log, and only the ticks its rows affect are recomputed:
normally the latest ones, plus earlier ones when data arrives late. Windows only move forward, so only the tail
of the copy is read. The drift check selects the tail by pruning time partitions. Labels can arrive at any time
before or after their prediction, so the performance metrics select it from the start of the last unaffected window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.models.registry import Registry
from txrisk.operators.drift import DriftRules
from txrisk.operators.hot_keys import prefilter_by_keys
from txrisk.operators.predictions import PERFORMANCE_WINDOW
from txrisk.operators.ticks import tick_of
from txrisk.plans.series import (
    DRIFT_SCHEMA,
    PERFORMANCE_SCHEMA,
    performance_at,
    presented,
    recent_drift_at,
)
from txrisk.sources.logs import PredictionLog, append_once, read_log
from txrisk.sources.scratch import materialize
from txrisk.streaming.runner import BatchId, start_foreach_batch
from txrisk.streaming.upsert import LastWriteWinsTable


class TickSeries:
    """Logs each micro-batch with ``append`` under the batch name, then upserts ``summarise(ticks, lower_bound_dt)``.

    Each row needs a ``tick`` column, the first tick that includes the row, and a ``makes_tick`` flag that says whether
    to add that tick to the series. ``lower_bound_dt`` is the event-time start of the last window before ``ticks``,
    or None if that window was not full.
    """

    def __init__(
        self,
        rows: DataFrame,
        output_dir: str,
        schema: str,
        append: Callable[[DataFrame, str], None],
        summarise: Callable[[Sequence[int], int | None], DataFrame],
    ):
        self._rows = rows
        self._append = append
        self._summarise = summarise
        self._summaries = LastWriteWinsTable(
            rows.sparkSession, f"{output_dir}/summaries", schema, "tick"
        )

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(self._rows, self._handle, checkpoint, interval)

    def read(self) -> DataFrame:
        return presented(self._summaries.read())

    def latest(self) -> DataFrame:
        return self.read().orderBy(F.desc("tick_at")).limit(1)

    def _handle(self, rows: DataFrame, batch_id: BatchId) -> None:
        self._append(rows, batch_id.name)
        summaries_df = self._summaries.read()
        min_tick = rows.agg(F.min("tick")).collect()[0][0]
        all_ticks_df = summaries_df.select("tick").union(
            rows.where("makes_tick").select("tick")
        )
        ticks = sorted(
            tick
            for (tick,) in all_ticks_df.where(F.col("tick") >= min_tick)
            .distinct()
            .collect()
        )
        lower_bound_dt = (
            summaries_df.where(F.col("tick") < min_tick)
            .selectExpr("max_by(full_from_dt, tick)")
            .collect()[0][0]
        )
        self._summaries.upsert(self._summarise(ticks, lower_bound_dt), batch_id)


def build_drift_series(
    predictions: DataFrame,
    registry: Registry,
    output_dir: str,
    rules: DriftRules = DriftRules(),
) -> TickSeries:
    """Build a series that checks the champion model for drift after each five-minute interval with predictions."""
    feature_cols = [name for name, dtype in predictions.dtypes if dtype == "float"]
    rows = predictions.selectExpr(
        *(
            "transaction_id",
            "transaction_dt",
            "logged_at",
            "model_version",
            "score",
            *feature_cols,
        ),
        *(f"{tick_of('logged_at')} AS tick", "true AS makes_tick"),
    )
    log = PredictionLog(registry.spark, f"{output_dir}/log", rows.schema.toDDL())
    return TickSeries(
        rows,
        output_dir,
        DRIFT_SCHEMA,
        log.append_once,
        lambda ticks, _: recent_drift_at(log, ticks, registry, rules),
    )


def build_performance_series(
    predictions: DataFrame,
    labels: DataFrame,
    output_dir: str,
    window_size: int = PERFORMANCE_WINDOW,
) -> TickSeries:
    """Build a series that evaluates the latest labelled predictions after each five-minute interval with labels."""
    rows = (
        predictions.select(
            "transaction_id",
            "transaction_dt",
            "logged_at",
            "model_version",
            "score",
            "decision",
        )
        .unionByName(
            labels.select("transaction_id", "received_at", "is_fraud"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "*",
            f"{tick_of('coalesce(logged_at, received_at)')} AS tick",
            "logged_at IS NULL AS makes_tick",
        )
    )

    def append_to_log(batch_df: DataFrame, entry_name: str) -> None:
        append_once(batch_df, f"{output_dir}/log", entry_name)

    def compute_metrics(log_df: DataFrame, ticks: Sequence[int]) -> DataFrame:
        return performance_at(
            log_df.where("NOT makes_tick"),
            log_df.where("makes_tick"),
            ticks,
            window_size,
        )

    def summarise(ticks: Sequence[int], lower_bound_dt: int | None) -> DataFrame:
        """Compute metrics from the log's tail, falling back to the full log for windows that the tail cannot fill.

        A full window that starts at or after ``lower_bound_dt`` is exact, because all excluded rows are older.
        """
        log_df = read_log(rows.sparkSession, f"{output_dir}/log", rows.schema)
        if lower_bound_dt is None:
            return compute_metrics(log_df, ticks)
        tail_df = prefilter_by_keys(
            log_df,
            log_df.where(f"transaction_dt >= {lower_bound_dt}")
            .select("transaction_id")
            .distinct(),
        )
        complete_df = materialize(
            compute_metrics(tail_df, ticks).where(f"full_from_dt >= {lower_bound_dt}")
        )
        complete_ticks = {tick for (tick,) in complete_df.select("tick").collect()}
        return complete_df.union(
            compute_metrics(
                log_df, [tick for tick in ticks if tick not in complete_ticks]
            )
        )

    return TickSeries(rows, output_dir, PERFORMANCE_SCHEMA, append_to_log, summarise)
