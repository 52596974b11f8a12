"""Windowed aggregations for the service's dashboards.

The stream aggregates rows into short tumbling windows (panes) and upserts those that changed. Sliding windows
and percentiles are derived from the panes at read time, so each row is aggregated once even when windows overlap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.sql import numeric_array_literal
from txrisk.operators.feeds import check_requests
from txrisk.streaming.runner import start_foreach_batch
from txrisk.streaming.upsert import LastWriteWinsTable

# Upper bounds of the histogram buckets.
BUCKETS = {
    "score": (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9, 1.0),
    "latency_ms": (2, 5, 10, 15, 20, 30, 50, 75, 100, 250, 500, 1000),
}
PERCENTILES = (50, 90, 95, 99)

_DECISIONS = ("approve", "review", "block")


@dataclass(frozen=True)
class Panel:
    """Defines the aggregates per ``pane`` interval of the timestamp column ``stamp`` and their read-time transform."""

    stamp: str
    pane: str
    counters: Sequence[str]
    present: Callable[[DataFrame], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] | None = None


class Dashboard:
    """Computes one panel over a stream and stores its panes in ``table_dir``.

    By default late rows are always counted, and the state grows by one small row per pane. A ``max_delay``
    such as ``"7 days"`` sets a watermark, which evicts older panes from state and drops rows that arrive too late.
    """

    def __init__(
        self,
        panel: Panel,
        rows: DataFrame,
        table_dir: str,
        max_delay: str | None = None,
    ):
        rows = panel.prepare(rows) if panel.prepare else rows
        rows = rows.withWatermark(panel.stamp, max_delay) if max_delay else rows
        aggregated_df = rows.groupBy(F.window(panel.stamp, panel.pane)).agg(
            *map(F.expr, panel.counters)
        )
        self._panes = aggregated_df.selectExpr(
            "window.start AS window_start", "* EXCEPT (window)"
        )
        self._table = LastWriteWinsTable(
            rows.sparkSession, table_dir, self._panes.schema, "window_start"
        )
        self._present = panel.present

    def start(
        self, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            self._panes,
            self._table.upsert,
            checkpoint,
            trigger_interval,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        return self._present(self._table.read())


def serving_events(predictions: DataFrame, reloads: DataFrame) -> DataFrame:
    """Union predictions with reload attempts and their ``status`` to form the input of :data:`MODEL_RELOADS`."""
    reload_attempts = reloads.selectExpr(
        "reloaded_at AS logged_at", "model_version", "status"
    )
    return predictions.select("logged_at", "model_version").unionByName(
        reload_attempts, allowMissingColumns=True
    )


def _aggregate_sliding_windows(
    panes: DataFrame,
    window_duration: str,
    slide_duration: str,
    agg_exprs: Sequence[str],
) -> DataFrame:
    windowed_df = panes.groupBy(
        F.window("window_start", window_duration, slide_duration)
    ).agg(*map(F.expr, agg_exprs))
    return windowed_df.selectExpr("window.start AS window_start", "* EXCEPT (window)")


def _compute_decision_rates(panes: DataFrame) -> DataFrame:
    count_columns = [f"n_{name}" for name in _DECISIONS]
    versions_sql = "sort_array(array_distinct(flatten(collect_list(model_versions)))) AS model_versions"
    total_sql = f"({' + '.join(count_columns)})"
    return _aggregate_sliding_windows(
        panes,
        "60 seconds",
        "5 seconds",
        [*(f"sum({c}) AS {c}" for c in count_columns), versions_sql],
    ).selectExpr(
        "window_start",
        *count_columns,
        f"{total_sql} / 60 AS rows_per_second",
        f"n_review / {total_sql} AS review_share",
        f"n_block / {total_sql} AS block_share",
        f"(n_review + n_block) / {total_sql} AS flag_share",
        "model_versions",
    )


def _compute_label_rate(panes: DataFrame) -> DataFrame:
    windowed_df = _aggregate_sliding_windows(
        panes,
        "5 minutes",
        "1 minute",
        ["sum(n_labels) AS n_labels", "sum(n_frauds) AS n_frauds"],
    )
    return windowed_df.selectExpr("*", "n_frauds / n_labels AS fraud_share")


def _compute_error_rates(panes: DataFrame) -> DataFrame:
    return panes.selectExpr("*", "n_invalid / 60 AS errors_per_second")


def _build_cumulative_counts_sql(metric: str) -> str:
    return f"array({', '.join(f'count_if({metric} <= {bound}d)' for bound in BUCKETS[metric])}) AS {metric}_counts"


def _compute_score_histogram(panes: DataFrame) -> DataFrame:
    return panes.selectExpr(
        "window_start", "posexplode(score_counts) AS (place, n_at_most)"
    ).selectExpr(
        "window_start",
        "place + 1 AS bucket_no",
        f"{numeric_array_literal(BUCKETS['score'])}[place] AS upper_bound",
        "n_at_most",
    )


def _estimate_bucket_quantiles(panes: DataFrame) -> DataFrame:
    """Estimate percentiles by linear interpolation within histogram buckets, capped at the last upper bound."""

    def build_percentile_sql(percentile: int) -> str:
        lower_index = (
            f"(size(filter(counts, seen -> 100 * seen < {percentile} * n_rows)) - 1)"
        )
        fraction = f"({percentile} * n_rows / 100 - counts[{lower_index}]) / (get(counts, {lower_index} + 1) - counts[{lower_index}])"
        return f"bounds[{lower_index}] + coalesce((get(bounds, {lower_index} + 1) - bounds[{lower_index}]) * {fraction}, 0) AS p{percentile}"

    metric_structs = ", ".join(
        f"struct('{name}' AS metric, {name}_mean AS mean_value, {numeric_array_literal([0, *bounds])} AS bounds, "
        f"array_prepend({name}_counts, 0L) AS counts)"
        for name, bounds in BUCKETS.items()
    )
    return panes.selectExpr(
        "window_start", "n_rows", f"inline(array({metric_structs}))"
    ).selectExpr(
        "window_start",
        "metric",
        "n_rows",
        "mean_value",
        *map(build_percentile_sql, PERCENTILES),
    )


DECISION_RATES = Panel(
    "logged_at",
    "5 seconds",
    (
        *(f"count_if(decision = '{d}') AS n_{d}" for d in _DECISIONS),
        "collect_set(model_version) AS model_versions",
    ),
    _compute_decision_rates,
)
LABEL_RATE = Panel(
    "received_at",
    "1 minute",
    ("count(*) AS n_labels", "count_if(is_fraud = 1) AS n_frauds"),
    _compute_label_rate,
)
ERROR_RATES = Panel(
    "received_at",
    "1 minute",
    (
        "count(*) AS n_requests",
        "count_if(size(errors) > 0) AS n_invalid",
        "count_if(array_contains(errors.error_type, 'unreadable')) AS n_unreadable",
    ),
    _compute_error_rates,
    prepare=check_requests,
)
MODEL_RELOADS = Panel(
    "logged_at",
    "1 minute",
    (
        "count_if(status IS NULL) AS n_scored",
        "sort_array(collect_set(IF(status IS NULL, model_version, NULL))) AS model_versions",
        *(
            f"count_if(status = '{status}') AS reloads_{status}"
            for status in ("ok", "failed")
        ),
    ),
    lambda panes: panes,
)
SCORE_HISTOGRAM = Panel(
    "logged_at",
    "5 minutes",
    (_build_cumulative_counts_sql("score"),),
    _compute_score_histogram,
)
BUCKET_QUANTILES = Panel(
    "logged_at",
    "1 minute",
    (
        "count(*) AS n_rows",
        *map(_build_cumulative_counts_sql, BUCKETS),
        *(f"avg({name}) AS {name}_mean" for name in BUCKETS),
    ),
    _estimate_bucket_quantiles,
)
