"""Running totals, ranks and exact quantiles over groups of any size.

A window function sorts each group in a single task. To avoid that, rows are first range-partitioned into
roughly equal sizes; windows run within each range, and the totals of preceding ranges are added as offsets.
Range boundaries are sampled, but they only affect load balancing, never the results.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import count_leading, numeric_array_literal
from txrisk.session import get_max_slices
from txrisk.sources.scratch import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_SAMPLES_PER_RANGE = 32


def _sample_range_bounds(rows: DataFrame, order_by: Sequence[str]) -> pa.Table:
    """Return fewer than ``get_max_slices`` ascending ``order_by`` boundaries, evenly spaced in a bounded sample."""
    fraction = min(
        _SAMPLES_PER_RANGE * get_max_slices(rows.sparkSession) / max(rows.count(), 1),
        1.0,
    )
    sample = rows.selectExpr(*order_by).sample(fraction, seed=0).toArrow()
    num_ranges = min(
        get_max_slices(rows.sparkSession), math.ceil(len(sample) / _SAMPLES_PER_RANGE)
    )
    bound_indices = pa.array(
        [i * len(sample) // num_ranges for i in range(1, num_ranges)], pa.int64()
    )
    return sample.sort_by([(column, "ascending") for column in order_by]).take(
        bound_indices
    )


def with_range_id(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``_range`` id that splits the rows into contiguous, roughly equal-sized ranges of ``order_by``."""
    bounds = _sample_range_bounds(rows, order_by)
    dtypes = dict(rows.dtypes)
    # Use one array per column, because only arrays of plain numbers are constant-folded.
    bound_template = ", ".join(
        f"{numeric_array_literal(bounds[column].to_pylist(), dtypes[column])}[{{0}}]"
        for column in order_by
    )
    range_id = count_leading(
        len(bounds), f"({bound_template}) <= ({', '.join(order_by)})"
    )
    return rows.selectExpr("*", f"coalesce({range_id}, 0) AS _range")


def running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group.

    ``order_by`` lists non-null numeric columns that uniquely identify a row within its group. Each
    column ``c`` in ``sums`` adds ``c_before`` (0 on the first row) and ``c_total``; each column in ``maxima``
    adds ``c_before`` (null on the first row). The input is read three times, so it is checkpointed.
    """
    # Wrapping the key in a struct makes a plain equi-join null-safe, so the window can reuse the join's shuffle.
    group_key = f"struct({', '.join(by)})" if by else "0"
    ranged_df = with_range_id(materialize(rows), order_by).selectExpr(
        "*", f"{group_key} AS _group"
    )
    preceding_window = f"OVER (PARTITION BY _group, _range ORDER BY {', '.join(order_by)} {PRECEDING_ROWS_FRAME})"
    preceding_ranges_window = (
        f"OVER (PARTITION BY _group ORDER BY _range {PRECEDING_ROWS_FRAME})"
    )
    agg_functions = dict.fromkeys(sums, "sum") | dict.fromkeys(maxima, "max")
    # One row per group and range, so each window partition has at most `get_max_slices` rows.
    range_offsets = (
        ranged_df.groupBy("_group", "_range")
        .agg(
            *(
                F.expr(f"{function}({c}) AS {c}")
                for c, function in agg_functions.items()
            )
        )
        .selectExpr(
            *("_group", "_range"),
            *(
                f"{function}({c}) {preceding_ranges_window} AS _carried_{c}"
                for c, function in agg_functions.items()
            ),
            *(f"sum({c}) OVER (PARTITION BY _group) AS {c}_total" for c in sums),
        )
    )
    return ranged_df.join(
        range_offsets.hint("shuffle_hash"), ["_group", "_range"]
    ).selectExpr(
        *rows.columns,
        *(
            f"coalesce(_carried_{c}, 0) + coalesce(sum({c}) {preceding_window}, 0) AS {c}_before"
            for c in sums
        ),
        *(
            f"greatest(_carried_{c}, max({c}) {preceding_window}) AS {c}_before"
            for c in maxima
        ),
        *(f"{c}_total" for c in sums),
    )


def with_rank(
    rows: DataFrame,
    rank_column: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``."""
    running_counts = running_totals(
        rows.withColumn("_one", F.lit(1)), order_by, by, sums=["_one"]
    )
    rank_expr = "_one_total - _one_before" if descending else "_one_before + 1"
    return running_counts.selectExpr(*rows.columns, f"{rank_expr} AS {rank_column}")


def cumulative_value_counts(
    rows: DataFrame, value: str, by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with running totals in ascending order.

    Each row has its count ``n``, the given aggregate ``measures``, their ``_before`` and
    ``_total`` columns, and the next smaller value as ``<value>_before``.
    """
    measures = {"n": "count(*)"} | measures
    aggregates = (
        F.expr(f"{expression} AS {name}") for name, expression in measures.items()
    )
    value_counts = (
        rows.where(f"{value} IS NOT NULL").groupBy(*by, value).agg(*aggregates)
    )
    return running_totals(
        value_counts, [value], by, sums=list(measures), maxima=[value]
    )


def quantiles_from_counts(
    cumulative_counts: DataFrame,
    value: str,
    num_bins: int,
    keep_condition: str = "false",
) -> DataFrame:
    """Compute each group's exact quantiles ``k / num_bins``, for k from 0 to ``num_bins``, from cumulative value counts.

    Quantile k lies at sorted position ``k * (n - 1) / num_bins`` and is interpolated linearly. It is added,
    as ``quantile_no`` and ``quantile``, to the first row whose value is not below it. Positions use integer
    arithmetic, so a quantile that falls on an observation equals that value exactly. Rows without a quantile
    are dropped unless they satisfy ``keep_condition``.
    """
    last_position = "greatest(n_total - 1, 1)"
    first_no = (
        f"IF(n_before = 0, 0, (n_before - 1) * {num_bins} div {last_position} + 1)"
    )
    last_no = f"IF(n_total = 1, {num_bins}, (n_before + n - 1) * {num_bins} div {last_position})"
    scaled_offset = f"(quantile_no * (n_total - 1) - (n_before - 1) * {num_bins})"
    interpolated = f"{value}_before + (double({value}) - {value}_before) * ({scaled_offset} / {num_bins})"
    quantile_numbers = (
        f"IF({first_no} <= {last_no}, sequence({first_no}, {last_no}), NULL)"
    )
    return (
        cumulative_counts.where(f"{first_no} <= {last_no} OR {keep_condition}")
        .withColumn("quantile_no", F.expr(f"explode_outer({quantile_numbers})"))
        .withColumn(
            "quantile",
            F.expr(
                f"IF({scaled_offset} < {num_bins}, {interpolated}, double({value}))"
            ),
        )
    )


def percentiles(
    rows: DataFrame, value: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per group, as columns ``p50``, ``p95`` and so on."""
    step = math.gcd(100, *percents)
    quantiles = quantiles_from_counts(
        cumulative_value_counts(rows, value, by), value, 100 // step
    )
    percentile_exprs = (
        F.expr(f"max(IF(quantile_no = {p // step}, quantile, NULL)) AS p{p}")
        for p in percents
    )
    return quantiles.groupBy(*by).agg(*percentile_exprs)
