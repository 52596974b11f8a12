"""Split transactions by event time."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import double

# Reference date for displaying event times; corresponds to ``transaction_dt`` = 0.
CLOCK_ORIGIN = "2017-11-30"

_BINS_PER_LOG_UNIT = 256
_BINS_PER_REFINEMENT = 1 << 16


class TimeRank(NamedTuple):
    """An event time and the number of rows strictly before it."""

    dt: int
    rows_before: int


class Timeline:
    """Compute exact order statistics of ``transaction_dt`` without sorting the table.

    A logarithmic histogram (under 12,000 bins for any 64-bit time) locates the bin containing a position.
    Only that bin is refined, until it contains a single distinct time. Every pass uses partial aggregation
    before its shuffle, and later passes push their time range filter down to the scan.
    """

    def __init__(self, rows: DataFrame):
        self._times = rows.selectExpr("bigint(transaction_dt) AS dt")
        self._bins = self._histogram(
            self._times, f"floor(log1p(greatest(dt, 0)) * {_BINS_PER_LOG_UNIT})"
        )
        self.size = int(self._bins[:, 2].sum())

    @staticmethod
    def _histogram(times_df: DataFrame, bin_expr: str) -> np.ndarray:
        """Return one (min time, max time, count) row per bin, sorted by time."""
        counts = (
            times_df.groupBy(F.expr(bin_expr))
            .agg(F.min("dt"), F.max("dt"), F.count("*"))
            .toArrow()
        )
        bins = np.column_stack([column.to_numpy() for column in counts.columns[1:]])
        return bins[bins[:, 0].argsort()]

    def at(self, positions: Sequence[int]) -> list[TimeRank]:
        """Return the event time and its rank for each 0-based position in sorted order."""
        if not all(0 <= position < self.size for position in positions):
            raise ValueError(
                f"cannot cut {self.size} transactions at positions {list(positions)}"
            )
        while True:
            cum_counts = self._bins[:, 2].cumsum()
            bin_indices = cum_counts.searchsorted(positions, side="right")
            coarse_indices = [
                index
                for index in set(bin_indices)
                if self._bins[index, 0] < self._bins[index, 1]
            ]
            if not coarse_indices:
                return [
                    TimeRank(
                        int(self._bins[i, 0]), int(cum_counts[i] - self._bins[i, 2])
                    )
                    for i in bin_indices
                ]
            self._zoom(coarse_indices)

    def _zoom(self, bin_indices: list[int]) -> None:
        ranges = {
            f"dt BETWEEN {low} AND {high}": (low, high)
            for low, high, _ in self._bins[bin_indices].tolist()
        }
        when_clauses = " ".join(
            f"WHEN {predicate} THEN dt - (dt - {low}) % {(high - low) // _BINS_PER_REFINEMENT + 1}"
            for predicate, (low, high) in ranges.items()
        )
        refined_bins = self._histogram(
            self._times.where(" OR ".join(ranges)), f"CASE {when_clauses} END"
        )
        bins = np.concatenate(
            [np.delete(self._bins, bin_indices, axis=0), refined_bins]
        )
        self._bins = bins[bins[:, 0].argsort()]

    def position(self, fraction: float, start: int = 0) -> int:
        """Return the split position at ``fraction`` of the rows from ``start``, clamped so neither side is empty."""
        count = self.size - start
        return start + min(max(int(count * fraction), 1), count - 1)

    def quantile(self, fraction: float) -> int:
        """Return the linearly interpolated quantile, rounded down to a whole second."""
        lower_pos, weight = divmod(
            Fraction(fraction).limit_denominator(1_000_000) * (self.size - 1), 1
        )
        low, high = self.at([lower_pos, min(lower_pos + 1, self.size - 1)])
        return low.dt + int(weight * (high.dt - low.dt))


@dataclass(frozen=True)
class SplitFractions:
    train: float = 0.70
    valid: float = 0.15
    live_of_test: float = 0.50


@dataclass(frozen=True)
class SplitBounds:
    """Start times of the validation, test and live splits, where live is the last part of test.

    Rows with the same event time always fall in the same split.
    """

    valid_start: int
    test_start: int
    live_start: int

    def require_increasing(self) -> None:
        if not self.valid_start < self.test_start < self.live_start:
            raise ValueError(
                f"degenerate split, the bounds must strictly increase: {self}"
            )

    def condition(self, split: str) -> str:
        """Return a pushdown-friendly range predicate for train, valid, test, live or history (all before live)."""
        return {
            "train": f"transaction_dt < {self.valid_start}",
            "valid": f"transaction_dt >= {self.valid_start} AND transaction_dt < {self.test_start}",
            "test": f"transaction_dt >= {self.test_start}",
            "live": f"transaction_dt >= {self.live_start}",
            "history": f"transaction_dt < {self.live_start}",
        }[split]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``split_name`` column with the value train, valid or test."""
        split_expr = f"IF({self.condition('train')}, 'train', IF({self.condition('test')}, 'test', 'valid'))"
        return rows.selectExpr("*", f"{split_expr} AS split_name")


def compute_split_bounds(
    transactions: DataFrame, fractions: SplitFractions = SplitFractions()
) -> SplitBounds:
    """Compute the exact time boundaries that give each split its fraction of the rows."""
    timeline = Timeline(transactions)
    before_live = 1 - fractions.live_of_test
    test_pos = timeline.position(fractions.train + fractions.valid)
    # The live boundary depends on ties at the test boundary; prefetching its likely position usually saves a pass.
    valid, test, _ = timeline.at(
        [
            timeline.position(fractions.train),
            test_pos,
            timeline.position(before_live, test_pos),
        ]
    )
    (live,) = timeline.at([timeline.position(before_live, test.rows_before)])
    return SplitBounds(valid.dt, test.dt, live.dt)


def approximate_bounds(
    transactions: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate the three boundaries with a one-pass quantile sketch and count the exact rows before each."""
    test_q = fractions.train + fractions.valid
    quantiles = {
        "valid_start": fractions.train,
        "test_start": test_q,
        "live_start": 1 - (1 - test_q) * fractions.live_of_test,
    }
    quantiles = {name: round(q, 12) for name, q in quantiles.items()}
    estimates = transactions.approxQuantile(
        "transaction_dt", list(quantiles.values()), rank_error
    )
    bound_times = list(map(int, estimates)) or ["NULL"] * len(quantiles)
    struct_exprs = ", ".join(
        f"struct('{name}' AS bound_name, {double(q)} AS target_share, bigint({dt}) AS bound_dt, "
        f"count_if(transaction_dt < {dt}) AS rows_before)"
        for (name, q), dt in zip(quantiles.items(), bound_times)
    )
    return transactions.selectExpr(f"array({struct_exprs}) AS bounds").selectExpr(
        "inline(bounds)"
    )


def split_summary(transactions: DataFrame, bounds: SplitBounds) -> DataFrame:
    """Return each split's start time, row count, date range and fraud rate. The live split's fraud rate is null."""
    split_names_expr = (
        f"IF({bounds.condition('live')}, array(split_name, 'live'), array(split_name))"
    )
    date_template = (
        f"date_add(DATE '{CLOCK_ORIGIN}', int({{}}(transaction_dt) div 86400))"
    )
    return (
        bounds.assign(transactions.select("transaction_dt", "is_fraud"))
        .selectExpr(
            "transaction_dt", "is_fraud", f"explode({split_names_expr}) AS split_name"
        )
        .groupBy("split_name")
        .agg(
            F.expr("bigint(min(transaction_dt)) AS start_dt"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"{date_template.format('min')} AS first_date"),
            F.expr(f"{date_template.format('max')} AS last_date"),
            F.expr(
                "round(avg(IF(split_name = 'live', NULL, is_fraud)), 5) AS fraud_rate"
            ),
        )
    )
