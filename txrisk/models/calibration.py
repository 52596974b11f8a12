"""Isotonic calibration of raw scores."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import count_at_most, double, let, numeric_array_literal

# Weight of the raw score blended back in as a tie-breaker, so flat segments of the curve preserve the ranking.
RAW_SCORE_WEIGHT = 1e-6

# Knots are inlined in query plans. Their count grows only as roughly the cube root of the labelled row count.
MAX_KNOTS = 100_000


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise-linear calibration curve that is constant outside the range of its knots."""

    knot_x: tuple[float, ...]
    knot_y: tuple[float, ...]

    @classmethod
    def fit(
        cls, scored_df: DataFrame, raw_score_col: str = "raw_score"
    ) -> "Calibration":
        """Fit a least-squares isotonic regression of ``is_fraud`` on ``raw_score_col``.

        Equal scores are aggregated first. MLlib then pools adjacent violators within each score range in parallel
        and merges only the resulting blocks.
        """
        points_df = scored_df.groupBy(F.col(raw_score_col).alias("x")).agg(
            F.avg("is_fraud").alias("y"), F.count("*").alias("n")
        )
        model = IsotonicRegression(featuresCol="x", labelCol="y", weightCol="n").fit(
            points_df
        )
        if not len(model.boundaries):
            raise ValueError("calibration needs at least one labelled row")
        if len(model.boundaries) > MAX_KNOTS:
            raise ValueError(
                f"the calibration has more than {MAX_KNOTS} knots; round the scores first"
            )
        return cls(tuple(model.boundaries.tolist()), tuple(model.predictions.tolist()))

    def fitted(self, raw_score: str) -> str:
        """Return a SQL expression that evaluates the curve at ``raw_score``."""
        xs = numeric_array_literal(self.knot_x)
        ys = numeric_array_literal(self.knot_y)
        num_knots = len(self.knot_x)
        slope = f"({ys}[_k] - {ys}[_k - 1]) / ({xs}[_k] - {xs}[_k - 1])"
        interpolated = f"""CASE _k WHEN 0 THEN {double(self.knot_y[0])} WHEN {num_knots} THEN {double(self.knot_y[-1])}
            ELSE {ys}[_k - 1] + {slope} * ({raw_score} - {xs}[_k - 1]) END"""
        return let("_k", count_at_most(xs, num_knots, raw_score), interpolated)

    def calibrated(self, raw_score: str) -> str:
        """Return a SQL expression for the fraud probability, strictly increasing in ``raw_score``."""
        return f"{self.fitted(raw_score)} * {double(1 - RAW_SCORE_WEIGHT)} + {double(RAW_SCORE_WEIGHT)} * {raw_score}"
