"""Detect training-serving skew by comparing logged values with an offline recomputation.

The input has one row per transaction, with the recomputed ``features`` vector and a struct ``logged``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import is_close
from txrisk.operators.ordered import quantiles_from_counts, cumulative_value_counts
from txrisk.operators.predictions import latest_predictions
from txrisk.session import get_min_task_rows, choose_shuffle_join_hint

# Estimated in-memory size of one prediction's logged values.
_LOGGED_ROW_BYTES = 320


def get_logged_values(log_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``transaction_id`` with the ``columns`` of its latest prediction in a ``logged`` struct."""
    return latest_predictions(log_df, columns).selectExpr(
        "transaction_id", f"struct({', '.join(columns)}) AS logged"
    )


def with_logged_values(
    features_df: DataFrame, log_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join ``features_df`` with the output of :func:`get_logged_values` on ``transaction_id``.

    The log grows with traffic, so a shuffle join hint prevents a broadcast unless its row count is small.
    """
    spark = log_df.sparkSession
    row_count = log_df.count()
    logged_df = get_logged_values(log_df, columns)
    if row_count > get_min_task_rows(spark):
        logged_df = logged_df.hint(
            choose_shuffle_join_hint(spark, row_count * _LOGGED_ROW_BYTES)
        )
    return features_df.join(logged_df, "transaction_id")


def feature_mismatches(
    pairs_df: DataFrame,
    vector_names: Sequence[str],
    compared_features: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count rows, mismatches and mismatches where only one side is null, per group and compared feature."""
    struct_exprs = ", ".join(
        f"struct('{name}' AS feature, features[{vector_names.index(name)}] AS offline, float(logged.{name}) AS online)"
        for name in compared_features
    )
    return (
        pairs_df.selectExpr(*group_cols, f"inline(array({struct_exprs}))")
        .groupBy(*group_cols, "feature")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if(NOT {is_close('offline', 'online')}) AS n_mismatched"),
            F.expr("count_if((offline IS NULL) <> (online IS NULL)) AS n_one_null"),
        )
    )


def score_agreement(scored_pairs_df: DataFrame) -> DataFrame:
    """Return one row with the maximum and p99 absolute score difference and the decision agreement rate."""
    diffs_df = scored_pairs_df.selectExpr(
        "abs(score - logged.score) AS gap", "decision = logged.decision AS agrees"
    )
    return quantiles_from_counts(
        cumulative_value_counts(diffs_df, "gap", agreeing="count_if(agrees)"),
        "gap",
        100,
    ).selectExpr(
        "coalesce(max(n_total), 0) AS n_rows",
        "max(quantile) AS max_score_gap",
        "max(IF(quantile_no = 99, quantile, NULL)) AS p99_score_gap",
        "max(agreeing_total / n_total) AS decision_agreement",
    )
