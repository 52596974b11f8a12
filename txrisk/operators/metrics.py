"""Exact ranking and calibration metrics at any scale.

All metrics are derived from *cumulative score counts*: one row per group and distinct score, with
running totals. Tied scores are therefore always handled together, and one pass covers multiple models.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import MONEY_TYPE
from txrisk.operators.ordered import quantiles_from_counts, cumulative_value_counts

# Confusion matrix terms, using each row's score as the threshold.
_FLAGGED = "(n_total - n_before)"
_TRUE_POSITIVES = "(frauds_total - frauds_before)"
_FALSE_POSITIVES = f"({_FLAGGED} - {_TRUE_POSITIVES})"
_LEGITIMATE = "(n_total - frauds_total)"
_PRECISION = f"({_TRUE_POSITIVES} / {_FLAGGED})"
_CLIP_TEMPLATE = "least(greatest({0}, 0d), 1d)"

FRAUD_COUNT = "count_if(is_fraud = 1)"
FRAUD_AMOUNT = (
    f"coalesce(sum(IF(is_fraud = 1, CAST(transaction_amt AS {MONEY_TYPE}), NULL)), 0)"
)

# Aggregate expressions over cumulative score counts.
HAS_BOTH_CLASSES = "(sum(frauds) > 0 AND sum(frauds) < sum(n))"
AVERAGE_PRECISION = f"coalesce(try_divide(sum(frauds * {_PRECISION}), sum(frauds)), 0d)"
ROC_AUC = f"try_divide(sum((n - frauds) * ({_TRUE_POSITIVES} - frauds / 2)), double(sum(frauds)) * sum(n - frauds))"


def get_score_columns(scores: DataFrame) -> list[str]:
    return [name for name in scores.columns if name.startswith("score_")]


def unpivot_model_scores(scores: DataFrame) -> DataFrame:
    """Unpivot the ``score_<model>`` columns into rows of ``model_name`` and ``score``."""
    score_columns = get_score_columns(scores)
    stack_args = ", ".join(f"'{name}', double({name})" for name in score_columns)
    other_columns = [name for name in scores.columns if name not in score_columns]
    return scores.selectExpr(
        *other_columns,
        f"stack({len(score_columns)}, {stack_args}) AS (model_name, score)",
    )


def cumulative_score_counts(
    scored_df: DataFrame, by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Compute cumulative counts per ``score``, including ``frauds`` and, if amounts are present, ``fraud_amt``."""
    if "transaction_amt" in scored_df.columns:
        measures["fraud_amt"] = FRAUD_AMOUNT
    return cumulative_value_counts(
        scored_df, "score", by, frauds=FRAUD_COUNT, **measures
    )


def score_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every point of the precision-recall and ROC curves, numbered from the highest threshold."""
    return cumulative_score_counts(
        scored_df.select(*by, "score", "is_fraud"), by, steps="max(1)"
    ).selectExpr(
        *by,
        "steps_total - steps_before AS point_no",
        "score AS threshold",
        f"{_TRUE_POSITIVES} AS tp",
        f"{_FALSE_POSITIVES} AS fp",
        f"{_PRECISION} AS precision",
        "try_divide(tp, frauds_total) AS recall",
        f"try_divide(fp, {_LEGITIMATE}) AS fpr",
    )


def ranking_metrics(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute average precision, ROC-AUC and two operating points (null for single-class groups), and the Brier score."""
    recall_at_low_fpr = f"IF(100 * {_FALSE_POSITIVES} <= {_LEGITIMATE}, try_divide({_TRUE_POSITIVES}, frauds_total), 0d)"
    metric_exprs = {
        "pr_auc": AVERAGE_PRECISION,
        "roc_auc": ROC_AUC,
        "recall_at_1pct_fpr": f"max({recall_at_low_fpr})",
        "precision_at_80pct_recall": f"max(IF(5 * {_TRUE_POSITIVES} >= 4 * frauds_total, {_PRECISION}, 0d))",
    }
    clipped_score = _CLIP_TEMPLATE.format("score")
    return score_counts.groupBy(*by).agg(
        *(
            F.expr(f"IF({HAS_BOTH_CLASSES}, {expression}, NULL) AS {name}")
            for name, expression in metric_exprs.items()
        ),
        F.expr(
            f"sum(frauds * pow(1 - {clipped_score}, 2) + (n - frauds) * pow({clipped_score}, 2)) / sum(n) AS brier"
        ),
    )


def reliability_curve(score_counts: DataFrame, bins: int = 10) -> DataFrame:
    """Compute mean score and fraud rate per model and quantile bin; duplicate edges are merged and ties share a bin."""
    clipped_df = score_counts.withColumns(
        {
            name: F.expr(_CLIP_TEMPLATE.format(name))
            for name in ("score", "score_before")
        }
    )
    # At most bins + 1 edges per model, so this is safe to broadcast.
    edges = (
        quantiles_from_counts(clipped_df, "score", bins)
        .groupBy("model_name")
        .agg(F.expr("collect_set(quantile) AS edges"))
    )
    bin_no = "greatest(least(size(filter(edges, edge -> edge <= score)), size(edges) - 1) - 1, 0)"
    return (
        clipped_df.join(F.broadcast(edges), "model_name")
        .groupBy("model_name", F.expr(bin_no).alias("bin_no"))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n * score) / sum(n) AS mean_score"),
            F.expr("sum(frauds) / sum(n) AS fraud_rate"),
        )
    )
