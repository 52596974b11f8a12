"""Exploratory summaries of labelled payments. All use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.payment import DAY_EXPR, PSEUDO_USER_EXPR
from txrisk.functions.sql import string_array_literal
from txrisk.operators.ordered import (
    quantiles_from_counts,
    percentiles,
    cumulative_value_counts,
)

_COUNT_AND_FRAUD_RATE = ("count(*) AS n_rows", "avg(is_fraud) AS fraud_rate")


def class_balance(payments: DataFrame, scopes: dict[str, str]) -> DataFrame:
    """Compute class counts, never-fraud baseline accuracy and class weights for each named condition in ``scopes``."""
    count_exprs = ", ".join(
        f"struct('{name}' AS scope, count_if(({condition}) AND is_fraud = 0) AS n_legit, "
        f"count_if(({condition}) AND is_fraud = 1) AS n_fraud)"
        for name, condition in scopes.items()
    )
    return (
        payments.selectExpr(f"array({count_exprs}) AS scopes")
        .selectExpr("inline(scopes)")
        .selectExpr(
            "*",
            "try_divide(n_fraud, n_legit + n_fraud) AS fraud_rate",
            "1 - fraud_rate AS never_fraud_accuracy",
            "n_legit / greatest(n_fraud, 1) AS fraud_weight",
            "sqrt(fraud_weight) AS sqrt_fraud_weight",
        )
    )


def daily_volume(payments: DataFrame, rolling_days: int = 7) -> DataFrame:
    """Compute the row count and fraud rate per event day, with a rolling mean rate over days that had payments."""
    rolling_window = f"OVER (ORDER BY day_no ROWS {rolling_days - 1} PRECEDING)"
    rolling_rate = f"IF(count(*) {rolling_window} = {rolling_days}, avg(fraud_rate) {rolling_window}, NULL)"
    return (
        payments.groupBy(F.expr(DAY_EXPR).alias("day_no"))
        .agg(*map(F.expr, _COUNT_AND_FRAUD_RATE))
        .selectExpr("*", f"{rolling_rate} AS rolling_fraud_rate")
    )


def amount_summary(payments: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the amount, per label."""
    amounts = payments.selectExpr("int(is_fraud) AS is_fraud", "transaction_amt AS amt")
    stats = amounts.groupBy("is_fraud").agg(
        F.expr("count(*) AS n_rows"),
        *(
            F.expr(f"{name}(amt) AS {name}_amt")
            for name in ("mean", "std", "min", "max")
        ),
    )
    return stats.join(
        percentiles(amounts, "amt", (25, 50, 75), ["is_fraud"]), "is_fraud"
    ).selectExpr(
        *("is_fraud", "n_rows", "mean_amt", "std_amt", "min_amt"),
        *("p25 AS p25_amt", "p50 AS p50_amt", "p75 AS p75_amt", "max_amt"),
    )


def amount_histogram(payments: DataFrame, bins: int = 80) -> DataFrame:
    """Compute an equal-width density histogram of ``ln(1 + amount)`` per label, over that label's range."""
    log_amounts = payments.selectExpr(
        "int(is_fraud) AS is_fraud", "log1p(transaction_amt) AS x"
    )
    bounds = (
        log_amounts.groupBy("is_fraud")
        .agg(F.expr("min(x) AS smallest"), F.expr("max(x) AS largest"))
        .selectExpr(
            "is_fraud",
            "IF(smallest = largest, smallest - 0.5d, smallest) AS low",
            "IF(smallest = largest, largest + 0.5d, largest) AS high",
            f"(high - low) / {bins} AS width",
        )
    )
    # Floating-point division can be off by one bin at an edge, so correct the index against the reported edges.
    corrected_bin = (
        "guess - int(x < low + guess * width) + int(x >= low + (guess + 1) * width)"
    )
    bin_counts = (
        log_amounts.join(F.broadcast(bounds), "is_fraud")
        .selectExpr("*", "int((x - low) / width) AS guess")
        .groupBy(
            "is_fraud",
            "low",
            "high",
            "width",
            F.expr(f"least({corrected_bin}, {bins - 1})").alias("bin_no"),
        )
        .count()
        .groupBy("is_fraud", "low", "high", "width")
        .agg(
            F.expr("map_from_entries(collect_list((bin_no, count))) AS filled"),
            F.expr("sum(count) AS total"),
        )
    )
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    ).selectExpr(
        "is_fraud",
        "bin_no",
        "low + bin_no * width AS bin_low",
        f"IF(bin_no = {bins - 1}, high, low + (bin_no + 1) * width) AS bin_high",
        "coalesce(filled[bin_no], 0) AS n_rows",
        "n_rows / (total * width) AS density",
    )


def category_risk(
    payments: DataFrame, columns: Sequence[str], top_n: int = 8
) -> DataFrame:
    """Compute the row count and fraud rate of each column's ``top_n`` largest categories; null counts as a category."""
    stack_args = ", ".join(f"'{column}', string({column})" for column in columns)
    rank_expr = "row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category NULLS LAST) AS size_rank"
    return (
        payments.selectExpr(
            "is_fraud",
            f"stack({len(columns)}, {stack_args}) AS (column_name, category)",
        )
        .groupBy("column_name", "category")
        .agg(*map(F.expr, _COUNT_AND_FRAUD_RATE))
        .selectExpr("column_name", rank_expr, "category", "n_rows", "fraud_rate")
        # Spark applies this limit within each task before shuffling by column name.
        .where(f"size_rank <= {top_n}")
    )


def top_category_rates(payments: DataFrame, column: str, top_n: int = 12) -> DataFrame:
    """Return the ``top_n`` most frequent non-null values of a column, ranked by ascending fraud rate."""
    categories = (
        payments.where(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*map(F.expr, _COUNT_AND_FRAUD_RATE))
    )
    top_categories = categories.orderBy(F.desc("n_rows"), column).limit(top_n)
    return top_categories.selectExpr(
        "*", f"row_number() OVER (ORDER BY fraud_rate, {column}) AS rate_rank"
    )


def identity_coverage(payments: DataFrame) -> DataFrame:
    """Compute the share and fraud rate of payments with and without identity data."""
    return (
        payments.groupBy(F.expr("id_01 IS NOT NULL").alias("covered"))
        .agg(*map(F.expr, _COUNT_AND_FRAUD_RATE))
        .selectExpr(
            "covered",
            "n_rows",
            "n_rows / sum(n_rows) OVER () AS row_share",
            "fraud_rate",
        )
    )


def pseudo_user_purity(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Summarize payment counts per pseudo-user, and the single-label share of those with at least ``min_payments``."""
    users = payments.groupBy(F.expr(PSEUDO_USER_EXPR)).agg(
        F.expr("count(*) AS size"), F.expr("min(is_fraud) = max(is_fraud) AS is_pure")
    )
    size_counts = cumulative_value_counts(
        users,
        "size",
        repeat="count_if(size > 1)",
        large=f"count_if(size >= {min_payments})",
        pure=f"count_if(size >= {min_payments} AND is_pure)",
    )
    return quantiles_from_counts(size_counts, "size", 2).selectExpr(
        "coalesce(max(n_total), 0) AS n_uids",
        "max(IF(quantile_no = 1, quantile, NULL)) AS median_size",
        "max(repeat_total / n_total) AS repeat_share",
        "coalesce(max(large_total), 0) AS n_large",
        "max(try_divide(pure_total, large_total)) AS pure_share",
    )


def _count_non_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, the non-null count ``n_filled`` and the total ``n_rows`` per column, in one aggregation."""
    count_exprs = ", ".join(f"count(`{name}`)" for name in df.columns)
    return df.selectExpr(
        "count(*) AS n_rows", f"array({count_exprs}) AS counts"
    ).selectExpr(
        f"inline(arrays_zip({string_array_literal(df.columns)}, counts)) AS (column_name, n_filled)",
        "n_rows",
    )


def null_rates(transactions: DataFrame, identity: DataFrame | None = None) -> DataFrame:
    """Compute the null count and rate of every transaction column, including the joined ``identity`` columns if given.

    The tables are counted separately and matched with a semi join on the id, which avoids a wide join.
    """
    non_null_counts = _count_non_nulls(transactions)
    if identity is not None:
        matched_identity = identity.join(
            transactions, "transaction_id", "left_semi"
        ).drop("transaction_id")
        non_null_counts = non_null_counts.union(_count_non_nulls(matched_identity))
    total_rows = "max(n_rows) OVER ()"
    return non_null_counts.selectExpr(
        "column_name",
        f"{total_rows} - n_filled AS n_null",
        f"try_divide({total_rows} - n_filled, {total_rows}) AS null_rate",
    )


def group_columns_by_null_rate(df: DataFrame) -> DataFrame:
    """Group numbered columns such as ``v7`` by their null percentage, rounded to an integer."""
    return (
        _count_non_nulls(df)
        .groupBy(
            F.expr("int(rint(try_divide(100 * (n_rows - n_filled), n_rows)))").alias(
                "null_percent"
            )
        )
        .agg(
            F.expr("int(count(*)) AS n_columns"),
            F.expr(
                "sort_array(collect_list(int(regexp_extract(column_name, '[0-9]+$', 0)))) AS column_numbers"
            ),
        )
    )
