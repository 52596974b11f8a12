"""Sample a corpus to target proportions by iterative proportional fitting (Deming and Stephan, 1940).

Token counts are aggregated per cell, a combination of source, language and topic. Raking fits one factor per value
of each dimension so that the sample matches the target token marginals. A document's sampling probability is the
product of its three factors, capped at 1, and a deterministic hash decides whether it is sampled.

If the measured size of the cell table is within the broadcast threshold, it is raked in memory and no documents are
shuffled. Larger tables are raked in Spark, with the same result, and only documents in rare cells need a shuffle join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import double, string_array_literal, uniform
from txrisk.llm.raking import MAX_SWEEPS, flatten, flatten_table, rake, rake_table
from txrisk.llm.tasks import temp_column_name
from txrisk.session import get_broadcast_threshold, create_df_from_tuples
from txrisk.sources.scratch import Scratch, materialize_as_parquet

_MARGINAL_SCHEMA = "value string, wanted double"
_CELL_BYTES_EXPR = "aggregate(names, 96L, (bytes, name) -> bytes + 16 + coalesce(octet_length(name), 0))"


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling ``token_share`` of all tokens, with ``targets[dimension][value]`` as relative weights.

    Values are compared as strings, and a value missing from a dimension's targets gets zero weight. A dimension
    without targets is smoothed: its proportions are raised to ``exponent`` within each combination of the dimensions
    already resolved. This keeps the marginals consistent even when, for example, topic correlates with language.
    """

    dimensions: Sequence[str] = ("source", "lang", "topic")
    targets: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    token_share: float = 0.5
    exponent: float = 0.7
    max_sweeps: int = MAX_SWEEPS
    seed: int = 0

    def targeted_tokens(
        self, total_tokens: float
    ) -> dict[int, dict[str | None, float]]:
        """Return the target token count per value, keyed by the index of each dimension that has targets."""
        target_tokens = {}
        for dim_idx, dimension in enumerate(self.dimensions):
            if (weights := self.targets.get(dimension)) is not None:
                tokens_per_weight = (
                    self.token_share * total_tokens / (sum(weights.values()) or 1)
                )
                target_tokens[dim_idx] = {
                    value: tokens_per_weight * weight
                    for value, weight in weights.items()
                }
        return target_tokens


@dataclass(frozen=True)
class Calibration:
    """The fitted ``cells`` with their ``names``, ``tokens`` and ``probability``, and the target ``marginals``.

    Cells with more than ``rare_up_to`` documents are few enough to be broadcast.
    """

    mixture: Mixture
    cells: DataFrame
    marginals: DataFrame
    rare_up_to: int

    def report(self) -> DataFrame:
        """Return available, wanted and expected tokens per value. The last two differ only for infeasible targets."""
        fitted_marginals = (
            self.cells.selectExpr("*", "posexplode(names) AS (place, value)")
            .groupBy("place", "value")
            .agg(
                F.sum("tokens").alias("available"),
                F.expr("sum(tokens * probability) AS expected"),
            )
        )
        dimension = F.expr(
            f"{string_array_literal(self.mixture.dimensions)}[place] AS dimension"
        )
        agg_exprs = (
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("available", "wanted", "expected")
        )
        return (
            fitted_marginals.unionByName(self.marginals, allowMissingColumns=True)
            .groupBy(dimension, "value")
            .agg(*agg_exprs)
        )

    def sample(self, documents: DataFrame) -> DataFrame:
        """Add the sampling ``probability`` and a ``kept`` flag that marks the sampled documents."""
        uniform_expr = uniform(
            "coalesce(doc_id, xxhash64(text))", self.mixture.seed, draw=1
        )
        return self.with_probability(documents).withColumn(
            "kept", F.expr(f"{uniform_expr} < probability")
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of each row's cell, or 0 for a cell that was not seen during calibration."""
        cell_col = temp_column_name()
        prob_col = temp_column_name()
        cells = self.cells.select(
            F.col("names").alias(cell_col),
            F.col("probability").alias(prob_col),
            "documents",
        )
        join_condition = _names(self.mixture.dimensions) == F.col(cell_col)
        is_common = F.col("documents") > self.rare_up_to
        joined = df.join(
            F.broadcast(cells.where(is_common).drop("documents")),
            join_condition,
            "left",
        )
        if self.rare_up_to:
            rare = (
                joined.where(F.isnull(prob_col))
                .drop(cell_col, prob_col)
                .join(cells.drop("documents"), join_condition, "left")
            )
            joined = joined.where(F.isnotnull(prob_col)).union(rare)
        return joined.withColumn("probability", F.coalesce(prob_col, F.lit(0.0))).drop(
            cell_col, prob_col
        )


def _names(dimensions: Sequence[str]) -> Column:
    return F.array(*(F.col(dimension).cast("string") for dimension in dimensions))


def _rake_in_memory(
    cells: DataFrame, mixture: Mixture, target_tokens: dict[int, dict]
) -> tuple[DataFrame, DataFrame]:
    spark = cells.sparkSession
    table = cells.toArrow()
    dim_indices = range(len(mixture.dimensions))
    encoded_dims = [
        pc.list_element(table["names"], dim_idx)
        .combine_chunks()
        .dictionary_encode("encode")
        for dim_idx in dim_indices
    ]
    values = [dim.dictionary.to_pylist() for dim in encoded_dims]
    codes = [dim.indices.to_numpy() for dim in encoded_dims]
    tokens = table["tokens"].to_numpy()
    marginals = dict(target_tokens)

    def fit_probabilities(fit_indices: Sequence[int]) -> np.ndarray:
        targets = [
            np.array([marginals[dim_idx].get(value, 0.0) for value in values[dim_idx]])
            for dim_idx in fit_indices
        ]
        return rake(
            tokens,
            [codes[dim_idx] for dim_idx in fit_indices],
            targets,
            mixture.max_sweeps,
        )

    expected_tokens = tokens * (
        fit_probabilities(list(target_tokens)) if target_tokens else mixture.token_share
    )
    for dim_idx in (dim_idx for dim_idx in dim_indices if dim_idx not in target_tokens):
        expected_tokens = flatten(
            expected_tokens,
            [codes[resolved_idx] for resolved_idx in marginals],
            codes[dim_idx],
            mixture.exponent,
        )
        marginals[dim_idx] = dict(
            zip(values[dim_idx], np.bincount(codes[dim_idx], expected_tokens).tolist())
        )
    marginal_rows = (
        (dim_idx, *item)
        for dim_idx in dim_indices
        for item in marginals[dim_idx].items()
    )
    with_probability = table.append_column(
        "probability", pa.array(fit_probabilities(dim_indices), pa.float64())
    )
    return spark.createDataFrame(with_probability), create_df_from_tuples(
        spark, marginal_rows, f"place int, {_MARGINAL_SCHEMA}"
    )


def _rake_distributed(
    cells: DataFrame, mixture: Mixture, target_tokens: dict[int, dict], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    spark = cells.sparkSession
    dim_indices = range(len(mixture.dimensions))
    marginals = {
        dim_idx: create_df_from_tuples(spark, targets.items(), _MARGINAL_SCHEMA)
        for dim_idx, targets in target_tokens.items()
    }
    if target_tokens:
        expected_df = rake_table(cells, marginals, mixture.max_sweeps, scratch)
    else:
        expected_df = cells.selectExpr(
            "*", f"{double(mixture.token_share)} AS probability"
        )
    expected_df = expected_df.selectExpr("names", "tokens * probability AS drawn")
    for dim_idx in (dim_idx for dim_idx in dim_indices if dim_idx not in target_tokens):
        expected_df = flatten_table(
            expected_df, list(marginals), dim_idx, mixture.exponent, scratch
        )
        totals = expected_df.groupBy(F.expr(f"names[{dim_idx}] AS value")).agg(
            F.sum("drawn").alias("wanted")
        )
        marginals[dim_idx] = scratch.table(totals, "marginals")
    raked_df = rake_table(
        cells,
        {dim_idx: marginals[dim_idx] for dim_idx in dim_indices},
        mixture.max_sweeps,
        scratch,
    )
    marginals_df = reduce(
        DataFrame.union,
        (
            marginals[dim_idx].selectExpr(f"{dim_idx} AS place", "*")
            for dim_idx in dim_indices
        ),
    )
    return materialize_as_parquet(raked_df, "cells"), materialize_as_parquet(
        marginals_df, "marginals"
    )


def calibrate(documents: DataFrame, mixture: Mixture = Mixture()) -> Calibration:
    """Sum ``n_tokens`` per cell and rake the totals to the mixture. Logs a warning if the targets are not met."""
    spark = documents.sparkSession
    by_cell = documents.groupBy(_names(mixture.dimensions).alias("names"))
    agg_exprs = F.expr("double(sum(greatest(n_tokens, 0))) AS tokens"), F.expr(
        "count(*) AS documents"
    )
    with Scratch(spark) as scratch:
        cells = scratch.table(by_cell.agg(*agg_exprs), "cells")
        totals = cells.selectExpr(
            "sum(tokens)",
            "sum(documents)",
            f"sum({_CELL_BYTES_EXPR})",
            f"max({_CELL_BYTES_EXPR})",
        )
        total_tokens, num_documents, total_bytes, max_cell_bytes = (
            total or 0 for total in totals.first()
        )
        target_tokens = mixture.targeted_tokens(total_tokens)
        if total_bytes <= get_broadcast_threshold(spark):
            return Calibration(
                mixture, *_rake_in_memory(cells, mixture, target_tokens), rare_up_to=0
            )
        rare_up_to = (
            num_documents * max_cell_bytes // max(get_broadcast_threshold(spark), 1)
        )
        return Calibration(
            mixture,
            *_rake_distributed(cells, mixture, target_tokens, scratch),
            rare_up_to,
        )


def mix_sources(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Add ``probability`` and ``kept`` to documents that have ``n_tokens`` and the mixture's dimension columns.

    - Null is treated as a regular dimension value. Null or negative token counts are treated as 0; such documents,
      and those with empty text, are sampled at their cell's rate. Documents are weighted by token count.
    - Sampling hashes the id, or the text if the id is null, so duplicate rows are kept or dropped together.
    - A value with fewer tokens than its target is sampled in full. Tied values get equal shares.
    - Empty input gives an empty result. Other columns pass through; existing ``probability`` and ``kept`` columns
      are overwritten.
    """
    return calibrate(documents, mixture).sample(documents)
