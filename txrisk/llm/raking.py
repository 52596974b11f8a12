"""Raking (iterative proportional fitting), with in-memory and distributed implementations.

Each cell has a ``tokens`` count and one value per dimension. Its sampling probability is the product of its values'
scaling factors, capped at 1. The cells are fixed; each step updates the factors of one dimension. Both implementations
use the same updates and stopping criterion, so they produce the same probabilities.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import double
from txrisk.sources.scratch import Scratch

logger = logging.getLogger(__name__)

MAX_SWEEPS = 10_000

_MAX_SCALING_FACTOR = 1e9
_TOLERANCE = 1e-8


def _run_sweeps(
    update_factors: Callable[[int], Sequence[float]],
    dims: Sequence[int],
    total_tokens: float,
    max_sweeps: int,
) -> None:
    """Update dimensions in reverse order until the marginals converge or stall, and warn if the targets are not met.

    ``update_factors`` returns a dimension's marginal error and the change since the previous sweep, both in tokens.
    """
    for sweep in range(1, max_sweeps + 1):
        error, delta = np.sum([update_factors(dim) for dim in reversed(dims)], axis=0)
        if min(error, 100 * delta) <= _TOLERANCE * total_tokens:
            break
    if error > _TOLERANCE * total_tokens:
        logger.warning(
            "after %d sweeps the marginals are missed by %.3g of all tokens",
            sweep,
            error / total_tokens,
        )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(np.shape(numerator)), where=denominator > 0
    )


def rake(
    tokens: np.ndarray,
    codes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    max_sweeps: int = MAX_SWEEPS,
) -> np.ndarray:
    """Return per-cell sampling probabilities whose expected token counts match the marginal ``targets``.

    If the targets conflict or exceed the available tokens, earlier dimensions take priority.
    """
    factors = [np.ones(len(totals)) for totals in targets]
    marginals = [0.0] * len(targets)

    def compute_probabilities() -> np.ndarray:
        return np.minimum(
            math.prod(factor[code] for factor, code in zip(factors, codes)), 1
        )

    def update_factors(dim: int) -> tuple[float, float]:
        previous, marginals[dim] = marginals[dim], np.bincount(
            codes[dim], tokens * compute_probabilities(), len(targets[dim])
        )
        factors[dim] = np.minimum(
            factors[dim] * _safe_divide(targets[dim], marginals[dim]),
            _MAX_SCALING_FACTOR,
        )
        return (
            np.abs(targets[dim] - marginals[dim]).sum(),
            np.abs(marginals[dim] - previous).sum(),
        )

    _run_sweeps(update_factors, range(len(targets)), tokens.sum(), max_sweeps)
    return compute_probabilities()


def flatten(
    tokens: np.ndarray,
    fixed_codes: Sequence[np.ndarray],
    codes: np.ndarray,
    exponent: float,
) -> np.ndarray:
    """Rescale cell token counts by raising a dimension's shares to ``exponent`` within each ``fixed_codes`` group."""
    group_ids = np.unique(
        np.vstack([*fixed_codes, 0 * codes]), axis=1, return_inverse=True
    )[1]
    subgroup_ids = np.unique(
        np.vstack([group_ids, codes]), axis=1, return_inverse=True
    )[1]
    flattened = _safe_divide(
        tokens, np.bincount(subgroup_ids, tokens)[subgroup_ids] ** (1 - exponent)
    )
    return (
        flattened
        * _safe_divide(
            np.bincount(group_ids, tokens), np.bincount(group_ids, flattened)
        )[group_ids]
    )


def rake_table(
    cells: DataFrame,
    targets: Mapping[int, DataFrame],
    max_sweeps: int,
    scratch: Scratch,
) -> DataFrame:
    """Run :func:`rake` on a DataFrame of cells, with dimension values in ``names``, and add a ``probability`` column.

    ``targets`` maps a dimension index to the target tokens (``wanted``) per ``value``. Omitted values get no tokens.
    """
    factors = {
        dim: totals.selectExpr("*", "1d AS factor", "0d AS reached")
        for dim, totals in targets.items()
    }

    def with_probability() -> DataFrame:
        df = cells.withColumn("probability", F.lit(1.0))
        for dim, dim_factors in factors.items():
            df = df.join(
                dim_factors.select("value", "factor"),
                F.expr(f"names[{dim}] <=> value"),
                "left",
            )
            df = df.selectExpr(
                *cells.columns, "probability * coalesce(factor, 0) AS probability"
            )
        return df.withColumn("probability", F.expr("least(probability, 1d)"))

    def update_factors(dim: int) -> Sequence[float]:
        by_value = with_probability().groupBy(F.expr(f"names[{dim}] AS name"))
        marginals = by_value.agg(F.expr("sum(tokens * probability) AS n"))
        updated = (
            factors[dim]
            .join(marginals, F.expr("value <=> name"), "left")
            .selectExpr(
                *(
                    "value",
                    "wanted",
                    f"least(factor * coalesce(try_divide(wanted, n), 0), {_MAX_SCALING_FACTOR}d) AS factor",
                ),
                *(
                    "coalesce(n, 0) AS reached",
                    "abs(coalesce(n, 0) - reached) AS moved",
                ),
            )
        )
        factors[dim] = scratch.table(updated, "factors")
        return (
            factors[dim]
            .selectExpr("sum(abs(wanted - reached))", "sum(moved)")
            .fillna(0)
            .first()
        )

    _run_sweeps(
        update_factors, list(targets), cells.agg(F.sum("tokens")).first()[0], max_sweeps
    )
    return with_probability()


def flatten_table(
    cells: DataFrame,
    fixed_dims: Sequence[int],
    dim: int,
    exponent: float,
    scratch: Scratch,
) -> DataFrame:
    """Apply :func:`flatten` to the ``drawn`` column, with dimensions given as indices into ``names``."""

    def scale_by_group(
        df: DataFrame, group_dims: list[int], factor_expr: str
    ) -> DataFrame:
        keyed = df.withColumn(
            "agreed", F.filter("names", lambda _, index: index.isin(group_dims))
        )
        group_factors = scratch.table(
            keyed.groupBy("agreed").agg(
                F.expr(f"coalesce({factor_expr}, 0) AS factor")
            ),
            "factors",
        )
        return (
            keyed.join(group_factors, "agreed")
            .withColumn("drawn", F.expr("drawn * factor"))
            .select(df.columns)
        )

    power_expr = f"pow(nullif(sum(drawn), 0), {double(exponent - 1)})"
    flattened = scale_by_group(
        cells.withColumn("before", F.col("drawn")), [*fixed_dims, dim], power_expr
    )
    return scratch.table(
        scale_by_group(
            flattened, [*fixed_dims], "try_divide(sum(before), sum(drawn))"
        ).drop("before"),
        "cells",
    )
