"""Audit how document filters interact by counting what each removes at every step of every execution order.

The audit depends only on each document's *mask*, the bitmask of the filters it fails. The texts are therefore read
once and aggregated to one row per group (``part``) and mask. Each row is then evaluated against all filter orders
with higher-order SQL functions, and the results are summed element-wise within each group.
"""

from collections.abc import Iterable, Mapping
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import let, string_array_literal

# Each mask expands to n * n! steps, and a group has up to 2^n masks. Six filters produce 276,480 structs per group.
MAX_FILTERS = 6

_WEIGHT_COLUMNS = ("documents", "good", "toxic")
_WORDS_EXPR = r"array_remove(split(text, '[ \\x09-\\x0D]+'), '')"

# A mask's contribution to a step, given whether it passed all earlier steps (`alive`) and `fails` this filter `bit`.
_COUNT_EXPRESSIONS = {
    "kept": "IF(alive AND NOT fails, documents, 0L)",
    "removed": "IF(alive AND fails, documents, 0L)",
    "redundant": "IF(fails AND NOT alive, documents, 0L)",
    "unique_fails": "IF(mask = shiftleft(1, bit), documents, 0L)",
    "good_lost": "IF(alive AND fails, good, 0L)",
    "toxic_lost": "IF(alive AND fails, toxic, 0L)",
}


class Filters(NamedTuple):
    """Each filter's failure condition, keyed by letter, and the letter of the optional exact-duplicate filter."""

    conditions: Mapping[str, Column]
    copies: str = ""

    @property
    def letters(self) -> str:
        """The filter letters in mask bit order."""
        names = [*self.conditions, *self.copies]
        if (
            not 0 < len(names) == len(set(names)) == len("".join(names)) <= MAX_FILTERS
            or len(self.copies) > 1
        ):
            raise ValueError(
                f"an audit takes 1 to {MAX_FILTERS} filters, each named by a letter of its own"
            )
        return "".join(names)


def build_cleaning_filters(
    min_words: int = 200, min_distinct_percent: int = 50, max_capital_percent: int = 3
) -> Filters:
    """Build filters for A: too short, B: too repetitive, C: too much uppercase, D: markup symbols, E: exact duplicate."""
    is_repetitive = (
        f"100L * size(array_distinct(_words)) < {min_distinct_percent}L * size(_words)"
    )
    conditions = {
        "A": f"size({_WORDS_EXPR}) < {min_words}",
        "B": let("_words", _WORDS_EXPR, is_repetitive),
        "C": f"100L * regexp_count(text, '[A-Z]') > {max_capital_percent}L * length(text)",
        "D": "text RLIKE '[#$%&*|]'",
    }
    return Filters(
        {letter: F.expr(condition) for letter, condition in conditions.items()},
        copies="E",
    )


def _sum_weights() -> list[Column]:
    return [F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]


def aggregate_by_mask(
    documents: DataFrame, labels: DataFrame, filters: Filters, group_col: str = "lang"
) -> DataFrame:
    """Count the ``documents`` per ``part`` and ``mask``, and how many of them are labelled ``good`` and ``toxic``."""
    failure_bits = (
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.conditions.values())
    )
    document_masks = documents.withColumn("text", F.coalesce("text", F.lit(""))).select(
        "doc_id",
        F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part"),
        sum(failure_bits, F.lit(0)).alias("mask"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    label_flags = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS is_good"), F.expr("any(toxic = 1) AS is_toxic")
    )
    document_counts = (
        document_masks.groupBy(
            "doc_id", "part", "mask", *(["digest"] if filters.copies else [])
        )
        .agg(F.count("*").alias("documents"))
        .join(label_flags, "doc_id", "left")
        .selectExpr(
            "*",
            "IF(is_good, documents, 0L) AS good",
            "IF(is_toxic, documents, 0L) AS toxic",
        )
    )
    if filters.copies:
        document_counts = _add_duplicate_bit(document_counts, len(filters.conditions))
    return document_counts.groupBy("part", "mask").agg(*_sum_weights())


def _add_duplicate_bit(document_counts: DataFrame, bit: int) -> DataFrame:
    """Split the counts of identical texts into the original (smallest ID) and its duplicates, which get ``bit`` set.

    Duplicates are pre-aggregated before the shuffle, so each window has one row per group and mask at any volume.
    """
    earliest = F.expr(
        f"min(IF(doc_id IS NULL, NULL, struct(doc_id, {', '.join(_WEIGHT_COLUMNS)}))) AS earliest"
    )
    by_digest = document_counts.groupBy(
        "digest", "part", "mask", F.isnull("doc_id").alias("nameless")
    ).agg(earliest, *_sum_weights())
    original_weights = {
        name: f"IF(nameless, {name}, IF(has_original, earliest.{name}, 0L))"
        for name in _WEIGHT_COLUMNS
    }
    originals = _struct(
        ["mask", *(f"{weight} AS {name}" for name, weight in original_weights.items())]
    )
    duplicates = _struct(
        [
            f"mask + {1 << bit} AS mask",
            *(
                f"{name} - {original_weights[name]} AS {name}"
                for name in _WEIGHT_COLUMNS
            ),
        ]
    )
    return (
        by_digest.selectExpr(
            "*",
            "earliest.doc_id = min(earliest.doc_id) OVER (PARTITION BY digest) AS has_original",
        )
        .selectExpr("part", f"inline(array({originals}, {duplicates}))")
        .where("documents > 0")
    )


def _struct(fields: Iterable[str]) -> str:
    return f"struct({', '.join(fields)})"


def evaluate_filter_orders(mask_counts: DataFrame, letters: str) -> DataFrame:
    """Compute the :func:`audit_filters` result from the output of :func:`aggregate_by_mask`."""
    orders = list(permutations(range(len(letters))))
    order_names = string_array_literal(
        "".join(letters[bit] for bit in order) for order in orders
    )

    step_struct = _struct(
        [
            "bit",
            *(
                f"{count_expr} AS {name}"
                for name, count_expr in _COUNT_EXPRESSIONS.items()
            ),
        ]
    )
    next_state = f"struct(alive AND NOT fails AS alive, array_append(walk.steps, {step_struct}) AS steps)"
    update_expr = let(
        "alive", "walk.alive", let("fails", "getbit(mask, bit) = 1", next_state)
    )
    empty_steps = f"CAST(array() AS array<struct<bit int, {', '.join(f'{name} bigint' for name in _COUNT_EXPRESSIONS)}>>)"
    fold_expr = f"aggregate(bits, struct(true AS alive, {empty_steps} AS steps), (walk, bit) -> {update_expr}, walk -> walk.steps)"
    # The array of orders is a constant in the query plan, so it is broadcast to the executors with the task binary.
    mask_steps = mask_counts.withColumn(
        "orders", F.expr(f"from_json('{list(map(list, orders))}', 'array<array<int>>')")
    )
    mask_steps = mask_steps.selectExpr(
        "part", f"flatten(transform(orders, bits -> {fold_expr})) AS steps"
    )

    summed_step = _struct(
        ["a.bit", *(f"a.{name} + b.{name} AS {name}" for name in _COUNT_EXPRESSIONS)]
    )
    merge_expr = f"aggregate(slice(cells, 2, size(cells)), cells[0], (sum, cell) -> zip_with(sum, cell, (a, b) -> {summed_step}))"
    shapley_expr = "aggregate(steps, 0L, (sum, step) -> sum + IF(step.bit = bit, step.removed, 0L))"
    return (
        mask_steps.groupBy("part")
        .agg(F.collect_list("steps").alias("cells"))
        .selectExpr("part", f"{merge_expr} AS steps")
        .selectExpr(
            "*",
            f"transform(sequence(0, {len(letters) - 1}), bit -> {shapley_expr}) AS credits",
        )
        .selectExpr("part", "credits", "posexplode(steps) AS (place, counts)")
        .selectExpr(
            *(
                "part",
                f"{order_names}[int(place div {len(letters)})] AS filter_order",
                f"place % {len(letters)} + 1 AS step",
            ),
            *(f"counts.{name}" for name in _COUNT_EXPRESSIONS),
            "credits[counts.bit] AS shapley",
        )
    )


def audit_filters(
    documents: DataFrame, labels: DataFrame, filters: Filters, group_col: str = "lang"
) -> DataFrame:
    """Return document counts, including zeros, per ``part`` (the ``group_col`` value), ``filter_order`` and ``step``.

    ``kept`` counts the documents that pass the step and ``removed`` those dropped at it; ``good_lost`` and
    ``toxic_lost`` count the removed documents with each label. ``redundant`` counts documents that fail the step's
    filter but were dropped earlier, and ``unique_fails`` those that fail only this filter. ``shapley`` is the
    filter's removals summed over all orders, i.e. its Shapley value times the number of orders.

    Null texts and null group values are treated as empty strings. A condition that evaluates to null passes. A
    duplicate has the same SHA-256 text digest as a smaller ``doc_id`` in any group, so rows tied on the smallest ID
    are all originals, and a row with a null ID neither is nor has a duplicate. Repeated rows are each counted. A
    document has a label if any of its label rows does. Texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    return evaluate_filter_orders(
        aggregate_by_mask(documents, labels, filters, group_col), filters.letters
    )


def rank_orders_by_cost(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the ``cost`` and ``rank`` of each ``filter_order`` within each ``part`` of an audit, cheapest first.

    All orders keep the same documents, but a filter incurs its unit cost (``costs``, keyed by letter) only for the
    documents that reach it. Ties are broken alphabetically. A filter missing from ``costs`` raises an error.
    """
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    cost_map = F.create_map(
        *(F.lit(item) for name, cost in costs.items() for item in (name, float(cost)))
    )
    unit_cost = F.coalesce(
        F.try_element_at(cost_map, letter),
        F.raise_error(F.concat(F.lit("no cost for filter "), letter)),
    )
    total_cost = F.sum(unit_cost * (F.col("kept") + F.col("removed"))).alias("cost")
    rank_expr = (
        "row_number() OVER (PARTITION BY part ORDER BY cost, filter_order) AS rank"
    )
    return (
        audit.groupBy("part", "filter_order").agg(total_cost).selectExpr("*", rank_expr)
    )
