"""Frequency and target encoding of categorical columns.

Encoders are stored as DataFrames because the cardinality of a column such as the card grows with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.payment import category_key
from txrisk.functions.sql import double, without_codegen
from txrisk.operators.hot_keys import salted_left_join
from txrisk.schema import ENCODED_FEATURES
from txrisk.session import get_broadcast_threshold
from txrisk.sources.scratch import materialize

SMOOTHING = 100
FOLDS = 5
NO_FOLD = -1

_ENTRY_OVERHEAD_BYTES = 80
_SOURCE_COLUMN_EXPR = "regexp_replace(feature, '_(freq|te)$', '')"


def source_column(feature: str) -> str:
    """Return the raw column that a mapped or encoded feature derives from, e.g. ``card1`` for ``card1_te``."""
    return feature.rpartition("_")[0]


def is_encoded(feature: str) -> bool:
    return feature.endswith(("_freq", "_te"))


def fold_expr(seed: int = 42) -> str:
    """Return SQL that hashes each transaction to a deterministic fold, independent of its label."""
    return f"int(pmod(xxhash64(bigint(transaction_id), {seed}, 'fold'), {FOLDS}))"


def _encoded_value_expr(feature: str) -> str:
    """Return SQL that selects the feature's frequency or target encoding, with a default for unseen categories."""
    index, default = (1, "_prior") if feature.endswith("_te") else (0, "0d")
    return f"coalesce(_codes_{source_column(feature)}[{index}], {default}) AS {feature}"


@dataclass(frozen=True)
class Encoders:
    """A lookup table of ``(feature, category_key, encoded)`` and the prior fraud rate for unseen categories.

    One table can hold several sets of encoders, such as one per fold or per model version. ``scope`` then names
    the extra join key that selects the set, present in both the table and the input, and ``prior`` may also name
    a column. When one query plan applies several tables, each is limited to its ``budget_share`` of the
    broadcast threshold.
    """

    table: DataFrame
    prior: float | str
    scope: tuple[str, ...] = ()
    budget_share: float = 1.0

    def apply(
        self, df: DataFrame, features: Sequence[str], keep_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_columns``, which must include ``transaction_id``, and the encoded ``features``.

        Columns whose encodings fit the broadcast budget share one broadcast table. The others use a
        shuffle join, with hot keys salted.
        """
        columns = list(dict.fromkeys(map(source_column, features)))
        keys = {
            column: self._lookup_key(f"'{column}'", category_key(column))
            for column in columns
        }
        keys |= {column: without_codegen(keys[column]) for column in columns[:1]}
        prior = self.prior if isinstance(self.prior, str) else double(self.prior)
        joined = keyed = df.selectExpr(
            *keep_columns,
            f"{prior} AS _prior",
            *(f"{key} AS _key_{c}" for c, key in keys.items()),
        )
        broadcast_lookup = F.broadcast(
            self._codes.where(~F.col("source").isin(self.oversized))
        )
        for column in sorted(columns, key=self.oversized.__contains__):
            aliases = (f"lookup_key AS _key_{column}", f"codes AS _codes_{column}")
            if column in self.oversized:
                lookup = self._codes.where(f"source = '{column}'").selectExpr(*aliases)
                joined = salted_left_join(
                    joined,
                    lookup,
                    f"_key_{column}",
                    "transaction_id",
                    keyed,
                    self._sizes[column],
                )
            else:
                joined = joined.join(
                    broadcast_lookup.selectExpr(*aliases), f"_key_{column}", "left"
                )
        return joined.selectExpr(*keep_columns, *map(_encoded_value_expr, features))

    def _lookup_key(self, source_expr: str, key_expr: str) -> str:
        return f"concat_ws(':', {', '.join([source_expr, *self.scope, key_expr])})"

    @cached_property
    def _codes(self) -> DataFrame:
        """The lookup table with both encodings of a category in one array, so each column needs only one join.

        It is materialized once for all columns. If the encodings were separate columns, column pruning would
        give each join a different projection, and each projection would be broadcast separately.
        """
        encodings = ", ".join(
            f"max(IF(endswith(feature, '_{suffix}'), encoded, NULL))"
            for suffix in ("freq", "te")
        )
        return materialize(
            self.table.selectExpr("*", f"{_SOURCE_COLUMN_EXPR} AS source")
            .groupBy(
                "source",
                F.expr(f"{self._lookup_key('source', 'category_key')} AS lookup_key"),
            )
            .agg(F.expr(f"array({encodings}) AS codes"))
        )

    @cached_property
    def _sizes(self) -> dict[str, int]:
        """The estimated in-memory size of each column's encodings, in bytes."""
        size_bytes = F.expr(
            f"sum(octet_length(category_key) + {_ENTRY_OVERHEAD_BYTES})"
        )
        return dict(
            self.table.groupBy(F.expr(_SOURCE_COLUMN_EXPR)).agg(size_bytes).collect()
        )

    @cached_property
    def oversized(self) -> list[str]:
        """The columns that do not fit the broadcast budget when it is allocated to the smallest first."""
        smallest_first = sorted(self._sizes, key=self._sizes.get)
        cumulative_sizes = accumulate(map(self._sizes.get, smallest_first))
        budget = self.budget_share * get_broadcast_threshold(self.table.sparkSession)
        return [
            column
            for column, total in zip(smallest_first, cumulative_sizes)
            if total > budget
        ]


class CategoryCounts:
    """Row and fraud counts per feature, category and fold of a training set, from which encoders are built.

    A single aggregation covers all columns. ``train`` needs a ``fold`` column only for :meth:`out_of_fold`.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str] = ENCODED_FEATURES,
        smoothing: float = SMOOTHING,
    ):
        self._smoothing = double(smoothing)
        columns = dict.fromkeys(map(source_column, features))
        stack_args = ", ".join(
            f"'{column}', {category_key(column)}" for column in columns
        )
        fold_column = "fold" if "fold" in train.columns else f"{NO_FOLD} AS fold"
        self._counts = materialize(
            train.selectExpr(
                "is_fraud",
                fold_column,
                f"stack({len(columns)}, {stack_args}) AS (source, category_key)",
            )
            .groupBy("source", "category_key", "fold")
            .agg(F.expr("count(*) AS n_rows"), F.expr("sum(is_fraud) AS frauds"))
            .selectExpr(
                "*",
                "explode(array(concat(source, '_freq'), concat(source, '_te'))) AS feature",
            )
            .where(F.col("feature").isin(list(features)))
        )
        fold_counts = (
            self._counts.where(f"feature = '{features[0]}'")
            .groupBy("fold")
            .sum("n_rows", "frauds")
            .collect()
        )
        self._folds = {
            fold: (n_rows, n_frauds) for fold, n_rows, n_frauds in fold_counts
        }
        self.rows = sum(n_rows for n_rows, _ in self._folds.values())
        self.frauds = sum(n_frauds for _, n_frauds in self._folds.values())
        self.prior = self.frauds / max(self.rows, 1)

    def _smoothed(self, fraud_count: str, row_count: str, prior: str) -> str:
        return f"({fraud_count} + {self._smoothing} * {prior}) / ({row_count} + {self._smoothing})"

    def _code(self, row_count: str, target_encoding: str) -> str:
        return f"IF(endswith(feature, '_freq'), {row_count} / {max(self.rows, 1)}, {target_encoding}) AS encoded"

    def encoders(self) -> Encoders:
        """Build the encoders for rows outside the training set. The table includes each category's ``n_rows``."""
        totals = self._counts.groupBy("feature", "category_key").agg(
            F.expr("sum(n_rows) AS n_rows"), F.expr("sum(frauds) AS frauds")
        )
        encoded_expr = self._code(
            "n_rows", self._smoothed("frauds", "n_rows", double(self.prior))
        )
        return Encoders(
            totals.selectExpr("feature", "category_key", "n_rows", encoded_expr),
            self.prior,
        )

    def out_of_fold(self) -> Encoders:
        """Build out-of-fold encoders, which prevent target leakage from a training row's own label.

        A fold's target encodings are computed from the other folds and smoothed towards their fraud rate. Rows
        outside the training set have the fold ``NO_FOLD`` and get the encodings from :meth:`encoders`.
        """
        fold_counts = (self._folds.get(fold, (0, 0)) for fold in range(FOLDS))
        priors = ", ".join(
            double((self.frauds - n_frauds) / max(self.rows - n_rows, 1))
            for n_rows, n_frauds in fold_counts
        )
        out_of_fold_rate = self._smoothed(
            "all_frauds - frauds", "all_rows - n_rows", f"array({priors})[fold]"
        )
        encoded_expr = self._code(
            "all_rows",
            f"IF(all_rows > n_rows, {out_of_fold_rate}, {double(self.prior)})",
        )
        category_window = "OVER (PARTITION BY feature, category_key)"
        by_fold = self._counts.selectExpr(
            "*",
            f"sum(n_rows) {category_window} AS all_rows",
            f"sum(frauds) {category_window} AS all_frauds",
        ).selectExpr("feature", "category_key", "fold", encoded_expr)
        no_fold = self.encoders().table.selectExpr(
            "feature", "category_key", f"{NO_FOLD} AS fold", "encoded"
        )
        return Encoders(by_fold.unionByName(no_fold), self.prior, scope=("fold",))
