"""Hot key detection and skew-resistant joins."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import (
    get_broadcast_threshold,
    get_min_task_rows,
    choose_shuffle_join_hint,
    get_max_slices,
    create_df_from_tuples,
)

_KEY_BYTES = 64


class KeyStats(NamedTuple):
    """The total row count, and a mapping from each hot key to the number of slices it needs."""

    rows: int
    hot: dict


def find_hot_keys(
    df: DataFrame, key: str, unique_columns: Sequence[str] = ()
) -> KeyStats:
    """Find the values of ``key`` with too many rows for one shuffle partition.

    The result is bounded: fewer than ``get_max_slices`` values can exceed ``2 / get_max_slices`` of the rows.
    If ``unique_columns`` is given, the same pass raises ``ValueError`` unless they form a unique, non-null key.
    """
    row_count = df.count()
    rows_per_slice = row_count / get_max_slices(df.sparkSession)
    hot_threshold = max(2 * rows_per_slice, get_min_task_rows(df.sparkSession))
    if unique_columns:
        hot_counts = _find_hot_keys_among_unique(df, key, unique_columns, hot_threshold)
    else:
        hot_counts = (
            df.groupBy(key).count().where(F.col("count") > hot_threshold).collect()
            if row_count > hot_threshold
            else []
        )
    return KeyStats(
        row_count,
        {value: math.ceil(count / rows_per_slice) for value, count in hot_counts},
    )


def _find_hot_keys_among_unique(
    df: DataFrame, key: str, unique_columns: Sequence[str], hot_threshold: float
) -> list:
    is_invalid = " OR ".join(
        ["n > 1", *(f"{column} IS NULL" for column in unique_columns)]
    )
    hot_counts, invalid_key = (
        df.groupBy(*unique_columns)
        .agg(F.count("*").alias("n"), F.min(key).alias("value"))
        .groupBy("value")
        .agg(
            F.sum("n").alias("count"),
            F.expr(
                f"min(IF({is_invalid}, struct({', '.join(unique_columns)}), NULL)) AS broken"
            ),
        )
        .selectExpr(
            f"collect_list(IF(count > {hot_threshold}, struct(value, count), NULL))",
            "min(broken)",
        )
        .collect()[0]
    )
    if invalid_key:
        raise ValueError(
            f"the table has a repeated or null {', '.join(unique_columns)}: {invalid_key.asDict()}"
        )
    return hot_counts


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    alike: DataFrame | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, salting hot keys with a hash of ``row_id``.

    ``alike`` is an optional table with the same keys as ``df`` that is cheaper to count. ``lookup`` is never broadcast:
    a shuffle hash join is used if its in-memory size ``lookup_bytes`` allows, and a sort-merge join otherwise.
    """
    hot_keys = find_hot_keys(df if alike is None else alike, key).hot
    join_hint = (
        "merge"
        if lookup_bytes is None
        else choose_shuffle_join_hint(df.sparkSession, lookup_bytes)
    )
    if not hot_keys:
        return df.join(lookup.hint(join_hint), key, "left")
    salt_counts = F.broadcast(
        create_df_from_tuples(
            df.sparkSession,
            hot_keys.items(),
            f"{key} {dict(df.dtypes)[key]}, _salts int",
        )
    )
    salted_df = df.join(salt_counts, key, "left").selectExpr(
        "* EXCEPT (_salts)",
        f"int(pmod(xxhash64({row_id}), coalesce(_salts, 1))) AS _salt",
    )
    replicated_lookup = lookup.join(salt_counts, key, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(
        replicated_lookup.hint(join_hint), [key, "_salt"], "left"
    ).drop("_salt")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` by ``keys`` without a shuffle; some non-matching rows may remain.

    ``keys`` has a few fixed-width columns, including ``transaction_id``. Its id range is pushed down to the scan,
    and a broadcast semi join is also applied if the keys fit within the broadcast threshold.
    """
    key_count, min_id, max_id = keys.selectExpr(
        "count(*)", "min(transaction_id)", "max(transaction_id)"
    ).collect()[0]
    df = df.where(F.col("transaction_id").between(min_id, max_id))
    if key_count * _KEY_BYTES > get_broadcast_threshold(df.sparkSession):
        return df
    return df.join(F.broadcast(keys), keys.columns, "left_semi")
