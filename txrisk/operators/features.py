"""Building the feature table and assembling model input vectors from it."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.payment import encode_flag, row_feature_columns
from txrisk.functions.sql import without_codegen
from txrisk.operators.encoding import Encoders, is_encoded, source_column
from txrisk.operators.history import history_features
from txrisk.operators.hot_keys import KeyStats, find_hot_keys
from txrisk.operators.prepare import join_identity
from txrisk.schema import (
    CATEGORY_COLUMNS,
    EVENT_ORDER,
    HISTORY_FEATURES,
    IDENTITY_SCHEMA,
    MAPPED_FEATURES,
    TRANSACTIONS_SCHEMA,
)
from txrisk.session import choose_shuffle_join_hint
from txrisk.sources.buckets import TIME_SLICE_COLUMN

# Raw columns needed for labels, costs, row features, history or encoders; the rest are only model inputs.
_WORKING_COLUMNS = (
    "transaction_id",
    "transaction_dt",
    "transaction_amt",
    "is_fraud",
    "d1",
    *CATEGORY_COLUMNS,
)
_PASSTHROUGH_COLUMNS = frozenset(
    TRANSACTIONS_SCHEMA.names + IDENTITY_SCHEMA.names
) - set(_WORKING_COLUMNS)
_PACKED_METADATA_KEY = "packed_features"

# In-memory size of one row of history features plus a full identity row.
_HISTORY_ROW_BYTES = 768


def feature_table(
    transactions: DataFrame,
    identity: DataFrame | None = None,
    model_inputs: Iterable[str] | None = None,
    card_stats: KeyStats | None = None,
) -> DataFrame:
    """Return all raw columns, the pseudo-user, and the row and history features for every transaction.

    History is computed on a narrow projection that carries the identity row as one struct, so the hundreds of
    raw columns go through a single join and are never sorted by card. If the transactions are bucketed by time
    slice, that join does not shuffle them. Filter the result, not the input: later rows need the earlier ones as
    history. If the table is only needed for ``model_inputs``, pass them to have them packed right after the scans.
    """
    if model_inputs is not None:
        names = list(model_inputs)
        transactions = pack_inputs(transactions, names)
        identity = None if identity is None else pack_inputs(identity, names)
    card_stats = card_stats or find_hot_keys(transactions, "card1")
    is_bucketed = TIME_SLICE_COLUMN in transactions.columns
    join_keys = [TIME_SLICE_COLUMN, *EVENT_ORDER] if is_bucketed else ["transaction_id"]
    payments, structs = transactions, []
    if identity is not None:
        nested_identity = identity.selectExpr(
            "transaction_id",
            "device_info",
            "struct(* EXCEPT (transaction_id)) AS _identity",
        )
        payments, structs = join_identity(transactions, nested_identity), ["_identity"]
    # The join keys keep their stored types, since a cast would stop the planner from using the bucketing.
    history = history_features(
        payments, cards=card_stats, carry=[*join_keys[:-1], *structs]
    )
    strategy = (
        "merge"
        if is_bucketed
        else choose_shuffle_join_hint(
            transactions.sparkSession, card_stats.rows * _HISTORY_ROW_BYTES
        )
    )
    raw_columns = (
        *(f"`{name}`" for name in transactions.columns if name != TIME_SLICE_COLUMN),
        *(f"{name}.*" for name in structs),
    )
    return transactions.join(history.hint(strategy), join_keys).selectExpr(
        *raw_columns, *HISTORY_FEATURES, *row_feature_columns()
    )


def with_value_maps(
    df: DataFrame, value_maps: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Add each missing ``<column>_map`` feature whose source column is in ``df``."""
    unmapped = (
        column
        for column in value_maps
        if column in df.columns and f"{column}_map" not in df.columns
    )
    return df.selectExpr(
        "*",
        *(
            f"{encode_flag(column, value_maps[column])} AS {column}_map"
            for column in unmapped
        ),
    )


def _packed_feature_positions(df: DataFrame) -> dict[str, tuple[str, int]]:
    fields = (field for field in df.schema if _PACKED_METADATA_KEY in field.metadata)
    return {
        name: (field.name, index)
        for field in fields
        for index, name in enumerate(field.metadata[_PACKED_METADATA_KEY])
    }


def pack_inputs(df: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    """Pack the model inputs available in ``df`` into one float array and drop the passthrough raw columns.

    Joins and shuffles then move one array of 4-byte values instead of hundreds of 8-byte fields, and plans
    stay narrow enough for whole-stage code generation. The array column's metadata lists the packed features.
    """
    feature_names = list(feature_names)
    encoded_features = set(filter(is_encoded, feature_names))
    skipped = {*_packed_feature_positions(df), *encoded_features}
    columns = set(df.columns)
    value_exprs = {}
    for name in feature_names:
        source = (
            source_column(name)
            if name in MAPPED_FEATURES and name not in columns
            else name
        )
        if name not in skipped and source in columns:
            value_exprs[name] = f"`{name}`" if source == name else encode_flag(source)
    drop_columns = _PASSTHROUGH_COLUMNS - set(map(source_column, encoded_features))
    keep_columns = [name for name in df.columns if name not in drop_columns]
    if not value_exprs:
        return df.selectExpr(*keep_columns)
    first, *rest = (f"float({expr})" for expr in value_exprs.values())
    packed = F.expr(f"array({', '.join([without_codegen(first), *rest])})")
    packed_name = f"_from_{next(iter(value_exprs))}"
    return df.select(
        "*",
        packed.alias(packed_name, metadata={_PACKED_METADATA_KEY: list(value_exprs)}),
    ).selectExpr(*keep_columns, packed_name)


def feature_vectors(
    df: DataFrame,
    feature_names: Sequence[str],
    encoders: Encoders,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return ``keep_columns`` and a ``features`` array with one 32-bit float per feature, null for missing values."""
    packed_df = pack_inputs(df, feature_names)
    positions = _packed_feature_positions(packed_df)
    missing = [
        name for name in feature_names if name not in positions and not is_encoded(name)
    ]
    if missing:
        raise ValueError(f"the feature table cannot supply {missing}")
    encoded_features = list(filter(is_encoded, feature_names))
    packed_columns = (array for array, _ in positions.values())
    encoded_df = encoders.apply(
        packed_df,
        encoded_features,
        list(dict.fromkeys(["transaction_id", *keep_columns, *packed_columns])),
    )
    encoded_array = without_codegen(
        f"CAST(array({', '.join(encoded_features)}) AS array<float>)"
    )
    positions |= {
        name: (encoded_array, index) for index, name in enumerate(encoded_features)
    }

    slices: list[list] = []
    for array, index in map(positions.get, feature_names):
        if slices and slices[-1][0] == array and slices[-1][2] == index:
            slices[-1][2] += 1
        else:
            slices.append([array, index, index + 1])
    # A whole packed array is null for rows that had no match in an outer join.
    slice_exprs = ", ".join(
        f"coalesce(slice({array}, {start + 1}, {end - start}), array_repeat(float(NULL), {end - start}))"
        for array, start, end in slices
    )
    return encoded_df.selectExpr(*keep_columns, f"concat({slice_exprs}) AS features")


def unpack_vector_exprs(
    feature_names: Sequence[str], selected: Sequence[str]
) -> list[str]:
    """Return expressions that unpack the ``selected`` features from the vector, with null for any it lacks."""
    indices = {name: index for index, name in enumerate(feature_names)}
    return [
        f"{f'features[{indices[name]}]' if name in indices else 'float(NULL)'} AS `{name}`"
        for name in selected
    ]
