"""Joining, validating, downcasting and reshaping raw transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructType

from txrisk.functions.sql import double, standard_normal, uniform
from txrisk.session import get_min_task_rows, choose_shuffle_join_hint

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
# In-memory size of a full identity row.
_IDENTITY_ROW_BYTES = 512


def join_identity(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Left-join the identity columns to transactions on ``transaction_id``.

    The identity table grows with the transactions, so Spark may broadcast it only when its row count is small.
    """
    spark = identity.sparkSession
    row_count = identity.count()
    if row_count > get_min_task_rows(spark):
        identity = identity.hint(
            choose_shuffle_join_hint(spark, row_count * _IDENTITY_ROW_BYTES)
        )
    return transactions.join(identity, "transaction_id", "left")


def require_unique(df: DataFrame, key_columns: Sequence[str], table_name: str) -> None:
    """Raise ``ValueError`` unless ``key_columns`` form a unique, non-null key."""
    is_invalid = " OR ".join(
        ["count > 1", *(f"{column} IS NULL" for column in key_columns)]
    )
    invalid_keys = df.groupBy(*key_columns).count().where(is_invalid).take(3)
    if invalid_keys:
        raise ValueError(
            f"{table_name} has a repeated or null {', '.join(key_columns)}: {[row.asDict() for row in invalid_keys]}"
        )


def find_duplicate_order_keys(prediction_log: DataFrame) -> DataFrame:
    """Return the ``(transaction_dt, transaction_id)`` pairs that appear more than once in a prediction log."""
    return (
        prediction_log.groupBy("transaction_dt", "transaction_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT logged_at) AS n_scorings"),
            F.expr("count(DISTINCT model_version) AS n_versions"),
        )
        .where("n_rows > 1")
    )


def _narrow_float_type(column: str) -> str:
    """Return the column's floating-point type; only the amount stays double, because its cents are a feature."""
    return "double" if column == "transaction_amt" else "float"


def infer_narrowest_types(df: DataFrame) -> DataFrame:
    """Compute the min, max and narrowest storage type of every numeric column in a single aggregation."""
    column_stats = []
    for field in df.schema:
        min_expr, max_expr = f"min(`{field.name}`)", f"max(`{field.name}`)"
        if isinstance(field.dataType, IntegralType):
            when_template = "WHEN coalesce({0} >= -{2} AND {1} < {2}, true) THEN '{3}'"
            cases = " ".join(
                when_template.format(min_expr, max_expr, 1 << (bits - 1), name)
                for name, bits in _INTEGER_BITS.items()
            )
            type_expr = f"CASE {cases} ELSE 'bigint' END"
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            type_expr = f"'{_narrow_float_type(field.name)}'"
        else:
            continue
        column_stats.append(
            f"struct('{field.name}' AS column_name, double({min_expr}) AS min_value, double({max_expr}) AS max_value, "
            f"{type_expr} AS narrow_type)"
        )
    return df.selectExpr(f"array({', '.join(column_stats)}) AS entries").selectExpr(
        "inline(entries)"
    )


def downcast(df: DataFrame, integer_df: DataFrame | None = None) -> DataFrame:
    """Cast every numeric column to the type chosen by :func:`infer_narrowest_types`.

    Only the integer columns need a scan; ``integer_df`` is an optional copy of them that is cheaper to read.
    """
    if integer_df is None:
        integer_df = df.select(
            [
                field.name
                for field in df.schema
                if isinstance(field.dataType, IntegralType)
            ]
        )
    target_types = {
        name: _narrow_float_type(name) for name, dtype in df.dtypes if dtype == "double"
    }
    if integer_df.columns:
        target_types |= {
            row.column_name: row.narrow_type
            for row in infer_narrowest_types(integer_df).collect()
        }
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {target_types.get(name, dtype)}) AS `{name}`"
            for name, dtype in df.dtypes
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``: missing columns and failed casts become null, and extra columns are dropped."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({f'`{field.name}`' if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def with_known_labels(
    transactions: DataFrame, as_of_dt: int | None = None, delay_hours: int = 48
) -> DataFrame:
    """Add ``label_due_dt`` and ``known_label``, which is null unless due by ``as_of_dt`` (default: the last payment)."""
    as_of = (
        transactions.agg(F.max("transaction_dt")).scalar()
        if as_of_dt is None
        else F.lit(as_of_dt)
    )
    with_due_dt = transactions.selectExpr(
        "*", f"transaction_dt + {delay_hours * 3600}L AS label_due_dt"
    )
    return with_due_dt.withColumn(
        "known_label", F.when(F.col("label_due_dt") <= as_of, F.expr("int(is_fraud)"))
    )


def simulate_drift(
    payments: DataFrame,
    start_dt: int,
    amount_factor: float = 2.5,
    amount_noise: float = 0.25,
    device_share: float = 0.6,
    seed: int = 7,
) -> DataFrame:
    """Simulate drift from ``start_dt`` on by scaling amounts and assigning unseen mobile devices to a share of payments."""
    noise = f"exp({double(amount_noise)} * {standard_normal('transaction_id', seed)})"
    drifted_amount = (
        f"rint(transaction_amt * {double(amount_factor)} * {noise} * 100) / 100"
    )
    uses_new_device = f"shifted AND {uniform('transaction_id', seed, draw=2)} < {double(device_share)}"
    new_device = f"concat('new device ', string(ceil(4 * {uniform('transaction_id', seed, draw=3)})))"
    return payments.selectExpr(
        "*", f"transaction_dt >= {start_dt} AS shifted"
    ).withColumns(
        {
            "transaction_amt": F.expr(
                f"IF(shifted, {drifted_amount}, transaction_amt)"
            ),
            "device_info": F.expr(f"IF({uses_new_device}, {new_device}, device_info)"),
            "device_type": F.expr(f"IF({uses_new_device}, 'mobile', device_type)"),
        }
    )
