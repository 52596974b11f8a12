import csv
import json
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.payments import SCHEMA
from tests.support import settings
from txrisk.operators.prepare import conform_to_schema, downcast, with_known_labels
from txrisk.operators.profile import amount_histogram
from txrisk.session import create_df_from_records, create_df_from_tuples

SPECIAL_CHARS_TEXT = ' "Télé", back\\slash\\ '


def write_csv(path: Path, columns: list[str], records: list[dict]) -> str:
    """Write records to a CSV file with raw-extract headers, e.g. ``TransactionId`` for ``transaction_id``."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(name.title().replace("_", "") for name in columns)
        writer.writerows([record.get(name) for name in columns] for record in records)
    return str(path)


def make_raw_transaction(transaction_id: int, dt: int) -> dict:
    return dict(
        transaction_id=transaction_id,
        transaction_dt=dt,
        transaction_amt=49.951,
        is_fraud=transaction_id % 2,
        card1=300,
    )


def test_downcast_picks_narrowest_integer_type_for_min_and_max(spark):
    df = create_df_from_tuples(
        spark,
        [(-128, 128, -32_769, 2**31, None)],
        "a long, b long, c long, d long, e long",
    )
    assert [dtype for _, dtype in downcast(df).dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "tinyint",
    ]


def test_conform_to_schema_adds_casts_and_drops_columns(spark):
    df = create_df_from_tuples(
        spark, [("1.5", "x"), ("many", "y")], "c1 string, extra string"
    )
    assert [
        tuple(row)
        for row in conform_to_schema(
            df, StructType.fromDDL("c2 int, c1 double")
        ).collect()
    ] == [
        (None, 1.5),
        (None, None),
    ]


def test_label_is_known_once_label_delay_has_elapsed(spark):
    df = create_df_from_records(
        spark, [make_raw_transaction(1, 100), make_raw_transaction(3, 101)], SCHEMA
    )
    assert [
        row.known_label
        for row in with_known_labels(df, as_of_dt=100 + 48 * 3_600).collect()
    ] == [1, None]


def test_histogram_of_constant_amount_is_centred_on_value(spark):
    bins = amount_histogram(
        create_df_from_records(
            spark, [make_raw_transaction(2, 0), make_raw_transaction(4, 0)], SCHEMA
        )
    ).collect()
    assert len(bins) == 80 and sum(row.n_rows for row in bins) == 2
    assert sum(
        row.density * (row.bin_high - row.bin_low) for row in bins
    ) == pytest.approx(1)
    assert min(row.bin_low for row in bins) == pytest.approx(math.log1p(49.951) - 0.5)
