"""Helpers shared by the tests."""

import io
import math
import os
from collections.abc import Callable
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.sources.logs import append_once
from txrisk.streaming.runner import read_stream

NOON = datetime(2025, 1, 6, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def keyed(rows: DataFrame, key: str = "transaction_id") -> dict:
    """Collect the rows as dictionaries indexed by ``key``, which must be unique."""
    records = rows.toArrow().to_pylist()
    by_key = {record[key]: record for record in records}
    assert len(by_key) == len(records)
    return by_key


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.6g}") if isinstance(value, float) else value)


def same(actual, expected) -> bool:
    """Return whether two values are equal, using a tolerance of 1e-9 for floats."""
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (float, int, Decimal)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*(table[name].to_pylist() for name in columns)),
            key=lambda row: list(map(_sort_key, row)),
        )
        for table in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not same(left, right)
    ]
    if mismatches:
        differences = {
            name: pair
            for name, *pair in zip(columns, *mismatches[0])
            if not same(*pair)
        }
        raise AssertionError(
            f"{len(mismatches)} rows differ, first at {mismatches[0][0][:2]}: {differences}"
        )


def assert_fields(actual: dict, expected: dict) -> None:
    """Assert that ``actual`` contains every field of ``expected`` with the same value."""
    assert {
        name: (actual[name], value)
        for name, value in expected.items()
        if not same(actual[name], value)
    } == {}


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def count_executed_broadcasts(rows: DataFrame) -> int:
    """Execute ``rows`` and count the broadcast exchanges in the final plan; a reused exchange counts once."""
    rows.collect()
    return (
        get_physical_plan(rows)
        .partition("== Initial Plan ==")[0]
        .count("- BroadcastExchange")
    )


def roc_auc(scored_pdf: pd.DataFrame) -> float:
    """Compute ROC AUC as the fraction of (fraud, legitimate) pairs where the fraud scores higher; ties count as half."""
    fraud_scores, legitimate_scores = (
        scored_pdf.score[scored_pdf.is_fraud == label].to_numpy() for label in (1, 0)
    )
    return (1 + np.sign(fraud_scores[:, None] - legitimate_scores).mean()) / 2


class TwoBatchSource:
    """Streaming source that delivers ``rows`` in two batches; rows matching ``second_batch_filter`` arrive last."""

    def __init__(self, rows: DataFrame, second_batch_filter: str, source_dir: Path):
        self._parts = [
            rows.where(f"NOT ({second_batch_filter})"),
            rows.where(second_batch_filter),
        ]
        self._folder = str(source_dir)
        self.stream = read_stream(rows.sparkSession, self._folder, rows.schema)

    def deliver(self, batch_id: int) -> None:
        append_once(self._parts[batch_id], self._folder, str(batch_id))


def run_with_restart(
    start_query: Callable[..., StreamingQuery], *sources: TwoBatchSource
) -> None:
    """Deliver each batch to all sources, then start the query and wait for it to process the data and terminate."""
    for batch_id in (0, 1):
        for source in sources:
            source.deliver(batch_id)
        start_query(*(source.stream for source in sources)).awaitTermination()
