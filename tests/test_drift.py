import json
import math

import numpy as np
import pytest

from tests.forests import build_tiny_model
from tests.support import NOON, at, keyed
from txrisk.models.registry import Registry
from txrisk.operators.predictions import (
    latest_labels,
    latest_predictions,
    get_latest_rows,
)
from txrisk.plans.monitoring import check_drift
from txrisk.plans.workspace import Workspace
from txrisk.schema import TABLE_SCHEMAS
from txrisk.session import create_df_from_records, create_df_from_tuples

COLUMNS = ["same", "moved", "flag", "constant", "sparse"]


def sides(spark):
    values = np.arange(100.0)
    reference = zip(
        values, values, [0.0] * 100, [5.0] * 100, [*values[:50], *[None] * 50]
    )
    current = list(zip(values, values + 7, [1.0] * 100, 5 + values / 99, values)) * 2
    schema = ", ".join(f"{name} double" for name in COLUMNS)
    return [
        create_df_from_tuples(spark, rows, schema).selectExpr(
            "*", "'1' AS model_version"
        )
        for rows in (reference, current)
    ]


EXPECTED_DRIFT = {
    "same": 0,
    "moved": 7 / np.arange(100).std(),
    "flag": math.sqrt(math.log(2)),
    "constant": 0.5 / 0.001,
}


def test_deduplication_keeps_latest_row_and_prefers_fraud_on_ties(spark):
    labels = [(1, 1, 0), (1, 0, 5), (2, 0, 3), (2, 1, 3), (2, 0, 3)]
    label_log_df = create_df_from_tuples(
        spark,
        [(*row[:2], None, at(row[2])) for row in labels],
        TABLE_SCHEMAS["label_log"],
    )
    assert {
        key: row["is_fraud"] for key, row in keyed(latest_labels(label_log_df)).items()
    } == {1: 0, 2: 1}
    records = [{"transaction_id": 1, "logged_at": at(9)}] * 2 + [
        {"transaction_id": 1, "logged_at": at(2), "c1": 4.0}
    ]
    latest_df = latest_predictions(
        create_df_from_records(spark, records, TABLE_SCHEMAS["prediction_log"]), ["c1"]
    )
    assert [tuple(row) for row in latest_df.collect()] == [(1, None)]


def test_get_latest_rows_breaks_ties_by_id(spark, any_size):
    df = spark.range(300).selectExpr("id AS transaction_id", "id % 4 AS transaction_dt")
    expected = sorted(range(300), key=lambda txn_id: (txn_id % 4, txn_id), reverse=True)
    for limit in (100, 400):
        assert [
            row.transaction_id for row in get_latest_rows(df, limit).collect()
        ] == expected[:limit]


@pytest.fixture
def registry(spark, tmp_path):
    model_registry = Registry(spark, str(tmp_path / "models"))
    model = model_registry.register(
        build_tiny_model(spark, monitor_columns=("transaction_amt", "never_logged")),
        NOON,
    )
    reference_df = spark.range(600).selectExpr(
        "id % 100 / 100 AS score", "float(id % 50) AS transaction_amt"
    )
    model_registry.write_reference(model, reference_df)
    return model_registry


def test_missing_logs_are_treated_as_empty(spark, registry, tmp_path):
    workspace = Workspace.at(str(tmp_path))
    summary = check_drift(
        workspace.prediction_log(spark),
        workspace.label_log(spark),
        registry,
        workspace.drift_reports,
    )
    assert (summary["status"], summary["current_rows"], summary["drift_detected"]) == (
        "insufficient_data",
        0,
        False,
    )
    assert summary["performance"]["recent"]["labelled_rows"] == 0


def make_prediction_log(spark, shift: int):
    return spark.range(600).selectExpr(
        *(
            "id AS transaction_id",
            "id AS transaction_dt",
            f"timestamp_seconds({NOON.timestamp()}) AS logged_at",
        ),
        *(
            "'1' AS model_version",
            "0.5d AS score",
            "'approve' AS decision",
            f"float(id % 12 + {shift}) AS hour_of_day",
        ),
    )


def test_drift_check_succeeds_with_small_reference(spark, registry, tmp_path):
    registry.write_reference(
        registry.load("1"), spark.range(40).selectExpr("id / 40 AS score")
    )
    summary = check_drift(
        make_prediction_log(spark, 0),
        Workspace.at(str(tmp_path)).label_log(spark),
        registry,
        str(tmp_path),
    )
    summary_keys = (
        "status",
        "mean_score",
        "n_monitored",
        "score_drift",
        "drift_detected",
    )
    assert [summary[key] for key in summary_keys] == ["ok", 0.5, 0, None, False]
