"""Tests for comparing a large prediction log with the offline features. All rows are synthetic."""

import pytest

from tests.forests import build_tiny_model
from tests.support import at, get_physical_plan, settings
from txrisk.models.registry import Registry
from txrisk.plans import monitoring
from txrisk.schema import TABLE_SCHEMAS
from txrisk.session import MIN_TASK_ROWS_KEY, create_df_from_records


@pytest.fixture
def features(spark):
    rows = (
        {"transaction_id": i, "transaction_amt": 5.0, "card1_cnt_1h": i % 2}
        for i in range(60)
    )
    schema = "transaction_id bigint, transaction_amt double, card1_cnt_1h bigint, device_info string"
    return create_df_from_records(spark, rows, schema)


@pytest.fixture
def log(spark):
    base_record = {"transaction_amt": 5.0, "card1_cnt_1h": 0.0, "device_info_te": 0.03}
    base_record |= {"model_version": "1", "score": 0.5, "decision": "review"}
    rows = (
        base_record
        | {"transaction_id": i % 40, "transaction_dt": i, "logged_at": at(i)}
        for i in range(50)
    )
    return create_df_from_records(spark, rows, TABLE_SCHEMAS["prediction_log"])


def stop_with_plan(rows, *_):
    raise InterruptedError(get_physical_plan(rows))


def test_skew_report_uses_shuffle_join_for_large_log(
    spark, features, log, tmp_path, monkeypatch
):
    def run_skew_check():
        return monitoring.check_serving_skew(
            features, log, build_tiny_model(spark), f"{tmp_path}/report.json"
        )

    expected = run_skew_check()
    with settings(spark, {MIN_TASK_ROWS_KEY: 49}):
        assert run_skew_check() == expected and (
            expected["n_rows"],
            expected["mismatched_cells"],
        ) == (40, 20)
        monkeypatch.setattr("txrisk.models.bundle.feature_vectors", stop_with_plan)
        with pytest.raises(
            InterruptedError, match=r"ShuffledHashJoin \[transaction_id"
        ):
            run_skew_check()


def test_mismatches_by_version_uses_shuffle_join_for_large_log(
    spark, features, log, tmp_path, monkeypatch
):
    registry = Registry(spark, str(tmp_path))
    registry.register(build_tiny_model(spark))
    monkeypatch.setattr(monitoring, "feature_vectors", stop_with_plan)
    with settings(spark, {MIN_TASK_ROWS_KEY: 49}), pytest.raises(
        InterruptedError
    ) as exc_info:
        monitoring.mismatches_by_version(features, log, registry)
    assert (
        exc_info.match(r"ShuffledHashJoin \[transaction_id")
        and str(exc_info.value).count("BroadcastExchange") == 1
    )
