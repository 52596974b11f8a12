"""Tests for streaming ingestion, upserts and monitoring. Labels and predictions are synthetic."""

from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    TwoBatchSource,
    assert_same_table,
    at,
    get_data_dir,
    keyed,
    run_sql,
    run_with_restart,
)
from txrisk.models.registry import Registry
from txrisk.queries import inputs, streams_sql
from txrisk.schema import TABLE_SCHEMAS
from txrisk.session import create_df_from_tuples
from txrisk.sources.logs import append_once, read_log
from txrisk.streaming import dashboards, series
from txrisk.streaming.labels import OutcomeTable, start_label_ingestion
from txrisk.streaming.runner import BatchId
from txrisk.streaming.upsert import LastWriteWinsTable, UpsertTable


def test_rejected_posts_are_quarantined_with_errors(spark, tmp_path):
    valid_body = '{"labels": [{"transaction_id": 4, "is_fraud": 1}]}'
    invalid_body = '{"labels": [{"is_fraud": 1}]}'
    posts = [(1, at(0), valid_body), (2, at(1), invalid_body)]
    source = TwoBatchSource(
        create_df_from_tuples(spark, posts, TABLE_SCHEMAS["label_posts"]),
        "post_id = 2",
        tmp_path / "posts",
    )
    log_dir, quarantine_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("log", "quarantine", "checkpoint")
    )
    run_with_restart(
        lambda df: start_label_ingestion(df, log_dir, quarantine_dir, checkpoint_dir),
        source,
    )
    assert list(keyed(read_log(spark, log_dir, TABLE_SCHEMAS["label_log"]))) == [4]
    (rejected,) = read_log(
        spark, quarantine_dir, "post_id bigint", extra_columns=True
    ).collect()
    assert (rejected.post_id, rejected.errors[0].field) == (
        2,
        "labels[0].transaction_id",
    )


def test_read_log_merges_schemas_by_name_and_ignores_uncommitted_files(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    assert read_log(spark, log_dir, "id bigint", extra_columns=True).count() == 0
    append_once(spark.range(1).selectExpr("id", "'a' AS old"), log_dir, "first")
    append_once(spark.range(50), log_dir, "first")
    append_once(spark.range(1, 2).selectExpr("'b' AS new", "id"), log_dir, "second")
    spark.range(9).write.parquet(f"{log_dir}/_draft-of-a-crashed-writer")
    rows = keyed(read_log(spark, log_dir, "id bigint", extra_columns=True), "id")
    assert rows == {
        0: {"id": 0, "old": "a", "new": None},
        1: {"id": 1, "old": None, "new": "b"},
    }


def test_small_upserts_are_idempotent_and_do_not_rewrite_snapshot(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint", lambda df: df.coalesce(1))
    table.reset(spark.range(100_000))
    (snapshot,) = tmp_path.glob("snapshot-*/*.parquet")
    for batch_number in (0, 1, 1):
        table.upsert(spark.range(1), BatchId("test", batch_number))
    assert (
        list(tmp_path.glob("snapshot-*/*.parquet")) == [snapshot]
        and table.read().count() == 100_002
    )
    for batch_number in (2, 3):
        table.upsert(spark.range(100_000), BatchId("test", batch_number))
    assert not snapshot.exists() and table.read().count() == 300_002


def test_restarted_writers_retain_at_most_two_snapshots(spark, tmp_path):
    for batch_number in range(4):
        UpsertTable(spark, str(tmp_path), "id bigint", lambda df: df).upsert(
            spark.range(9), BatchId("test", batch_number)
        )
    assert len(list(tmp_path.glob("snapshot-*"))) == 2


def test_stream_with_new_checkpoint_overwrites_rows_from_previous_stream(
    spark, tmp_path
):
    table = LastWriteWinsTable(spark, str(tmp_path), "id bigint, source string", "id")
    for stream_id, batch_number in (("old", 41), ("new", 0)):
        table.upsert(
            spark.range(1).selectExpr("id", f"'{stream_id}' AS source"),
            BatchId(stream_id, batch_number),
        )
    assert [row.source for row in table.read().collect()] == ["new"]


def make_out_of_order_source(
    log_df, timestamp_col: str, base_dir: Path
) -> TwoBatchSource:
    """Split a log into two batches. The second holds the newest rows plus late rows from after the 40th percentile."""
    p40, p80 = log_df.selectExpr(
        f"percentile_approx(unix_micros({timestamp_col}), array(0.4, 0.8))"
    ).collect()[0][0]
    second_batch_filter = f"unix_micros({timestamp_col}) > {p80} OR unix_micros({timestamp_col}) > {p40} AND hash({timestamp_col}) % 4 = 0"
    return TwoBatchSource(log_df, second_batch_filter, base_dir / timestamp_col)


def assert_matches_sql(result_df, sql: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, get_data_dir("sf0.01")))


@pytest.fixture
def predictions(spark, tmp_path):
    return make_out_of_order_source(
        inputs.prediction_log(spark, get_data_dir("sf0.01")), "logged_at", tmp_path
    )


@pytest.fixture
def labels(spark, tmp_path):
    return make_out_of_order_source(
        inputs.label_log(spark, get_data_dir("sf0.01")), "received_at", tmp_path
    )


def test_counters_handle_late_rows_and_replayed_batch(predictions, tmp_path):
    dashboard = dashboards.Dashboard(
        dashboards.DECISION_RATES, predictions.stream, str(tmp_path / "panes")
    )
    for batch_number in (0, 1):
        predictions.deliver(batch_number)
        dashboard.start(str(tmp_path / "checkpoint")).awaitTermination()
        # Delete the commit file so that Spark replays the last micro-batch on the next start.
        for commit_file in Path(tmp_path, "checkpoint", "commits").glob(
            f"*{batch_number}*"
        ):
            commit_file.unlink()
    assert_matches_sql(dashboard.read(), streams_sql.STREAM_DECISION_RATES)


def test_outcomes_do_not_depend_on_arrival_order(spark, predictions, labels, tmp_path):
    outcomes = OutcomeTable(spark, str(tmp_path / "outcomes"))
    run_with_restart(
        partial(outcomes.start, checkpoint=str(tmp_path / "checkpoint")),
        predictions,
        labels,
    )
    assert_matches_sql(
        outcomes.read().drop("transaction_dt"), streams_sql.STREAM_LABEL_UPSERT
    )


def test_late_predictions_update_earlier_drift_checks(spark, predictions, tmp_path):
    drift_series = series.build_drift_series(
        predictions.stream,
        Registry(spark, get_data_dir("sf0.01")),
        str(tmp_path / "series"),
    )
    run_with_restart(
        lambda _: drift_series.start(str(tmp_path / "checkpoint")), predictions
    )
    assert_matches_sql(drift_series.read(), streams_sql.STREAM_DRIFT_SERIES)
    assert drift_series.latest().collect() == [max(drift_series.read().collect())]


def test_late_rows_update_earlier_performance_metrics(predictions, labels, tmp_path):
    performance_series = series.build_performance_series(
        predictions.stream, labels.stream, str(tmp_path / "series")
    )
    run_with_restart(
        lambda *_: performance_series.start(str(tmp_path / "checkpoint")),
        predictions,
        labels,
    )
    assert_matches_sql(performance_series.read(), streams_sql.STREAM_PERFORMANCE_SERIES)
