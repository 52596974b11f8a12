"""Tests for paged feature state, where cards and pseudo-users share state store keys. All payments are synthetic."""

import pytest

from tests.payments import SCHEMA, make_payments
from tests.support import (
    assert_same_table,
    get_data_dir,
    get_physical_plan,
    run_sql,
    settings,
)
from tests.test_online_state import (
    SECONDS_PER_DAY,
    generate_payments,
    make_payment,
    read_state_store,
)
from txrisk.queries import streams, streams_sql
from txrisk.session import MIN_TASK_ROWS_KEY, create_df_from_records
from txrisk.sources.logs import append_once
from txrisk.streaming.requests import FeatureState
from txrisk.streaming.runner import catch_up, read_stream
from txrisk.streaming.state import _aggregate_within_partitions

PAGED_QUERIES = [
    streams.warm_online_state,
    streams.stream_model_reloads,
    streams.stream_score_requests,
    streams.stream_novelty,
    streams.stream_velocity,
    streams.stream_model_refresh,
    streams.stream_state_retention,
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 4, MIN_TASK_ROWS_KEY: 100}):
        yield


def test_paged_state_matches_per_entity_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("txrisk.streaming.state.SLICE_SECONDS", 3)
    edge_cases = [
        make_payment(10**6 + i, i, device_info=name)
        for i, name in enumerate(['"a\\,]', "é\n😀", "", "null"])
    ]
    history_df = create_df_from_records(
        spark,
        [
            *make_payments(300, seed=7),
            *edge_cases,
            make_payment(10**7, 5) | {"card1": None},
        ],
        SCHEMA,
    )
    paged_state, unpaged_state = (
        FeatureState(spark, str(tmp_path / name)) for name in ("paged", "single")
    )
    paged_state.warm(history_df)
    with settings(spark, {MIN_TASK_ROWS_KEY: 1_000}):
        unpaged_state.warm(history_df)
    assert (
        read_state_store(spark, paged_state, "page").count()
        and read_state_store(spark, unpaged_state, "entity").count()
    )
    assert sorted(paged_state.entities().collect()) == sorted(
        unpaged_state.entities().collect()
    )


def test_paging_bounds_key_count_and_small_batch_writes_only_affected_pages(
    spark, tmp_path
):
    state = FeatureState(spark, str(tmp_path / "state"))
    input_dir = str(tmp_path / "inbox")
    state.warm(generate_payments(spark, 10_000, 0, "id div 2000", "id % 2000"))
    append_once(
        create_df_from_records(
            spark, [make_payment(10**6, 30 * SECONDS_PER_DAY)], SCHEMA
        ),
        input_dir,
        "0",
    )
    # The page count stays fixed even if the settings it was derived from change.
    with settings(spark, {"spark.sql.shuffle.partitions": 7, MIN_TASK_ROWS_KEY: 10**6}):
        catch_up(
            state.start_payments(read_stream(spark, input_dir, SCHEMA), lambda _: None)
        )
    assert (
        read_state_store(spark, state, "page").count() == 64
        and state.entities().count() == 4_000
    )
    updated_pages = (
        read_state_store(
            spark, state, "page", readChangeFeed=True, changeStartBatchId=1
        )
        .select("value.members")
        .collect()
    )
    assert sorted(
        key for row in updated_pages for key in row.members.keys() & {"1", "1_na_na"}
    ) == ["1", "1_na_na"]
    assert len(updated_pages) == 2
    assert state.entities().where("entity_key = '1'").select(
        "n_seen", "n_recent"
    ).collect() == [(6, 1)]


@pytest.mark.parametrize("query", PAGED_QUERIES)
def test_queries_use_paging_for_large_state(spark, query, monkeypatch):
    def raise_with_page_count(_, pages=0):
        raise InterruptedError(f"on {pages} pages")

    for operator in ("earlier_events", "earlier_positions"):
        monkeypatch.setattr(
            f"txrisk.streaming.requests.{operator}", raise_with_page_count
        )
    with settings(spark, {MIN_TASK_ROWS_KEY: 20}), pytest.raises(
        InterruptedError, match="on 64 pages"
    ):
        query(spark, get_data_dir("sf0.001"))


def test_paged_velocity_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.001")
    assert_same_table(
        streams.stream_velocity(spark, data_dir).toArrow(),
        run_sql(streams_sql.STREAM_VELOCITY, data_dir),
    )


def test_micro_batch_with_many_rows_is_not_broadcast_despite_small_files(
    spark, tmp_path
):
    state = FeatureState(spark, str(tmp_path / "state"))
    input_dir = str(tmp_path / "inbox")
    plans = []
    append_once(generate_payments(spark, 1_000, 0, "id", "id % 200"), input_dir, "0")
    catch_up(
        state.start_payments(
            read_stream(spark, input_dir, SCHEMA),
            lambda batch: plans.append(get_physical_plan(batch.rows)),
        )
    )
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_large_partition_is_aggregated_in_chunks(spark):
    df = spark.range(0, 600_000, numPartitions=1).selectExpr("7L AS card1", "1L AS n")
    partial_sums = [
        row.n for row in _aggregate_within_partitions(df, ["n"], "sum").collect()
    ]
    assert sum(partial_sums) == 600_000 and max(partial_sums) <= 160_000
