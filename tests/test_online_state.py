"""Tests for the feature state and the scoring stream. All requests are synthetic."""

import json
import random
import time
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.forests import build_tiny_model
from tests.payments import SCHEMA, compute_expected_history, make_payments, position
from tests.support import assert_fields, at, keyed, settings
from txrisk.models.registry import Registry
from txrisk.operators.feeds import RequestSchema
from txrisk.operators.history import history_features
from txrisk.plans.workspace import Workspace
from txrisk.schema import HISTORY_FEATURES, TABLE_SCHEMAS
from txrisk.session import create_df_from_records, create_df_from_tuples
from txrisk.sources.logs import append_once, read_log
from txrisk.streaming import dashboards, requests
from txrisk.streaming.requests import QUARANTINE_SCHEMA, FeatureState
from txrisk.streaming.runner import catch_up, read_ordered_stream, read_stream
from txrisk.streaming.scoring import RELOAD_SCHEMA
from txrisk.streaming.state import _EntityHistory

SECONDS_PER_DAY = 86_400


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 4}):
        yield


def to_score_requests(spark, payments: list[dict], first_id: int = 0):
    rows = [
        (request_id, at(request_id // 3), json.dumps(payment))
        for request_id, payment in enumerate(payments, first_id)
    ]
    return create_df_from_tuples(spark, rows, TABLE_SCHEMAS["score_requests"])


def make_payment(number: int, dt: int, **fields) -> dict:
    return dict(
        transaction_id=number,
        transaction_dt=dt,
        transaction_amt=10.0,
        card1=1,
        product_cd="W",
        **fields,
    )


def generate_payments(
    spark, num_rows: int, first_id: int, dt_expr: str, card_expr: str
):
    return spark.range(num_rows).selectExpr(
        *(
            f"id + {first_id} AS transaction_id",
            f"{dt_expr} AS transaction_dt",
            f"{card_expr} AS card1",
        ),
        *("10d AS transaction_amt", "double(NULL) AS addr1", "double(NULL) AS d1"),
    )


def read_state_store(spark, state: FeatureState, state_var_name: str, **options):
    reader = spark.read.format("statestore").options(
        stateVarName=state_var_name, **options
    )
    return reader.load(state.checkpoint("features"))


@pytest.fixture
def state(spark, tmp_path):
    return FeatureState(spark, str(tmp_path / "state"))


@pytest.fixture
def pay(spark, state, tmp_path):
    """Return a function that appends payments, restarts the feature stream and collects a result from the features."""
    input_dir = str(tmp_path / "inbox")
    batch_ids = count()

    def process_payments(payments_df, collect_fn=keyed):
        append_once(payments_df, input_dir, str(next(batch_ids)))
        results = []
        catch_up(
            state.start_payments(
                read_stream(spark, input_dir, SCHEMA),
                lambda batch: results.append(collect_fn(batch.rows)),
            )
        )
        return results[0]

    return process_payments


def test_online_features_match_brute_force_for_accepted_requests(
    spark, state, tmp_path, any_size, monkeypatch
):
    monkeypatch.setattr("txrisk.streaming.state.SLICE_SECONDS", 3)
    rng = random.Random(5)
    payments = sorted(make_payments(360, seed=5), key=position)
    history, feed = payments[:90], payments[90:]
    for bad_request in [*rng.sample(payments[:240], 25), {"card1": 7}, {}]:
        feed.insert(rng.randrange(150, len(feed)), bad_request)
    feed.append(feed[0] | {"transaction_dt": 90 * SECONDS_PER_DAY})

    def collect_features(batch):
        emitted.update(
            keyed(batch.rows.select("request_id", *HISTORY_FEATURES), "request_id")
        )

    emitted = {}
    input_dir = str(tmp_path / "inbox")
    quarantine_dir = str(tmp_path / "aside")
    state.warm(create_df_from_records(spark, history, SCHEMA))
    for start, end in [(0, 40), (40, 190), (190, 220), (220, len(feed))]:
        append_once(
            to_score_requests(spark, feed[start:end], start), input_dir, str(start)
        )
        catch_up(
            state.start_requests(
                read_stream(spark, input_dir, TABLE_SCHEMAS["score_requests"]),
                quarantine_dir,
                collect_features,
            )
        )

    statuses = dict(
        read_log(spark, quarantine_dir, QUARANTINE_SCHEMA)
        .select("request_id", "status")
        .collect()
    )
    assert set(statuses.values()) == {"invalid", "late"} and len(statuses) + len(
        emitted
    ) == len(feed)
    for request_id, request in enumerate(feed):
        if "transaction_id" not in request:
            assert statuses[request_id] == "invalid"
        elif any(
            seen["card1"] == request["card1"] and position(seen) >= position(request)
            for seen in history
        ):
            assert statuses[request_id] == "late"
        else:
            assert_fields(
                emitted[request_id], compute_expected_history(request, history)
            )
            history.append(request)


def test_old_events_are_compacted_and_warmup_is_idempotent(spark, state, monkeypatch):
    monkeypatch.setattr("txrisk.streaming.state.SLICE_SECONDS", 4)
    for _ in range(2):
        state.warm(
            create_df_from_records(
                spark,
                [
                    make_payment(day, day * SECONDS_PER_DAY, device_info="phone")
                    for day in range(30)
                ],
                SCHEMA,
            )
        )
    user_state = keyed(state.entities(), "entity_kind")["uid"]
    assert_fields(
        user_state,
        {
            "n_seen": 30,
            "n_recent": 8,
            "oldest_recent_dt": 22 * SECONDS_PER_DAY,
            "devices": ["phone"],
        },
    )
    slices_df = (
        read_state_store(spark, state, "slices")
        .where("key.entity_key = '1'")
        .select("user_map_value.counts")
    )
    assert sorted(row.counts for row in slices_df.collect()) == [
        [22, 23, 24, 25],
        [26, 27, 28, 29],
    ]


def test_small_batch_expires_and_updates_state_only_for_its_keys(spark, state, pay):
    state.warm(generate_payments(spark, 10_000, 0, "id div 2000", "id % 2000"))
    for day in (30, 60, 61):
        pay(
            create_df_from_records(
                spark, [make_payment(10**6 + day, day * SECONDS_PER_DAY)], SCHEMA
            )
        )
    changes_df = read_state_store(
        spark, state, "entity", readChangeFeed=True, changeStartBatchId=1
    )
    assert sorted(changes_df.select("key.entity_key", "value.counts").collect()) == [
        (key, counts)
        for key in ("1", "1_na_na")
        for counts in ([5, 6], [6, 7], [6, 7, 8])
    ]
    assert state.entities().where("entity_key = '1'").select(
        "n_seen", "n_recent"
    ).collect() == [(8, 2)]
    assert state.entities().count() == 4_000


def test_hot_card_is_preaggregated_and_split_across_tasks(
    spark, pay, as_if_large, monkeypatch
):
    class RowLimitedEntityHistory(_EntityHistory):
        def handleInputRows(self, key, rows, timerValues):
            rows = list(rows)
            if len(rows) > 10:
                raise ValueError("a key received more rows than it has seconds")
            return super().handleInputRows(key, iter(rows), timerValues)

    def count_mismatches_and_rows(df):
        return (
            df.where(
                "card1_n_prev <> transaction_id OR uid_cnt_1h <> transaction_id"
            ).count(),
            df.count(),
        )

    monkeypatch.setattr(
        "txrisk.streaming.state._EntityHistory", RowLimitedEntityHistory
    )
    for first_id in (0, 30_000):
        assert pay(
            generate_payments(
                spark, 30_000, first_id, f"(id + {first_id}) div 4000", "7L"
            ),
            count_mismatches_and_rows,
        ) == (0, 30_000)


def test_out_of_order_payments_raise_error(spark, pay):
    pay(create_df_from_records(spark, [make_payment(1, 100)], SCHEMA))
    with pytest.raises(StreamingQueryException, match="arrived after"):
        pay(create_df_from_records(spark, [make_payment(2, 99)], SCHEMA))


def test_static_table_is_streamed_in_sort_order(spark, tmp_path):
    batches = []
    shuffled_df = spark.range(3_000).repartition(5)
    writer = read_ordered_stream(shuffled_df, ["id"], min_batches=3).writeStream.option(
        "checkpointLocation", str(tmp_path)
    )
    catch_up(
        [
            writer.foreachBatch(
                lambda batch_df, _: batches.append(sorted(keyed(batch_df, "id")))
            ).start()
        ]
    )
    assert len(batches) == 3 and sum(batches, []) == list(range(3_000))


@pytest.fixture
def service(spark, tmp_path):
    """Return a registry with one model, a scoring stream, and a function that submits payments and waits for scores."""
    workspace = Workspace.at(str(tmp_path))
    registry = Registry(spark, workspace.registry)
    registry.register(build_tiny_model(spark), at(-60))
    scoring = workspace.scoring(registry, backfill=True)

    def score_payments(*txn_ids: int) -> dict:
        requests_df = to_score_requests(
            spark, [make_payment(txn_id, 60 * txn_id) for txn_id in txn_ids], txn_ids[0]
        )
        append_once(requests_df, workspace.requests, str(txn_ids[0]))
        catch_up(
            scoring.start(
                read_stream(spark, workspace.requests, TABLE_SCHEMAS["score_requests"])
            )
        )
        return keyed(scoring.predictions())

    return registry, scoring, score_payments


def test_crash_between_log_write_and_state_commit_preserves_exactly_once(
    service, monkeypatch
):
    _, scoring, score_payments = service
    original_score = scoring.score
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(scoring, "score", lambda batch: original_score(batch) or 1 / 0)
        score_payments(0, 1)
    logged = score_payments(2)
    assert [logged[txn_id]["activity"]["card1_n_prev"] for txn_id in range(3)] == [
        0,
        1,
        2,
    ]
    assert [logged[txn_id]["decision"] for txn_id in range(3)] == [
        "approve",
        "review",
        "review",
    ]
    assert logged[2]["reasons"] == [
        {"feature": "card1_cnt_1h", "feature_value": 2, "contribution": 1.5}
    ]
    assert logged[2]["features"][:2] == [10, 2] and logged[2]["latency_ms"] > 0


def test_logged_latency_includes_feature_lookup_time(service, monkeypatch):
    score_payments = service[2]
    start_time = time.time()
    monkeypatch.setattr(
        requests,
        "history_features",
        lambda *args: time.sleep(4) or history_features(*args),
    )
    assert (
        4_000 < score_payments(0)[0]["latency_ms"] < 1_000 * (time.time() - start_time)
    )


def test_champion_load_failure_is_counted_and_retried(spark, service, tmp_path):
    (registry, _, score_payments), workspace = service, Workspace.at(str(tmp_path))
    registry.register(build_tiny_model(spark, offset=1.0), at(1))
    registry.record_run(
        {"challenger_version": "2", "run_at": at(1), "decision": "PROMOTED"}
    )
    metadata_path = Path(workspace.registry, "bundles", "2", "model.json")
    original_bytes = metadata_path.read_bytes()
    # Corrupt the bundle to force a load failure.
    metadata_path.write_bytes(original_bytes[::-1])
    score_payments(2, 3)
    metadata_path.write_bytes(original_bytes)
    logged = score_payments(200)
    assert [
        (row["model_version"], row["activity"]["card1_n_prev"])
        for _, row in sorted(logged.items())
    ] == [*(("1", 0), ("1", 1), ("2", 2))]

    predictions_df = read_stream(
        spark, workspace.predictions, TABLE_SCHEMAS["prediction_log"]
    )
    events_df = dashboards.serving_events(
        predictions_df, read_stream(spark, workspace.reloads, RELOAD_SCHEMA)
    )
    dashboard = dashboards.Dashboard(
        dashboards.MODEL_RELOADS, events_df, workspace.dashboards
    )
    dashboard.start(f"{workspace.checkpoints}/board").awaitTermination()
    assert [row[1:] for row in sorted(dashboard.read().collect())] == [
        (2, ["1"], 0, 1),
        (1, ["2"], 1, 0),
    ]


def test_running_stream_switches_to_new_champion_request_schema(
    spark, service, tmp_path
):
    (registry, scoring, _), workspace = service, Workspace.at(str(tmp_path))
    streams = scoring.start(
        read_stream(spark, workspace.requests, TABLE_SCHEMAS["score_requests"])
    )
    registry.register(
        build_tiny_model(spark, requests=RequestSchema().covering(["id_07"])), at(1)
    )
    registry.record_run(
        {"challenger_version": "2", "run_at": at(1), "decision": "PROMOTED"}
    )
    # Only model 1 reads c1, and only model 2 reads id_07. Three requests arrive while each is champion.
    extra_fields = [{"c1": "many"}, {"id_07": "many"}, {}] * 2
    feed = [
        make_payment(txn_id, dt, **extra_fields[txn_id])
        for txn_id, dt in enumerate([900, 10, 20, 30, 900, 40])
    ]
    append_once(to_score_requests(spark, feed), workspace.requests, "all")
    catch_up(streams)

    invalid_df = scoring.set_aside().select("request_id", "errors.field")
    assert sorted(invalid_df.collect()) == [(0, ["c1"]), (4, ["id_07"])]
    scored_df = scoring.predictions().select(
        "request_id", "model_version", "activity.card1_n_prev"
    )
    assert sorted(scored_df.collect()) == [
        (1, "1", 0),
        (2, "1", 1),
        (3, "2", 2),
        (5, "2", 3),
    ]
