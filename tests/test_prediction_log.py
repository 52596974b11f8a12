"""Tests for the time-partitioned prediction log. Predictions are synthetic unless a test loads a data directory."""

import random
from pathlib import Path

import pytest
from tests.support import NOON, at, get_data_dir, keyed
from txrisk.models.registry import Registry
from txrisk.plans.monitoring import check_recent_drift
from txrisk.queries import inputs, streams
from txrisk.schema import TABLE_SCHEMAS
from txrisk.session import create_df_from_records
from txrisk.sources import files
from txrisk.sources.logs import PredictionLog, append_once
from txrisk.streaming.runner import start_append
from txrisk.streaming.series import build_drift_series

DAY = 86_400
HOUR = 3_600
SCHEMA = TABLE_SCHEMAS["prediction_log"]
FIRST_HOUR = int(NOON.timestamp()) // HOUR


def logged(
    transaction_id: int, offset_seconds: float, dt: int, version: str = "1"
) -> dict:
    fields = {
        "score": transaction_id % 97 / 100,
        "decision": "review",
        "transaction_amt": float(transaction_id % 50),
    }
    return dict(
        transaction_id=transaction_id,
        logged_at=at(offset_seconds),
        transaction_dt=dt,
        model_version=version,
        **fields,
    )


def test_log_tail_yields_same_window_as_full_log(spark, tmp_path):
    rng = random.Random(4)
    log = PredictionLog(spark, str(tmp_path), SCHEMA)
    records = []
    for i in range(600):
        transaction_id = rng.choice([i] * 5 + [rng.randrange(i + 1)])
        dt = max(
            DAY * (i // 60 + rng.choice([0] * 9 + [1, -3])) + rng.randrange(DAY), 0
        )
        records.append(
            logged(
                transaction_id,
                30 * i,
                dt,
                rng.choice(["1"] * 4 + ["a/b=c"]) if i < 550 else "2",
            )
        )
    log.append_once(create_df_from_records(spark, records, SCHEMA), "all")

    def get_window(rows: list[dict], version: str, count: int, as_of) -> list:
        visible_rows = sorted(
            (row for row in rows if row["logged_at"] < as_of),
            key=lambda row: row["logged_at"],
        )
        latest_rows = {row["transaction_id"]: row for row in visible_rows}.values()
        return sorted(
            (r["transaction_dt"], r["logged_at"])
            for r in latest_rows
            if r["model_version"] == version
        )[-count:]

    tail_sizes = []
    for version, count, since in [
        ("1", 40, 18_000),
        ("1", 40, 9_000),
        ("a/b=c", 9, 18_000),
        ("2", 99, 0),
        ("3", 1, 0),
    ]:
        tail = log.covering(version, count, at(since)).toArrow().to_pylist()
        tail_sizes.append(len(tail))
        for as_of in map(at, range(since, 18_001, 900)):
            assert get_window(tail, version, count, as_of) == get_window(
                records, version, count, as_of
            )
    assert tail_sizes[0] <= 240 and tail_sizes[3:] == [120, 0]


def test_retry_completes_interrupted_append_without_rewriting(
    spark, tmp_path, monkeypatch
):
    log = PredictionLog(spark, str(tmp_path), SCHEMA)
    publish = files.publish
    divisors = iter([1, 1, 0])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files, "publish", lambda *paths: 1 / next(divisors) and publish(*paths)
        )
        log.append_once(
            create_df_from_records(
                spark, [logged(i, i * HOUR, 0) for i in range(3)], SCHEMA
            ),
            "entry",
        )
    assert list(keyed(log.read())) == [0]
    log.append_once(
        create_df_from_records(
            spark, [logged(i, 9 * HOUR, 0) for i in range(3)], SCHEMA
        ),
        "entry",
    )
    assert {n: row["logged_at"] for n, row in keyed(log.read()).items()} == {
        n: at(n * HOUR) for n in range(3)
    }


def test_append_query_commits_multiple_batches_across_restart(spark, monkeypatch):
    start_calls = []

    def get_commit_state(log_dir: str, checkpoint: str) -> tuple[int, dict]:
        part_files = Path(log_dir.removeprefix("file:")).rglob("*.parquet")
        commits = Path(checkpoint.removeprefix("file:")).glob("commits/[0-9]")
        return len(list(commits)), {
            path: (path.stat().st_mtime_ns, path.read_bytes()) for path in part_files
        }

    def spy_start_append(df, *dirs, **options):
        start_calls.append((dirs, *get_commit_state(*dirs)))
        return start_append(df, *dirs, **options)

    monkeypatch.setattr(streams, "start_append", spy_start_append)
    data_dir = get_data_dir("sf0.001")
    assert (
        streams.append_prediction_log(spark, data_dir).count()
        == inputs.prediction_log(spark, data_dir).count()
    )
    (dirs, initial_commits, _), (restart_dirs, restart_commits, restart_files) = (
        start_calls
    )
    final_commits, final_files = get_commit_state(*dirs)
    assert dirs == restart_dirs and (
        initial_commits,
        restart_commits,
        final_commits,
    ) == (0, 1, 4)
    assert restart_files and restart_files.items() < final_files.items()
