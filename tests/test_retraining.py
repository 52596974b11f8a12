import json
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.forests import build_forest, leaf, build_tiny_model
from tests.support import NOON, at
from txrisk.models.growing import TreeSettings
from txrisk.models.registry import Registry
from txrisk.plans.monitoring import retrain_if_needed
from txrisk.schema import get_model_features


@pytest.fixture(scope="module")
def clueless(spark):
    """Return a baseline champion model that gives every payment the same score."""
    forest = build_forest(spark, [leaf(-3.0)], list(get_model_features()))
    return build_tiny_model(
        spark,
        forest=forest,
        settings=TreeSettings(0.1, 31, 40),
        monitor_columns=("transaction_amt",),
    )


@pytest.fixture
def registry(spark, tmp_path, clueless):
    model_registry = Registry(spark, str(tmp_path))
    model_registry.register(clueless, at(-10_000))
    return model_registry


def make_monitoring_summary(drift: bool = True, labelled: int = 5_000) -> dict:
    return {
        "checked_at": NOON,
        "drift_detected": drift,
        "performance": {"all": {"labelled_rows": labelled}},
    }


def start(trigger: str) -> dict:
    return {"decision": "STARTED", "run_trigger": trigger}


def test_retraining_requires_drift_labels_and_elapsed_cooldown(registry):
    def get_outcome(**overrides):
        result = retrain_if_needed(
            make_monitoring_summary(**overrides), registry, start_retraining=start
        )
        return result["verdict"], result["run"]["decision"]

    assert get_outcome(drift=False, labelled=0) == ("no_drift", "SKIPPED")
    assert get_outcome(labelled=4_999) == ("waiting_for_labels", "SKIPPED")
    registry.record_run({"run_at": at(-3_600), "decision": "REJECTED"})
    assert get_outcome() == ("retrain", "STARTED")
    assert (
        retrain_if_needed(make_monitoring_summary(), registry)["run"]["reason"]
        == "automatic retraining is off"
    )
    registry.record_run({"run_at": at(-3_599), "decision": "REJECTED"})
    assert get_outcome() == ("cooldown", "SKIPPED")


@pytest.mark.parametrize("hours, decision", [(2.9, "SKIPPED"), (3.1, "STARTED")])
def test_active_retraining_blocks_new_runs_until_stale(
    registry, tmp_path, hours, decision
):
    (tmp_path / "running").mkdir()
    (tmp_path / "running" / "other.json").write_text(
        json.dumps({"began": (NOON - timedelta(hours=hours)).isoformat()})
    )
    assert (
        retrain_if_needed(make_monitoring_summary(), registry, start_retraining=start)[
            "run"
        ]["decision"]
        == decision
    )
