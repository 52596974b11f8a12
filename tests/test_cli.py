"""Tests for the CLI jobs in pipeline order, from raw CSV to a monitored scoring stream."""

import json
from pathlib import Path

import pytest

from tests.support import at, get_data_dir
from txrisk.cli import JOBS, main
from txrisk.models.registry import Registry
from txrisk.sources.tables import read_table


def write_feed(feed_dir: str, id_column: str, payloads: list[str]) -> None:
    Path(feed_dir).mkdir(parents=True)
    records = (
        {id_column: i, "received_at": at(i).isoformat(), "payload": payload}
        for i, payload in enumerate(payloads)
    )
    Path(feed_dir, "feed.json").write_text("\n".join(map(json.dumps, records)))


def test_query_runs_by_name(spark, capsys):
    main(
        ["query", "--name=profiling.class_balance", f"--data={get_data_dir('sf0.001')}"]
    )
    assert "never_fraud_accuracy" in capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert "--workspace" in capsys.readouterr().out
