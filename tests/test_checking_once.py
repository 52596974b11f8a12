"""Tests for the cost of request validation. All requests are synthetic."""

from tests.support import settings
from tests.test_online_state import to_score_requests, make_payment
from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources.logs import append_once, read_log
from txrisk.streaming.requests import QUARANTINE_SCHEMA, FeatureState
from txrisk.streaming.runner import catch_up, read_stream


def test_each_request_is_read_and_validated_once(spark, tmp_path):
    state = FeatureState(spark, f"{tmp_path}/state")
    inbox = f"{tmp_path}/inbox"
    quarantine_dir = f"{tmp_path}/aside"
    append_once(
        to_score_requests(
            spark,
            [
                make_payment(1, 10),
                make_payment(2, 20),
                make_payment(1, 10),
                {"card1": 1},
            ],
        ),
        inbox,
        "0",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        streams = state.start_requests(
            read_stream(spark, inbox, TABLE_SCHEMAS["score_requests"]), quarantine_dir
        )
        active_queries = spark.streams.active
        catch_up(streams)
    sources = [
        source
        for query in active_queries
        for progress in query.recentProgress
        for source in progress.sources
    ]
    assert (
        sum(
            source.numInputRows for source in sources if "{inbox}" in source.description
        )
        == 4
    )
    statuses = (
        read_log(spark, quarantine_dir, QUARANTINE_SCHEMA)
        .select("request_id", "status")
        .collect()
    )
    assert sorted(statuses) == [(2, "late"), (3, "invalid")]
