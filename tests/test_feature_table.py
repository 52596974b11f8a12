import re

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, get_data_dir, get_physical_plan, settings
from txrisk.operators.features import feature_table
from txrisk.operators.prepare import downcast
from txrisk.queries import inputs
from txrisk.schema import EVENT_ORDER, get_model_features
from txrisk.session import BROADCAST_BYTES_KEY, MIN_TASK_ROWS_KEY
from txrisk.sources.buckets import BUCKETED_JOIN_CONF, read_bucketed, write_bucketed


@pytest.mark.parametrize(
    ("budget", "join"), [(1 << 20, "ShuffledHashJoin"), (1_000, "SortMergeJoin")]
)
def test_identity_is_scanned_once_and_history_uses_hash_join_only_within_size_limit(
    spark, budget, join
):
    data_dir = get_data_dir("sf0.001")
    with settings(spark, {BROADCAST_BYTES_KEY: budget}):
        plan = get_physical_plan(
            feature_table(
                inputs.transactions(spark, data_dir),
                inputs.read_identity(spark, data_dir),
            )
        )
    assert plan.count("FileScan") == 3 and plan.count(join) == 1


@pytest.mark.parametrize("names", [(), get_model_features()])
def test_identity_table_over_row_limit_is_not_broadcast_regardless_of_file_size(
    spark, names
):
    data_dir = get_data_dir("sf0.001")
    expected = inputs.features(spark, data_dir, names).toArrow()
    with settings(
        spark, {MIN_TASK_ROWS_KEY: inputs.read_identity(spark, data_dir).count() - 1}
    ):
        features_df = inputs.features(spark, data_dir, names)
        assert "Broadcast" not in get_physical_plan(features_df) + get_physical_plan(
            inputs.payments(spark, data_dir)
        )
        assert (
            features_df.toArrow()
            .sort_by("transaction_id")
            .equals(expected.sort_by("transaction_id"))
        )


def test_bucketed_table_is_in_event_order_and_raw_rows_are_not_shuffled(
    spark, tmp_path, any_size
):
    columns = "transaction_amt card1 addr1 d1 p_emaildomain r_emaildomain device_info v1".split()
    payments_df = downcast(
        inputs.payments(spark, get_data_dir("sf0.01")).select(*EVENT_ORDER, *columns)
    )
    for _ in range(2):
        write_bucketed(payments_df, f"{tmp_path}/table", EVENT_ORDER, 6_000)
    buckets = [
        pq.read_table(path, columns=[*EVENT_ORDER])
        for path in sorted(tmp_path.glob("table/*.parquet"))
    ]
    sort_keys = [
        tuple(row.values()) for bucket in buckets for row in bucket.to_pylist()
    ]
    assert (
        len(buckets) == 3 and len(sort_keys) == 6_000 and sort_keys == sorted(sort_keys)
    )

    with settings(spark, BUCKETED_JOIN_CONF):
        features_df = feature_table(read_bucketed(spark, f"{tmp_path}/table"))
        plan_above_raw_scan = re.split(
            r"FileScan [^\n]*v1#", get_physical_plan(features_df)
        )[0]
        assert "SortMergeJoin" in plan_above_raw_scan and not re.search(
            r"Exchange|Sort \[", plan_above_raw_scan
        )
        assert_same_table(features_df.toArrow(), feature_table(payments_df).toArrow())
