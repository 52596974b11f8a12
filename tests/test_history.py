from tests.payments import (
    HOT_CARD_ID,
    SCHEMA,
    compute_expected_history,
    make_payments,
    position,
    uid,
)
from tests.support import assert_fields, get_data_dir, keyed, get_physical_plan
from txrisk.operators.features import feature_table
from txrisk.operators.history import history_features
from txrisk.operators.hot_keys import find_hot_keys
from txrisk.queries.features import velocity_windows
from txrisk.session import create_df_from_records


def compute_single_user_features(spark, *payments: tuple[int, float]) -> list[dict]:
    records = [
        {
            "transaction_id": txn_id,
            "transaction_dt": dt,
            "transaction_amt": amount,
            "card1": 1,
        }
        for txn_id, (dt, amount) in enumerate(payments)
    ]
    return [
        row
        for _, row in sorted(
            keyed(
                history_features(create_df_from_records(spark, records, SCHEMA))
            ).items()
        )
    ]


def test_features_match_brute_force(spark, any_size):
    payments = make_payments(400)
    features = keyed(feature_table(create_df_from_records(spark, payments, SCHEMA)))
    assert len(features) == len(payments)
    for payment in payments:
        assert_fields(
            features[payment["transaction_id"]],
            compute_expected_history(payment, payments) | {"uid": uid(payment)},
        )


def test_high_volume_card_is_detected_as_hot_key(spark, as_if_large):
    assert list(
        find_hot_keys(
            create_df_from_records(spark, make_payments(400), SCHEMA), "card1"
        ).hot
    ) == [HOT_CARD_ID]


def test_features_do_not_leak_future_payments_or_labels(spark):
    payments = sorted(make_payments(200, seed=3), key=position)
    expected = keyed(history_features(create_df_from_records(spark, payments, SCHEMA)))
    earlier_payments = [
        payment | {"is_fraud": 1 - payment["is_fraud"]}
        for payment in reversed(payments[:120])
    ]
    for txn_id, features in keyed(
        history_features(create_df_from_records(spark, earlier_payments, SCHEMA))
    ).items():
        assert features == expected[txn_id]


def test_window_includes_lower_bound_and_earlier_ids_in_same_second(spark):
    rows = compute_single_user_features(
        spark, (99, 1.0), (100, 2.0), (3_700, 4.0), (3_700, 8.0)
    )
    assert [row["card1_amt_1h"] for row in rows] == [0, 1, 2, 6]
    assert [row["card1_secs_since_last"] for row in rows] == [None, 1, 3_600, 0]


def test_payments_with_null_card_are_kept_with_null_card_history(spark, any_size):
    payments = [
        payment | {"card1": None} if payment["is_fraud"] else payment
        for payment in make_payments(60)
    ]
    features = keyed(history_features(create_df_from_records(spark, payments, SCHEMA)))
    assert all(
        (features[row["transaction_id"]]["card1_cnt_7d"] is None) == row["is_fraud"]
        for row in payments
    )


def test_constant_amounts_have_exactly_zero_stddev(spark):
    for amount in (29.99, 999_999.999):
        last_row = compute_single_user_features(
            spark, *((second, amount) for second in range(8))
        )[-1]
        assert (last_row["uid_amt_std_prev"], last_row["uid_amt_zscore"]) == (0, 0)


def test_stddev_is_numerically_stable_for_large_nearly_equal_amounts(spark):
    last_row = compute_single_user_features(
        spark, (1, 999_999.98), (2, 999_999.99), (3, 1_000_000.0), (4, 5.0)
    )[-1]
    assert abs(last_row["uid_amt_std_prev"] - 0.01) < 1e-12


def test_card_and_uid_windows_share_one_shuffle_and_prune_columns(spark):
    plan = get_physical_plan(velocity_windows(spark, get_data_dir("sf0.001")))
    assert plan.count("Exchange") == 1
    assert "p_emaildomain" not in plan and "v20" not in plan
