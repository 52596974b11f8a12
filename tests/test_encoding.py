import numpy as np
import pytest

from tests.payments import SCHEMA, make_payments
from tests.support import assert_fields, get_data_dir, count_executed_broadcasts, keyed
from txrisk.functions.payment import category_key
from txrisk.operators.encoding import CategoryCounts, source_column
from txrisk.operators.features import feature_vectors, pack_inputs
from txrisk.queries import inputs
from txrisk.queries.features import target_encode_out_of_fold
from txrisk.schema import TARGET_COLUMNS
from txrisk.session import create_df_from_records, create_df_from_tuples

FEATURES = ("card1_freq", "addr1_freq", "card1_te", "device_info_te", "product_cd_te")


def test_category_key_formats_numbers_without_scientific_notation(spark):
    expected_keys = {
        1234.0: "1234.0",
        1e7: "10000000.0",
        1e19: "10000000000000000000.0",
        -2.5: "-2.5",
        1e-5: "0.00001",
    }
    df = create_df_from_tuples(spark, zip([*expected_keys, None]), "addr1 double")
    assert [row[0] for row in df.selectExpr(category_key("addr1")).collect()] == [
        *expected_keys.values(),
        "__nan__",
    ]


def test_encodings_match_brute_force_whether_broadcast_or_shuffled(spark, any_size):
    train = make_payments(300)
    holdout = [
        *make_payments(60, seed=9),
        {"transaction_id": -1, "card1": 999, "addr1": 5.0, "device_info": "__nan__"},
    ]
    encoders = CategoryCounts(
        create_df_from_records(spark, train, SCHEMA), FEATURES
    ).encoders()
    encoded = keyed(
        encoders.apply(
            create_df_from_records(spark, holdout, SCHEMA), FEATURES, ["transaction_id"]
        )
    )
    prior = np.mean([payment["is_fraud"] for payment in train])
    for payment in holdout:
        for name in FEATURES:
            value = payment.get(source_column(name))
            value = None if value == "__nan__" else value
            labels = [
                row["is_fraud"] for row in train if row[source_column(name)] == value
            ]
            expected = (
                len(labels) / 300
                if name.endswith("freq")
                else (sum(labels) + 100 * prior) / (len(labels) + 100)
            )
            assert_fields(encoded[payment["transaction_id"]], {name: expected})


def test_only_encodings_within_size_limit_are_broadcast(spark, as_if_large):
    encoders = CategoryCounts(
        create_df_from_records(spark, make_payments(300), SCHEMA), FEATURES
    ).encoders()
    assert set(encoders.oversized) == {"card1", "device_info"}


def test_all_columns_share_one_broadcast_regardless_of_encoding_type(spark):
    payments_df = create_df_from_records(spark, make_payments(300), SCHEMA)
    assert (
        count_executed_broadcasts(
            CategoryCounts(payments_df, FEATURES)
            .encoders()
            .apply(payments_df, FEATURES, ())
        )
        == 1
    )


def test_out_of_fold_encodings_use_only_other_folds(spark):
    data_dir = get_data_dir("sf0.001")
    categories_pdf = (
        inputs.payments(spark, data_dir)
        .select("transaction_id", *TARGET_COLUMNS)
        .toPandas()
        .fillna("missing")
    )
    encoded_pdf = (
        target_encode_out_of_fold(spark, data_dir)
        .toPandas()
        .merge(categories_pdf, on="transaction_id")
    )
    assert (
        encoded_pdf.fold.value_counts() - len(encoded_pdf) / 5
    ).abs().max() <= 2 * len(encoded_pdf) ** 0.5
    for fold, in_fold_pdf in encoded_pdf.groupby("fold"):
        out_of_fold_pdf = encoded_pdf[encoded_pdf.fold != fold]
        for column in TARGET_COLUMNS:
            grouped_labels = out_of_fold_pdf.groupby(column).is_fraud
            encodings = (
                grouped_labels.sum() + 100 * out_of_fold_pdf.is_fraud.mean()
            ) / (grouped_labels.count() + 100)
            expected = (
                in_fold_pdf[column].map(encodings).fillna(encoded_pdf.is_fraud.mean())
            )
            assert in_fold_pdf[f"{column}_te"].tolist() == pytest.approx(
                expected.tolist()
            )


def test_feature_vectors_follow_requested_feature_order(spark):
    schema = "transaction_id long, is_fraud long, card1 long, c1 double, c2 double, m4 string"
    df = create_df_from_tuples(
        spark, [(1, 0, 5, 0.1, None, "M2"), (2, 1, 5, 3.0, 4.0, "m2")], schema
    )
    encoders = CategoryCounts(df, ["card1_freq"]).encoders()
    feature_names = ["c2", "card1_freq", "m4_map", "c1"]
    vectors = keyed(
        feature_vectors(
            pack_inputs(df, sorted(feature_names)),
            feature_names,
            encoders,
            ["transaction_id"],
        )
    )
    assert vectors[1]["features"] == [None, 1, 2, np.float32(0.1)]
    assert vectors[2]["features"] == [4, 1, None, 3]
    with pytest.raises(ValueError, match="c3"):
        feature_vectors(df, ["c3"], encoders, [])
