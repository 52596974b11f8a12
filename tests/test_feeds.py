"""Tests for feed parsing and validation. All payloads are synthetic, and many are intentionally malformed."""

import json

from tests.support import at, keyed
from txrisk.operators.feeds import (
    RequestSchema,
    accepted,
    validate_label_posts,
    check_requests,
    decode_payloads,
    explode_labels,
)
from txrisk.queries.streams_sql import STREAM_INGEST_LABELS
from txrisk.schema import TABLE_SCHEMAS
from txrisk.session import create_df_from_tuples

VALID_JSON_FIELDS = '"transaction_id":1,"transaction_dt":2,"card1":3,"transaction_amt":4.5,"product_cd":"W"'


def request(extra_fields: str) -> str:
    return "{" + VALID_JSON_FIELDS + "," + extra_fields + "}"


INVALID_FIELD_CASES = {
    request('"card1":12.0'): [],
    request('"card1":"12","transaction_amt":"0.001"'): [],
    request('"card1":1e3,"c1":-2.5E-3'): [],
    request('"transaction_id":9223372036854775807'): [],
    request('"transaction_amt":1000000,"d1":0,"c1":null,"card4":null,"m1":""'): [],
    request('"transaction_amt":"x","transaction_amt":7'): [],
    request('"extra":{"card1":-1,"k":1,"k":2},"id_23":5,"v1":"x","CARD1":-1'): [],
    request(f'"device_info":"{"😀" * 200}"'): [],
    f" \n{{{VALID_JSON_FIELDS}}}\n": [],
    request(f'"device_info":"{"x" * 201}"'): ["device_info"],
    request('"transaction_id":9223372036854775808'): ["transaction_id"],
    request('"card1":12.5,"transaction_dt":-1'): ["card1", "transaction_dt"],
    request('"card1":null,"product_cd":"w"'): ["card1", "product_cd"],
    request('"transaction_amt":null'): ["transaction_amt"],
    request('"transaction_amt":0'): ["transaction_amt"],
    request('"transaction_amt":1000000.01,"d1":"-0.5"'): ["d1", "transaction_amt"],
    request('"c1":true,"c2":"NaN","c3":"1e3","c4":" 1","c5":[1],"c6":""'): [
        "c1",
        "c2",
        "c3",
        "c4",
        "c5",
        "c6",
    ],
    request('"card1":1e-30,"transaction_dt":-1e-30'): ["card1", "transaction_dt"],
    request('"card1":12.00000000000000000001'): ["card1"],
    request('"device_info":{"a":1,"a":2}'): ["device_info"],
    request('"c1":[{"a":{"}":1},"a":2}],"m1":"{\\"a\\":1}"'): ["c1"],
    request('"c1":{broken}'): ["payload"],
    request('"c1":1e999'): ["c1"],
    request('"card1":1.00000000000000000001e0'): ["card1"],
    request(f'"card1":1.{"0" * 45}1'): ["card1"],
    request('"card1":9.223372036854775808e18,"transaction_dt":1e-400'): [
        "card1",
        "transaction_dt",
    ],
    request(
        '"card1":9.223372036854775807e18,"transaction_dt":0e999,"transaction_id":1200E-2'
    ): [],
    request('"c2":"Infinity"'): ["c2"],
    request('"v20":{"k":1},"card4":7,"m1":true'): ["card4", "m1", "v20"],
    "{}": [
        "card1",
        "product_cd",
        "transaction_amt",
        "transaction_dt",
        "transaction_id",
    ],
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            f"[{{{VALID_JSON_FIELDS}}}]",
            "{" + VALID_JSON_FIELDS,
            f"{{{VALID_JSON_FIELDS}}} x",
            f"{{{VALID_JSON_FIELDS}}},{{}}",
        ],
        ["payload"],
    ),
    f'{{{VALID_JSON_FIELDS}}}],"seal":0}}': ["payload"],
    request('"c1":NaN'): ["payload"],
    request("'c1':1"): ["payload"],
}


def feed(spark, table_name: str, payloads):
    return create_df_from_tuples(
        spark,
        [(i, at(i), payload) for i, payload in enumerate(payloads)],
        TABLE_SCHEMAS[table_name],
    )


def test_each_invalid_field_is_reported_once(spark):
    validated_rows = (
        check_requests(feed(spark, "score_requests", INVALID_FIELD_CASES))
        .select("payload", "errors.field")
        .collect()
    )
    assert dict(map(tuple, validated_rows)) == INVALID_FIELD_CASES


def test_errors_include_field_message_and_type(spark):
    payload = request('"card1":null,"d1":-1,"m1":1')
    (row,) = (
        check_requests(feed(spark, "score_requests", [payload]))
        .select("errors")
        .collect()
    )
    assert [tuple(error) for error in row.errors] == [
        ("card1", "is required", "missing"),
        ("d1", "must not be negative", "out_of_range"),
        ("m1", "must be a string", "wrong_type"),
    ]


def test_accepted_requests_are_cast_losslessly(spark):
    payload = request(
        '"transaction_id":"9007199254740993","c1":"0.1","device_info":" a\\"\\u00e9\\\\"'
    )
    (row,) = accepted(
        check_requests(feed(spark, "score_requests", [payload, "{}"]))
    ).collect()
    assert (row.transaction_id, row.c1, row.c2, row.device_info) == (
        2**53 + 1,
        0.1,
        None,
        ' a"é\\',
    )


def test_non_numeric_values_decode_to_null(spark):
    payloads_df = feed(spark, "score_requests", [request('"c1":"many","v7":2')])
    (row,) = decode_payloads(payloads_df, ["c1", "v7", "transaction_amt"]).collect()
    assert (row.c1, row.v7, row.transaction_amt) == (None, 2, 4.5)


def make_label_payload(*labels) -> str:
    return json.dumps({"labels": labels})


def test_one_invalid_label_rejects_entire_post(spark):
    valid_label = {"transaction_id": 5, "is_fraud": 1}
    expected_errors = {
        make_label_payload(
            valid_label,
            {"transaction_id": "6", "is_fraud": 0.0, "transaction_dt": -3, "memo": []},
        ): [],
        make_label_payload(*[valid_label] * 10_000): [],
        make_label_payload(*[valid_label] * 10_001): ["labels"],
        make_label_payload(): ["labels"],
        json.dumps({"labels": valid_label}): ["labels"],
        json.dumps({"labels": json.dumps([valid_label])}): ["labels"],
        make_label_payload(valid_label, 5): ["labels"],
        make_label_payload(valid_label, None): [
            "labels[1].transaction_id",
            "labels[1].is_fraud",
        ],
        make_label_payload(valid_label, valid_label | {"is_fraud": 2}): [
            "labels[1].is_fraud"
        ],
        make_label_payload(valid_label | {"is_fraud": True}): ["labels[0].is_fraud"],
        make_label_payload(valid_label | {"transaction_id": -1}): [
            "labels[0].transaction_id"
        ],
        make_label_payload(valid_label | {"transaction_dt": 1.5}): [
            "labels[0].transaction_dt"
        ],
        make_label_payload(valid_label) + "]": ["payload"],
        None: ["payload"],
    }
    validated_df = validate_label_posts(feed(spark, "label_posts", expected_errors))
    assert [
        row[0]
        for row in validated_df.orderBy("post_id").select("errors.field").collect()
    ] == list(expected_errors.values())
    first_post = keyed(
        explode_labels(accepted(validated_df)).where("post_id = 0"), "label_no"
    )
    assert [
        (row["transaction_id"], row["is_fraud"], row["transaction_dt"])
        for row in (first_post[1], first_post[2])
    ] == [
        (5, 1, None),
        (6, 0, -3),
    ]


def test_integers_in_scientific_notation_keep_full_precision(spark):
    payload = request('"note":"a \\" 1e5","transaction_id":9007199254740993e0')
    assert (
        check_requests(feed(spark, "score_requests", [payload])).first().transaction_id
        == 9007199254740993
    )
    post = '{"labels": [{"transaction_id":1,"is_fraud":0}, {"transaction_id":90071992547409.93e2,"is_fraud":1e0}]}'
    labels_df = explode_labels(
        accepted(validate_label_posts(feed(spark, "label_posts", [post])))
    )
    assert labels_df.select("transaction_id", "is_fraud").collect() == [
        (1, 0),
        (9007199254740993, 1),
    ]


def test_only_fields_in_model_schema_are_validated(spark):
    schema = RequestSchema().covering(
        ["id_07", "id_23_map", "card5_freq", "uid_cnt_1h", "card1_te"]
    )
    assert set(schema.fields) - set(RequestSchema().fields) == {
        "id_07",
        "id_23",
        "card5",
    }
    payload = request('"c1":"wrong","id_07":"wrong","id_23":5,"card5":[]')
    assert check_requests(feed(spark, "score_requests", [payload]), schema).select(
        "errors.field"
    ).first()[0] == [*("card5", "id_07", "id_23")]
