"""Validating and decoding the raw JSON feeds, and encoding payments as requests.

These are per-row expressions with no shuffle, so they work on both batch and streaming DataFrames. A request has
well over a hundred fields, which are packed into one array per type (whole, number, text) to keep plans narrow.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txrisk.functions.json_fields import (
    as_double,
    as_string,
    as_bigint,
    parse_raw_fields,
    is_missing,
    is_parsed_as_double,
    parse_object,
    empty_nested_objects,
)
from txrisk.functions.sql import let, string_array_literal
from txrisk.schema import (
    ENGINEERED_FEATURES,
    NUMERIC_COLUMNS,
    NUMERIC_FIELDS,
    REQUEST_VENDOR_COLUMNS,
    TEXT_FIELDS,
)

PRODUCT_CODES = ("W", "C", "R", "H", "S")
MAX_AMOUNT = 1_000_000
MAX_TEXT_LENGTH = 200
MAX_LABELS_PER_POST = 10_000

_INTEGER_FIELDS = ("transaction_id", "transaction_dt", "card1")
_REQUIRED_FIELDS = (*_INTEGER_FIELDS, "transaction_amt", "product_cd")
_LABEL_FIELDS = ("transaction_id", "is_fraud", "transaction_dt")
_TYPE_MESSAGES = {
    "whole": "must be a whole 64-bit number",
    "number": "must be a number",
    "text": "must be a string",
}

# Maps each field to its out-of-range condition template and error message.
_RANGE_CHECKS = {
    **dict.fromkeys((*_INTEGER_FIELDS, "d1"), ("{} < 0", "must not be negative")),
    "transaction_amt": (
        f"NOT ({{0}} > 0 AND {{0}} <= {MAX_AMOUNT})",
        f"must be above 0 and at most {MAX_AMOUNT}",
    ),
    "product_cd": (
        f"{{}} NOT IN {PRODUCT_CODES}",
        f"must be one of {', '.join(PRODUCT_CODES)}",
    ),
}

FieldsByType = dict[str, list[str]]


def request_fields(vendor_columns: Sequence[str] = REQUEST_VENDOR_COLUMNS) -> list[str]:
    """Return the input fields of a scoring request."""
    return list(
        dict.fromkeys(
            (*_INTEGER_FIELDS, *NUMERIC_FIELDS, *vendor_columns, *TEXT_FIELDS)
        )
    )


@dataclass(frozen=True)
class RequestSchema:
    """The numeric and text fields that a model reads from a request, in addition to its id, time and card.

    The defaults are the required fields and those needed for the pseudo-user and the row and history features.
    """

    numbers: tuple[str, ...] = ("transaction_amt", "addr1", "d1")
    texts: tuple[str, ...] = (
        "product_cd",
        "p_emaildomain",
        "r_emaildomain",
        "device_info",
    )

    @property
    def fields(self) -> tuple[str, ...]:
        return (*_INTEGER_FIELDS, *self.numbers, *self.texts)

    def covering(self, feature_names: Iterable[str]) -> "RequestSchema":
        """Return this schema extended with the source columns of the given features."""
        known_fields = {*self.fields, *ENGINEERED_FEATURES, "uid"}
        is_numeric = {}
        for name in feature_names:
            if (column := re.sub("_(map|freq|te)$", "", name)) not in known_fields:
                is_numeric.setdefault(
                    column, column == name or column in NUMERIC_COLUMNS
                )
        text_fields = (column for column in is_numeric if not is_numeric[column])
        return RequestSchema(
            (*self.numbers, *filter(is_numeric.get, is_numeric)),
            (*self.texts, *text_fields),
        )

    def by_kind(self, fields: Sequence[str] | None = None) -> FieldsByType:
        fields_by_type = {kind: [] for kind in _TYPE_MESSAGES}
        for name in fields or self.fields:
            fields_by_type[
                (
                    "whole"
                    if name in _INTEGER_FIELDS
                    else "text" if name in self.texts else "number"
                )
            ].append(name)
        return fields_by_type


DEFAULT_REQUEST_SCHEMA = RequestSchema((), TEXT_FIELDS).covering(request_fields())

# Request schemas keyed by effective time in epoch microseconds. The earliest also applies before its effective time.
SchemaTimeline = Mapping[int, RequestSchema]


def _places(fields_by_type: FieldsByType) -> dict[str, str]:
    return {
        name: f"{kind}[{index}]"
        for kind, names in fields_by_type.items()
        for index, name in enumerate(names)
    }


def _error_expr(condition: str, field: str, message: str, error_type: str) -> str:
    return f"IF({condition}, struct({field} AS field, '{message}' AS message, '{error_type}' AS error_type), NULL)"


_UNREADABLE_ERROR = _error_expr(
    "true", "'payload'", "must be a JSON object", "unreadable"
)


def _with_column_no_inline(df: DataFrame, expression: str, name: str) -> DataFrame:
    """Add an expensive column through a generator, so predicate pushdown cannot inline it into later filters."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def _parse_payload(df: DataFrame, fields_by_type: FieldsByType) -> DataFrame:
    """Add ``_raw`` with the JSON values of the payload's fields, and ``_typed`` with the decoded values.

    Nearly all requests have only finite JSON numbers in their numeric fields, which the parser converts directly
    (the fast path). Only the rest are reparsed to inspect each value, and only they have ``_raw.number`` set.
    """
    arrays = {
        kind: f"array({', '.join(f'_body.{name}' for name in names)})"
        for kind, names in fields_by_type.items()
    }

    def parse_expr(
        json_expr: str, number_type: str, variants: str, doubles: str
    ) -> str:
        sql_types = {"whole": "variant", "number": number_type, "text": "variant"}
        schema_ddl = ", ".join(
            f"{name} {sql_types[kind]}"
            for kind, names in fields_by_type.items()
            for name in names
        )
        casts = (
            f"CAST({array} AS array<variant>) AS {kind}"
            for kind, array in (arrays | {"number": variants}).items()
        )
        return parse_object(
            json_expr,
            schema_ddl,
            f"struct({', '.join(casts)}, CAST({doubles} AS array<double>) AS ready)",
        )

    has_overflow = "array_max(_usual.ready) = double('inf') OR array_min(_usual.ready) = double('-inf')"
    fast_path = let(
        "_usual",
        parse_expr("payload", "double", "NULL", arrays["number"]),
        f"IF({has_overflow}, NULL, _usual)",
    )
    integer_strings = parse_raw_fields(
        "payload", ", ".join(f"{name} string" for name in _INTEGER_FIELDS)
    )
    integer_expr = as_bigint(
        "_value",
        let(
            "_body",
            integer_strings,
            f"CAST({arrays['whole']} AS array<string>)[_place]",
        ),
    )
    decode_exprs = {
        "whole": integer_expr,
        "number": as_double("_value"),
        "text": as_string("_value"),
    }
    typed = {
        kind: f"transform(_raw.{kind}, (_value, _place) -> {expr})"
        for kind, expr in decode_exprs.items()
    }
    typed["number"] = f"coalesce(_raw.ready, {typed['number']})"
    slow_path = let(
        "_flat",
        empty_nested_objects("payload"),
        parse_expr("_flat", "variant", arrays["number"], "NULL"),
    )
    raw_df = _with_column_no_inline(df, f"coalesce({fast_path}, {slow_path})", "_raw")
    return _with_column_no_inline(
        raw_df,
        f"struct({', '.join(f'{array} AS {kind}' for kind, array in typed.items())})",
        "_typed",
    )


def _typed_columns(fields_by_type: FieldsByType) -> list[str]:
    return [
        f"_typed.{accessor} AS {name}"
        for name, accessor in _places(fields_by_type).items()
    ]


def decode_payloads(
    df: DataFrame, fields: Sequence[str], schema: RequestSchema = DEFAULT_REQUEST_SCHEMA
) -> DataFrame:
    """Replace ``payload`` with the typed ``fields``. Fields that are missing or have the wrong type are null."""
    fields_by_type = schema.by_kind(fields)
    other_columns = [name for name in df.columns if name != "payload"]
    return _parse_payload(df, fields_by_type).selectExpr(
        *other_columns, *_typed_columns(fields_by_type)
    )


def _request_errors_expr(fields_by_type: FieldsByType) -> str:
    accessors = _places(fields_by_type)
    field_checks = [
        _error_expr(
            f"_typed.{accessor} IS NULL AND {is_missing(f'_raw.{accessor}')}",
            f"'{name}'",
            "is required",
            "missing",
        )
        for name, accessor in zip(
            _REQUIRED_FIELDS, map(accessors.get, _REQUIRED_FIELDS)
        )
    ]
    field_checks += [
        _error_expr(
            condition.format(f"_typed.{accessors[name]}"),
            f"'{name}'",
            message,
            "out_of_range",
        )
        for name, (condition, message) in _RANGE_CHECKS.items()
    ]

    def check_elements(kind: str, condition: str, message: str, error_type: str) -> str:
        error = _error_expr(
            condition,
            f"{string_array_literal(fields_by_type[kind])}[_place]",
            message,
            error_type,
        )
        return f"IF(_raw.{kind} IS NULL, array(), transform(_typed.{kind}, (_value, _place) -> {error}))"

    too_long = f"is longer than {MAX_TEXT_LENGTH} characters"
    checks = [
        f"array({', '.join(field_checks)})",
        check_elements(
            "text", f"length(_value) > {MAX_TEXT_LENGTH}", too_long, "too_long"
        ),
    ]
    checks += [
        check_elements(
            kind,
            f"_value IS NULL AND NOT {is_missing(f'_raw.{kind}[_place]')}",
            message,
            "wrong_type",
        )
        for kind, message in _TYPE_MESSAGES.items()
    ]
    return f"IF(_raw IS NULL, array({_UNREADABLE_ERROR}), sort_array(array_compact(concat({', '.join(checks)}))))"


def check_requests(
    requests: DataFrame, schema: RequestSchema = DEFAULT_REQUEST_SCHEMA
) -> DataFrame:
    """Add the typed input fields and ``errors``, with a ``(field, message, error_type)`` for every invalid field."""
    fields_by_type = schema.by_kind()
    validated = _with_column_no_inline(
        _parse_payload(requests, fields_by_type),
        _request_errors_expr(fields_by_type),
        "errors",
    )
    return validated.selectExpr(
        *requests.columns, "errors", *_typed_columns(fields_by_type)
    )


def validate_requests_on_arrival(
    requests: DataFrame, timeline: SchemaTimeline
) -> DataFrame:
    """Add the fields common to all schemas, and the ``errors`` under the schema in effect at ``received_at``.

    Each payload is parsed only with its own schema. The plan reads ``requests`` once regardless of the number of
    schemas, so a stream can resume from its checkpoint with a different timeline.
    """
    first_start, *later_starts = sorted(timeline)
    schemas = list(
        dict.fromkeys(timeline[start] for start in (first_start, *later_starts))
    )
    active_index = "0"
    for start in later_starts:
        active_index = f"IF(unix_micros(received_at) >= {start}, {schemas.index(timeline[start])}, {active_index})"
    result_expr = f"struct(errors, {', '.join(RequestSchema().fields)})"
    df = requests.selectExpr(
        "struct(*) AS _request", f"{active_index} AS _schema", "NULL AS _verdict"
    )
    for index, schema in enumerate(schemas):
        is_active = f"_schema = {index}"
        validated = check_requests(
            df.selectExpr("*", f"IF({is_active}, _request.payload, NULL) AS payload"),
            schema,
        )
        df = validated.selectExpr(
            "_request",
            "_schema",
            f"IF({is_active}, {result_expr}, _verdict) AS _verdict",
        )
    return df.select("_request.*", "_verdict.*")


def validate_label_posts(posts: DataFrame) -> DataFrame:
    """Add each post's typed ``labels`` and its ``errors``. One invalid label rejects the whole post."""

    def labels_ddl(sql_type: str) -> str:
        return f"labels array<struct<{', '.join(f'{name} {sql_type}' for name in _LABEL_FIELDS)}>>"

    has_double = " OR ".join(
        is_parsed_as_double(f"_label.{name}") for name in _LABEL_FIELDS
    )
    field_exprs = ", ".join(
        f"{as_bigint(f'_label.{name}', f'_sent[_place].{name}')} AS {name}"
        for name in _LABEL_FIELDS
    )
    raw_df = _with_column_no_inline(
        posts, parse_object("payload", labels_ddl("variant"), "_body.labels"), "_raw"
    )
    label_strings = f"IF(exists(_raw, _label -> {has_double}), {parse_raw_fields('payload', labels_ddl('string'))}.labels, NULL)"
    typed_df = _with_column_no_inline(
        raw_df,
        let(
            "_sent",
            label_strings,
            f"transform(_raw, (_label, _place) -> struct({field_exprs}))",
        ),
        "labels",
    )

    has_time = f"NOT {is_missing('_raw[_place].transaction_dt')}"
    rules = {
        "transaction_id": (
            "coalesce(_label.transaction_id < 0, true)",
            "must be a whole number, at least 0",
        ),
        "is_fraud": ("coalesce(_label.is_fraud NOT IN (0, 1), true)", "must be 0 or 1"),
        "transaction_dt": (
            f"_label.transaction_dt IS NULL AND {has_time}",
            "must be a whole number",
        ),
    }
    label_checks = ", ".join(
        _error_expr(
            condition,
            f"concat('labels[', string(_place), '].{name}')",
            message,
            "bad_label",
        )
        for name, (condition, message) in rules.items()
    )
    list_error = _error_expr(
        "true",
        "'labels'",
        f"must be a list of 1 to {MAX_LABELS_PER_POST} objects",
        "bad_list",
    )
    errors = f"""CASE WHEN size(labels) BETWEEN 1 AND {MAX_LABELS_PER_POST}
        THEN array_compact(flatten(transform(labels, (_label, _place) -> array({label_checks}))))
        WHEN {parse_object("payload", "labels string")} IS NULL THEN array({_UNREADABLE_ERROR}) ELSE array({list_error}) END"""
    return _with_column_no_inline(typed_df, errors, "errors").select(
        *posts.columns, "labels", "errors"
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the validated requests or posts that have no errors."""
    return validated.where("size(errors) = 0").drop("errors")


def get_quarantined_rows(validated: DataFrame, id_column: str) -> DataFrame:
    """Return the requests or posts that failed validation, with their original payload and all their errors."""
    return validated.where("size(errors) > 0").select(
        id_column, "received_at", "payload", "errors"
    )


def explode_labels(accepted_posts: DataFrame) -> DataFrame:
    """Explode the accepted posts into one row per label, numbered from 1 within each post."""
    return accepted_posts.selectExpr(
        "post_id", "received_at", "posexplode(labels) AS (place, label)"
    ).selectExpr("post_id", "place + 1 AS label_no", "label.*", "received_at")


def encode_payloads(
    payments: DataFrame, vendor_columns: Sequence[str] = REQUEST_VENDOR_COLUMNS
) -> DataFrame:
    """Return the id, time, ``n_fields`` and a JSON ``payload`` of the non-null input fields. Labels are never included."""
    fields = request_fields(vendor_columns)
    fields_by_type = DEFAULT_REQUEST_SCHEMA.by_kind(fields)
    non_null_count = " + ".join(
        f"size(array_compact(array({', '.join(names)})))"
        for names in fields_by_type.values()
    )
    payload = f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'true'))"
    return payments.selectExpr(
        "transaction_id",
        "transaction_dt",
        f"{non_null_count} AS n_fields",
        f"{payload} AS payload",
    )
