"""SQL expressions for strict JSON parsing. Fields are read as variants, which preserve their JSON type."""

from txrisk.functions.sql import let
from txrisk.functions.sql import text as literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"^(-?)(\d+)(?:[.](\d+))?(?:[eE]([+-]?\d+))?\z"


def parse_object(json_expr: str, fields_ddl: str, result_expr: str = "_body") -> str:
    """Parse ``json_expr`` into a struct ``_body`` with schema ``fields_ddl`` and evaluate ``result_expr`` on it.

    The result is null unless the input is exactly one such object. Spark stops after the first JSON value,
    so the input is wrapped in an envelope ending with its hash to force a full parse and detect trailing garbage.
    """
    envelope = f"""concat('{{"body":[', {json_expr}, '],"seal":', string(xxhash64({json_expr})), '}}')"""
    parsed = f"from_json({envelope}, 'body array<struct<{fields_ddl}>>, seal bigint, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"_doc.broken IS NULL AND _doc.seal = xxhash64({json_expr}) AND size(_doc.body) = 1"
    body = let("_doc", parsed, f"IF({is_valid}, get(_doc.body, 0), NULL)")
    return let("_body", body, f"IF(_body IS NULL, NULL, {result_expr})")


def empty_nested_objects(json_expr: str, max_depth: int = 16) -> str:
    """Replace the nested objects in a JSON object with ``{}``; null if the input is not a JSON object.

    A variant cannot hold an object with duplicate keys. An empty object is still invalid for a scalar field.
    """
    members_pattern = rf'(?:[^{{}}"]++|{_STRING_PATTERN})*+'
    for _ in range(max_depth):
        members_pattern = rf'(?:[^{{}}"]++|{_STRING_PATTERN}|\{{{members_pattern}\}})*+'
    pattern = literal(rf"(^\s*+\{{|{_STRING_PATTERN})|(\{{){members_pattern}(\}})")
    return parse_object(
        json_expr, "_unused string", f"regexp_replace({json_expr}, {pattern}, '$1$2$3')"
    )


def is_missing(variant: str) -> str:
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def _digits(variant: str) -> str:
    """Serialise a variant to JSON, stripping the quotes if it is a string containing a plain decimal number."""
    return f"""regexp_replace(to_json({variant}), '^"(-?[0-9]+([.][0-9]+)?)"$', '$1')"""


def as_double(variant: str) -> str:
    """Cast a variant to double; null if it is not numeric."""
    return f"try_cast({_digits(variant)} AS double)"


def parse_raw_fields(json_expr: str, fields_ddl: str) -> str:
    """Parse the string fields in ``fields_ddl`` from a JSON object, preserving the original text of numbers."""
    next_number_pattern = literal(
        rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
    )
    return f"""from_json(regexp_replace({json_expr}, {next_number_pattern}, '$1"$2"'), '{fields_ddl}')"""


def is_parsed_as_double(variant: str) -> str:
    """Check whether the value was parsed as a double, as happens with exponents or more than 38 digits."""
    return f"schema_of_variant({variant}) = 'DOUBLE'"


def as_bigint(variant: str, raw_text: str) -> str:
    """Cast a variant to bigint, exact beyond 2^53; null if it is not a 64-bit integer (12.0 and 1e3 are accepted).

    The integer check uses the decimal digits. ``raw_text`` is the number's original text and is used only
    when :func:`is_parsed_as_double` is true.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(_text, {literal(_NUMBER_PATTERN)}, {group})"
        for group in range(1, 5)
    )
    num_zeros = f"IF({exponent} = '', 0L, try_cast({exponent} AS int)) + length({integer_part}) - length(_figures)"
    scaled = f"""CASE WHEN {integer_part} = '' THEN NULL WHEN _figures = '' THEN 0L
        WHEN {num_zeros} BETWEEN 0 AND 18 THEN try_cast({sign} || _figures || repeat('0', int({num_zeros})) AS bigint) END"""
    fallback = let(
        "_figures", f"trim(TRAILING '0' FROM {integer_part} || {fraction})", scaled
    )
    digits = f"IF({is_parsed_as_double(variant)}, {raw_text}, {_digits(variant)})"
    return let("_text", digits, f"coalesce(try_cast(_text AS bigint), {fallback})")


def as_string(variant: str) -> str:
    """Cast a variant to string; null if it is not a JSON string."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"
