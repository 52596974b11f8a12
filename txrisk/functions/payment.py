"""Stateless features and keys derived from a single payment."""

from collections.abc import Mapping

from txrisk.functions.sql import text
from txrisk.schema import FLAG_CODES, NUMERIC_COLUMNS

DAY_EXPR = "(transaction_dt div 86400)"

# Many users share a card value, so the key also includes the billing region and the first-seen day.
PSEUDO_USER_EXPR = f"""concat_ws('_',
    coalesce(string(card1), 'na'),
    coalesce(string(try_cast(rint(addr1) AS bigint)), string(double(addr1)), 'na'),
    coalesce(string(floor({DAY_EXPR} - double(d1))), 'na'))"""

ROW_FEATURE_EXPRESSIONS = {
    "uid": PSEUDO_USER_EXPR,
    "hour_of_day": "int(transaction_dt div 3600 % 24)",
    "dow": f"int({DAY_EXPR} % 7)",
    "log_amt": "log1p(transaction_amt)",
    "amt_cents": "rint((transaction_amt - floor(transaction_amt)) * 10000) / 100",
    "email_match": "int(p_emaildomain = r_emaildomain)",
}


def row_feature_columns() -> list[str]:
    """Return ``selectExpr`` expressions for the pseudo-user ID and the five stateless features."""
    return [
        f"{expression} AS {name}"
        for name, expression in ROW_FEATURE_EXPRESSIONS.items()
    ]


def encode_flag(column: str, codes: Mapping[str, int] | None = None) -> str:
    """Encode a flag column using ``codes`` (by default its ``FLAG_CODES`` entry). Unknown values become null."""
    cases = " ".join(
        f"WHEN {text(value)} THEN {code:d}"
        for value, code in (codes or FLAG_CODES[column]).items()
    )
    return f"CASE {column} {cases} END"


def category_key(column: str) -> str:
    """Build the encoder lookup key: strings as is, numbers in plain notation (``1234.0``), null as ``__nan__``."""
    if column not in NUMERIC_COLUMNS:
        return f"coalesce({column}, '__nan__')"
    integer_part = f"try_cast({column} AS bigint)"
    decimal_str = f"regexp_replace(string(try_cast({column} AS decimal(38, 18))), '(?<=[0-9])0+$', '')"
    return f"coalesce(IF({column} = {integer_part}, concat(string({integer_part}), '.0'), {decimal_str}), string({column}), '__nan__')"
