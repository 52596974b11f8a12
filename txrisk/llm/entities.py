"""Detect personally identifiable information (PII) and secrets in text."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from txrisk.llm.names import UNKNOWN
from txrisk.llm.people import NAME_PREFILTER_PATTERN, find_names


class Mention(NamedTuple):
    """An entity mention at character offsets ``[start, end)``. ``value`` is the entity's normalized form."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = UNKNOWN


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_separators(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _normalize_card(written: str) -> str | None:
    return (
        None
        if luhn_remainder(_strip_separators(written))
        else _strip_separators(written)
    )


def _normalize_iban(written: str) -> str | None:
    return (
        _strip_separators(written)
        if iban_remainder(_strip_separators(written)) == 1
        else None
    )


def _normalize_phone(written: str) -> str | None:
    return (
        _strip_separators(written)
        if 7 <= len(_strip_separators(written)) <= 13
        else None
    )


def _normalize_ip_address(written: str) -> str | None:
    try:
        address = ipaddress.ip_address(written)
    except ValueError:
        return None
    return None if address.is_unspecified or written == "127.0.0.1" else str(address)


class _Detector(NamedTuple):
    """A regex entity detector. ``pattern`` runs only on texts matching ``cue``, a cheap finite-automaton prefilter.
    Its first group captures the entity, which ``value_of`` normalizes, returning None if validation fails.
    """

    kind: str
    cue: str
    pattern: str
    value_of: Callable[[str], str | None] = str


_START = r"(?<![\w+])(?<![0-9][.-])"
_END = r"(?!\w|[.-][0-9])"
_KEY_PREFIX_PATTERN = (
    r"(?:AKIA|ASIA|AIza|gh[opsu]_|xox[abps]-|[rs]k_(?:live|test)_|sk-)"
)
_SECRET_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?[:=]"""
_PRIVATE_KEY_MARKER = "PRIVATE KEY-----"
_ASSIGNED_VALUE_PATTERN = (
    r""" ?(?:["']|(?<==)|(?=\S{0,64}[0-9]))([^\s"',;]{5,}[^\s"',;.])"""
)
_GROUPED_CARD_PATTERN = r"([2-6][0-9]{3}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4})"
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})"
)
_IPV4_PATTERN = r"((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.[0-9])"
_IPV6_PATTERN = r"(?i)(?<![\w:])([23f][0-9a-f]{3}(?::[0-9a-f]{0,4}){2,7})(?![\w:])"
_NATIONAL_PHONE_PATTERN = (
    r"\(?0([1-9][0-9]{1,3}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}|[1-9](?:[ .][0-9]{2}){4})"
)

# Maps each IBAN length to the codes of the countries that use it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# Ordered by priority: when mentions overlap, the earlier detector takes precedence.
_DETECTORS = (
    _Detector(
        "secret",
        _PRIVATE_KEY_MARKER,
        rf"-----BEGIN [A-Z ]{{0,20}}{_PRIVATE_KEY_MARKER}([\w+/=\s]{{16,}}+)-----END",
    ),
    _Detector(
        "secret",
        _KEY_PREFIX_PATTERN,
        rf"(?<![\w-]){_KEY_PREFIX_PATTERN}(?=[a-z_-]*+[A-Z0-9])([A-Za-z0-9_-]{{16,}})",
    ),
    _Detector("secret", "eyJ", r"(?<![\w-])eyJ([\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+)"),
    _Detector(
        "secret",
        "Bearer ",
        r"\bBearer (?=[A-Za-z._~+/-]*+[0-9])([\w.~+/-]{15,}[\w~+/-]=*)",
    ),
    _Detector("secret", "://[^ /@]*:", r"://[^\s:/@]*+:([^\s/@]++)@"),
    _Detector(
        "secret",
        _SECRET_ASSIGNMENT_PATTERN,
        _SECRET_ASSIGNMENT_PATTERN + _ASSIGNED_VALUE_PATTERN,
    ),
    _Detector(
        "email",
        "@",
        r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.){1,8}\p{L}{2,24})(?!\w)",
        str.lower,
    ),
    _Detector("iban", r"[A-Z]{2}[0-9]{2}", rf"\b({_IBAN_PATTERN})\b", _normalize_iban),
    _Detector(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _normalize_iban,
    ),
    _Detector(
        "card", r"[0-9]{13}", rf"{_START}([2-6][0-9]{{12,18}}){_END}", _normalize_card
    ),
    _Detector(
        "card", r"[0-9]{4}[ -]", _START + _GROUPED_CARD_PATTERN + _END, _normalize_card
    ),
    _Detector(
        "card",
        r"[0-9]{4}[ -]",
        rf"{_START}(3[0-9]{{3}}([ -])[0-9]{{6}}\2[0-9]{{4,5}}){_END}",
        _normalize_card,
    ),
    _Detector(
        "ssn",
        r"[0-9]{3}-",
        rf"{_START}((?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-[0-9]{{4}}){_END}",
        _strip_separators,
    ),
    _Detector(
        "ipv4", r"[0-9]\.[0-9]+\.[0-9]", _START + _IPV4_PATTERN, _normalize_ip_address
    ),
    _Detector("ipv6", r":[0-9a-fA-F]{0,4}:", _IPV6_PATTERN, _normalize_ip_address),
    _Detector(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        _START + _NORTH_AMERICAN_PHONE_PATTERN + _END,
        _normalize_phone,
    ),
    _Detector(
        "phone",
        r"\+[0-9]",
        rf"{_START}\+(?:[17]|[2-9][0-9])((?:[ .-]?\(?[0-9]\)?){{6,12}}[0-9]){_END}",
        _normalize_phone,
    ),
    _Detector(
        "phone",
        r"0[1-9][0-9]{0,3}\)?[ ./-][0-9]{2}",
        _START + _NATIONAL_PHONE_PATTERN + _END,
        _normalize_phone,
    ),
)

_PREFILTER_PATTERN = "|".join(
    [*(detector.cue for detector in _DETECTORS), NAME_PREFILTER_PATTERN]
)


def _run_detector(detector: _Detector, text: str) -> Iterator[Mention]:
    for match in regex.finditer(detector.pattern, text):
        if (value := detector.value_of(match[1])) and any(map(str.isalnum, value)):
            yield Mention(*match.span(1), detector.kind, value)


def _holds(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def may_hold_entities(texts: pa.Array) -> pa.Array:
    """Return a prefilter mask that is False only for texts in which :func:`find_mentions` finds nothing."""
    return pa.array(_holds(texts, _PREFILTER_PATTERN))


def _drop_overlaps(mentions: list[Mention], text_length: int) -> Iterator[Mention]:
    covered = bytearray(text_length)
    for mention in mentions:
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            yield mention


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, Mention]]:
    """Yield ``(row index, mention)`` for all non-overlapping mentions, ordered by row and offset."""
    candidate_rows = np.flatnonzero(_holds(texts, _PREFILTER_PATTERN))
    texts = texts.take(candidate_rows)
    strings = texts.to_pylist()
    mentions_by_text = [[] for _ in candidate_rows]
    for detector in _DETECTORS:
        for index in np.flatnonzero(_holds(texts, detector.cue)):
            mentions_by_text[index].extend(_run_detector(detector, strings[index]))
    for index in np.flatnonzero(_holds(texts, NAME_PREFILTER_PATTERN)):
        mentions_by_text[index].extend(map(Mention._make, find_names(strings[index])))
    for row, text, mentions in zip(candidate_rows.tolist(), strings, mentions_by_text):
        yield from (
            (row, mention) for mention in sorted(_drop_overlaps(mentions, len(text)))
        )
