"""Keyed surrogate values that preserve an entity's kind, gender, script and format."""

import hmac
import ipaddress
import string
from random import Random

from txrisk.llm.entities import iban_remainder, luhn_remainder
from txrisk.llm.names import (
    NAME_SUFFIXES,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    LETTERS_BY_SCRIPT,
    detect_script,
)

# Inclusive letter range to sample surrogates from, by script. Other scripts sample from nearby code points.
_ALPHABETS = {
    "LATIN": "az",
    "CYRILLIC": "ая",
    "GREEK": "αρ",
    "CJK": "一龥",
    "HANGUL": "가힣",
}

# After this many collisions the format is considered exhausted, and candidates get longer.
_FORMAT_PRESERVING_ATTEMPTS = 8
_REAL_NAME_ATTEMPTS = 2

_FREE_FORMAT_KINDS = ("card", "iban", "phone", "ssn")


def _random_char_like(char: str, rng: Random, is_hex: bool) -> str:
    if char.isdigit():
        return rng.choice(string.digits)
    if not char.isalpha():
        return char
    if letter_range := "af" if is_hex else _ALPHABETS.get(detect_script(char)):
        letter = chr(rng.randint(*map(ord, letter_range)))
    else:
        nearby_letters = filter(
            str.isalpha, map(chr, range(ord(char) - 32, ord(char) + 32))
        )
        letter = rng.choice(
            [
                candidate
                for candidate in nearby_letters
                if detect_script(candidate) == detect_script(char)
            ]
        )
    return letter.upper() if char.isupper() else letter.lower()


def _randomize_chars(value: str, rng: Random) -> str:
    """Randomise digits and letters, preserving character class, script and case. Hexadecimal stays hexadecimal."""
    is_hex = not value.isalpha() and all(char in string.hexdigits for char in value)
    return "".join(_random_char_like(char, rng, is_hex) for char in value)


def _name(kind: str, value: str, gender: str, attempt: int, rng: Random) -> str:
    script = detect_script(value[0])
    gender = gender or rng.choice([FEMALE, MALE])
    if script not in LETTERS_BY_SCRIPT:
        return _randomize_chars(value + value[-1] * attempt, rng)
    if kind == "given_name" and attempt < _REAL_NAME_ATTEMPTS:
        return rng.choice(GIVEN_NAMES[script, gender]).lower()
    stem = "".join(
        rng.choice(LETTERS_BY_SCRIPT[script][i % 2])
        for i in range(5 + 2 * (attempt // 3))
    )
    return stem + rng.choice(NAME_SUFFIXES[script, kind][gender == MALE])


def _random_ipv4(value: str, preserve_format: bool, rng: Random) -> str:
    """Generate an address below the multicast range. With ``preserve_format``, each octet keeps its digit count."""
    ranges = {1: (1, 9), 2: (10, 99), 3: (128, 223)} if preserve_format else {}
    return ".".join(
        str(rng.randint(*ranges.get(len(octet), (1, 223))))
        for octet in value.split(".")
    )


def propose(key: bytes, kind: str, value: str, gender: str, attempt: int) -> str:
    """Generate a candidate surrogate in canonical form. It is deterministic and cannot be reversed without ``key``."""

    def make_keyed_rng(*parts) -> Random:
        return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))

    rng = make_keyed_rng(kind, value, attempt)
    suffix = _randomize_chars(
        "0" * max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0), rng
    )
    match kind:
        case "given_name" | "family_name":
            return _name(kind, value, gender, attempt, rng)
        case "email":
            # Addresses with the same domain get the same surrogate domain.
            local_part, domain = value.rsplit("@", 1)
            host, tld = domain.rsplit(".", 1)
            return f"{_randomize_chars(local_part, rng)}{suffix}@{_randomize_chars(host, make_keyed_rng('domain', domain))}.{tld}"
        case "card":
            payload = value[0] + _randomize_chars(value[1:-1], rng)
            return payload + str(-luhn_remainder(payload + "0") % 10)
        case "iban":
            account = _randomize_chars(value[4:], rng)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case "ssn":
            return f"{rng.randint(1, 665):03d}{rng.randint(1, 99):02d}{rng.randint(1, 9999):04d}{suffix}"
        case "phone":
            return f"{rng.randint(2, 9)}{_randomize_chars(value[1:], rng)}{suffix}"
        case "ipv4":
            return _random_ipv4(value, not suffix, rng)
        case "ipv6":
            group_lengths = map(len, value.split(":")[1:])
            groups = (
                f"{rng.randrange(16 ** (length - 1), 16**length):x}" if length else ""
                for length in group_lengths
            )
            return str(ipaddress.ip_address(":".join([value[:4], *groups])))
        case _:
            return _randomize_chars(value, rng) + suffix


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format ``surrogate`` with the case and punctuation of the ``mention`` it replaces."""
    if kind in _FREE_FORMAT_KINDS:
        chars = iter(surrogate)
        return "".join(
            [next(chars) if old.isalnum() else old for old in mention]
        ) + "".join(chars)
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind.endswith("_name"):
        return surrogate.capitalize()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, mention.ljust(len(surrogate)))
    )
