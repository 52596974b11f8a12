"""Detect person names in text using titles, lists of common names and context words."""

from collections.abc import Iterator
from itertools import pairwise

import regex

from txrisk.llm.names import (
    ACTION_VERBS,
    FAMILY_NAMES,
    GIVEN_NAMES,
    NAME_LEAD_INS,
    STOP_WORDS,
    PARTICLES,
    TITLES,
    UNKNOWN,
    infer_family_name_gender,
)

_GENDER_BY_GIVEN_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_LOWERCASE_NAME = {
    name.lower(): gender for name, gender in _GENDER_BY_GIVEN_NAME.items()
}
_LOWERCASE_FAMILY_NAMES = frozenset(map(str.lower, FAMILY_NAMES))
_NON_NAME_WORDS = STOP_WORDS | {
    word.rstrip(".").lower() for word in (*TITLES, *NAME_LEAD_INS)
}
_MAX_NAME_WORDS = 4

_TITLE_PATTERN = "|".join(title.replace(".", r"\.") for title in TITLES)
_LEAD_IN_PATTERN = rf"(?:{'|'.join(NAME_LEAD_INS)})[,:]?[ \r\n]{{1,4}}"
_ACTION_VERB_PATTERN = rf" (?:{'|'.join(ACTION_VERBS)})\b"
_KNOWN_NAME_PATTERN = "|".join(
    f"{name[0]}(?i:{name[1:]})" for name in (*_GENDER_BY_GIVEN_NAME, *FAMILY_NAMES)
)

# Texts that do not match this pattern contain no detectable names and can be skipped.
NAME_PREFILTER_PATTERN = rf"(?:{_TITLE_PATTERN})[ \r\n]|(?:{_KNOWN_NAME_PATTERN})(?:[^a-z]|$)|{_LEAD_IN_PATTERN}[^a-z]|{_ACTION_VERB_PATTERN}"

_CAPITALIZED_WORD_PATTERN = regex.compile(
    r"\b\p{Lu}\p{L}*+(?:['-]\p{Lu}\p{L}*+)?(?<=\p{L}{2})"
)
_NAME_SEPARATOR_PATTERN = regex.compile(
    rf" (?:\p{{Lu}}\. |(?:{'|'.join(PARTICLES)})[ -]){{0,3}}"
)
_LINE_BREAK_PATTERN = regex.compile(r"[ \t]*+\r?\n[ \t]*+")
_AFTER_TITLE_PATTERN = regex.compile(
    rf"(?<=\b({_TITLE_PATTERN})(?: |\r?\n)(?:(?:Dr|Prof)\. )?)"
)
_AFTER_LEAD_IN_PATTERN = regex.compile(rf"(?<=\b{_LEAD_IN_PATTERN})")
_BEFORE_ACTION_VERB_PATTERN = regex.compile(_ACTION_VERB_PATTERN)


def _find_candidate_spans(text: str, words: list) -> Iterator[list]:
    """Yield spans of capitalized words that may form a name. A span crosses a line break only after a known given name."""
    span = words[:1]
    for prev_word, word in pairwise(words):
        gap = text, prev_word.end(), word.start()
        continues_span = _NAME_SEPARATOR_PATTERN.fullmatch(*gap) or (
            prev_word[0].lower() in _GENDER_BY_LOWERCASE_NAME
            and _LINE_BREAK_PATTERN.fullmatch(*gap)
        )
        if not continues_span or word[0] == prev_word[0]:
            yield span
            span = []
        span.append(word)
    if span:
        yield span


def _classify_name_parts(text: str, span: list) -> dict[str, tuple[str, str]]:
    """Map each name part in a candidate span to its kind and gender. The result is empty if nothing indicates a name."""
    words = [word[0].lower() for word in span]
    title = _AFTER_TITLE_PATTERN.match(text, span[0].start())
    has_lead_in = _AFTER_LEAD_IN_PATTERN.match(text, span[0].start())
    if len(words) == 1 and not title:
        return (
            {words[0]: ("given_name", _GENDER_BY_LOWERCASE_NAME[words[0]])}
            if has_lead_in and words[0] in _GENDER_BY_LOWERCASE_NAME
            else {}
        )
    starts = [
        i
        for i, (given, family) in enumerate(pairwise(words))
        if given in _GENDER_BY_LOWERCASE_NAME or family in _LOWERCASE_FAMILY_NAMES
    ]
    if (
        title
        or has_lead_in
        or (not starts and _BEFORE_ACTION_VERB_PATTERN.match(text, span[-1].end()))
    ):
        starts = [0]
    name_parts = {}
    for start in starts:
        *leading, family = words[start : start + _MAX_NAME_WORDS]
        for word in leading:
            if word == leading[0] or word in _GENDER_BY_LOWERCASE_NAME:
                name_parts.setdefault(
                    word,
                    (
                        "given_name",
                        _GENDER_BY_LOWERCASE_NAME.get(
                            word, TITLES[title[1]] if title else UNKNOWN
                        ),
                    ),
                )
        name_parts = {
            word: ("family_name", infer_family_name_gender(word))
            for word in (*leading, family)
        } | name_parts
    return name_parts


def find_names(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Yield the start, end, kind, lowercase form and gender of every mention of a person name detected in the text.

    A word that also appears in lowercase in the text is treated as a common word, unless it is a known name.
    """
    excluded_words = (
        _NON_NAME_WORDS
        | {word.rstrip(".,;:!?") for word in text.split()}
        - _LOWERCASE_FAMILY_NAMES
        - _GENDER_BY_LOWERCASE_NAME.keys()
    )
    words = [
        word
        for word in _CAPITALIZED_WORD_PATTERN.finditer(text)
        if word[0].lower() not in excluded_words
    ]
    name_parts = {}
    for span in _find_candidate_spans(text, words):
        for word, label in _classify_name_parts(text, span).items():
            name_parts.setdefault(word, label)
    for prev_word, word in pairwise(words):
        family = prev_word[0].lower()
        given = word[0].lower()
        if (
            family in _LOWERCASE_FAMILY_NAMES
            and given in _GENDER_BY_LOWERCASE_NAME
            and text[prev_word.end() : word.start()] == ", "
        ):
            name_parts |= {
                family: ("family_name", infer_family_name_gender(family)),
                given: ("given_name", _GENDER_BY_LOWERCASE_NAME[given]),
            }
    for word in words:
        if label := name_parts.get(word[0].lower()):
            yield *word.span(), label[0], word[0].lower(), label[1]
