"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, collect_as_dicts
from tests.support import get_data_dir
from txrisk.llm import queries
from txrisk.llm.entities import find_mentions, may_hold_entities
from txrisk.llm.names import (
    FEMALE,
    GIVEN_NAMES,
    MALE,
    infer_family_name_gender,
    detect_script,
)
from txrisk.llm.personal_data import replace_personal_data
from txrisk.llm.surrogates import propose, format_surrogate
from txrisk.sources.tables import read_table

KEY = b"test key"

EXAMPLES = [
    ("email", "write to {}.", "Ana.Q-7@mail2.example.org"),
    ("email", "<{}>", "иван.9@пример.рф"),
    ("phone", "call +1 {} now", "(415) 555-0132"),
    ("phone", "{}, evenings", "415.555.0132"),
    ("phone", "Tel. +49{}", " 30 1234567"),
    ("card", "paid with {}.", "4111 1111 1111 1111"),
    ("card", "5 {} 6", "378282246310005"),
    ("iban", "to {} please", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "number {}", "078-05-1120"),
    ("ipv4", "from {}:8080", "203.0.113.57"),
    ("ipv6", "via {} only", "2001:db8::8a2e:370:7334"),
    ("secret", "id AKIA{}", "ABCDEFGHIJ234567"),
    ("secret", 'token = "{}"', "0123456789abcdef0123456789abcdef"),
    ("secret", "db_password={}. Next", "hunter2Xy"),
    ("iban", "{} EUR", "ES91 2100 0418 4502 0005 1332"),
    ("iban", "{} BIC GKCCBEBB", "BE68 5390 0754 7034"),
    (
        "secret",
        "Authorization: Bearer eyJ{}",
        "hbGciOiJIUzI1NiJ9.eyJzdWIiOiJ0ZXN0In0.c2lnbmF0dXJl",
    ),
    ("secret", "Bearer {}.", "mF_9.B5f-4.1JqMxyz01"),
    ("secret", "postgres://bob:{}@db/x", "s3cretpw"),
    ("phone", "ring 0{}.", "20 7946 0958"),
]


def mentions(text: str) -> list:
    return [mention for _, mention in find_mentions(pa.array([text]))]


def shape(text: str) -> list:
    return [(detect_script(c), c.isupper()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize(("kind", "frame", "written"), EXAMPLES)
def test_surrogate_is_different_valid_entity_with_same_format(kind, frame, written):
    [mention] = mentions(frame.format(written))
    assert (mention.kind, frame.format(written)[mention.start : mention.end]) == (
        kind,
        written,
    )
    surrogate = format_surrogate(
        kind, propose(KEY, kind, mention.value, "", 0), written
    )
    assert surrogate != written and [
        detected.kind for detected in mentions(frame.format(surrogate))
    ] == [kind]
    assert len(surrogate) == len(written) and (
        kind == "ipv6" or shape(surrogate) == shape(written)
    )
    assert propose(KEY, kind, mention.value, "", 0) != propose(
        b"other key", kind, mention.value, "", 0
    )


@pytest.mark.parametrize(
    "text",
    [
        "Order 4111111111111112 of 2024-05-06 costs 1,234.50",
        "Version 2.0, build 1.2.3.4.5, address 999.1.1.1 or 127.0.0.1 at 12:30:45",
        "The secret: nobody knows. Anna went home. Mary Mary Mary",
        "a" * 200_000 + "@ " + "1" * 200_000 + " token:" * 20_000,
    ],
    ids=["numbers", "versions", "prose", "long"],
)
def test_no_false_positives_on_pii_like_text(text):
    assert [mention for mention in mentions(text)] == []


PERSON_NAME_CASES = {
    "Mr. John Fitzgerald Kennedy": "John Fitzgerald Kennedy",
    "Frau Dr. Ilke van der Zandt kam": "Ilke Zandt",
    "Yesterday Wei Zhang met Aisha Khan and Kevin Brown.": "Wei Zhang Aisha Khan Kevin Brown",
    "Smith, John": "Smith John",
    "by John\n  Smith\nReport": "John Smith",
    "Thanks, Mary The report is late. The end.": "Mary",
    "Maria Okafor Report, a report": "Maria Okafor",
    "Dear Oluwaseun Adeyemi, as Tove Lindqvist said, Lindqvist is away": "Oluwaseun Adeyemi Tove Lindqvist Lindqvist",
    "Okafor called": "",
    "Dear Customer, the New York office moved. However, Maria stays.": "",
}


@pytest.mark.parametrize("text", PERSON_NAME_CASES)
def test_detects_full_names_and_ignores_common_words(text):
    assert [
        text[mention.start : mention.end] for mention in mentions(text)
    ] == PERSON_NAME_CASES[text].split()


def test_query_matches_single_process_reference(spark):
    data_dir = get_data_dir("sf0.01")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    mentions_by_doc = {doc_id: mentions(text) for doc_id, text in texts.items()}
    entities = sorted(
        {
            mention[2:]
            for doc_mentions in mentions_by_doc.values()
            for mention in doc_mentions
        }
    )
    used_values = {entity[:2] for entity in entities}
    surrogates = {}
    for attempt in range(9):
        for kind, value, gender in (
            entity for entity in entities if entity[:2] not in surrogates
        ):
            candidate = propose(
                queries.get_surrogate_key(spark), kind, value, gender, attempt
            )
            if (kind, candidate) not in used_values:
                used_values.add((kind, candidate))
                surrogates[kind, value] = candidate
    for doc_id, text in texts.items():
        for start, end, kind, value, _ in reversed(mentions_by_doc[doc_id]):
            texts[doc_id] = text = (
                text[:start]
                + format_surrogate(kind, surrogates[kind, value], text[start:end])
                + text[end:]
            )
    assert (
        dict(
            queries.surrogate_texts(spark, data_dir).select("doc_id", "text").collect()
        )
        == texts
        and surrogates
    )


def test_raises_when_surrogates_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr("txrisk.llm.personal_data._MAX_ATTEMPTS", 2)
    monkeypatch.setattr(
        "txrisk.llm.personal_data.propose", lambda *_, **__: "only@one.org"
    )
    with pytest.raises(RuntimeError, match="surrogates"):
        replace_personal_data(documents(spark, [(1, "a@b.org c@d.org")]), KEY)


def test_prefilter_has_no_false_negatives(monkeypatch):
    given_names = [name for names in GIVEN_NAMES.values() for name in names]
    texts = [
        f"{variant} SMITH"
        for name in given_names
        for variant in (name, name.upper(), name[:-1] + name[-1].upper())
    ]
    texts += filter(PERSON_NAME_CASES.get, PERSON_NAME_CASES)
    texts = pa.array(
        texts + [template.format(value) for _, template, value in EXAMPLES]
    )
    prefiltered_mentions = list(find_mentions(texts))
    candidate_mask = may_hold_entities(texts).to_pylist()
    monkeypatch.setattr(
        "txrisk.llm.entities._holds", lambda texts, cue: [True] * len(texts)
    )
    assert prefiltered_mentions == list(find_mentions(texts))
    assert all(candidate_mask) and len({row for row, _ in prefiltered_mentions}) == len(
        texts
    )


def test_uppercase_name_gets_same_surrogate_across_documents(spark):
    docs_df = documents(spark, enumerate(["John Smith", "JOHN SMITH"]))
    title_case, upper_case = (
        row["text"]
        for row in collect_as_dicts(
            replace_personal_data(docs_df, KEY).orderBy("doc_id")
        )
    )
    assert upper_case == title_case.upper() != "JOHN SMITH"


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Okafor met Mr. Zebulon Quist. Later Quist thanked MARIA and Ms. Okafor.",
        "Okafor, as Dr. Okafor is known",
        "Ольга Петрова и Иван Сидоров",
    ]
    result = collect_as_dicts(
        replace_personal_data(documents(spark, enumerate(texts)), KEY).orderBy("doc_id")
    )
    first, second, third = (
        [row["text"][s["start"] : s["end"]] for s in row["replaced"]] for row in result
    )
    maria, okafor, zebulon, quist = first[:4]
    assert (
        first[4:] == [quist, maria.upper(), okafor]
        and second == [okafor, okafor]
        and len(set(first[:4])) == 4
    )
    assert (
        maria in GIVEN_NAMES["LATIN", FEMALE] and zebulon in GIVEN_NAMES["LATIN", MALE]
    )
    assert (
        third[0] in GIVEN_NAMES["CYRILLIC", FEMALE]
        and third[2] in GIVEN_NAMES["CYRILLIC", MALE]
    )
    assert (infer_family_name_gender(third[1]), infer_family_name_gender(third[3])) == (
        FEMALE,
        MALE,
    )
    assert not set(first + third) & set(re.findall(r"\w+", " ".join(texts)))


def test_surrogates_are_unique_and_disjoint_from_originals_despite_collisions(spark):
    addresses = [
        ".".join(str(number)) for number in range(1111, 2000) if "0" not in str(number)
    ]
    rows = [*enumerate(addresses), (5000, "(415) 555-0132"), (5001, "+1 415-555-0132")]
    texts = [
        row["text"]
        for row in collect_as_dicts(
            replace_personal_data(documents(spark, rows), KEY).orderBy("doc_id")
        )
    ]
    assert len({propose(KEY, "ipv4", address, "", 0) for address in addresses}) < len(
        addresses
    )
    assert len(set(texts[:-2]) - set(addresses)) == len(addresses)
    assert (
        "1" + re.sub(r"\D", "", texts[-2])
        == re.sub(r"\D", "", texts[-1])
        != "14155550132"
    )


def test_edge_case_rows_are_unchanged_except_for_entities(spark):
    long_text = "word " * 200_000
    rows = make_edge_case_rows(0) + [
        (50, long_text + "a@b.org"),
        (None, "a@b.org"),
        (51, "a@b.org"),
        (51, "a@b.org"),
        (52, "@"),
    ]
    result = collect_as_dicts(replace_personal_data(documents(spark, rows), KEY))
    surrogate = propose(KEY, "email", "a@b.org", "", 0)
    expected = Counter(
        (doc_id, text and text.replace("a@b.org", surrogate)) for doc_id, text in rows
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == expected
    assert sum(len(row["replaced"]) for row in result) == 4 and {
        row["document"] for row in result
    } == {"clash"}
    assert replace_personal_data(documents(spark, []), KEY).collect() == []
