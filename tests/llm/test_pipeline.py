from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    prose,
    collect_as_dicts,
    add_conflicting_columns,
)
from tests.support import get_data_dir
from txrisk.sources.tables import store, table_path

CLEAN = range(300)
JUNK = range(300, 360)
COPY = 400
NEAR_COPY = 401
PRIVATE = 402


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Run the stages in order, adding conflicting columns to each input, and return the output rows by stage name."""
    rng = Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (n, prose(rng, 150), ["en", "de", None][n % 3], f"source{min(n % 7, 3)}")
        for n in CLEAN
    ]
    # The low-quality text and the email address are synthetic.
    rows += [(n, prose(rng, 80).upper().replace(" ", "!! ")) for n in JUNK]
    rows += [
        (COPY, rows[0][1]),
        (NEAR_COPY, rows[1][1] + " more"),
        (PRIVATE, prose(rng, 150) + " kim@example.org"),
    ]
    label_rows = [(n, int(n not in JUNK), 0) for n in [*CLEAN[::2], *JUNK[::2], 1004]]
    labels(spark, label_rows).write.parquet(table_path(data_dir, "labels"))
    docs_df = documents(spark, rows + make_edge_case_rows(1000))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(
            stage(spark, add_conflicting_columns(docs_df), data_dir),
            table_path(data_dir, name),
        )
        results[name] = collect_as_dicts(docs_df)
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_intermediate_stages_return_document_columns(outputs):
    assert [tuple(rows[0]) for rows in outputs.values()][:-1] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4


def test_filters_only_low_quality_and_duplicate_documents(outputs):
    assert ids(outputs["quality"]) == Counter(
        [*CLEAN, COPY, NEAR_COPY, PRIVATE, *(n for n, _ in make_edge_case_rows(1000))]
    )
    assert ids(outputs["quality"]) - ids(outputs["near_duplicates"]) == Counter(
        [COPY, NEAR_COPY, 1006]
    )


def test_only_personal_data_is_rewritten(outputs):
    [changed] = [
        row for row in outputs["personal_data"] if row not in outputs["near_duplicates"]
    ]
    assert (
        changed["doc_id"] == PRIVATE
        and "kim@" not in changed["text"]
        and changed["n_chars"] == len(changed["text"])
    )
    assert ids(outputs["personal_data"]) == ids(outputs["near_duplicates"])


def test_mixing_samples_input_and_packing_covers_all_sampled_documents(outputs):
    assert all(row in outputs["personal_data"] for row in outputs["mixing"])
    assert 0.3 < len(outputs["mixing"]) / len(outputs["personal_data"]) < 0.9
    assert ids([chunk for chunk in outputs["packing"] if chunk["start"] == 0]) == ids(
        outputs["mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(tmp_path, "documents"))
    labels(spark, []).write.parquet(table_path(tmp_path, "labels"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_end_to_end_run_packs_sequences_near_max_length(spark):
    sequence_lengths = (
        corpus_pipeline.run(spark, get_data_dir("sf0.001"))
        .toPandas()
        .groupby("sequence_id")["length"]
        .sum()
    )
    assert (
        len(sequence_lengths) > 50
        and sequence_lengths.max() == 1024
        and sequence_lengths.mean() > 1000
    )
