from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, make_edge_case_rows, prose, tokenize_words
from txrisk.llm.minhash import MinHash
from txrisk.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups


def get_shingles(text: str | None) -> set:
    words = tokenize_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_duplicate_groups(rows: list[tuple], threshold_percent: int) -> Counter:
    shingle_sets = [(n, get_shingles(text)) for n, text in rows]
    groups = {n: {n} for n, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [(n, shingles) for n, shingles in shingle_sets if shingles and n is not None], 2
    ):
        intersection_size = len(shingles_a & shingles_b)
        if 100 * intersection_size >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - intersection_size
        ):
            groups.update(dict.fromkeys(merged := groups[id_a] | groups[id_b], merged))
    return Counter(
        (n, len(shingles), min(groups[n]), n == min(groups[n]))
        for n, shingles in shingle_sets
    )


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng, minhash = Random(0), MinHash(85)
    texts = [
        text := prose(rng, 600),
        *(apply_random_edits(rng, text, n % 15) for n in range(200)),
        prose(rng, 600),
    ]
    sketches = minhash.odd_sketches(
        minhash.sample(*minhash.shingle_sets(pa.array(texts)))
    )
    exact_jaccard = np.array(
        [
            len(get_shingles(text) & get_shingles(t))
            / len(get_shingles(text) | get_shingles(t))
            for t in texts
        ]
    )
    assert (
        np.abs(minhash.estimate(sketches[:1], sketches) - exact_jaccard)[:-1].mean()
        < 0.02
    )
    assert minhash.may_link(sketches[:1], sketches)[exact_jaccard >= 0.85].all()
    assert not minhash.may_link(sketches[:1], sketches[-1:]).any()


def test_groups_match_brute_force_when_buckets_are_split_into_many_blocks(spark):
    rng = Random(1)
    base_text = prose(rng, 120)
    shared_prefix = prose(rng, 80)
    edit_chain = [prose(rng, 100)]
    boundary_words = prose(rng, 24).split()
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base_text, 1 + n % 3) for n in range(90)]
        + [base_text.upper()] * 40
        + edit_chain
    )
    texts += [f"{shared_prefix} {prose(rng, rng.randint(3, 20))}" for _ in range(60)]
    # Boundary cases: 17 of 20 shared shingles is exactly the 85% threshold; 14 of 17 is below it.
    texts += [" ".join(boundary_words[:length]) for length in (24, 21, 18)] + [
        "One two",
        "one\ttwo ",
        "one two É",
        "one two é",
    ]
    rows = (
        list(zip(rng.sample(range(len(texts)), len(texts)), texts))
        + make_edge_case_rows(1000)
        + [(None, base_text), (2000, "")]
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), MinHash(85), block_rows=4
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        rows, 85
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(2)
    text = prose(rng, 200)
    near_duplicate_rows = [
        (3, text),
        (1, apply_random_edits(rng, text, 1)),
        (None, text),
    ]
    docs_df = documents(
        spark, [*near_duplicate_rows, (5, "a"), (5, "a"), (6, ""), (7, "")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 5, 6, 7, None]
    )


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
