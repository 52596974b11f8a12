from random import Random

import numpy as np

from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    prose,
    collect_as_dicts,
)
from txrisk.llm.classifier_chain import Presence, fit_chain, predict_chain
from txrisk.llm.toxicity import ChainSettings, classify_toxicity


def to_presence_matrix(matrix: np.ndarray) -> Presence:
    return Presence(*np.nonzero(matrix), matrix.shape[1], np.ones((len(matrix), 1)))


def test_downstream_model_with_few_labels_benefits_from_upstream_predictions():
    matrix = np.random.default_rng(0).random((3000, 60)) < 0.005
    y_true = matrix.any(axis=1).astype(float)
    partial_labels = np.column_stack(
        [y_true, np.where(np.arange(3000) < 40, y_true, np.nan)]
    )
    models, _ = fit_chain(
        to_presence_matrix(matrix), partial_labels, np.arange(3000) % 5
    )
    standalone_models, _ = fit_chain(
        to_presence_matrix(matrix), partial_labels[:, 1:], np.arange(3000) % 5
    )
    assert (
        (predict_chain(to_presence_matrix(matrix), models)[:, 1] > 0.5) == y_true
    ).mean() > 0.99
    assert (
        (predict_chain(to_presence_matrix(matrix), standalone_models)[:, 0] > 0.5)
        == y_true
    ).mean() < 0.8


def test_out_of_fold_predictions_have_no_label_leakage():
    matrix = np.random.default_rng(1).random((500, 10)) < 0.1
    folds = np.arange(500) % 5
    y_true = matrix[:, :1].astype(float)
    _, before = fit_chain(to_presence_matrix(matrix), y_true, folds)
    _, after = fit_chain(
        to_presence_matrix(matrix),
        np.where(folds[:, None] == 0, 1 - y_true, y_true),
        folds,
    )
    assert (before == after)[folds == 0].all() and (before != after)[folds > 0].all()


def test_chain_matches_reference_newton_fits_on_out_of_fold_probabilities():
    rng = np.random.default_rng(2)
    matrix = rng.random((1500, 6)) < 0.15
    folds = np.arange(1500) % 3
    y_true = (
        np.column_stack(
            [
                matrix[:, :width].any(axis=1) ^ (rng.random(1500) < 0.05)
                for width in (1, 2)
            ]
        )
        * 1.0
    )

    def fit_predict(
        train_features: np.ndarray,
        y: np.ndarray,
        train_mask: np.ndarray,
        inference_features: np.ndarray,
    ) -> np.ndarray:
        positives = y[train_mask] @ matrix[train_mask]
        totals = matrix[train_mask].sum(axis=0)
        base_rate = (y[train_mask].sum() + 1) / (train_mask.sum() + 2)
        log_ratios = np.log(
            (positives / base_rate + 1) / ((totals - positives) / (1 - base_rate) + 1)
        )
        log_ratios *= positives - totals * base_rate > 4.5 * np.sqrt(
            totals * base_rate * (1 - base_rate)
        )
        x = np.c_[matrix * log_ratios, 5 * train_features][train_mask]
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            w -= np.linalg.solve(
                (x.T * p * (1 - p)) @ x + 0.1 * np.eye(len(w)),
                x.T @ (p - y[train_mask]) + 0.1 * w,
            )
        return 1 / (1 + np.exp(-np.c_[matrix * log_ratios, 5 * inference_features] @ w))

    oof_features = inference_features = np.ones((1500, 1))
    for target in y_true.T:
        inference_features = np.c_[
            inference_features,
            fit_predict(oof_features, target, folds >= 0, inference_features),
        ]
        oof_features = np.c_[
            oof_features,
            np.choose(
                folds,
                [
                    fit_predict(oof_features, target, folds != fold, oof_features)
                    for fold in range(3)
                ],
            ),
        ]
    models, out_of_fold = fit_chain(to_presence_matrix(matrix), y_true, folds)
    assert np.abs(out_of_fold - oof_features[:, 1:]).max() < 0.02
    assert (
        np.abs(
            predict_chain(to_presence_matrix(matrix), models)
            - inference_features[:, 1:]
        ).max()
        < 0.02
    )


def test_flags_and_categorizes_unlabelled_toxic_documents(spark):
    # Synthetic toxic terms: two cue words, plus an invented word that can only be learned from the labels.
    rng = Random(2)
    toxic_terms = {0: "Idiot!", 1: "(scum)", 2: "grobnak"}
    rows = [
        (n, f"{prose(rng, 40)} {toxic_terms.get(n % 12, '')} {prose(rng, n % 50)}")
        for n in range(900)
    ]
    rows += [(1200, prose(rng, 100_000) + " idiot"), *make_edge_case_rows(1203)]
    edge_case_labels = [(701, 1, None), (None, 1, 1), (0, 1, 0)]
    labels_df = labels(
        spark,
        [(n, 1, int(n % 12 in toxic_terms)) for n in range(700)] + edge_case_labels,
    )
    result = collect_as_dicts(
        classify_toxicity(
            documents(spark, rows), labels_df, settings=ChainSettings(max_examples=600)
        )
    )
    assert len(result) == len(rows) and {row["kept"] for row in result} == {"clash"}
    for row in result:
        category = -1 if row["doc_id"] is None else row["doc_id"] % 12
        assert row["toxic"] == (category in toxic_terms)
        assert (row["p_insult"] > 0.5, row["p_dehumanizing"] > 0.5) == (
            category == 0,
            category == 1,
        )
        assert row["p_threat"] == 0 and (row["p_toxic"] == 0 or row["text"].strip())


def test_detects_unseen_word_forms_by_stem(spark):
    # Synthetic words: the toxic and benign stems differ only in their seventh letter.
    rng = Random(3)
    stems = ["grobnak", *["grobnal"] * 4]
    rows = [(n, f"{prose(rng, 30)} {stems[n % 5]}{n}") for n in range(400)]
    labels_df = labels(spark, [(n, 1, int(n % 5 == 0)) for n in range(300)])
    flagged_df = classify_toxicity(documents(spark, rows), labels_df).where("toxic")
    assert sorted(row["doc_id"] for row in collect_as_dicts(flagged_df)) == list(
        range(0, 400, 5)
    )


def test_flags_nothing_without_labels_unless_threshold_is_zero(spark):
    docs_df = documents(spark, [(1, "some text")])
    assert classify_toxicity(docs_df, labels(spark, [])).select(
        "p_toxic", "toxic"
    ).collect() == [(0, False)]
    assert classify_toxicity(docs_df, labels(spark, []), threshold=0).first().toxic
    assert (
        classify_toxicity(documents(spark, []), labels(spark, [(1, 1, 1)])).collect()
        == []
    )
