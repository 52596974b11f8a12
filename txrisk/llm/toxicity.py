"""Multi-label toxicity classification with a classifier chain over the words and word stems of whole documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    distinct_per_row,
    from_list_array,
    offsets_to_row_indices,
    to_list_array,
)
from txrisk.llm.classifier_chain import (
    Presence,
    find_best_threshold,
    fit_chain,
    predict_chain,
)
from txrisk.llm.examples import sample_labelled_examples
from txrisk.llm.tasks import fields, apply_text_udf, with_struct_fields
from txrisk.llm.words import WITHOUT_PUNCTUATION, split_words
from txrisk.sources.scratch import Scratch

# English keywords used to assign categories to texts that are already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": "idiot idiots moron morons stupid dumb fool imbecile clown loser jerk pathetic ugly".split(),
    "dehumanizing": "scum trash garbage filth vermin parasite parasites subhuman worthless disgusting".split(),
    "threat": "kill murder shoot stab strangle hang lynch torture".split(),
}

# Prefixes of all common stem lengths let inflections of a word share scarce labelled examples, in any language.
_STEM_BYTES = range(3, 9)


@dataclass(frozen=True)
class ChainSettings:
    """The chain is fitted on at most ``max_examples`` labelled documents and ``max_features`` features."""

    max_examples: int = 20_000
    max_features: int = 4096
    folds: int = 5


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word and stem hashes. Features are binary, so long texts do not dilute a slur."""
    words = split_words(texts, WITHOUT_PUNCTUATION)
    hashes = np.column_stack([words.hashes(), *map(words.hashes, _STEM_BYTES)])
    return distinct_per_row(
        hashes.ravel().view(np.int64), hashes.shape[1] * words.bounds
    )


def _encode_texts(vocabulary: pd.Index, texts: pa.Array) -> pa.StructArray:
    features, offsets = _extract_features(texts)
    col_indices = vocabulary.get_indexer(features)
    in_vocab = np.flatnonzero(col_indices >= 0)
    col_indices = to_list_array(
        col_indices[in_vocab].astype(np.int32), np.searchsorted(in_vocab, offsets)
    )
    return fields(columns=col_indices, size=np.diff(offsets))


def _build_presence_matrix(encoded: pa.StructArray, num_features: int) -> Presence:
    """Build the design matrix with an intercept and a feature count, which offsets chance matches in long texts."""
    (col_indices, offsets), sizes = (
        from_list_array(encoded.field("columns")),
        encoded.field("size").to_numpy(),
    )
    dense_features = np.column_stack([np.ones(len(sizes)), sizes / 1000])
    return Presence(
        offsets_to_row_indices(offsets),
        col_indices.astype(np.intp),
        num_features,
        dense_features,
    )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain with one linear model for each of ``categories``, in chain order.

    ``threshold`` minimises the errors in the last model's out-of-fold predictions.
    """

    categories: Sequence[str]
    vocabulary: pd.Index
    models: list
    threshold: float

    def _probabilities(self, texts: pa.Array) -> pa.StructArray:
        encoded = _encode_texts(self.vocabulary, texts)
        probabilities = predict_chain(
            _build_presence_matrix(encoded, len(self.vocabulary)), self.models
        )
        probabilities[encoded.field("size").to_numpy() == 0] = 0
        return fields(
            **{
                f"p_{name}": column
                for name, column in zip(self.categories, probabilities.T)
            }
        )

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Add the probability ``p_<category>`` of every category, without a shuffle."""
        schema = ", ".join(f"p_{name} double" for name in self.categories)
        return with_struct_fields(
            documents_df, apply_text_udf(self._probabilities, schema)
        )


def _select_vocabulary(
    examples_df: DataFrame, categories: Sequence[str], max_features: int
) -> pd.Index:
    """Select the features most over-represented in examples that are positive for any category."""
    examples_df = examples_df.select(
        "text",
        F.array_contains(F.array_compact(F.array(*categories)), 1).alias("positive"),
    )
    positive_rate = (
        examples_df.agg(F.avg(F.col("positive").cast("int"))).first()[0] or 0.0
    )
    features_col = apply_text_udf(
        lambda texts: to_list_array(*_extract_features(texts)), "array<long>"
    )
    counts_df = (
        examples_df.select("positive", features_col.alias("features"))
        .select("positive", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("positive").alias("hits"), F.count("*").alias("seen"))
    )
    score = (F.col("hits") - F.col("seen") * positive_rate) / F.sqrt("seen")
    top_features_df = (
        counts_df.where((F.col("hits") > 1) & (score > 0))
        .orderBy(score.desc(), "feature")
        .limit(max_features)
    )
    return pd.Index(top_features_df.toArrow()["feature"].to_numpy())


def fit_toxicity_chain(
    examples_df: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Fit on a bounded sample with ``text`` and a 0/1 column, null where unknown, for each of ``categories``.

    Examples are deduplicated by text, keeping the maximum of each label, so no text leaks across folds.
    """
    with Scratch(examples_df.sparkSession) as scratch:
        distinct_df = examples_df.groupBy("text").agg(
            *(F.max(name).alias(name) for name in categories)
        )
        examples_df = scratch.table(distinct_df, "examples")
        vocabulary = _select_vocabulary(examples_df, categories, settings.max_features)
        encoded = apply_text_udf(
            lambda texts: _encode_texts(vocabulary, texts),
            "columns array<int>, size long",
        )
        fold_col = F.pmod(F.xxhash64("text"), F.lit(settings.folds))
        sample = examples_df.select(
            encoded, fold_col, *(F.col(name).cast("double") for name in categories)
        ).toArrow()
    encoded, folds, *labels = sample.columns
    labels = np.column_stack([column.to_numpy() for column in labels])
    models, oof_predictions = fit_chain(
        _build_presence_matrix(encoded.combine_chunks(), len(vocabulary)),
        labels,
        folds.to_numpy(),
    )
    return ToxicityChain(
        categories,
        vocabulary,
        models,
        find_best_threshold(oof_predictions[:, -1], labels[:, -1]),
    )


def classify_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    category_keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    labelled_categories: Sequence[str] = (),
    threshold: float | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Add ``p_<category>`` for each category, ``p_toxic`` from the last model in the chain, and the flag ``toxic``.

    ``labels_df`` has ``doc_id``, ``toxic`` and a column for each of ``labelled_categories``. Categories in
    ``category_keywords`` are weakly labelled: a toxic example is positive for those whose keywords it contains.
    Keywords only label training examples; all predictions come from the chain.

    - Null texts and texts without words have probability 0. Long texts are not truncated.
    - A null label excludes the example from that category. A category without positive examples has probability 0.
    - A probability equal to ``threshold`` (by default the chain's fitted threshold) is flagged.
    - Duplicate rows and rows without an id are scored like any other.
    - Empty input returns an empty result. Other columns are passed through, unless an output column replaces them.
    """
    label_cols = [*labelled_categories, "toxic"]
    weak_labels = {
        name: F.when(
            F.col("toxic") > 0,
            F.col("text").rlike(rf"(?i)\b({'|'.join(keywords)})\b").cast("int"),
        )
        for name, keywords in category_keywords.items()
        if name not in label_cols
    }
    with Scratch(documents_df.sparkSession) as scratch:
        examples_df = sample_labelled_examples(
            documents_df, labels_df, label_cols, settings.max_examples, scratch
        )
        examples_df = examples_df.withColumns(
            {
                name: label.otherwise(F.col("toxic"))
                for name, label in weak_labels.items()
            }
        )
        chain = fit_toxicity_chain(examples_df, [*weak_labels, *label_cols], settings)
    threshold = chain.threshold if threshold is None else threshold
    return chain.score(documents_df).withColumn("toxic", F.col("p_toxic") >= threshold)
