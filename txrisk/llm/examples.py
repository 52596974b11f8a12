"""Draw bounded samples of labelled documents for training classifiers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import double, uniform
from txrisk.sources.scratch import Scratch


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the binary ``label_cols`` for at most ``max_examples`` IDs, sampled by hash.

    Label rows with a null ID, or with all of these labels null, are ignored. Multiple labels for one ID resolve to
    the maximum. The sample is bounded so that its IDs can be broadcast, which avoids shuffling the text.
    """
    valid_labels = (
        labels.select("doc_id", *label_cols)
        .dropna(subset="doc_id")
        .dropna(how="all", subset=list(label_cols))
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        *(F.max(F.col(name).cast("int")).alias(name) for name in label_cols)
    )
    sample_key = uniform("doc_id", seed=1)
    # Prefilter to roughly the sample size to keep the sort small.
    fraction = (max_examples + 6 * math.sqrt(max_examples)) / max(
        valid_labels.count(), 1
    )
    sampled_labels = (
        valid_labels.where(f"{sample_key} < {double(fraction)}")
        .orderBy(F.expr(sample_key))
        .limit(max_examples)
    )
    return documents.select("doc_id", "text").join(
        F.broadcast(scratch.table(sampled_labels, "examples")), "doc_id"
    )
