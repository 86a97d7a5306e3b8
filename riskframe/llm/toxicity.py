"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

A text's features are its lower-cased words and the beginnings of its words, so that inflected
and compounded insults count too. What matters is whether a feature occurs, not how often: one
insult in a long text is enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from riskframe.llm import positive_unlabelled as pu
from riskframe.llm.text_arrays import ALPHANUMERIC, LOWER, SpanHasher, find_words

PREFIX_BYTES = (4, 5, 6)


def toxic_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    hasher = SpanHasher(data)
    rows, found = [words.row], [hasher(words.start, words.end)]
    for size in PREFIX_BYTES:
        long = words.end - words.start > size
        start = words.start[long]
        rows.append(words.row[long])
        found.append(hasher(start, start + size) + np.uint64(size))
    return np.concatenate(rows), (np.concatenate(found) % np.uint64(pu.BUCKETS)).astype(np.int64), words.per_row


def train_toxicity(documents: DataFrame, labels: DataFrame, **bounds: int) -> pu.TextModel:
    """Fit on `labels.toxic` = 1 and unlabelled `documents`; see `positive_unlabelled.train`.

    Without any label, no text is scored as toxic.
    """
    prior = pu.estimate_prior(labels, "toxic", unknown=0.001)
    return pu.train(documents, labels, "toxic", toxic_features, shares=False, prior=prior, **bounds)


def score_toxicity(documents: DataFrame, model: pu.TextModel) -> DataFrame:
    """Append `score`, the chance that a text is toxic; see `positive_unlabelled.score`."""
    return pu.score(documents, model, toxic_features)
