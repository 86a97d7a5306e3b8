"""Quality scores learned from trusted documents and unlabelled web text.

Features describe how a text is written, not what it is about: the shapes of its words (which
kinds of characters follow one another), pairs of neighbouring shapes, and words that repeat the
word before them. A feature's value is the root of its share of the words, so texts of all
lengths compare.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from riskframe.llm import positive_unlabelled as pu
from riskframe.llm.text_arrays import SPACED, SpanHasher, find_words, mix

#: Kinds of bytes: lower case and letters outside ASCII, upper case, digits, and each other sign by itself.
_KIND = np.arange(256)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_PAIR_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256 * 256, dtype=np.uint64)
_REPEATED = 11


def style_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = find_words(data, offsets, SPACED)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words.per_row
    kind = _KIND[data]
    before = np.zeros(len(data), np.int64)
    before[1:] = kind[:-1]
    before[words.start] = 0
    # A shape is the set of changes of kind within a word, whatever the lengths between them.
    changes = np.where(kind != before, _PAIR_CODES[before * 256 + kind], np.uint64(0))
    changes[~SPACED[data]] = 0
    shape = mix(np.add.reduceat(changes, words.start))
    follows = words.row[1:] == words.row[:-1]
    pairs = mix(shape[1:] * np.uint64(3) + shape[:-1])[follows]
    hashes = SpanHasher(data)(words.start, words.end)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & follows) + 1
    rows = np.concatenate([words.row, words.row[1:][follows], words.row[again]])
    found = np.concatenate([shape, pairs, np.full(len(again), _REPEATED, np.uint64)])
    return rows, (found % np.uint64(pu.BUCKETS)).astype(np.int64), words.per_row


def train_quality(documents: DataFrame, labels: DataFrame, **bounds: int) -> pu.TextModel:
    """Fit on `labels.quality` = 1 and unlabelled `documents`; the class prior is estimated from labels."""
    prior = pu.estimate_prior(labels, "quality")
    return pu.train(documents, labels, "quality", style_features, shares=True, prior=prior, **bounds)


def score_quality(documents: DataFrame, model: pu.TextModel) -> DataFrame:
    """Append `score`, the chance that a text is of good quality; see `positive_unlabelled.score`."""
    return pu.score(documents, model, style_features)
