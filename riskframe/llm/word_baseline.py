"""Log probability of texts by the frequencies of their words alone, to compare language models with.

Every word of the vocabulary counts, however many there are. Frequent words, of which there can
only be so many, are looked up within the pass over the texts. The others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.storage import written
from riskframe.llm.text_arrays import LOWER, SPACED, SpanHasher, find_words, text_chunks

MOST_FREQUENT = 4_000_000
END = np.uint64(0)  # stands for the end of a text among the hashes of words


def _row_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(First row, row, word, count) of the distinct lower-cased words of runs of rows, ends included."""
    for at, data, offsets in text_chunks(column):
        data = LOWER[data]
        words = find_words(data, offsets, SPACED)
        ends = np.arange(len(offsets) - 1)
        rows = np.concatenate([words.row, ends])
        hashes = np.concatenate([SpanHasher(data)(words.start, words.end), np.full(len(ends), END)])
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])))
        yield at, rows[first], hashes[first], np.diff(np.append(first, len(rows)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [(words, counts) for _, _, words, counts in _row_words(batch.column("text"))]
        if parts:
            words, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def count_words(documents: DataFrame) -> DataFrame:
    """Count (word, n) every lower-cased word, and the end of each text as one more; words are hashes."""
    counted = documents.select("text").mapInArrow(_count, "word long, n long")
    return written(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def score_words(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace `text` by n_tokens, n_known, train_tokens and base_score.

    With c the count of a token, N all counted tokens and V the number of different ones, a text's
    score is the sum over its words and its end of log10((c + 0.5) / (N + 0.5 (V + 1))). Null texts
    have their end only. Repeated rows are scored each for itself.
    """
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # No more than MOST_FREQUENT words can have this count.
    frequent = counts.filter(F.col("n") * MOST_FREQUENT >= total).orderBy("word").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["n"].to_numpy()))
    others = documents.drop("text", "n_tokens", "n_known", "train_tokens", "base_score").columns
    kept = documents.select("text", F.struct(*others).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = shared.value
        for batch in batches:
            for at, rows, words, counts in _row_words(batch.column("text")):
                size = int(rows[-1]) + 1
                words = words.view(np.int64)
                place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                found = known[place] == words if len(known) else np.zeros(len(words), bool)
                logs = np.bincount(rows[found], counts[found] * np.log10(known_counts[place[found]] + 0.5), size)
                sums = [np.bincount(rows, counts, size), np.bincount(rows[found], counts[found], size)]
                bounds = pa.array(np.searchsorted(rows[~found], np.arange(size + 1)), pa.int32())
                rare = [pa.ListArray.from_arrays(bounds, pa.array(x[~found], t)) for x, t in ((words, pa.int64()), (counts, pa.int32()))]
                part = batch.slice(at, size)
                made = [*(pa.array(x.astype(np.int64)) for x in sums), pa.array(logs), *rare]
                yield pa.record_batch([part.column("row"), *made], names=["row", "n_tokens", "n_known", "logs", "words", "times"])

    fields = T.StructType.fromDDL("n_tokens long, n_known long, logs double, words array<long>, times array<int>").fields
    scored = kept.mapInArrow(run, T.StructType([kept.schema["row"], *fields]))
    scored = written(scored.withColumn("row_number", F.monotonically_increasing_id()), "word-scores")
    pairs = scored.select("row_number", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row_number", "x.words", "x.times")
    rare = (
        pairs.join(counts.filter(F.col("n") * MOST_FREQUENT < total), F.col("words") == F.col("word"))
        .groupBy("row_number").agg(F.sum("times").alias("rare"), F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("rare_logs"))
    )
    nothing = F.lit(0)
    known = F.col("n_known") + F.coalesce("rare", nothing)
    logs = F.col("logs") + F.coalesce("rare_logs", nothing) + (F.col("n_tokens") - known) * F.log10(F.lit(0.5))
    return scored.join(rare, "row_number", "left").select(
        "row.*", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (kinds + 1)))).alias("base_score"),
    )
