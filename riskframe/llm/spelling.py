"""Group spelling variants of words by pivotal grams.

All pairs of letters (grams) are ordered from rare to common. The rarest three places of a word are
its prefix, and among them two grams that share no letter are its pivots. One inserted, deleted or
replaced letter touches at most one pivot and what lies outside of it: the other pivot stands
unchanged in the other word, in the same place counted from its own end of the word. Of two words,
that gram is in the prefix of the one whose prefix ends later. So pivots are joined with prefixes,
by gram and all that lies outside of it, and only pairs that meet there are compared.

Many words share a beginning. What is left behind a pivot also has a changed letter only once: it
ends with the same letters, or else all before these is equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import written

GRAM_CELLS = 1 << 16
PREFIX_GRAMS = 3
END_LETTERS = 3
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = r"[a-zÀ-ÿ]+"

Gram = tuple[int, str]


def words_in(documents: DataFrame, *keep: str) -> DataFrame:
    """One row (`keep`, word) for each longest run of Latin letters in `text`, with A-Z lower-cased.

    Null and empty texts have no words; repeated rows count again.
    """
    lowered = F.translate("text", _UPPER, _UPPER.lower())
    return documents.select(*keep, F.explode(F.regexp_extract_all(lowered, F.lit(_LETTERS), F.lit(0))).alias("word"))


def _cell(gram: str) -> int:
    """A number below GRAM_CELLS; pairs of Latin letters rarely share one."""
    return (ord(gram[0]) * 257 + ord(gram[1])) % GRAM_CELLS


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(GRAM_CELLS, np.int64)
    for batch in batches:
        for word in batch.column("word").to_pylist():
            for gram in map("".join, zip(word, word[1:], strict=False)):
                counts[_cell(gram)] += 1
    cells = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])


def prefix_grams(word: str, counts: np.ndarray) -> tuple[list[int], Gram]:
    """Places of the word's rarest grams, and the last of these in the order of all grams."""
    grams = [(int(counts[_cell(word[i : i + 2])]), word[i : i + 2]) for i in range(len(word) - 1)]
    last = sorted(grams)[PREFIX_GRAMS - 1]
    return [i for i, gram in enumerate(grams) if gram <= last], last


def choose_pivots(word: str, places: list[int], counts: np.ndarray) -> tuple[int, int]:
    """Places of the two grams that share no letter and are rarest together.

    For each place, the rarest gram up to there is kept; a pair is a gram and the rarest one that
    ends before it.
    """
    rarest: list[tuple[float, int]] = []
    best = (float("inf"), 0, 0)
    for place in range(places[-1] + 1):
        own = (float(counts[_cell(word[place : place + 2])]) if place in places else float("inf"), place)
        if place > 1:
            before = rarest[place - 2]
            best = min(best, (before[0] + own[0], before[1], place))
        rarest.append(min(own, rarest[-1]) if rarest else own)
    return best[1:]


def pivot_parts(word: str, place: int) -> list[str]:
    """What a word with one changed letter behind the pivot has in common with `word`: one of these."""
    if len(word) - place - 2 < END_LETTERS:
        return [word[: place + 2]]
    return [f"{word[: place + 2]}-{word[-END_LETTERS:]}", word[:-END_LETTERS]]


def prefix_parts(word: str, places: list[int]) -> list[str]:
    """The parts by which pivots of other words can find `word`, whose length may differ by one."""
    beginnings = [word[:size] for size in range(max(2, len(word) - END_LETTERS - 1), len(word) + 1)]
    return beginnings + [f"{word[: place + 2]}-{word[-END_LETTERS:]}" for place in places]


def _near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of distinct words that differ by exactly one letter."""
    counted = words.mapInArrow(_count_grams, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(GRAM_CELLS, np.int64)
    counts[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                places, (n, gram) = prefix_grams(word, shared.value)
                first, second = choose_pivots(word, places, shared.value)
                mirrored = [len(word) - 2 - place for place in places]
                for side, seen, own, pivot in (("<", word, places, first), (">", word[::-1], mirrored, len(word) - 2 - second)):
                    rows += [(word, n, gram, side + part, True) for part in pivot_parts(seen, pivot)]
                    rows += [(word, n, gram, side + part, False) for part in prefix_parts(seen, own)]
            yield pa.record_batch(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], kind) for kind in kinds],
                names=["word", "n", "gram", "part", "pivot"],
            )

    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
    grams = written(words.mapInArrow(run, "word string, n long, gram string, part string, pivot boolean"), "word-grams")
    last = F.struct("n", "gram").alias("last")
    pivots = grams.filter("pivot").select("part", F.col("word").alias("a"), last)
    prefixes = grams.filter("not pivot").select("part", F.col("word").alias("b"), last.alias("later"))
    met = pivots.join(prefixes, "part").filter("last <= later and a <> b and abs(length(a) - length(b)) <= 1 and levenshtein(a, b, 1) = 1")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following each word's form leads in the end. Steps double each time."""
    forms = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = written(forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "word-roots")
        forms = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            return forms


def spelling_forms(words: DataFrame, *, least_letters: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Name for each word the far more frequent word that it probably is a variant of.

    `words` has a row for each occurrence of a `word`; nulls don't count. Words of at least
    `least_letters` code points (4 or more) and `least_count` occurrences are returned with n
    (occurrences), n_near (words that differ by one inserted, deleted or replaced code point), form
    and form_n (the near word of largest n, ties to the first in code-point order, if it occurs
    at least `factor` times as often; else null) and root (where following forms ends).
    """
    if least_letters < PREFIX_GRAMS + 1 or factor < 2:
        raise ValueError("words need four letters, and forms must occur more often than their variants")
    counted = words.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)
    counted = written(counted, "word-counts")
    pairs = written(_near_pairs(counted.select("word")), "near-words")
    both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(counted.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "b")).alias("best"))
    accepted = -F.col("best.n") >= factor * F.col("n")
    named = counted.join(best, "word", "left").select(
        "word", F.when(accepted, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, -F.col("best.n")).alias("form_n"),
    )
    named = written(named, "word-forms")
    roots = _roots(named.filter("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
