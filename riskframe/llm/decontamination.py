"""Find passages of a benchmark in documents: a prefix-filtered set join.

An item's windows are all runs of `window_words` words; a shorter item is one window. A document
contains a window only if it contains every shingle (pair of neighbouring words) of it, so one
necessary shingle is enough to find candidates: the one that the documents hold least often.
Where a document has that shingle, the window's length and the shingle's place in it bound where
the window can lie, and the words there are compared.

The benchmark is worked through in blocks of bounded size, so its size bounds neither memory nor
what is sent to executors. One block is the usual case.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.storage import written

BLOCK_WINDOWS = 100_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())

Shingle = tuple[bytes, ...]
#: By the first and then the second word of the rarest shingle (None: the window is one word).
Index = dict[bytes, dict[bytes | None, list[tuple[int, list[bytes], list[str]]]]]


def words_of(text: Column) -> Column:
    """Lower-cased runs of digits, ASCII letters and characters outside ASCII; null has none."""
    lowered = F.translate(text, _UPPER, _UPPER.lower())
    words = F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.coalesce(words, F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, item: str, window_words: int) -> DataFrame:
    """One row for each distinct window, with the ids of the items that have it."""
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - window_words + 1, F.lit(1)))
    return (
        benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col("text")).alias("words"))
        .filter(n > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _shingles(words: list[bytes]) -> list[Shingle]:
    return list(zip(words, words[1:], strict=False)) or [tuple(words)]


def _count_shingles(documents: DataFrame, wanted: set[Shingle]) -> dict[Shingle, int]:
    """How often the documents hold each of the wanted pairs of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[Shingle] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = (text.as_py() or "").encode().translate(_FOLD).split()
                counts.update(filter(wanted.__contains__, zip(words, words[1:], strict=False)))
        found = [pa.array([s[i] for s in counts], pa.binary()) for i in (0, 1)]
        yield pa.record_batch([*found, pa.array(counts.values(), pa.int64())], names=["a", "b", "n"])

    counted = documents.select("text").mapInArrow(run, "a binary, b binary, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return {(bytes(r.a), bytes(r.b)): r.n for r in counted.toLocalIterator()}


def _index(windows: list[Row], counts: dict[Shingle, int]) -> Index:
    """Windows by both words of their rarest shingle, with the shingle's place in the window."""
    index: Index = defaultdict(lambda: defaultdict(list))
    for row in windows:
        words = [w.encode() for w in row.window]
        shingles = _shingles(words)
        place = min(range(len(shingles)), key=lambda i: (counts.get(shingles[i], 0), i))
        first, second = (*shingles[place], None)[:2]
        index[first][second].append((place, words, row["items"]))
    return {first: dict(seconds) for first, seconds in index.items()}


def find_passages(
    documents: DataFrame, benchmark: DataFrame, *, item: str = "item_id", window_words: int = 10,
    keep: list[str] | None = None, block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Append to each document n_words, hit_words and hit_items.

    hit_words are the spans [first, last) of words inside any occurrence of a window, joined where
    they touch and in order; hit_items are the ids of the items with occurring windows, as sorted
    strings. `keep` names the columns to return (all by default). Null and empty texts have no
    words, items without words have no windows, and repeated rows are each judged alike.
    """
    outputs = ["n_words", "hit_words", "hit_items"]
    current = documents.drop(*outputs)
    keep = [c for c in keep or current.columns if c not in outputs]
    windows = benchmark_windows(benchmark, item, window_words)
    blocks = max(1, -(-windows.count() // block_windows))
    kinds = zip(outputs, ("long", "array<struct<first:int,last:int>>", "array<string>"), strict=True)
    current = current.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in kinds))
    for block in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()  # about block_windows at most
        wanted = {s for row in rows for s in _shingles([w.encode() for w in row.window]) if len(s) == 2}
        index = _index(rows, _count_shingles(documents, wanted))
        last = block == blocks - 1
        names = [*dict.fromkeys([*keep, *([] if last else ["text"])]), *outputs]
        current = current.mapInArrow(_search(index, names), T.StructType([current.schema[c] for c in names]))
        if not last:
            current = written(current, "passages")
    return current


def _search(index: Index, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, all_spans, all_items = [], [], []
            earlier = zip(batch.column("text"), batch.column("hit_words").to_pylist(), batch.column("hit_items").to_pylist(), strict=True)
            for text, spans, items in earlier:
                words = (text.as_py() or "").encode().translate(_FOLD).split()
                spans, items = [(s["first"], s["last"]) for s in spans or []], set(items or [])
                for at in [i for i, word in enumerate(words) if word in index]:
                    seconds = index[words[at]]
                    for place, window, owners in (*seconds.get(None, ()), *seconds.get(words[at + 1] if at + 1 < len(words) else None, ())):
                        first, last = at - place, at - place + len(window)
                        if first >= 0 and words[first:last] == window:
                            spans.append((first, last))
                            items.update(owners)
                joined: list[list[int]] = []
                for first, last in sorted(spans):
                    if joined and first <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], last)
                    else:
                        joined.append([first, last])
                n_words.append(len(words))
                all_spans.append([{"first": a, "last": b} for a, b in joined])
                all_items.append(sorted(items))
            span_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            made = {"n_words": pa.array(n_words, pa.int64()), "hit_words": pa.array(all_spans, span_type), "hit_items": pa.array(all_items, pa.list_(pa.string()))}
            yield pa.record_batch([made[c] if c in made else batch.column(c) for c in names], names=names)

    return run
