"""Log probability of texts by prediction by partial matching (PPM).

Each byte is predicted from the bytes before it. The longest context that training texts had is
asked first. If it never had the byte, the model escapes to the context that is one byte shorter,
where the bytes that the longer one could have predicted are excluded. Each kind of byte seen in a
context gives half an occurrence to the escape (method D). Below the empty context all bytes that
are left are equally likely.

Training counts every byte of every training text in Spark. The model is pretrained, so all
probabilities and escapes are fixed numbers, and whole batches are scored by looking up arrays.
A model that is too large for that stays a table: only the chances of its frequent keys are looked
up within the pass over the texts, and the chances of all other keys are joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.storage import written
from riskframe.llm.text_arrays import LOWER, text_chunks

ORDER = 5
MOST_NODES = 4_000_000
BUCKET_KEYS = 200_000
NEAR = 3  # context lengths below this have few enough nodes to be looked up everywhere
SCORED_BYTES = 1 << 19  # scored at once; each takes about 100 bytes meanwhile
_END = 255  # no byte of UTF-8


def context_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte of each row and for the row's end, and the row of each key.

    A key has the byte itself lowest and the ORDER bytes before it above; before a row's first
    byte lie end marks.
    """
    sizes = np.diff(offsets)
    padded = np.full(len(data) + ORDER * (len(sizes) + 1), _END, np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    padded[np.arange(len(data)) + ORDER * (row + 1)] = LOWER[data]
    place = np.arange(len(data) + len(sizes)) + ORDER
    rows = np.repeat(np.arange(len(sizes)), sizes + 1)
    place += (ORDER - 1) * rows
    keys = np.zeros(len(place), np.uint64)
    for back in range(ORDER, -1, -1):
        keys = (keys << np.uint64(8)) | padded[place - back]
    return keys, rows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.unique(context_keys(d, o)[0], return_counts=True) for _, d, o in text_chunks(batch.column("text"))]
        if parts:
            keys, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])


@dataclass
class Level:
    """Nodes of the trie at one context length: bytes in contexts, and the contexts themselves.

    `plain` and `after` hold the log10 of a context's total, without exclusion and after an escape
    from the context named by the entry, which is one byte longer; `escape` and `escape_after` hold
    the log10 chance of escaping.
    """

    keys: np.ndarray
    log_count: np.ndarray
    contexts: np.ndarray
    plain: np.ndarray
    escape: np.ndarray
    after: np.ndarray
    escape_after: np.ndarray


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of keys in a sorted table, or -1."""
    place = np.searchsorted(table, keys)
    place[place == len(table)] = 0
    return np.where(table[place] == keys, place, -1) if len(table) else np.full(len(keys), -1)


def build_levels(keys: np.ndarray, counts: np.ndarray, lower: Sequence[Level] = (), longest: int = ORDER) -> list[Level]:
    """Levels of context length 0 to `longest`, from the counts of whole keys.

    `after` and `escape_after` of a level concern the shorter context below each of its contexts.
    With the `lower` levels given, the keys may be those of some contexts of the next length only.
    """
    levels = list(lower)
    for order in range(len(levels), longest + 1):
        own, place = np.unique(keys & np.uint64(256 ** (order + 1) - 1), return_inverse=True)
        n = np.bincount(place, counts)
        contexts, of = np.unique(own >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(of, n), np.bincount(of)
        after = escape_after = np.zeros(0)
        if order:
            below, shorter = levels[-1], np.uint64(256**order - 1)
            parent = _find(below.contexts, contexts & np.uint64(256 ** (order - 1) - 1))
            taken = np.bincount(of, 10.0 ** below.log_count[_find(below.keys, own & shorter)] + 0.5)
            parent_total = 10.0 ** below.plain[parent]
            parent_kinds = 2 * 10.0 ** (below.plain[parent] + below.escape[parent])
            left = np.rint(parent_kinds - kinds)
            whole = np.where(left > 0, parent_total - taken, 1.0)
            after, escape_after = np.log10(np.maximum(whole, 1e-9)), np.where(left > 0, np.log10(np.maximum(left, 1) / 2 / np.maximum(whole, 1e-9)), 0.0)
        levels.append(Level(own, np.log10(n - 0.5), contexts, np.log10(total), np.log10(kinds / 2 / total), after, escape_after))
    return levels


def shortened(levels: list[Level]) -> list[Level]:
    """The same levels with logarithms of seven digits, in half the memory."""
    return [Level(level.keys, level.log_count.astype(np.float32), level.contexts, *(
        x.astype(np.float32) for x in (level.plain, level.escape, level.after, level.escape_after)
    )) for level in levels]


def train(documents: DataFrame) -> tuple[np.ndarray, np.ndarray] | DataFrame:
    """Keys of the trie's longest contexts and their counts over all `documents` (text).

    Bytes are lower-cased A-Z. More than MOST_NODES keys stay a table (key, n).
    """
    counted = written(documents.select("text").mapInArrow(_count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "context-counts")
    return counted if counted.count() > MOST_NODES else _arrays(counted)


def _arrays(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = counted.toArrow()
    return rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()


def log_probabilities(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 of the chance of each key's byte in its context, of which the levels may hold the near part only."""
    longest = len(levels) - 1
    result = np.zeros(len(keys))
    left = np.arange(len(keys))
    escaped = np.full(len(keys), -1)  # the longer context that was escaped from, if any
    for order in range(longest, -1, -1):
        level = levels[order]
        own = keys[left] & np.uint64(256 ** (order + 1) - 1)
        place = _find(level.keys, own)
        context = _find(level.contexts, own >> np.uint64(8))
        above = levels[order + 1] if order < longest else level
        free = escaped < 0
        total = np.where(free, level.plain[context], above.after[escaped] if order < longest else 0.0)
        escape = np.where(free, level.escape[context], above.escape_after[escaped] if order < longest else 0.0)
        hit = place >= 0
        result[left[hit]] += level.log_count[place[hit]] - total[hit]
        missed = ~hit & (context >= 0)
        result[left[missed]] += escape[missed]
        left, escaped = left[~hit], context[~hit]
    result[left] -= np.log10(max(256 - len(levels[0].keys), 1))
    return result


def _joined_chances(keys: DataFrame, counted: DataFrame) -> DataFrame:
    """Append `chance`, as log_probabilities has it, to the distinct `keys` (key).

    All that a key's far contexts need lies under the same NEAR bytes before it. So keys and counts
    meet in buckets of these bytes, and only the levels of shorter contexts are needed everywhere.
    """
    near = counted.groupBy(F.col("key").bitwiseAND(F.lit(256**NEAR - 1)).alias("key")).agg(F.sum("n").alias("n"))
    shared = counted.sparkSession.sparkContext.broadcast(build_levels(*_arrays(near), longest=NEAR - 1))
    before = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(256**NEAR - 1))
    bucket = F.pmod(F.xxhash64(before), F.lit(counted.count() // BUCKET_KEYS + 1)).alias("bucket")

    def run(trained: pa.Table, wanted: pa.Table) -> pa.Table:
        levels = shared.value
        if trained.num_rows:
            levels = build_levels(trained["key"].to_numpy().view(np.uint64), trained["n"].to_numpy(), levels)
        chances = log_probabilities(wanted["key"].to_numpy().view(np.uint64), levels)
        return pa.table({"key": wanted["key"], "chance": pa.array(chances)})

    trained, wanted = (x.select("*", bucket).groupBy("bucket") for x in (counted, keys))
    return trained.cogroup(wanted).applyInArrow(run, "key long, chance double")


def _score_by_table(kept: DataFrame, counted: DataFrame, column: str) -> DataFrame:
    """Like `score`, with a model that is a table."""
    total = counted.agg(F.sum("n")).first()[0]
    context = F.shiftrightunsigned("key", 8).alias("context")
    # No more than MOST_NODES keys can have this count.
    frequent = counted.filter(F.col("n") * MOST_NODES >= total).select("key", "n", context)
    contexts = counted.groupBy(context).agg(F.sum("n").alias("total"))
    frequent = frequent.join(contexts, "context").select("key", (F.log10(F.col("n") - 0.5) - F.log10("total")).alias("chance")).orderBy("key").toArrow()
    shared = kept.sparkSession.sparkContext.broadcast((frequent["key"].to_numpy(), frequent["chance"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chances = shared.value
        for batch in batches:
            sums, sizes, rest = [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in text_chunks(batch.column("row").field("text")):
                keys, rows = context_keys(data, offsets)
                keys = keys.view(np.int64)
                place = _find(known, keys)
                found = place >= 0
                sums.append(np.bincount(rows[found], chances[place[found]], len(offsets) - 1))
                sizes.append(np.bincount(rows[~found], minlength=len(offsets) - 1))
                rest.append(keys[~found])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(rest)))
            yield pa.record_batch([batch.column("row"), pa.array(np.concatenate(sums)), lists], names=["row", "sum", "keys"])

    rows = kept.select(F.struct(*kept.columns).alias("row"))
    scored = rows.mapInArrow(run, T.StructType([*rows.schema.fields, *T.StructType.fromDDL("sum double, keys array<long>").fields]))
    scored = written(scored.withColumn("row_number", F.monotonically_increasing_id()), "context-scores")
    rest = scored.select("row_number", F.explode("keys").alias("key"))
    joined = rest.join(_joined_chances(rest.select("key").distinct(), counted), "key").groupBy("row_number").agg(F.sum("chance").alias("rest"))
    return scored.join(joined, "row_number", "left").select("row.*", (F.col("sum") + F.coalesce("rest", F.lit(0.0))).alias(column))


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray] | DataFrame, column: str = "score") -> DataFrame:
    """Append the log10 probability of each whole `text`, its end included; null is an empty text.

    A column that is already named `column` is replaced. A model of no texts finds all bytes
    equally likely.
    """
    kept = documents.drop(column)
    if isinstance(model, DataFrame):
        return _score_by_table(kept, model, column)
    # At most MOST_NODES keys. Built once, as building takes several times the memory of the result.
    shared = documents.sparkSession.sparkContext.broadcast(shortened(build_levels(*model)) if len(model[0]) else [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in text_chunks(batch.column("text"), SCORED_BYTES):
                keys, rows = context_keys(data, offsets)
                chances = log_probabilities(keys, levels) if levels else np.full(len(keys), -np.log10(256))
                scores.append(np.bincount(rows, chances, len(offsets) - 1))
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores))], names=[*batch.schema.names, column])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())]))
