"""Align the tokens of two tokenizers and count in how many documents each pair of ids is linked.

Tokens of both sides lie on the same bytes. Wherever both have a token end, a group ends; all tokens
of a group are linked with those of the other side. Pairs are counted outside of memory: while
texts are read, the pairs of some thousand documents are sorted and written as a run, in parts by a
radix of the first side's id, each compressed. The runs of a part are merged by a heap, a bounded
number at a time, which adds up how many documents have each pair. As pairs are in the order of the
first side, the highest count of an id is known once its pairs have passed. The counts then go back
to the runs, which know the documents of their pairs.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.storage import written
from riskframe.llm.text_arrays import text_chunks
from riskframe.llm.tokens import IdEncoder

RADIXES = 32
RUN_RECORDS = 2_000_000
RUN_DOCUMENTS = 20_000
MERGED_RUNS = 64
BLOCK_PAIRS = 4096
_SIDE = np.uint64(24)  # bits of an id
_SECOND = np.uint64((1 << 24) - 1)

_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_RUN = "radix int, pairs binary, documents binary, records binary"


class PieceEncoder:
    """Ids of texts by a model file of pieces, and the bytes that each id stands for."""

    def __init__(self, path: str) -> None:
        # Read here, so that the file may lie where only Python opens it.
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        pieces = [
            bytes([int(self._model.id_to_piece(i)[3:5], 16)]) if self._model.is_byte(i) else self._model.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]
        self.sizes = np.array([len(piece) for piece in pieces])
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each text has."""
        found = self._model.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int64, counts.sum()), counts

    def decode(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self._bytes[np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())]


def _written_ids(ids: np.ndarray, separators: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Ids in decimal digits, each followed by its separator, and where each ends."""
    known, place = np.unique(ids, return_inverse=True)
    digits = known.astype(f"S{len(str(known.max(initial=0)))}")
    letters = np.zeros((len(ids), digits.itemsize + 1), np.uint8)
    letters[:, :-1] = digits.view(np.uint8).reshape(len(known), -1)[place]
    letters[:, -1] = separators
    return letters[letters > 0].tobytes(), np.cumsum(np.count_nonzero(letters, 1))


def _group_products(groups: Sequence[np.ndarray], ids: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each group, all pairs of its different ids of both sides, and how often each is linked."""
    sides = []
    for group, own in zip(groups, ids, strict=True):
        keys, times = np.unique((group.astype(np.uint64) << _SIDE) | own.astype(np.uint64), return_counts=True)
        sides.append((keys >> _SIDE, keys & _SECOND, times))
    (group_a, a, times_a), (group_b, b, times_b) = sides
    first = np.searchsorted(group_b, group_a)
    partners = np.searchsorted(group_b, group_a, "right") - first
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - first, partners)
    return group_a[left].astype(np.int64), (a[left] << _SIDE) | b[right], times_a[left] * times_b[right]


def align(data: np.ndarray, offsets: np.ndarray, texts: list[str], first: IdEncoder, second: PieceEncoder) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Align documents. `data` has a space and the text of each, `texts` the texts alone.

    Returns n_a, n_b, n_groups and n_links by document, the digests of the groups, and for each
    pair of ids in a document (both numbers in `pair`) the document, the pair and its links.
    """
    n = len(texts)
    ids_a, starts_a = first.encode(data, offsets)
    ids_b, counts_b = second.encode(texts)
    row_a, row_b = np.repeat(np.arange(n), np.diff(starts_a)), np.repeat(np.arange(n), counts_b)
    sizes_a, sizes_b = first.sizes[ids_a], second.sizes[ids_b]
    lengths = np.diff(offsets)
    whole = (lengths > 1) & (np.bincount(row_a, sizes_a, n) == lengths) & (np.bincount(row_b, sizes_b, n) == lengths)
    # Of texts of the right length, compare the bytes.
    same = second.decode(ids_b[whole[row_b]]) == data[np.repeat(whole, lengths)]
    rows = np.repeat(np.flatnonzero(whole), lengths[whole])
    whole[rows[~same]] = False

    keep_a, keep_b = whole[row_a], whole[row_b]
    ids_a, row_a, ids_b, row_b = ids_a[keep_a].astype(np.int64), row_a[keep_a], ids_b[keep_b], row_b[keep_b]
    end_a, end_b = np.cumsum(sizes_a[keep_a]), np.cumsum(sizes_b[keep_b])
    ends = np.zeros(int(lengths[whole].sum()) + 1, np.uint8)
    ends[end_a] += 1
    ends[end_b] += 1
    last_a, last_b = ends[end_a] == 2, ends[end_b] == 2
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    group_row = row_a[last_a]
    in_a, in_b = np.bincount(group_a, minlength=len(group_row)), np.bincount(group_b, minlength=len(group_row))

    place_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
    ids, marks = np.zeros(len(ids_a) + len(ids_b), np.int64), np.zeros(len(ids_a) + len(ids_b), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    marks[place_a], marks[place_b] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
    text, text_ends = _written_ids(ids, marks)
    tokens = np.bincount(row_a, minlength=n) + np.bincount(row_b, minlength=n)
    edges = np.append(0, text_ends)[np.append(0, np.cumsum(tokens))].tolist()
    view = memoryview(text)
    digests = [hashlib.sha256(view[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(edges, edges[1:], strict=False)]

    single = (in_a == 1) & (in_b == 1)
    alone_a, alone_b = single[group_a], single[group_b]
    groups, pairs, times = _group_products((group_a[~alone_a], group_b[~alone_b]), (ids_a[~alone_a], ids_b[~alone_b]))
    pairs = np.concatenate([(ids_a[alone_a].astype(np.uint64) << _SIDE) | ids_b[alone_b].astype(np.uint64), pairs])
    rows = np.concatenate([row_a[alone_a], group_row[groups]])
    times = np.concatenate([np.ones(len(rows) - len(times), np.int64), times])
    order = np.lexsort((pairs, rows))
    rows, pairs, times = rows[order], pairs[order], times[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (pairs[1:] != pairs[:-1]))[: len(rows)])
    times = np.add.reduceat(times, new) if len(new) else times
    figures = [np.bincount(row_a, minlength=n), np.bincount(row_b, minlength=n), np.bincount(group_row, minlength=n), np.bincount(group_row, in_a * in_b, n).astype(np.int64)]
    return figures, digests, rows[new], pairs[new], times


def pack_numbers(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(numbers).tobytes())


def unpack_numbers(packed: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


def _unpack_pairs(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed, np.uint64), dtype=np.uint64)


def _pack_pairs(pairs: np.ndarray) -> bytes:
    return pack_numbers(np.diff(pairs, prepend=np.uint64(0)))


def run_parts(rows: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """A run's records in parts (radix, pairs, documents of each pair, records), sorted by pair."""
    radix = (pairs >> _SIDE) % np.uint64(RADIXES)
    order = np.lexsort((pairs, radix))
    radix, rows, pairs, times = radix[order], rows[order], pairs[order], times[order]
    edges = np.searchsorted(radix, np.arange(RADIXES + 1, dtype=np.uint64))
    for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        if a < b:
            own, counts = np.unique(pairs[a:b], return_counts=True)
            yield part, _pack_pairs(own), pack_numbers(counts), pack_numbers(np.concatenate([rows[a:b], times[a:b]]).astype(np.int32))


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted pairs and their counts. A heap holds the next block of each run by its first pair.

    What lies before the first pair of all waiting blocks is complete.
    """
    heap = [(int(pairs[0]), run, 0) for run, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    done, waiting = [held[0]], 0
    while heap:
        _, run, at = heapq.heappop(heap)
        pairs, counts = (column[at : at + BLOCK_PAIRS] for column in runs[run])
        held.append((pairs, counts))
        waiting += len(pairs)
        if at + BLOCK_PAIRS < len(runs[run][0]):
            heapq.heappush(heap, (int(runs[run][0][at + BLOCK_PAIRS]), run, at + BLOCK_PAIRS))
        if heap and waiting < 2 * BLOCK_PAIRS * len(runs):
            continue
        pairs, place = np.unique(np.concatenate([pairs for pairs, _ in held]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts for _, counts in held])).astype(np.int64)
        complete = np.searchsorted(pairs, np.uint64(heap[0][0])) if heap else len(pairs)
        done.append((pairs[:complete], counts[:complete]))
        held = [(pairs[complete:], counts[complete:])]
        waiting = len(pairs) - complete
    return tuple(np.concatenate(column) for column in zip(*done, strict=True))


def _runs_of(documents: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Rows of documents (radix null) and of parts of runs, told apart by `radix`."""
    schema = T.StructType([documents.schema["id"], *T.StructType.fromDDL(f"run long, place int, {_ALIGNED}, {_RUN}").fields])
    names = schema.names
    kinds = dict(zip(names[1:], [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.string(), pa.int32(), *[pa.binary()] * 3], strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = IdEncoder(ranks_path), PieceEncoder(pieces_path)
        number, place, records, held = TaskContext.get().partitionId() << 32, 0, 0, []
        id_kind = None

        def batch_of(size: int, **columns: object) -> pa.RecordBatch:
            known = kinds | {"id": id_kind}
            return pa.record_batch([pa.array(columns[n], known[n]) if n in columns else pa.nulls(size, known[n]) for n in names], names=names)

        def end_run() -> Iterator[pa.RecordBatch]:
            for radix, *parts in run_parts(*(np.concatenate(column) for column in zip(*held, strict=True))):
                yield batch_of(1, run=[number], radix=[radix], **{n: [part] for n, part in zip(("pairs", "documents", "records"), parts, strict=True)})

        for batch in batches:
            id_kind = batch.column("id").type
            texts = batch.column("text").fill_null("")
            for at, data, offsets in text_chunks(batch.column("spaced")):
                size = len(offsets) - 1
                figures, digests, rows, pairs, times = align(data, offsets, texts.slice(at, size).to_pylist(), first, second)
                places = np.arange(place, place + size, dtype=np.int32)
                yield batch_of(size, id=batch.column("id").slice(at, size), run=np.full(size, number), place=places, groups_sha256=digests,
                               **dict(zip(("n_a", "n_b", "n_groups", "n_links"), figures, strict=True)))
                held.append((rows + place, pairs, times))
                place, records = place + size, records + len(rows)
                if records >= RUN_RECORDS or place >= RUN_DOCUMENTS:
                    yield from end_run()
                    number, place, records, held = number + 1, 0, 0, []
        if held:
            yield from end_run()

    return documents.mapInArrow(run, schema)


def _pair_counts(runs: DataFrame) -> DataFrame:
    """(radix, pairs, counts): in how many documents each pair is linked, by merging bounded numbers of runs."""
    level = runs.select("run", "radix", "pairs", F.col("documents").alias("counts"))
    left = runs.select("run").distinct().count()

    def merge(parts: pa.Table) -> pa.Table:
        runs = [(_unpack_pairs(p), unpack_numbers(c, np.int64)) for p, c in zip(parts["pairs"].to_pylist(), parts["counts"].to_pylist(), strict=True)]
        pairs, counts = merge_runs(runs)
        return pa.table({"run": parts["next"][:1], "radix": parts["radix"][:1], "pairs": [_pack_pairs(pairs)], "counts": [pack_numbers(counts)]})

    while True:
        left = -(-left // MERGED_RUNS)
        level = level.withColumn("next", F.pmod(F.xxhash64("run"), F.lit(max(left, 1))))
        level = written(level.groupBy("radix", "next").applyInArrow(merge, "run long, radix int, pairs binary, counts binary"), "merged-pairs")
        if left <= 1:
            return level.select("radix", "pairs", "counts")


def _contributions(runs: pa.Table, total: pa.Table) -> pa.Table:
    """What the counts of one radix add to the documents of each run: links of highest count, and sums."""
    if not runs.num_rows:
        return pa.table({"run": pa.array([], pa.int64()), "sums": pa.array([], pa.binary())})
    pairs, counts = _unpack_pairs(total["pairs"][0].as_py()), unpack_numbers(total["counts"][0].as_py(), np.int64)
    first = np.flatnonzero(np.append(True, np.diff(pairs >> _SIDE) > 0))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs)))) == counts
    sums = []
    for own, documents, records in zip(*(runs[c].to_pylist() for c in ("pairs", "documents", "records")), strict=True):
        place = np.repeat(np.searchsorted(pairs, _unpack_pairs(own)), unpack_numbers(documents, np.int64))
        rows, times = unpack_numbers(records).reshape(2, -1)
        sums.append(pack_numbers(np.stack([np.bincount(rows, times * highest[place]), np.bincount(rows, times * counts[place].astype(float))]).astype(np.int64)))
    return pa.table({"run": runs["run"], "sums": pa.array(sums, pa.binary())})


def align_tokens(documents: DataFrame, ranks_path: str, pieces_path: str, key: str = "doc_id") -> DataFrame:
    """Align each document's tokens of a byte-level BPE (side A) with those of a model of pieces (side B).

    Both see a space before `text`; strings of special tokens are ordinary text. Returns `key`, n_a,
    n_b, n_groups, n_links, n_best (links whose pair is in as many documents as any of the same A
    id), count_sum (of the numbers of documents with the linked pairs) and groups_sha256 (of the
    groups as `a1,a2|b1;a3|b2`). A text that is null or empty, or that one side does not give back
    byte by byte, has no tokens: zeros and an empty digest. Repeated rows count as documents of
    their own; other columns are ignored.
    """
    texts = documents.select(F.col(key).alias("id"), "text", F.concat(F.lit(" "), "text").alias("spaced"))
    table = written(_runs_of(texts, ranks_path, pieces_path), "aligned-tokens")
    runs = table.filter("radix is not null").select("run", "radix", "pairs", "documents", "records")
    counts = _pair_counts(runs)
    parts = max(1, runs.select("run").distinct().count() // MERGED_RUNS)
    dealt = runs.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(parts))).groupBy("radix", "part")
    repeated = counts.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))).groupBy("radix", "part")
    sums = dealt.cogroup(repeated).applyInArrow(_contributions, "run long, sums binary")

    rows = table.filter("radix is null").select("id", "run", "place", *T.StructType.fromDDL(_ALIGNED).names)
    result = T.StructType([rows.schema["id"], *T.StructType.fromDDL(f"{_ALIGNED}, n_best long, count_sum long").fields])

    def add_up(own: pa.Table, sums: pa.Table) -> pa.Table:
        total = np.zeros((2, own.num_rows), np.int64)
        for packed in sums["sums"].to_pylist():
            part = unpack_numbers(packed, np.int64).reshape(2, -1)
            total[:, : part.shape[1]] += part
        best, count_sum = total[:, own["place"].to_numpy()]
        return own.drop_columns(["run", "place"]).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(count_sum))

    summed = rows.groupBy("run").cogroup(sums.groupBy("run")).applyInArrow(add_up, result)
    return summed.select(F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
