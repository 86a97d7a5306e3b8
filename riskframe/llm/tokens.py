"""Token ids of whole documents, cut into pieces for training sequences.

Most words of a corpus are words seen before. The encoder cuts texts at places that the byte-level
tokenizer never merges across, gives each distinct unit to the tokenizer once, and assembles the
ids of whole texts from those.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskframe.llm.text_arrays import SpanHasher, text_chunks

END_ID = 2
#: Texts that the tokenizer keeps whole, with their ids.
SPECIAL_IDS = {"<|endoftext|>": 50256}
KNOWN_IDS = 5_000_000

#: How the tokenizer separates a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
#: UTF-8 forms of blanks outside ASCII.
_WIDE_BLANKS = [c.encode() for c in "\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))]


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of units: parts of rows that can be encoded apart.

    A run of blanks is apart from the word before it, its last blank from the others, and a last
    blank other than a space from the word after it. Signs are apart from the letters before them.
    A row with blanks outside ASCII is one unit.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    first_of_row = np.zeros(len(data), bool)
    first_of_row[offsets[:-1][np.diff(offsets) > 0]] = True
    blank = _BLANK[data]
    starts = first_of_row.copy()
    after, before = data[1:], data[:-1]
    starts[1:] |= blank[1:] & ~blank[:-1]
    starts[1:] |= ~blank[1:] & blank[:-1] & (before != 32)
    starts[:-1] |= blank[:-1] & ~blank[1:] & ~first_of_row[1:]
    letter = _LETTER[data]
    letter[1:] |= (before == 0xC3) & (after != 0x97) & (after != 0xB7)
    starts[1:] |= _SIGN[after] & letter[:-1]
    text = data.tobytes()
    for blank_bytes in _WIDE_BLANKS:
        at = text.find(blank_bytes)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, "right")) - 1
            starts[offsets[row] + 1 : offsets[row + 1]] = False
            at = text.find(blank_bytes, int(offsets[row + 1]))
    return np.flatnonzero(starts)


def special_spans(text: bytes, offsets: np.ndarray, special: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where special texts begin and end, in order, of those that lie within one row."""
    spans = sorted((m.start(), m.end()) for s in special for m in re.finditer(re.escape(s), text))
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    whole = np.searchsorted(offsets, first, "right") == np.searchsorted(offsets, last, "left")
    return first[whole], last[whole]


class IdEncoder:
    """Token ids of runs of rows. `path` names a file of byte-level BPE ranks, which are the ids.

    Each text of `special` is one token wherever it occurs; without it they are ordinary text.
    """

    def __init__(self, path: str, special: dict[str, int] | None = None) -> None:
        self._special = {text.encode(): number for text, number in (special or {}).items()}
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        #: Bytes of each id's token.
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_unit(self, unit: bytes) -> list[int]:
        return [self._special[unit]] if unit in self._special else self._encoding.encode_ordinary(unit.decode())

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, and where those of each row begin (one entry more than rows)."""
        text = data.tobytes()
        first, last = special_spans(text, offsets, self._special)
        start = unit_starts(data, np.sort(np.concatenate([offsets, first, last])) if len(first) else offsets)
        if len(first):
            within = np.searchsorted(first, start, "left") - 1
            start = start[(within < 0) | (start >= last[within])]
        end = np.append(start[1:], len(data))
        units, example, unit = np.unique(SpanHasher(data)(start, end), return_index=True, return_inverse=True)
        if len(self._ids) > KNOWN_IDS:
            self._forget()
        place = np.searchsorted(self._hashes, units)
        new = np.append(self._hashes, np.uint64(0))[place] != units
        new |= place == len(self._hashes)
        if new.any():
            spans = zip(start[example[new]].tolist(), end[example[new]].tolist(), strict=True)
            found = [self._encode_unit(text[a:b]) for a, b in spans]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            firsts = len(self._ids) + np.cumsum(counts) - counts
            self._ids = np.append(self._ids, np.fromiter((i for ids in found for i in ids), np.uint32, counts.sum()))
            self._first = np.insert(self._first, place[new], firsts)
            self._count = np.insert(self._count, place[new], counts)
            self._hashes = np.insert(self._hashes, place[new], units[new])
            place = np.searchsorted(self._hashes, units)
        count, first = self._count[place][unit], self._first[place][unit]
        sums = np.append(0, np.cumsum(count))
        ids = self._ids[np.repeat(first - sums[:-1], count) + np.arange(sums[-1])]
        return ids, sums[np.searchsorted(start, offsets)]


def token_pieces(documents: DataFrame, ranks_path: str, capacity: int = 1024, key: str = "doc_id") -> DataFrame:
    """Cut each document's ids into pieces of at most `capacity`.

    A document is the ids of its whole `text` and a closing END_ID; null text has the closing id
    only. A document of up to `capacity` ids is one piece. Of a longer one, all pieces but the
    first are full. The texts of SPECIAL_IDS are one id each. Returns `key`, piece, start,
    length and ids_crc32 (of the ids as little-endian unsigned 32-bit numbers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = IdEncoder(ranks_path, SPECIAL_IDS)
        closing = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, pieces = [], []
            for at, data, offsets in text_chunks(batch.column("text")):
                ids, firsts = encoder.encode(data, offsets)
                whole = memoryview(ids.astype("<u4").tobytes())
                for row, (first, last) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True), at):
                    total = last - first + 1
                    edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for piece in range(len(edges) - 1):
                        a, b = edges[piece], edges[piece + 1]
                        check = zlib.crc32(whole[4 * (first + a) : 4 * min(first + b, last)])
                        rows.append(row)
                        pieces.append((piece, a, b - a, zlib.crc32(closing, check) if b == total else check))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                [batch.column(key).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                names=[key, "piece", "start", "length", "ids_crc32"],
            )

    fields = [T.StructField("piece", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))]
    return documents.select(key, "text").mapInArrow(run, T.StructType([documents.schema[key], *fields]))
