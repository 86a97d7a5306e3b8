"""Words of whole Arrow batches as numpy arrays, without a Python object per word.

Texts are handled as the UTF-8 bytes that Arrow holds. Every separator that the operators use is
an ASCII character, so splitting bytes and splitting code points give the same words. Words and
shingles are known by 64-bit hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19  # operators hold up to 200 times as much meanwhile

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_CODES = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that blanks, tabs and line ends separate.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False

#: Bytes of words made of digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def give_back_memory() -> None:
    """Return freed memory to the system. A worker serves many tasks, and would hold the most any of them took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about `limit` bytes; null is empty.

    `offsets` has one entry more than the run has rows. A row longer than `limit` stands alone.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    give_back_memory()


@dataclass
class Words:
    """Words of a run of rows: first byte, end, row, and the number of words in each row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    per_row: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find the longest runs of `word_bytes` that lie within one row."""
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    per_row = np.diff(np.searchsorted(start, offsets))
    return Words(start, end, np.repeat(np.arange(len(per_row)), per_row), per_row)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= CHUNK_BYTES + 1:
            _powers[base] = table
    return table


class SpanHasher:
    """64-bit hashes of any byte spans of a run, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=self._sums[1:])
        self._inverse = _power_table(_BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


def shingle_hashes(word_hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all runs of `size` words; a row of fewer words gives one run of all."""
    n = len(word_hashes)
    rows, hashes = [], []
    if n >= size:
        total = np.zeros(n - size + 1, np.uint64)
        for i in range(size):
            total += word_hashes[i : n - size + 1 + i] * _PLACE_CODES[i]
        whole = words.row[: n - size + 1] == words.row[size - 1 :]
        rows.append(words.row[: n - size + 1][whole])
        hashes.append(mix(total[whole]))
    first = np.cumsum(words.per_row) - words.per_row
    for count in range(1, size):
        short = np.flatnonzero(words.per_row == count)
        if len(short):
            total = np.full(len(short), count, np.uint64)
            for i in range(count):
                total += word_hashes[first[short] + i] * _PLACE_CODES[i]
            rows.append(short)
            hashes.append(mix(total))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(hashes)
