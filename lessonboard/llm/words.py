"""Words of texts as flat numpy arrays, for code that runs inside Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts stay UTF-8 bytes in their Arrow buffer: words are found, hashed and
combined to windows by a few array operations for a whole slice of a batch, so
no Python object is made per word. Hashes have 64 bits and depend on the bytes
alone, so every task, run and machine gets the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20
# So many bytes are hashed at a time: arrays with eight bytes for each of them stay in the processor's cache.
_BLOCK_BYTES = (1 << 16) - 1

_BYTE_BASE = 0x9E3779B97F4A7C15 | 5
_WORD_BASE = 0xD1342543DE82EF95
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space, control characters and ASCII punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# First and last code point of scripts without spaces between words, and of their punctuation.
UNSPACED = [
    (0xE00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x1AAF), (0x2E80, 0x312F), (0x3190, 0x9FFF), (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F), (0x20000, 0x3FFFF),
]
UNSPACED_MARKS = [(0x3000, 0x3004), (0x3008, 0x3020), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    x = x + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up = self._row(self.base, size)
            self.down = self._row(self.inverse, size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _row(base: int, n: int) -> np.ndarray:
        row = np.full(n, base, np.uint64)
        row[0] = 1
        return np.multiply.accumulate(row)


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomial hash of each ``values[start:end]``, from one running sum."""
    up, down = powers.get(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def _byte_ranges(body: np.ndarray, value: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each ``body[start:end]``, with ``value`` for each byte; both ascend. A longer range is a block of its own."""
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        first = start[at]
        to = max(at + 1, int(np.searchsorted(end, first + _BLOCK_BYTES, "right")))
        hashes[at:to] = _ranges(value[body[first : end[to - 1]]], start[at:to] - first, end[at:to] - first, _BYTES)
        at = to
    return hashes


@dataclass
class Words:
    """The words of ``n_rows`` texts in order.

    ``row``, ``start``, ``end`` and ``hash`` have one entry per word; ``first``
    has ``n_rows + 1`` entries, the index of each text's first word.
    """

    body: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``size`` words inside one text."""
        at = np.arange(max(0, len(self.row) - size + 1))
        at = at[self.row[at] == self.row[at + size - 1]]
        return at, _ranges(self.hash, at, at + size, _WORDS)

    def whole(self) -> np.ndarray:
        """Hash of each text's whole word sequence."""
        return _ranges(self.hash, self.first[:-1], self.first[1:], _WORDS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return body[offsets[0] : offsets[-1]], offsets - offsets[0]


def _unspaced(body: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each character of ``UNSPACED`` or ``UNSPACED_MARKS``, and whether it is a mark."""
    at = np.flatnonzero(body >= 0xE0)
    first, (b, c, d) = body[at].astype(np.int64), (body[np.minimum(at + k, len(body) - 1)].astype(np.int64) & 63 for k in (1, 2, 3))
    long = first >= 0xF0
    code = np.where(long, (first & 7) << 18 | b << 12 | c << 6 | d, (first & 15) << 12 | b << 6 | c)
    letter, mark = (
        np.searchsorted(np.array([(low, high + 1) for low, high in ranges]).ravel(), code, "right") % 2 == 1
        for ranges in (UNSPACED, UNSPACED_MARKS)
    )
    some = letter | mark
    return at[some], (at + 3 + long)[some], mark[some]


def find_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE, characters: bool = False) -> Words:
    """Splits texts into words at the bytes ``breaks`` marks; ``lower`` hashes A-Z as a-z.

    With ``characters``, each character of a script without spaces is a word.
    """
    body, offsets = text_bytes(texts)
    space = breaks[body]
    edge = np.zeros(len(body) + 1, bool)  # a text or a character that is a word begins or ends here
    edge[offsets] = True
    if characters:
        start, end, mark = _unspaced(body)
        edge[start] = edge[end] = True
        for k in range(3):
            space[start[mark] + k] = True
    before = np.ones(len(body), bool)
    before[1:] = space[:-1]
    after = np.ones(len(body), bool)
    after[:-1] = space[1:]
    start = np.flatnonzero(~space & (before | edge[:-1]))
    end = np.flatnonzero(~space & (after | edge[1:])) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = _byte_ranges(body, _LOWER_VALUES if lower else _BYTE_VALUES, start, end)
    return Words(body, offsets, row, start, end, hashes, first)


def range_hashes(body: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``body[start:end]``; starts and ends ascend."""
    return _byte_ranges(body, _BYTE_VALUES, start, end)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``SLICE_BYTES`` of text; a longer text stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < len(total):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as Spark's signed BIGINT."""
    return hashes.view(np.int64)
