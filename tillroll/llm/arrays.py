"""Text columns as numpy arrays: blocks of bytes, words and fingerprints.

Inside a task, texts are handled in blocks of a few megabytes so that memory
does not depend on how many rows a partition holds.  Fingerprints are
polynomial hashes modulo 2**64 over prefix sums, so the fingerprint of any
span of a block costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# One random 64-bit value for each byte; the seed is part of the format of stored fingerprints.
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row starts (one more entry ends the last)."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    data, lengths = [], []
    for chunk in chunks:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = chunk.buffers()
        at = np.frombuffer(offsets, np.int64, len(chunk) + 1, chunk.offset * 8)
        if values is not None:
            data.append(np.frombuffer(values, np.uint8)[at[0] : at[-1]])
        lengths.append(np.diff(at))
    rows = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.cumsum(rows)]).astype(np.int64)
    return (np.concatenate(data) if data else np.zeros(0, np.uint8)), starts


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, bytes, row starts.

    A text longer than ``size`` is a block of its own; no text is cut.
    """
    data, starts = utf8(column)
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        yield row, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


class Spans:
    """Fingerprints of any span of a sequence of 64-bit values.

    Two letters in certain regular orders add up alike whatever the base is, so
    spans of bytes also add up scrambled values of every eight bytes in a row.
    """

    def __init__(self, values: np.ndarray):
        self.sums = self._sums(values)
        self.runs: np.ndarray | None = None

    @staticmethod
    def _sums(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
        return sums

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> Spans:
        spans = cls(_BYTE_VALUE[data])
        run = data.astype(np.uint64)
        for width in (1, 2, 4):
            run = run[:-width] | (run[width:] << np.uint64(8 * width))
        spans.runs = cls._sums(mix(run + np.uint64(_BASE)))
        return spans

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total, shift = self.sums[end] - self.sums[start], _power(_INVERSE, len(self.sums))[start]
        if self.runs is None:
            return mix(total * shift)
        long = np.flatnonzero(end - start >= 8)
        found = total * shift
        found[long] ^= mix((self.runs[end[long] - 7] - self.runs[start[long]]) * shift[long])
        return mix(found)

    def every(self, length: int) -> np.ndarray:
        """The fingerprint of the ``length`` values from each position on."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        found = (self.sums[length:] - self.sums[:n]) * _power(_INVERSE, n)
        if self.runs is not None and length >= 8:
            found ^= mix((self.runs[length - 7 :] - self.runs[:n]) * _power(_INVERSE, n))
        return mix(found)


class Words:
    """The words of a block: where each starts and ends, its row and its fingerprint."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        blank = IS_SPACE[data]
        first, last = np.empty(len(data), bool), np.empty(len(data), bool)
        if len(data):
            first[0] = last[-1] = True
            first[1:], last[:-1] = blank[:-1], blank[1:]
            inner = starts[(starts > 0) & (starts < len(data))]
            first[inner], last[inner - 1] = True, True
        self.start = np.flatnonzero(first & ~blank)
        self.end = np.flatnonzero(last & ~blank) + 1
        # Words of row r: from bounds[r] to bounds[r + 1].
        self.bounds = np.searchsorted(self.start, starts)
        self.row = np.repeat(np.arange(len(starts) - 1), np.diff(self.bounds))
        self.name = Spans.of_bytes(self.data).span(self.start, self.end)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    if len(x) < width:
        return x[:0]
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = width - done
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start in columns of the same length."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(columns[0]), bool)
    new[0] = True
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def is_in(x: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted table."""
    if not len(table):
        return np.zeros(len(x), bool)
    return table[np.minimum(np.searchsorted(table, x), len(table) - 1)] == x
