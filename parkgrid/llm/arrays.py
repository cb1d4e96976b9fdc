"""Whole text columns as flat byte arrays, and hashes of their words and substrings.

A text column of an Arrow batch is already one contiguous run of UTF-8 bytes
with row offsets.  The functions here compute on that run with numpy, tile by
tile, so the memory a task needs does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time.
TILE = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_MULTIPLIER))
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < size:
        steps = np.full(size, _MULTIPLIER, np.uint64)
        back = np.full(size, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers["up"], _powers["down"] = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers["up"][:size], _powers["down"][:size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column's bytes and its row boundaries; null counts as empty."""
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32, len(column) + 1 + column.offset)
    offsets = offsets[column.offset :].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class SubstringHashes:
    """Hashes of any substring of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _BYTE_CODES):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def all_of_length(self, length: int) -> np.ndarray:
        """The hash of the substring of ``length`` bytes at every position."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def row_tiles(bounds: np.ndarray, size: int = TILE) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows holding about ``size`` bytes; a longer row is a range of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word.

    ``inside`` marks the bytes that belong to words.  Words never cross rows.
    """
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(inside))]
    opens[cut] = inside[cut]
    closes[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, bounds)


#: Words are runs of anything but ASCII white space.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])


def spans_per_row(firsts: np.ndarray, window: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of every window of ``window`` consecutive words of one row.

    With ``short``, a row with fewer words, but at least one, has one window
    over all of them.
    """
    counts = np.diff(firsts)
    n = np.maximum(counts - window + 1, np.minimum(counts, 1) if short else 0)
    rows = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
    return firsts[rows] + within, rows


def combine_words(words: np.ndarray, firsts: np.ndarray, window: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash and row of every window of ``window`` words, from the words' hashes."""
    at, rows = spans_per_row(firsts, window, short)
    total = np.zeros(len(at), np.uint64)
    limit = firsts[rows + 1]
    padded = np.concatenate((words, np.zeros(window, np.uint64)))
    for k in range(window):
        code = padded[at + k]
        if short:
            code = np.where(at + k < limit, code, _U(0))
        total = total * _U(_MULTIPLIER) + code
    return mix(total), rows


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with one value of ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        codes = column.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), batch.num_rows]
        if held and held[-1].column(key)[-1] != column[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)
