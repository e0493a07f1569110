"""Words of many texts at once, as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. All texts of an Arrow
column are split and hashed together with numpy, straight from the column's
UTF-8 buffer, so no Python object is made for a word. Equal words have equal
hashes; two different words share one with a chance of about 2 to the -64.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

#: Bytes hashed at a time; temporary arrays take about forty times as much.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so distinct values stay distinct."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte, 0 for white space; capitals share their small letter's."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    values[list(SPACES)] = 0
    return values


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, _WORD)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and where each text begins (one more entry: the end).

    A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions at which words begin."""
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    blank = space[data]
    begins = np.empty(len(data), bool)
    begins[:1] = True
    begins[1:] = blank[:-1]
    begins[at[:-1][at[:-1] < len(data)]] = True
    begins &= ~blank
    return np.flatnonzero(begins)


def run_hashes(symbols: np.ndarray, starts: np.ndarray, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """A hash for each run of symbols, from its start up to the next one's.

    ``values`` gives each symbol a random 64-bit number, 0 for one to be left
    out. Runs are hashed a piece at a time; a single longer run makes its own."""
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        end = max(k + 1, int(np.searchsorted(starts, starts[k] + PIECE)) - 1)
        if end + 1 >= len(starts):
            end = len(starts)
        begin, stop = starts[k], starts[end] if end < len(starts) else len(symbols)
        size = 1 << int(max(PIECE * 2, stop - begin) - 1).bit_length()
        powers, inverse = _powers(size)
        own = starts[k:end] - begin
        sums = np.add.reduceat(values(symbols[begin:stop]) * powers[: stop - begin], own)
        out[k:end] = mix(sums * inverse[own])
        k = end
    return out


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin in them."""
    data, at = utf8(texts)
    starts = word_starts(data, at)
    return run_hashes(data, starts, _byte_values(lower).__getitem__), np.searchsorted(starts, at)


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about so many bytes of text each, one row at least."""
    ends = utf8(batch.column(column))[1][1:]
    row = 0
    while row < batch.num_rows:
        base = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def shingle_hashes(words: np.ndarray, at: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within the text, and where each text's begin.

    A text with fewer words than the width has its whole sequence as one
    shingle; a text without words has none."""
    counts = np.diff(at)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    begins = np.concatenate([[0], np.cumsum(n)])
    first = at[:-1][owner] + np.arange(begins[-1]) - begins[:-1][owner]
    length = np.minimum(counts, width)[owner]
    hashes = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        hashes = np.where(k < length, mix(hashes * np.uint64(_BASE) + padded[first + k]), hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[keep], owner[keep]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))
