"""Words and word shingles of whole texts as numpy arrays.

Texts arrive as Arrow columns; their UTF-8 bytes are read in place. A word is
a run of bytes outside space and U+0009 to U+000D, which never occur inside a
multi-byte character. Words and shingles become 64-bit hashes, so equality of
hashes stands for equality of text: with a billion different words the chance
of any clash is below 3%, of a clash within one document far smaller.

Work goes in slices of whole documents and, inside a long document, in blocks
of whole words, so memory stays within a small multiple of the longest text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20260109)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_EXACT = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 1
_POSITIONS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK_BYTES, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _table(name: str) -> np.ndarray:
    if name not in _tables:
        _tables[name] = _powers(_BASE if name == "up" else pow(_BASE, -1, 1 << 64))
    return _tables[name]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it


def return_free_memory() -> None:
    """Give freed memory back to the system. A Python worker lives on between tasks, and what it keeps its executor lacks."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, past last row, bytes, offsets) of runs of whole texts; null reads as empty.

    offsets has one entry more than there are rows in the run and starts at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    return_free_memory()


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the words of consecutive texts start and end."""
    inside = ~_SPACE[data]
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; with fold_case, A-Z count as a-z. Spans must not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    values = _FOLDED if fold_case else _EXACT
    up, down = _table("up"), _table("down")
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        if j == i + 1 and ends[i] - base > BLOCK_BYTES:
            out[i] = _long_hash(data[base : ends[i]], values)
        else:
            sums = np.zeros(int(ends[j - 1]) - base + 1, dtype=np.uint64)
            np.cumsum(values[data[base : ends[j - 1]]] * up[: len(sums) - 1], out=sums[1:])
            at = starts[i:j] - base
            out[i:j] = (sums[ends[i:j] - base] - sums[at]) * down[np.minimum(at, BLOCK_BYTES - 1)]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def _long_hash(data: np.ndarray, values: np.ndarray) -> np.uint64:
    total = 0
    up = _table("up")
    for k in range(0, len(data), BLOCK_BYTES):
        part = values[data[k : k + BLOCK_BYTES]]
        total += int((part * up[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, k, 1 << 64)
    return np.uint64(total % (1 << 64))


def word_bounds(offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, the number of its first word; one more entry ends the last text."""
    return np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of size words; empty where there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * _POSITIONS[0]
    for k in range(1, size):
        total += hashes[k : k + n] * _POSITIONS[k]
    return mix(total)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text's words; a shorter text is one shingle, no words give none."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    found = windows(hashes, min(size, len(hashes)))
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]
