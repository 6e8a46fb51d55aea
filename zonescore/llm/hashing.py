"""Vectorised hashing of texts inside Arrow batches.

Texts are read straight from Arrow buffers. A text's bytes, or its words, get
64-bit hashes; hashes of longer stretches are combined from those of shorter
ones, so every window of a text costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time; a longer text is handled alone.
BLOCK_BYTES = 2 << 20

BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Block:
    """Some whole texts: their ids, their joined bytes, and where each starts and ends."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, at, side="right") - 1


def blocks(batch: pa.RecordBatch | pa.Table, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts (column 1, binary) with their ids (column 0, long), in blocks of bounded size.

    A null id counts as the smallest long, a null text as an empty one.
    """
    for part in batch.to_batches() if isinstance(batch, pa.Table) else [batch]:
        if not part.num_rows:
            continue
        ids = part.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        texts = part.column(1).fill_null(b"").cast(pa.large_binary())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
            yield Block(ids[first:last], data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash, in place of a weak low end."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` codes, one for each start."""
    have, out, run, length = 0, None, codes, 1
    while True:
        if n & length:
            if out is None:
                out = run
            else:
                size = len(codes) - have - length + 1
                if size <= 0:
                    return np.zeros(0, np.uint64)
                out = out[:size] * np.uint64(pow(BASE, length, 1 << 64)) + run[have : have + size]
            have += length
        if have == n:
            return out if len(codes) >= n else np.zeros(0, np.uint64)
        if len(run) <= length:
            return np.zeros(0, np.uint64)
        run = run[:-length] * np.uint64(pow(BASE, length, 1 << 64)) + run[length:]
        length *= 2


def stretches(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of codes[start:end] for each pair; equal stretches have equal hashes."""
    inverse = pow(BASE, -1, 1 << 64)
    powers = np.full(len(codes) + 1, BASE, np.uint64)
    powers[0] = 1
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumprod(powers, out=powers)
    np.cumsum(codes * powers[:-1], out=total[1:])
    back = np.full(len(codes) + 1, inverse, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mixed((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def word_spans(block: Block, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte, text index and hash of every word of a block."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_BLANK[block.data]
    cut = block.bounds[1:-1]
    cut = cut[(cut > 0) & (cut < n)]
    starts = inside[1:-1] & ~inside[:-2]
    starts[cut] = inside[1:-1][cut]
    ends = inside[1:-1] & ~inside[2:]
    ends[cut - 1] = inside[1:-1][cut - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    data = LOWER[block.data] if lower else block.data
    return start, end, block.text_of(start), stretches(BYTE_CODES[data], start, end)


def planes(values: np.ndarray, width: int | None = None) -> bytes:
    """An array as bytes, first all low bytes, then all second ones: this compresses well."""
    size = values.dtype.itemsize
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, size)[:, : width or size].T.tobytes()


def unplaned(data: bytes, dtype, width: int | None = None) -> np.ndarray:
    """The array that ``planes`` packed."""
    dtype = np.dtype(dtype)
    width = width or dtype.itemsize
    out = np.zeros((len(data) // width, dtype.itemsize), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.reshape(-1).view(dtype)


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0]+1, ... for count[0] values, then the same for the next pair."""
    count = count.astype(np.int64)
    before = np.cumsum(count) - count
    return np.arange(int(count.sum()), dtype=np.int64) + np.repeat(first.astype(np.int64) - before, count)


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``size`` places that lies in one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change)[:-1] > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of true values."""
    edge = np.diff(np.concatenate(([0], flags.view(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
