"""Hashes of byte ranges, computed for whole buffers at once with numpy.

A polynomial hash over prefixes gives the hash of any range in constant
time, so every window of a text is hashed in a few passes over its bytes.
Arithmetic is modulo 2**64 and wraps silently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _power_table(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hashes of a uint8 buffer; one entry more than it has bytes."""
    return prefix_sums(_BYTE_VALUES[data])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running hashes of a sequence whose items are given as random-looking 64-bit values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values) or 1)[: len(values)], out=out[1:])
    return out


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range start:end; equal bytes hash alike wherever they stand."""
    return scramble((prefixes[ends] - prefixes[starts]) * _power_table(_UNBASE, len(prefixes))[starts])


def gram_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the range of `length` bytes at every position that has one."""
    count = max(0, len(prefixes) - length)
    return scramble((prefixes[length:] - prefixes[:count]) * _power_table(_UNBASE, len(prefixes))[:count])


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all of its bits (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every `width` neighbours, in time independent of the width."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the ranges start:end, one range after the other."""
    sizes = ends - starts
    out = np.arange(sizes.sum(), dtype=np.int64)
    return out + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)


def text_chunks(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary column without nulls into runs of whole rows of limited size.

    Yields first row, end row, their joined bytes and the rows' bounds within
    them. A single longer row comes alone and whole.
    """
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end
