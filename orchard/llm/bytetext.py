"""Texts of a record batch as byte arrays: word bounds and hashes without Python strings.

Arrow hands a string column to a task as one run of UTF-8 bytes plus offsets.  The
functions here work on that run with NumPy, so the cost per word is a few
machine operations, and memory is bounded by the block size, not by the batch.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _bytes_table(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z share those of a-z."""
    values = np.random.default_rng(20_11).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


EXACT, LOWERED = _bytes_table(False), _bytes_table(True)

#: White space as ``[\x20\x09-\x0D]``.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, size: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < size:
        known = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[name] = known = np.multiply.accumulate(known)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


@dataclass
class Block:
    """Consecutive texts: rows ``first``.. of the batch, their bytes and the offsets between them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, raw = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1)
        end = min(end, len(column))
        yield Block(start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


@dataclass
class Words:
    """Runs of bytes in a block; ``bounds[i]:bounds[i + 1]`` are the runs of its text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def runs(block: Block, kinds: np.ndarray) -> Words:
    """Maximal runs of bytes of one kind inside each text; ``kinds`` gives each byte's, 0 is between runs."""
    kind = kinds[block.data]
    change = np.empty(len(kind) + 1, bool)
    change[:1] = change[-1:] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[block.offsets] = True
    at = np.flatnonzero(change)
    starts, ends = at[:-1], at[1:]
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def hashes(block: Block, words: Words, table: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each word's bytes that doesn't depend on where the word stands."""
    size = len(block.data)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(table[block.data] * _power("up", _BASE, size)[:size], out=sums[1:])
    own = (sums[words.ends] - sums[words.starts]) * _power("down", _BASE_INVERSE, size + 1)[words.starts]
    return mix(own + (words.ends - words.starts).astype(np.uint64))
