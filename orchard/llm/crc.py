"""CRC-32 checksums of many byte ranges at once."""

from __future__ import annotations

import zlib

import numpy as np

#: What each byte, mixed with the last byte of a state, adds to the rest of the state.
_TABLE = np.array([zlib.crc32(bytes([k ^ 0xFF])) ^ 0xFF000000 for k in range(256)], np.uint32)
#: Longer ranges are left to zlib one by one.
_LONG = 40


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """The checksum of each ``data[start:end]``, or of what ``before`` is the checksum of with the range behind it."""
    found = np.zeros(len(starts), np.uint32) ^ np.asarray(before, np.uint32)
    sizes = ends - starts
    for k in np.flatnonzero(sizes > _LONG).tolist():
        found[k] = zlib.crc32(data[starts[k] : ends[k]].tobytes(), int(found[k]))
    order = np.argsort(-np.where(sizes > _LONG, 0, sizes), kind="stable")
    longest_first, at = np.where(sizes > _LONG, 0, sizes)[order], starts[order]
    state = ~found[order]
    for k in range(int(longest_first[0]) if len(order) else 0):
        n = int(np.searchsorted(-longest_first, -k, "left"))
        state[:n] = _TABLE[(state[:n] ^ data[at[:n] + k]) & 0xFF] ^ (state[:n] >> 8)
    found[order] = ~state
    return found
