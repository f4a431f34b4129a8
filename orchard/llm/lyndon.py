"""Longest Lyndon prefixes of all suffixes of a word sequence, by grouping suffixes.

A Lyndon word is smaller than each of its proper suffixes.  Suffixes are grouped by a common prefix,
at first their first word.  Groups are taken from the largest down.  Each member of a group extends the
nearest suffix before it that is in a smaller group: that suffix moves to a group of its own kind just
above its old one, whose prefix is longer by the taken group's.  When no group is left, the prefix of a suffix's group is its
longest Lyndon prefix, and two suffixes share a group exactly if they share that prefix.

Every suffix is taken once and moved at most once for each suffix taken, so time and memory are linear.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the length of its longest Lyndon prefix and the number of its group.

    ``codes`` are small integers.  Zeros are borders, smaller than all else; the first and the last code are zero.
    Lengths and groups of borders have no meaning.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    firsts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    ends = np.r_[firsts[1:], size]
    group = firsts[np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])]
    placed = np.empty(size, np.int64)
    placed[order] = group
    # A group is a range of places in the final order and is known by the range's start.
    own, places = placed.tolist(), order.tolist()
    members = {a: places[a:b] for a, b in zip(firsts.tolist(), ends.tolist())}
    end_of, start_at, length = [0] * (size + 1), [0] * (size + 1), [1] * (size + 1)
    for a, b in zip(firsts.tolist(), ends.tolist()):
        end_of[a], start_at[b] = b, a
    # Neighbours among the suffixes that are still in smaller groups.
    left, right = list(range(-1, size - 1)), list(range(1, size + 1))
    borders, end = int(ends[0]), size
    while end > borders:
        start = start_at[end]
        end = start
        prefix = length[start]
        extended: dict[int, int] = {}
        for i in members.pop(start):
            if own[i] != start:
                continue
            before, after = left[i], right[i]
            right[before], left[after] = after, before
            if own[before]:
                extended[before] = extended.get(before, 0) + 1
        if not extended:
            continue
        moves: dict[tuple[int, int], list[int]] = {}
        for i, times in extended.items():
            moves.setdefault((-times, own[i]), []).append(i)
        for (times, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            top = end_of[old]
            new = top - len(moved)
            if new == old:
                length[old] -= times * prefix
                continue
            length[new] = length[old] - times * prefix
            end_of[old] = start_at[top] = new
            end_of[new], start_at[new], members[new] = top, old, moved
            for i in moved:
                own[i] = new
    groups = np.array(own)
    return np.array(length)[groups], groups
