"""Periodic runs of words: stretches that repeat the same words several times over.

A run is a stretch with a smallest period q (words q apart are the same) that no neighbouring word extends.
In one of the two alphabetical orders, the first places of its repeats have a longest Lyndon prefix of exactly
q words.  So suffixes are grouped by that prefix in both orders (``lyndon``); places q apart in one group
are repeats, and comparing words on both sides extends them to whole runs.

Only stretches that can hold a run are grouped: with at least ``least`` (6) words and 4 periods, every word of a run lies in a
window of five words that occurs again in the text.  That holds for few words of ordinary prose, and loses no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.bytetext import SPACE, blocks, hashes, mix, runs
from orchard.llm.lyndon import lyndon_groups

_WORD = (~SPACE).astype(np.uint8)
_WINDOW = 5
_U = np.uint64


def _agreement(words: np.ndarray, a: int, b: int) -> int:
    """How many words from place ``a`` on equal those from the later place ``b`` on."""
    same, size = 0, 16
    while b + same < len(words):
        other = words[b + same : b + same + size]
        differ = np.flatnonzero(words[a + same : a + same + len(other)] != other)
        if len(differ):
            return same + int(differ[0])
        same += len(other)
        size *= 2
    return same


def find_runs(words: np.ndarray, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``least`` words and ``repeats`` periods, in order.

    ``words`` are integers; those below 0 must all differ and stand between separate texts.
    ``repeats`` is at least 4, so that three whole repeats of any rotation fit.
    """
    if repeats < 4:
        raise ValueError("repeats is at least 4")
    known, codes = np.unique(words, return_inverse=True)
    borders = int(np.searchsorted(known, 0))
    codes = np.maximum(codes - borders + 1, 0)
    found = set()
    backwards = words[::-1]
    for ordered in (codes, np.where(codes, len(known) - borders + 1 - codes, 0)):
        length, group = (x[1:-1] for x in lyndon_groups(np.pad(ordered, 1)))
        at = np.flatnonzero(codes)
        at = at[at + 2 * length[at] < len(words)]
        period = length[at]
        third = (group[at] == group[at + period]) & (group[at] == group[at + 2 * period])
        at, period = at[third], period[third]
        first = (at < period) | (group[at - period] != group[at])
        for i, q in zip(at[first].tolist(), period[first].tolist()):
            before = _agreement(backwards, len(words) - i - q, len(words) - i)
            whole = before + q + _agreement(words, i, i + q)
            if whole >= max(least, repeats * q):
                found.add((i - before, whole, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of words that its text holds again."""
    covered = np.zeros(len(own) + 1, np.int64)
    if len(own) >= _WINDOW:
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        starts = np.flatnonzero(text[: len(own) - _WINDOW + 1] == text[_WINDOW - 1 :])
        keys = text[starts].astype(np.uint64) * _U(0x9E3779B97F4A7C15)
        for k in range(_WINDOW):
            keys = mix(keys + own[starts + k])
        order = np.argsort(keys)
        alike = keys[order[1:]] == keys[order[:-1]]
        again = starts[np.unique(np.r_[order[1:][alike], order[:-1][alike]])]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + _WINDOW, -1)
    return np.cumsum(covered[:-1]) > 0


def _runs_of_block(own: np.ndarray, bounds: np.ndarray, repeats: int, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, whose words are ``own[bounds[i]:bounds[i + 1]]``."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in bounds[1:]]
    kept = _repeated(own, bounds)
    at = np.flatnonzero(kept)
    if not len(at):
        return found
    # Stretches end where words are missing and where texts end.
    text = np.searchsorted(bounds, at, "right") - 1
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
    words = np.insert(np.unique(own[at], return_inverse=True)[1], breaks, -1 - np.arange(len(breaks)))
    place = np.insert(at, breaks, -1)
    for start, length, period in find_runs(words, repeats, least):
        first = int(place[start])
        i = int(np.searchsorted(bounds, first, "right")) - 1
        found[i].append((first - int(bounds[i]), length, period))
    return found


def _collapsed(text: bytes, found: list[tuple[int, int, int]]) -> str:
    words = text.split()
    if found:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [w for w, n in zip(words, np.cumsum(dropped).tolist()) if not n]
    return b" ".join(words).decode()


_RUNS = "array<struct<start:long,length:long,period:long>>"
_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, repeats: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every document.

    ``runs`` lists ``(start, length, period)`` in words, by start and then period, for stretches of at least ``least`` words and ``repeats``
    periods.  ``collapsed`` is the text with one blank between words and only the first period of each run.
    Words are what stands between blanks, tabs and line ends.  Null, empty and blank texts have no runs and collapse to an empty text.
    Repeated rows are judged one by one, and other columns are not read.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = runs(block, _WORD)
                found = _runs_of_block(hashes(block, words), words.bounds, repeats, least)
                data, ends = block.data.tobytes(), block.offsets.tolist()
                short = [_collapsed(data[a:b], own) for a, b, own in zip(ends, ends[1:], found)]
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in found], _TYPE),
                                       pa.array(short, pa.string())], names=["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(find, f"doc_id long, runs {_RUNS}, collapsed string")
