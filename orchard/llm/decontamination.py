"""Benchmark decontamination by template windows.

Benchmark questions leak into corpora word for word, and with other numbers, names or units.  Both
sides are therefore reduced to templates: a number becomes the placeholder *number*, a unit after a
number *unit*, a run of capitalised words inside a sentence *name* (unless they are all capitals), and every other word counts in
lower case.  Runs of ``WINDOW`` template words are hashed and joined.  A match counts only if the
replaced values agree: over all windows of one item at one place of a document, equal values in the item
stand for equal values in the document.  Different values may become equal: 3 apples and 4 pears leak as 5 and 5.

A word added or removed inside an item moves the rest, so matches at neighbouring offsets are added up.  The
windows over a single changed word count too if the words on both sides of it match.  Items of fewer than two windows'
words that lose or change a word in the middle have no match on one side, and may stay below the threshold.

Items without any such window, because they are short or almost all numbers and names, are looked for word for word.

A bitmap of fixed size tells which hashes the benchmark has, so only windows that may match leave
the pass over the texts; the join decides.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.bytetext import LOWERED, SPACE, Block, Words, blocks, hashes, mix, runs
from orchard.session import stored

WINDOW = 8
#: Words of a window that may be placeholders; others say too little.
MOST_SLOTS = 4
#: Words of the shortest items that are looked for; shorter ones stand in many texts by chance.
SHORTEST = 4
#: Words by which parts of one leaked item may be moved against each other.
MOST_SHIFT = 8
BITMAP_BITS = 23

UNITS = """mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres
mg g kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons ml l liter liters litre litres gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degree degrees mph kmh""".split()

_U = np.uint64
_KINDS = np.where(SPACE, 0, 2).astype(np.uint8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?:;\"'()"]] = True
_NUMBER, _UNIT, _NAME = _U(11), _U(12), _U(13)


def _hash_words(words: list[str]) -> np.ndarray:
    block = next(blocks(pa.array(words)))
    return np.sort(hashes(block, runs(block, _KINDS), LOWERED))


_UNIT_HASHES = _hash_words(UNITS)


def _words(block: Block) -> tuple[Words, np.ndarray, np.ndarray]:
    """Runs of like characters, a number as one, their hashes in lower case, and the bytes that are points or commas inside numbers."""
    data = block.data
    digit = _DIGIT[data]
    inner = np.zeros(len(data), bool)  # the point or comma in 1,234.5
    inner[1:-1] = ((data[1:-1] == 44) | (data[1:-1] == 46)) & digit[:-2] & digit[2:]
    inner[block.offsets[block.offsets < len(data)]] = False
    found = runs(Block(block.first, np.where(inner, np.uint8(48), data), block.offsets), _KINDS)
    return found, hashes(block, found, LOWERED), inner


def template(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the values they stand for (0 if for themselves), and where each text's begin."""
    data = block.data
    digit = _DIGIT[data]
    found, own, inner = _words(block)
    starts, ends = found.starts, found.ends
    word = _KINDS[data[starts]] == 1 if len(starts) else np.zeros(0, bool)

    letters = np.concatenate([[0], np.cumsum(~digit & ~inner)])
    number = word & (letters[ends] == letters[starts])
    first = np.ones(len(own), bool)  # of its text, line or sentence
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    first[1:] = (lines[starts[1:]] > lines[ends[:-1]]) | (~word[:-1] & _ENDS_SENTENCE[data[ends[:-1] - 1]])
    first[found.bounds[:-1][found.bounds[:-1] < len(own)]] = True
    wide = np.concatenate([data, np.zeros(3, np.uint8)])
    letter, after = wide[starts], wide[starts + 1]
    latin = (letter == 0xC3) & (after >= 0x80) & (after <= 0x9E)
    second = np.where(latin, wide[starts + 2], after)
    # Words in capitals throughout are emphasis, not names.
    capital = (latin | ((letter >= 65) & (letter <= 90))) & ((second >= 128) | ((second >= 97) & (second <= 122)))
    after_number = np.concatenate([[False], number[:-1]]) & ~first
    at = np.searchsorted(_UNIT_HASHES, own).clip(max=len(_UNIT_HASHES) - 1)
    unit = after_number & (_UNIT_HASHES[at] == own)

    name = word & capital & ~first & ~unit
    further = name & np.concatenate([[False], name[:-1]])[: len(name)]  # words of a name after its first
    kept = word & ~further
    # The value of a name is the sum of its words' hashes.
    heads = np.flatnonzero(~further)
    whole = np.zeros(len(own), np.uint64)
    if len(heads):
        whole[heads] = np.add.reduceat(own, heads)
    tokens = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], own)[kept]
    values = np.where(number | unit | name, whole, _U(0))[kept]
    return tokens, values, np.concatenate([[0], np.cumsum(kept)])[found.bounds]


def windows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, position, hash and slot values of every window of template words with enough plain words."""
    tokens, values, bounds = template(block)
    count = max(0, len(tokens) - WINDOW + 1)
    key = np.zeros(count, np.uint64)
    for k in range(WINDOW):
        key += mix(tokens[k : k + count] + _U(k << 8))
    slots = np.concatenate([[0], np.cumsum(values != 0)])
    text = np.repeat(np.arange(block.rows), np.diff(bounds))
    at = np.arange(count)
    good = (text[:count] == text[WINDOW - 1 :][:count]) & (slots[WINDOW:][:count] - slots[:count] <= MOST_SLOTS)
    at = at[good]
    return text[at], at - bounds[text[at]], mix(key[at]), np.lib.stride_tricks.sliding_window_view(values, WINDOW)[at] if len(at) else np.zeros((0, WINDOW), np.uint64)


def exact_windows(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and hash of every run of ``size`` words as they stand, in lower case."""
    found, own, _ = _words(block)
    word = _KINDS[block.data[found.starts]] == 1 if len(found.starts) else np.zeros(0, bool)
    tokens, bounds = own[word], np.concatenate([[0], np.cumsum(word)])[found.bounds]
    count = max(0, len(tokens) - size + 1)
    key = np.full(count, size, np.uint64)
    for k in range(size):
        key += mix(tokens[k : k + count] + _U(k + 1 << 16))
    text = np.repeat(np.arange(block.rows), np.diff(bounds))
    at = np.flatnonzero(text[:count] == text[size - 1 :][:count])
    return text[at], at - bounds[text[at]], mix(key[at])


#: ``size`` is the number of words of a window taken as they stand, and 0 for template words.
_WINDOWS = "id long, position long, window long, slots array<long>, size int"


def _batch(ids: np.ndarray, position: np.ndarray, key: np.ndarray, slots: np.ndarray, size: int) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * slots.shape[1])
    return pa.record_batch([pa.array(ids), pa.array(position), pa.array(key.view(np.int64)),
                            pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(slots).view(np.int64).ravel())),
                            pa.array(np.full(len(ids), size, np.int32))], names=["id", "position", "window", "slots", "size"])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Template windows of every item; of those without any, the whole item or its runs of ``WINDOW`` words as they stand."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for block in blocks(batch.column(1)):
            text, position, key, slots = windows(block)
            yield _batch(ids[block.first + text], position, key, slots, 0)
            left = np.setdiff1d(np.arange(block.rows), text)
            for size in range(WINDOW, SHORTEST - 1, -1):
                text, position, key = exact_windows(block, size)
                mine = np.isin(text, left)
                yield _batch(ids[block.first + text[mine]], position[mine], key[mine], np.zeros((mine.sum(), 0), np.uint64), size)
                left = np.setdiff1d(left, text)


def _document_windows(bitmap: np.ndarray, sizes: list[int]):
    """Windows of documents that the benchmark may have too."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                for size in sizes:
                    if size:
                        text, position, key = exact_windows(block, size)
                        slots = np.zeros((len(text), 0), np.uint64)
                    else:
                        text, position, key, slots = windows(block)
                    bit = key >> _U(64 - BITMAP_BITS)
                    hit = np.flatnonzero(bitmap[bit >> _U(3)] >> (bit & _U(7)).astype(np.uint8) & 1)
                    yield _batch(ids[block.first + text[hit]], position[hit], key[hit], slots[hit], size)

    return emit


def _keyed(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id IS NOT NULL")


def covered(places: list[dict], windows: list[int]) -> int:
    """How many of an item's ``windows`` (sorted positions) its best place in a document holds.

    Each of ``places`` has its offset ``place``, the positions ``ats`` of its matching windows, and ``pairs`` of values.
    Places up to ``MOST_SHIFT`` words away are added if their values agree with those already there.
    """
    places = sorted(places, key=lambda p: p["place"])
    offsets = [p["place"] for p in places]
    best = 0
    for here in places:
        near = places[bisect_left(offsets, here["place"] - MOST_SHIFT) : bisect_right(offsets, here["place"] + MOST_SHIFT)]
        values, ats = {}, set()
        for other in [here, *sorted(near, key=lambda p: -len(p["ats"]))]:
            pairs = [(x["own"], x["slots"]) for x in other["pairs"]]
            if all(values.get(own, new) == new for own, new in pairs):
                values.update(pairs)
                ats.update(other["ats"])
        held = sorted(ats)
        count = len(held)
        for a, b in zip(held, held[1:]):
            if 1 < b - a <= WINDOW + 1:
                count += bisect_left(windows, b) - bisect_right(windows, a)
        best = max(best, count)
    return best


def _coverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [covered(p.as_py(), w.as_py()) / len(w) for p, w in zip(batch.column(2), batch.column(3))]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(parts, pa.float64())], names=["doc_id", "item_id", "coverage"])


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """``doc_id, item_id, coverage``: the items of which a document holds at least ``coverage`` of the windows.

    Null and empty texts, and items of fewer than ``SHORTEST`` words, match nothing.  Items with equal texts are
    all returned.  ``coverage`` is that of the item's best place in the document; see ``covered``.
    """
    items = stored(_keyed(benchmark, "item_id").mapInArrow(_item_windows, _WINDOWS), "benchmark-windows")
    bits = items.select(F.shiftrightunsigned("window", 64 - BITMAP_BITS).alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    np.bitwise_or.at(bitmap, bits >> 3, np.uint8(1) << (bits & 7).astype(np.uint8))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    found = _keyed(docs, "doc_id").mapInArrow(_document_windows(bitmap, sizes), _WINDOWS).drop("size")

    theirs = items.select("window", F.col("id").alias("item_id"), F.col("position").alias("at"), F.col("slots").alias("own"))
    matched = found.join(theirs, "window").select(
        F.col("id").alias("doc_id"), "item_id", (F.col("position") - F.col("at")).alias("place"), "at",
        F.filter(F.arrays_zip("own", "slots"), lambda x: x["own"] != 0).alias("pairs"))
    places = matched.groupBy("doc_id", "item_id", "place").agg(
        F.collect_set("at").alias("ats"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    agree = F.size("pairs") == F.size(F.array_distinct("pairs.own"))
    found = places.where(agree).groupBy("doc_id", "item_id").agg(F.collect_list(F.struct("place", "ats", "pairs")).alias("places"))
    own = items.groupBy(F.col("id").alias("item_id")).agg(F.sort_array(F.collect_set("position")).alias("windows"))
    parts = found.join(own, "item_id").select("doc_id", "item_id", "places", "windows").mapInArrow(_coverage, "doc_id long, item_id long, coverage double")
    return parts.where(F.col("coverage") >= coverage)


def contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """``doc_id, contaminated, item_ids`` (sorted) for every document; see ``leaks``."""
    found = leaks(docs, benchmark, coverage).groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    every = docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(found, "doc_id", "left")
    return every.select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"))
