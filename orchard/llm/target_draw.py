"""A share of the documents, drawn to resemble a target collection.

Runs of one and two words are hashed into buckets and counted over all documents and over the target.  A bucket's gain is
the log of how much more usual it is in the target, and a document's weight the mean gain of its runs.  Adding Gumbel noise to
the weights and taking the highest sums draws without replacement, in proportion to the exponential of the weights.

The cut between drawn and other documents is found by counting: scores are whole numbers, so each job counts, over the
stored scores, how many lie above a few thresholds, and the interval around the cut shrinks to one score; ties
at that score are cut by document id in the same way.  Only the drawn rows are sorted, by ranges, to rank them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.bytetext import Block, blocks, runs
from orchard.llm.crc import crc32
from orchard.operators.ids import numbered
from orchard.session import stored

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters, digits and all bytes beyond ASCII make words.
_WORD = np.zeros(256, np.uint8)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = 1
#: Thresholds that one counting job tests.
_CUTS = 15


def feature_buckets(block: Block, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words, those of each word with the next (-1 after a text's last) and the words' bounds by text."""
    lower = _LOWER[block.data]
    words = runs(Block(block.first, lower, block.offsets), _WORD)
    own = crc32(lower, words.starts, words.ends)
    blank = crc32(np.array([32], np.uint8), np.zeros(len(own), np.int64), np.ones(len(own), np.int64), own)
    pairs = np.full(len(own), -1, np.int64)
    pairs[:-1] = crc32(lower, words.starts[1:], words.ends[1:], blank[:-1]) % buckets
    lasts = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    pairs[lasts] = -1
    return own.astype(np.int64) % buckets, pairs, words.bounds


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of one and two words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                singles, pairs, _ = feature_buckets(block, buckets)
                total += np.bincount(singles, minlength=buckets) + np.bincount(pairs + 1, minlength=buckets + 1)[1:]
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    # One row for each bucket at most.
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of target to source frequency, each count raised by one."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _weighed(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                singles, pairs, bounds = feature_buckets(block, len(gains))
                sums = np.concatenate([[0], np.cumsum(gains[singles] + np.where(pairs < 0, 0, gains[pairs]))])
                n_words = np.diff(bounds)
                features = np.maximum(2 * n_words - 1, 0)
                weight = (sums[bounds[1:]] - sums[bounds[:-1]]) // np.maximum(features, 1)
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), pa.array(n_words), pa.array(features), pa.array(weight)],
                                      names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def gumbel(id_col: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise that depends on the seed and the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def least_covering(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int] | None:
    """The smallest v for which at least ``wanted`` rows have a ``value`` of v or less, and how many have less than v.

    Each job counts the rows up to several thresholds and leaves a sixteenth of the interval.
    """
    low, high, every = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 0 < wanted <= every:
        return None
    below = 0
    while low < high:
        cuts = sorted({low + (high - low) * k // (_CUTS + 1) for k in range(1, _CUTS + 1)})
        for cut, n in zip(cuts, rows.agg(*[F.count_if(value <= F.lit(c)) for c in cuts]).first()):
            if n >= wanted:
                high = cut
                break
            low, below = cut + 1, n
    return low, below


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7,
                     id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is 1, 2, ... for drawn ones and null for others.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down; of equal scores the smaller id goes first.
    Null and empty texts have no features and a weight of 0.  Documents without an id have no score and are not drawn.
    Copies of a row that stand at the cut and do not all fit are all left out.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text"), buckets), bucket_counts(target.select(F.col(target_col).cast("string")), buckets))
    weighed = rows.mapInArrow(_weighed(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "draw-scores")
    able = scored.where((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    wanted = percent * able.count() // 100
    drawn = F.lit(False)
    if cut := least_covering(able, -F.col("score"), wanted):
        tied = able.where(F.col("score") == -cut[0])
        last, before = least_covering(tied, F.col("doc_id"), wanted - cut[1])
        fits = before + tied.where(F.col("doc_id") == last).count() <= wanted - cut[1]
        level = F.col("doc_id") <= last if fits else F.col("doc_id") < last
        drawn = (F.col("n_words") >= min_words) & ((F.col("score") > -cut[0]) | (F.col("score") == -cut[0]) & level)
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = F.coalesce(drawn, F.lit(False))
    ranked = numbered(scored.where(drawn).select(*columns), [F.col("score").desc(), F.col("doc_id")], "rank")
    return ranked.withColumn("rank", F.col("rank") + 1).union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
