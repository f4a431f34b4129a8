"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted: one of the target texts (documents labelled
good and not toxic) and one of all documents.  A document's log importance weight is the
sum of log(target / raw) over its n-grams.  Adding Gumbel noise and keeping the k largest values draws k
documents without replacement in proportion to their weights; k is the number of documents
that the weights themselves assign to the target.  Weights differ by hundreds between good and bad texts
of some length, so the noise decides between short and doubtful texts only.

A few insults hardly change a sum over a long text, so toxic documents are found apart: by the n-grams that
stand mostly in documents labelled toxic, however much clean text is around them.

The target model and the toxic n-grams are each fitted on at most ``max_labelled`` labelled documents, chosen by a
hash of their ids; the raw model counts every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.bytetext import LOWERED, SPACE, Block, blocks, hashes, mix, runs
from orchard.session import stored

#: N-grams are counted in so many buckets.
BUCKETS = 1 << 14
#: Letters, digits and all non-ASCII characters form words; other visible characters form marks.
_KINDS = np.where(SPACE, 0, 2).astype(np.uint8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_REPEATED = np.uint64(1)
#: Counts that each bucket has beside those of the sample.
PRIOR_COUNT = 10
#: Documents with an n-gram are counted in two tables of so many buckets, by different bits of its hash.
#: An n-gram is as toxic as its less toxic bucket, so it takes two collisions to accuse a clean one.
TOXIC_BUCKETS = 1 << 19
#: An n-gram counts as toxic only if chance gives it so many toxic documents less often than exp(-EVIDENCE).
EVIDENCE = 10.0
#: Odds from which a document is toxic.
TOXIC_ODDS = 2.0


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and word pair, and where each text's begin.

    A word equal to the one before it counts as the token "repeated", whatever the word.
    """
    words = runs(block, _KINDS)
    own = hashes(block, words, LOWERED)
    inside = np.ones(len(own), bool)
    inside[words.bounds[:-1][words.bounds[:-1] < len(own)]] = False
    previous = np.concatenate([own[:1], own[:-1]])
    tokens = np.where(inside & (own == previous), _REPEATED, own)
    before = np.where(inside, np.concatenate([tokens[:1], tokens[:-1]]), np.uint64(0))
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return np.stack([mix(tokens), pairs], 1).ravel(), 2 * words.bounds


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(BUCKETS - 1)).astype(np.int64)


def _toxic_buckets(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.uint64(TOXIC_BUCKETS - 1)
    return (grams >> np.uint64(20) & last).astype(np.int64), (grams >> np.uint64(42) & last).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Table 0: n-grams of all and of target texts.  Tables 1 and 2: clean and toxic documents with an n-gram.  Table 3: clean and toxic documents."""
    total = np.zeros((2, BUCKETS), np.int64)
    having = np.zeros((2, 2, TOXIC_BUCKETS), np.int32)
    labelled = np.zeros((2, 1), np.int64)
    for batch in batches:
        target = batch.column(1).to_numpy(zero_copy_only=False)
        toxic = batch.column(2).to_numpy(zero_copy_only=False)
        for block in blocks(batch.column(0)):
            grams, bounds = ngrams(block)
            at = _bucket(grams)
            total[0] += np.bincount(at, minlength=BUCKETS)
            chosen = np.repeat(target[block.first : block.first + block.rows], np.diff(bounds))
            total[1] += np.bincount(at[chosen], minlength=BUCKETS)
            for row in np.flatnonzero(toxic[block.first : block.first + block.rows] >= 0):
                label = toxic[block.first + row]
                labelled[label] += 1
                for table, places in enumerate(_toxic_buckets(grams[bounds[row] : bounds[row + 1]])):
                    having[table, label, np.unique(places)] += 1
    for table, (first, second) in enumerate([total, *having, labelled]):
        used = np.flatnonzero(first + second)
        yield pa.record_batch([pa.array(np.full(len(used), table)), pa.array(used), pa.array(first[used].astype(np.int64)), pa.array(second[used].astype(np.int64))],
                              names=["table", "bucket", "first", "second"])


def toxic_ratio(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """The log odds that each bucket adds to those of ``share``, from its numbers of clean and toxic documents.

    It is 0 unless most of them are toxic and chance does not explain it.
    """
    both = np.maximum(clean + toxic, 1)
    part = toxic / both
    surprise = both * (part * np.log(np.maximum(part, 1e-300) / share) + (1 - part) * np.log(np.maximum(1 - part, 1e-300) / (1 - share)))
    odds = np.log((toxic + PRIOR_COUNT * share) / (clean + PRIOR_COUNT * (1 - share))) - np.log(share / (1 - share))
    return np.where((part > max(0.5, share)) & (surprise > EVIDENCE), odds, 0.0)


def toxic_weights(grams: np.ndarray, bounds: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The log odds that the distinct toxic n-grams of each text add up to."""
    one, two = _toxic_buckets(grams)
    weight = np.minimum(ratios[0][one], ratios[1][two])
    at = np.flatnonzero(weight)
    text = np.searchsorted(bounds, at, "right") - 1
    _, once = np.unique(np.stack([text.astype(np.uint64), grams[at]]), axis=1, return_index=True)
    return np.bincount(text[once], weight[at[once]], len(bounds) - 1)


def _weights(ratio: np.ndarray, drift: float, ratios: np.ndarray, limit: float):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                grams, bounds = ngrams(block)
                sums = np.concatenate([[0.0], np.cumsum(ratio[_bucket(grams)])])
                count = np.diff(bounds) // 2
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), pa.array(np.diff(sums[bounds]) + drift * count), pa.array(count),
                                       pa.array(toxic_weights(grams, bounds, ratios) > limit)],
                                      names=["doc_id", "log_weight", "n_tokens", "toxic"])

    return weigh


def kth_largest(rows: DataFrame, value: str, tie: str, k: int, bins: int = 4096, small: int = 10_000) -> tuple[float, int]:
    """The ``value`` and ``tie`` of the k-th row by value descending, tie ascending.

    Counts per value range narrow the search; only range counts and the last
    ``small`` rows at most are sorted or collected.  If more rows share one value, their ties are searched likewise.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    rest = rows
    while True:
        step = (high - low) / bins
        at = F.least(F.floor((F.col(value) - low) / step), F.lit(bins - 1)) if step > 0 else F.lit(0)
        counts = sorted(rest.groupBy(at.alias("at")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect(), reverse=True)
        for _, n, low, high in counts:
            if k <= n:
                break
            k -= n
        rest = rows.where(F.col(value).between(low, high))
        if n <= small:
            last = rest.orderBy(F.desc(value), F.asc(tie)).select(value, tie).limit(k).agg(F.min(F.struct(value, -F.col(tie)))).first()[0]
            return last[0], -last[1]
        if low == high:
            found = kth_largest(rest.select((-F.col(tie)).cast("double").alias("t"), F.col(tie).alias("u")), "t", "u", k, bins, small)
            return low, found[1]


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on ``key`` and ``seed``."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(unit))


def resample(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, doubt: float = 6.0, drift: float = 0.1, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, log_weight, kept`` for every document.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; null labels are not used.  Documents found toxic are not kept,
    whatever their weight; without labels of both kinds none is found.  Without any
    good label all other documents with words are kept.  Null texts and texts without words have a null
    weight and are not kept.  Ties at the cut go to the smaller id.  ``doubt`` is the log odds against
    the target that a document is allowed: short texts hold little evidence, and stay unless it is clear.
    ``drift`` is added for every word: so much a target model of few labelled texts may be off, say
    in its mix of languages, and long texts would add it up.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id", F.lit(True).alias("target"), F.lit(-1).alias("toxic"))
    judged = labels.where("toxic IN (0, 1)").select("doc_id", F.lit(False).alias("target"), F.col("toxic").cast("int").alias("toxic"))
    chosen = [rows.groupBy("doc_id").agg(F.max("target").alias("target"), F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
              for rows in (good, judged)]
    flags = chosen[0].unionByName(chosen[1]).groupBy("doc_id").agg(F.max("target").alias("target"), F.max("toxic").alias("toxic"))
    marked = texts.join(F.broadcast(flags), "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"), F.coalesce("toxic", F.lit(-1)).alias("toxic"))
    counted = marked.mapInArrow(_counts, "table long, bucket long, first long, second long").groupBy("table", "bucket").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    # A bucket without a majority of toxic documents has the ratio 0, like one that is left out.
    counted = counted.where("table IN (0, 3) OR second > first").toPandas()
    (raw, target), *having, labelled = tables = [np.zeros((2, size)) for size in (BUCKETS, TOXIC_BUCKETS, TOXIC_BUCKETS, 1)]
    for table, rows in counted.groupby("table"):
        tables[table][:, rows["bucket"]] = rows[["first", "second"]].to_numpy().T
    ratios, limit = np.zeros((2, TOXIC_BUCKETS)), 0.0
    if labelled.all():
        share = float(labelled[1, 0] / labelled.sum())
        ratios = np.stack([toxic_ratio(clean, toxic, share) for clean, toxic in having])
        limit = float(np.log(TOXIC_ODDS * (1 - share) / share))
    # Both models get the same few counts more, so that buckets the sample hardly has stay neutral.
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratio = np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    weighed = texts.mapInArrow(_weights(ratio, drift, ratios, max(limit, 0.0)), "doc_id long, log_weight double, n_tokens long, toxic boolean")
    scored = stored(weighed.select("doc_id", F.when(F.col("n_tokens") > 0, F.col("log_weight")).alias("log_weight"), "toxic")
                    .withColumn("draw", F.col("log_weight") + gumbel(F.col("doc_id"), seed)), "weights")
    clean = scored.where("log_weight IS NOT NULL AND NOT toxic")
    k = clean.agg(F.sum(1 / (1 + F.exp(-F.col("log_weight") - doubt)))).first()[0]
    k = round(k or 0) if target.sum() else clean.count()
    if k:
        value, tie = kth_largest(clean, "draw", "doc_id", k)
        kept = F.coalesce(~F.col("toxic") & ((F.col("draw") > value) | ((F.col("draw") == value) & (F.col("doc_id") <= tie))), F.lit(False))
    else:
        kept = F.lit(False)
    return scored.select("doc_id", "log_weight", kept.alias("kept"))
