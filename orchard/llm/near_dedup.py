"""Near-duplicate documents by MinHash bands with sequential Bayesian verification.

A document's set holds its distinct shingles of consecutive words.  Documents
whose sets overlap by a given Jaccard similarity or more are linked; linked
documents form groups, and the smallest id of each group stays.

1. One pass over the texts gives each document its MinHash signature, the signature's bands and a
   key of its set.
2. Documents with equal sets are one group from the start; only the smallest id goes on.
3. Documents that share a band form a bucket.  A second pass over the texts gives the full sets, as 64-bit
   hashes, of those that share a bucket with others.  Each bucket's members are compared with its
   smallest set, so a bucket of n makes n - 1 pairs, and most groups are complete after that.
4. A pair's signatures are compared batch by batch.  It is dropped as soon as the
   posterior chance that it is similar enough falls below ``miss``; survivors are confirmed on
   their full sets.
5. Where the other members of a bucket still belong to several groups, all of them are compared
   exactly, in blocks of bounded size spread over the tasks.  No link between documents that
   share a band is lost, however large the bucket, and no task lists a bucket's pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.bytetext import LOWERED, SPACE, Block, blocks, hashes, mix, runs
from orchard.operators.graph import connected_components
from orchard.session import discard, stored

BANDS, ROWS = 30, 5
#: Shingles and documents in one side of a block of exact comparisons.
BLOCK_SHINGLES, BLOCK_ROWS = 100_000, 2_000
_WORD = (~SPACE).astype(np.uint8)
_U = np.uint64
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``size`` words.

    A text of fewer words has its whole sequence as its only shingle; a text without words has none.
    """
    words = runs(block, _WORD)
    own = hashes(block, words, LOWERED)
    factors = [_U((2 * k + 3) * 0x9E3779B97F4A7C15 % (1 << 64)) for k in range(size)]
    whole = np.zeros(max(0, len(own) - size + 1), np.uint64)
    for k, factor in enumerate(factors):
        whole += own[k : k + len(whole)] * factor
    whole = mix(whole)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            yield np.unique(whole[a : b - size + 1])
        elif b > a:
            yield mix((own[a:b] * np.array(factors[: b - a])).sum(keepdims=True) + _U(b - a))
        else:
            yield own[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    low = (shingles >> _U(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[None, at : at + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]).min(1), out=least)
    return least


def packed(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u8").astype(np.uint64)


_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                     ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | _U(1)
        tags = np.arange(BANDS, dtype=np.uint64) << _U(56)
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(batch.column(1)):
                counts, keys, signatures, bands = [], [], [], []
                for own in shingle_sets(block, size):
                    counts.append(len(own))
                    if not len(own):
                        keys.append(None), signatures.append(None), bands.append([])
                        continue
                    least = signature(own)
                    folded = mix((least.astype(np.uint64).reshape(BANDS, ROWS) * spread).sum(1))
                    keys.append(np.array([mix(own).sum(), mix(own + _U(1)).sum()], np.uint64).tobytes())
                    signatures.append(least.astype(np.uint8).tobytes())
                    bands.append((folded >> _U(8) | tags).view(np.int64))
                yield pa.record_batch([ids.slice(block.first, block.rows), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                                       pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                      schema=_SKETCH)

    return sketch


def _sets(size: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = [packed(own) for own in shingle_sets(block, size)]
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return emit


def least_matches(similarity: float, miss: float, batch: int, total: int) -> list[int]:
    """For each number of compared hashes (``batch``, 2 ``batch``, ...), the fewest matches a pair may have.

    With a uniform prior, the similarity of a pair with m matches in n follows Beta(m + 1, n - m + 1).
    Signatures keep one byte of each hash, which adds a few matches but takes none away.
    Fewer matches than returned leave a chance below ``miss`` that it is ``similarity`` or more.
    """
    bounds = []
    for n in range(batch, total + 1, batch):
        # The tail of Beta(m + 1, n - m + 1) above s is the chance of at most m successes in n + 1 trials at s.
        tail, m = 0.0, 0
        while True:
            tail += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        bounds.append(m)
    return bounds


def _plausible(bounds: list[int], batch: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(rows.column(k).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for k in (2, 3))
            alive, same = np.arange(rows.num_rows), np.zeros(rows.num_rows, np.int64)
            for k, least in enumerate(bounds):
                part = slice(k * batch, (k + 1) * batch)
                same[alive] += (left[alive, part] == right[alive, part]).sum(1)
                alive = alive[same[alive] >= least]
            yield rows.select([0, 1]).take(pa.array(alive))

    return keep


def _confirmed(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            good, last, known = [], None, None
            for k in range(rows.num_rows):
                a, b = rows.column(2)[k].as_py(), rows.column(3)[k].as_py()
                if a != last:
                    last, known = a, unpacked(a)
                other = unpacked(b)
                both = len(known) + len(other) - len(np.union1d(known, other))
                if 100 * both >= percent * (len(known) + len(other) - both):
                    good.append(k)
            yield rows.select([0, 1]).take(pa.array(good, pa.int64()))

    return keep


def _with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``pairs`` with a column of both documents."""
    own = rows.select(F.col("doc_id").alias("src"), F.col(column).alias("_a"))
    other = rows.select(F.col("doc_id").alias("dst"), F.col(column).alias("_b"))
    return pairs.join(other, "dst").join(own, "src").select("src", "dst", "_a", "_b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``words`` is the shingle length and ``percent`` the least Jaccard similarity of linked documents.
    Null, empty and blank texts have no shingles, link with nothing and are kept.  Ids must be unique.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(words), "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"), "sketches")
    # Of equal sets, the row with the smallest id stands for all.
    first = stored(sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "signature", "bands")).alias("row"))
                   .select("set_key", "row.*"), "distinct-sets")
    members = first.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min(F.struct("n_shingles", "doc_id")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    others = stored(members.join(centres.select("bucket", F.col("centre.doc_id").alias("centre")), "bucket").where("doc_id <> centre"), "buckets")
    pairs = others.select(F.col("centre").alias("src"), F.col("doc_id").alias("dst")).distinct()
    batch = 2 * ROWS
    bounds = least_matches(percent / 100, miss, batch, BANDS * ROWS)
    likely = stored(_with_both(pairs, first, "signature").mapInArrow(_plausible(bounds, batch), "src long, dst long"), "likely-pairs")
    # Stored, the ids have a known size, so few of them go to the texts instead of the texts to them.
    needed = stored(others.select("doc_id").union(likely.select("src")).distinct(), "needed")
    sets = stored(texts.join(needed, "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles binary"), "sets")
    links = stored(_with_both(likely, sets, "shingles").mapInArrow(_confirmed(percent), "src long, dst long"), "links")
    more = stored(_rest(others, sets, connected_components(links), percent), "links")
    discard(sets, needed, likely, others)
    component = connected_components(links.union(more)).withColumnRenamed("id", "doc_id")
    labels = first.select("set_key", "doc_id").join(component, "doc_id", "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    every = sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
    group = F.coalesce("component_id", "doc_id")
    return every.select("doc_id", "n_shingles", group.alias("component_id"), (group == F.col("doc_id")).alias("kept"))


def _rest(others: DataFrame, sets: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Links that join groups among bucket members that were compared only with their bucket's centre."""
    labelled = stored(others.select("bucket", "doc_id", "n_shingles").join(component.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                      .withColumn("component", F.coalesce("component", "doc_id")), "labelled")
    opened = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("size"), F.count("*").alias("rows"),
                                             F.bit_xor(F.xxhash64("doc_id")).alias("members"))
              .where("low < high")
              # Bands often gather the same documents; one such bucket is enough.
              .groupBy("members", "size", "rows").agg(F.min("bucket").alias("bucket")))
    parts = F.ceil(F.greatest(F.col("size") / BLOCK_SHINGLES, F.col("rows") / BLOCK_ROWS)).cast("int")
    mine = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    spread = (labelled.join(opened.select("bucket", parts.alias("parts")), "bucket").withColumn("mine", mine)
              .select("bucket", "doc_id", "component", "mine", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select(F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"),
                      "doc_id", "component", (F.col("mine") <= F.col("other")).alias("left"), (F.col("mine") >= F.col("other")).alias("right")))
    return spread.join(sets, "doc_id").groupBy("block").applyInArrow(_joining(percent), "src long, dst long").distinct()


def _joining(percent: int):
    """For one block: links between left and right rows, as many as it takes to join their groups."""
    def join(rows: pa.Table) -> pa.Table:
        ids, groups = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
        left, right = (np.flatnonzero(rows[k].to_numpy(zero_copy_only=False)) for k in ("left", "right"))
        sets = [unpacked(x) for x in rows["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((len(left), len(right)), np.float32)
        width = 2048
        for start in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(column, [start, start + width])
            has = np.zeros((len(sets), width), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            both += has[left] @ has[right].T
        similar = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
        similar &= groups[left][:, None] != groups[right][None, :]
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while parent.get(x, x) != x:
                x = parent[x]
            return x

        found = []
        for i, j in zip(*np.nonzero(similar)):
            a, b = top(groups[left[i]]), top(groups[right[j]])
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((ids[left[i]], ids[right[j]]))
        src, dst = zip(*found) if found else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return join
