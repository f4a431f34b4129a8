"""Near-duplicate vectors by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard transform) sends vectors of
nearly the same direction to nearly the same place, and the hash is the axis, with its sign, that the rotated
vector is closest to.  A table combines two such hashes; beside its own bucket, a vector also
goes to the one reached by its second closest axis.  Vectors that share a bucket are compared exactly.

Equal vectors are one from the start.  Buckets are compared in blocks of bounded size, and what leaves a
block are numbers of links per vector and as many links as join its groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.graph import connected_components
from orchard.session import stored

TABLES, PROBES = 20, 2
#: Vectors in one side of a block.
BLOCK_ROWS = 1024


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Rows after a pseudo-random rotation, filled up with zeros to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng([seed, size]).choice([-1.0, 1.0], (3, size))
    rows = np.zeros((len(vectors), size))
    rows[:, : vectors.shape[1]] = vectors
    for sign in signs:
        rows *= sign
        half = 1
        while half < size:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
            half *= 2
        rows /= np.sqrt(size)
    return rows


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers by row, table and probe; the first probe is the vector's own bucket."""
    codes = np.empty((len(vectors), TABLES, PROBES), np.int64)
    for table in range(TABLES):
        first, second = rotated(vectors, 2 * table), rotated(vectors, 2 * table + 1)
        size, every = first.shape[1], np.arange(len(vectors))
        axes = np.argpartition(-np.abs(first), PROBES - 1, 1)[:, :PROBES]
        axes = np.take_along_axis(axes, np.argsort(-np.abs(np.take_along_axis(first, axes, 1)), 1, kind="stable"), 1)
        other = np.abs(second).argmax(1)
        other = 2 * other + (second[every, other] > 0)
        own = 2 * axes + (np.take_along_axis(first, axes, 1) > 0)
        codes[:, table] = ((vectors.shape[1] * TABLES + table) * 2 * size + own) * 2 * size + other[:, None]
    return codes


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            codes = buckets(_unit(rows.column(1), length)).reshape(rows.num_rows, -1)
            yield pa.record_batch([rows.column(0), pa.array(list(codes), pa.list_(pa.int64()))], names=["vec_id", "codes"])


def _unit(column: pa.Array, length: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(np.float64)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compared(similarity: float):
    """For one block of a bucket: links counted per vector, and links that join its groups."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        vectors = _unit(rows["vector"].chunk(0), len(rows["vector"][0]))
        codes = rows["codes"].chunk(0).flatten().to_numpy().reshape(len(ids), TABLES, PROBES)
        bucket, both = rows["bucket"][0].as_py(), rows["mine"].to_numpy()
        left, right = np.flatnonzero(both == both.min()), np.flatnonzero(both == both.max())
        same = rows["block_of"][0].as_py() == rows["other_of"][0].as_py()
        if not same and both.min() == both.max():
            left = left[:0]
        i, j = np.nonzero(vectors[left] @ vectors[right].T >= similarity)
        i, j = left[i], right[j]
        if same:
            i, j = i[i < j], j[i < j]
        # A pair may share several buckets; it counts in the smallest one.
        first = np.ones(len(i), bool)
        for start in range(0, len(i), 1 << 16):
            a, b = codes[i[start : start + (1 << 16)]], codes[j[start : start + (1 << 16)]]
            shared = (a[:, :, :, None] == b[:, :, None, :]) & (a[:, :, :, None] < bucket)
            first[start : start + (1 << 16)] = ~shared.any((1, 2, 3))
        i, j = i[first], j[first]
        count = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = np.flatnonzero(count)
        parent = list(range(len(ids)))

        def top(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        joined = []
        for x, y in zip(i.tolist(), j.tolist()):
            a, b = top(x), top(y)
            if a != b:
                parent[a] = b
                joined.append((ids[x], ids[y]))
        src, dst = zip(*joined) if joined else ((), ())
        return pa.table({"src": pa.array([*ids[some], *src], pa.int64()), "dst": pa.array([*[None] * len(some), *dst], pa.int64()),
                         "n": pa.array([*count[some].astype(int), *[0] * len(src)], pa.int64())})

    return compare


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors link from a cosine of ``similarity`` on.  Null, empty and zero vectors, and those with null or non-finite
    numbers, link with nothing; vectors of different lengths are never linked.  Ids must be unique.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.coalesce(finite, F.lit(False)))
    equal = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "equal-vectors")
    hashed = stored(equal.select("vec_id", "vector").mapInArrow(_hashed, "vec_id long, codes array<long>"), "vector-buckets")
    members = hashed.select("vec_id", F.explode("codes").alias("bucket"))
    full = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    spread = (members.join(full.select("bucket", parts.alias("parts")), "bucket")
              .withColumn("mine", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("vec_id", "bucket", "mine", F.least("mine", "other").alias("block_of"), F.greatest("mine", "other").alias("other_of")))
    found = stored(spread.join(equal.join(hashed, "vec_id"), "vec_id").groupBy("bucket", "block_of", "other_of")
                   .applyInArrow(_compared(similarity), "src long, dst long, n long"), "vector-links")
    links = found.where("dst IS NULL").groupBy(F.col("src").alias("vec_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("dst IS NOT NULL")).withColumnRenamed("id", "vec_id")
    decided = (equal.join(links, "vec_id", "left").join(groups, "vec_id", "left")
               .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    linked = usable.join(decided, "vector").select("vec_id", "n_links", "component_id")
    group = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"), (group == F.col("vec_id")).alias("kept"))
