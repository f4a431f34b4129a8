"""Dense ids and deterministic splits.

``dense_ids`` numbers distinct values 0..n-1 in value order without a global
single-partition window: values are partitioned by range, each range is numbered on
its own, and a small table of offsets (one row per partition) is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import stored

_SPLIT_GRAIN = 1_000_000


def numbered(rows: DataFrame, order: Sequence[Column | str], out: str, buckets: int | None = None) -> DataFrame:
    """``rows`` with ``out``: their place 0..n-1 in ascending ``order``, which must leave no ties."""
    ranges = rows.repartitionByRange(buckets, *order) if buckets else rows.repartitionByRange(*order)
    # The range borders come from a sample, so they are fixed by writing the rows with their range.
    ranged = stored(ranges.withColumn("_range", F.spark_partition_id()), "value-ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return ranked.join(F.broadcast(offsets), "_range").select(*rows.columns, (F.col("_off") + F.col("_r") - 1).cast("bigint").alias(out))


def dense_ids(df: DataFrame, col: str, out: str = "idx", buckets: int | None = None) -> DataFrame:
    """``(col, out)``: distinct non-NULL values of ``col`` (numbers or strings) numbered 0..n-1 ascending."""
    return numbered(df.select(col).where(F.col(col).isNotNull()).distinct(), [col], out, buckets)


def hash_fraction(keys: Sequence[Column | str], seed: int) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the key values."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SPLIT_GRAIN))
    return h / F.lit(float(_SPLIT_GRAIN))


def hash_split_side(
    keys: Sequence[Column | str],
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 42,
    names: Sequence[str] = ("train", "test"),
) -> Column:
    """Side of a deterministic split: copies of a key always fall together."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    frac = hash_fraction(keys, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(frac < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def train_test_split(
    df: DataFrame, keys: Sequence[str], weights=(0.7, 0.3), seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test parts by a seeded hash of ``keys``."""
    side = hash_split_side(keys, weights, seed)
    tagged = df.withColumn("_side", side)
    return (
        tagged.where(F.col("_side") == "train").drop("_side"),
        tagged.where(F.col("_side") == "test").drop("_side"),
    )
