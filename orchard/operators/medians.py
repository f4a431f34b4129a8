"""Exact medians of groups of any size.

Spark's exact percentile holds all distinct values of a group in one task.  Here a sketch of
bounded size first brackets the middle of each group.  Only the few distinct values inside the bracket are then put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The sketch may be wrong by this share of a group's rows, and the bracket reaches five times as far to both sides.
SKETCH_ERROR = 1e-4


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``(keys..., name)`` for every group with a value; of an even number of values, the mean of the middle two.

    NULL values are left out, and so are groups without others.  NULL keys form a group.  ``rows`` is read twice.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    reach = 5 * SKETCH_ERROR
    bracket = rows.groupBy(*keys).agg(
        F.percentile_approx("_v", [0.5 - reach, 0.5 + reach], int(1 / SKETCH_ERROR)).alias("_ends"), F.count(F.lit(1)).alias("_n"))
    bracket = bracket.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_ends")[0].alias("_low"), F.col("_ends")[1].alias("_high"), "_n")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    # All values below the bracket count as one, which comes first.
    near = rows.join(bracket, same).where("_v <= _high").withColumn("_v", F.when(F.col("_v") >= F.col("_low"), F.col("_v")))
    counts = near.groupBy(*keys, "_v", "_n").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("_last", F.sum("_c").over(upto))
    lower, upper = F.expr("(_n + 1) div 2"), F.expr("_n div 2 + 1")

    def holds(place):
        return (F.col("_last") >= place) & (F.col("_last") - F.col("_c") < place)

    return placed.groupBy(*keys).agg(((F.max(F.when(holds(lower), F.col("_v"))) + F.max(F.when(holds(upper), F.col("_v")))) / 2).alias(name))
