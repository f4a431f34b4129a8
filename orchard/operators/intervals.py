"""Intervals per key: merging back-to-back ones, and who is present hour by hour.

Within a key, intervals are taken in (begin, end) order and an interval joins
the run of the one before it when it begins exactly where that one ends; gaps,
overlaps and exact repeats start new runs.

The ordering window is partitioned by key *and* a time bucket (a day by
default), so one very active key is spread over many tasks.  The only
cross-bucket facts, the end of the previous non-empty bucket and how many runs
started before it, come from a per-(key, bucket) summary whose size is bounded
by the number of buckets in the time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    begin: str = "begin_at",
    minutes: str = "minutes",
    end: str = "end_at",
    bucket: str = "day",
) -> DataFrame:
    """``(keys..., begin, end, minutes)``: one row per run of back-to-back intervals.

    Rows with a NULL duration are dropped.  ``minutes`` of a run is the sum of
    all its intervals' minutes.
    """
    keys = list(keys)
    s = df.where(F.col(minutes).isNotNull()).select(
        *keys,
        F.col(begin),
        F.col(minutes).cast("bigint").alias("_minutes"),
        F.timestamp_add("MINUTE", F.col(minutes), F.col(begin)).alias("_end"),
    )
    s = s.withColumn("_bucket", F.date_trunc(bucket, F.col(begin)))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(begin, "_end")
    s = s.withColumn("_prev_end", F.lag("_end").over(in_bucket))

    summary = s.groupBy(*keys, "_bucket").agg(
        F.min(F.struct(F.col(begin), F.col("_end")))[begin].alias("_first_begin"),
        F.max(F.struct(F.col(begin), F.col("_end")))["_end"].alias("_last_end"),
        F.sum(
            F.when(F.col("_prev_end").isNotNull() & (F.col("_prev_end") != F.col(begin)), 1)
            .otherwise(0)
        ).alias("_inner_breaks"),
    )
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.withColumn("_prev_bucket_end", F.lag("_last_end").over(by_key))
    summary = summary.withColumn(
        "_breaks",
        F.col("_inner_breaks")
        + F.when(
            F.col("_prev_bucket_end").isNull()
            | (F.col("_prev_bucket_end") != F.col("_first_begin")),
            1,
        ).otherwise(0),
    )
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys,
        "_bucket",
        "_prev_bucket_end",
        F.coalesce(F.sum("_breaks").over(earlier), F.lit(0)).alias("_offset"),
    )

    s = s.join(summary, [*keys, "_bucket"])
    prev = F.coalesce(F.col("_prev_end"), F.col("_prev_bucket_end"))
    s = s.withColumn("_break", F.when(prev.isNull() | (prev != F.col(begin)), 1).otherwise(0))
    # Exact repeats tie in (begin, end); only the first of them can continue a
    # run, so the copy without a break is ordered first.
    running = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(begin, "_end", "_break")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    s = s.withColumn("_run", F.col("_offset") + F.sum("_break").over(running))
    return s.groupBy(*keys, "_run").agg(
        F.min(begin).alias(begin),
        F.max_by("_end", F.struct(F.col(begin), F.col("_end"))).alias(end),
        F.sum("_minutes").alias(minutes),
    ).drop("_run")


def _into_hour(time: Column) -> Column:
    """Microseconds since the full hour."""
    return (F.minute(time).cast("bigint") * 60_000_000 + F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def hourly_presence(df: DataFrame, place: str, person: str, begin: str = "begin_at", minutes: str = "minutes") -> DataFrame:
    """``(place, hour, n_users, user_minutes, peak)`` for every clock hour in which somebody was at a place.

    A person is present from ``begin`` up to, but not including, the end.  Time that several rows of one person
    cover counts once.  ``peak`` is the largest number of persons at the same moment.  Rows without a positive duration are dropped.

    A person's time at a place is made free of overlaps day by day, before it is cut into hours, so the first shuffle
    moves one row a stay.  The second brings together who was at a place within the same hour.
    """
    hour_length, tick = 3_600_000_000, F.expr("INTERVAL '0.000001' SECOND")
    stays = df.where(F.col(minutes) > 0).select(
        F.col(place).alias("place"), F.col(person).alias("person"), F.col(begin).alias("begin"),
        (F.timestamp_add("MINUTE", F.col(minutes), F.col(begin)) - tick).alias("last"))
    midnight, next_midnight = (d.cast(df.schema[begin].dataType) for d in (F.col("day"), F.date_add("day", 1)))
    daily = stays.withColumn("day", F.explode(F.sequence(F.to_date("begin"), F.to_date("last")))).select(
        "place", "person", "day", F.greatest("begin", midnight).alias("begin"), F.least("last", next_midnight - tick).alias("last"))
    # What a stay adds to the time that the person's earlier ones cover.
    before = Window.partitionBy("place", "person", "day").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    added = daily.withColumn("covered", F.max("last").over(before)).withColumn("begin", F.greatest("begin", F.col("covered") + tick)).where("begin <= last")

    first_hour, last_hour = (F.col(t) - F.make_dt_interval(mins=F.minute(t), secs=F.date_part(F.lit("SECOND"), F.col(t))) for t in ("begin", "last"))
    added = added.withColumns({"first_hour": first_hour, "last_hour": last_hour})
    cut = added.withColumn("hour", F.explode(F.sequence("first_hour", "last_hour", F.expr("INTERVAL '1' HOUR")))).select(
        "place", "hour", (F.col("covered").isNull() | (F.col("covered") < F.col("hour"))).cast("int").alias("new"),
        F.when(F.col("hour") == F.col("first_hour"), _into_hour(F.col("begin"))).otherwise(F.lit(0)).alias("start"),
        F.when(F.col("hour") == F.col("last_hour"), _into_hour(F.col("last")) + 1).otherwise(F.lit(hour_length)).alias("end"))
    steps = cut.select("place", "hour", F.explode(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("step"), F.col("new"), (F.col("end") - F.col("start")).alias("time")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("step"), F.lit(0).alias("new"), F.lit(0).cast("bigint").alias("time")))).alias("s")).select("place", "hour", "s.*")
    # Leaving at the end of the hour changes nothing within it.  The range takes all steps of a moment together.
    upto = Window.partitionBy("place", "hour").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    present = steps.where(F.col("moment") < hour_length).withColumn("present", F.sum("step").over(upto))
    return present.groupBy(F.col("place").alias(place), "hour").agg(
        F.sum("new").alias("n_users"), (F.sum("time") / 60_000_000).alias("user_minutes"), F.max("present").alias("peak"))
