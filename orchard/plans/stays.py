"""Stays of users at locations, fused into runs of back-to-back visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.intervals import hourly_presence, merge_intervals
from orchard.sources.tables import read_table


def merge_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per (user_code, location): begin, end and total minutes of back-to-back stays."""
    stays = read_table(spark, data_dir, "stays")
    runs = merge_intervals(stays, ["user_code", "location"], "begin_at", "minutes", "end_at")
    return runs.select("user_code", "location", "begin_at", "end_at", "minutes")


def stays_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: merged runs, total minutes, distinct locations and the longest run."""
    runs = merge_stays(spark, data_dir)
    return runs.groupBy("user_code").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("minutes").alias("minutes"),
        F.count_distinct("location").alias("n_locations"),
        F.max("minutes").alias("longest_run"),
    )


def location_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and clock hour: different users, minutes they spent there, and the most users present at once."""
    return hourly_presence(read_table(spark, data_dir, "stays"), "location", "user_code")
