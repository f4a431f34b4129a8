"""The latest value of every key, kept up to date from a stream.

Every batch is reduced to one row per key and written as a partition of its own, named by the batch's number.  Keeping the
latest of several latest values gives the same result in any order and however often a row is seen.  So late and repeated rows need no
state in the stream, and a batch that is run again after a stop only replaces its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def latest_rows(rows: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``(keys..., value, time)``: each key's row with the largest ``time``, then the largest ``value``."""
    last = rows.groupBy(*keys).agg(F.max(F.struct(time, value)).alias("last"))
    return last.select(*keys, f"last.{value}", f"last.{time}")


def keep_latest(stream: DataFrame, path: str, progress: str, keys: Sequence[str], time: str, value: str) -> StreamingQuery:
    """Start to add ``stream`` to the table at ``path``, with all that has arrived by now; returns the running query.

    ``progress`` is a folder on shared storage that remembers what has been read.  Starting again with the same two folders goes on where the last run stopped.
    """
    def add(batch: DataFrame, number: int) -> None:
        latest_rows(batch, keys, time, value).write.mode("overwrite").parquet(f"{path}/batch={number}")

    return stream.writeStream.foreachBatch(add).option("checkpointLocation", progress).trigger(availableNow=True).start()


def read_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """The table at ``path`` as of the batches written so far; it can be read while the stream runs."""
    return latest_rows(spark.read.schema(schema).parquet(path), keys, time, value)
