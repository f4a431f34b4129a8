"""Session helpers: where iterative jobs checkpoint and where jobs write tables.

Iterative jobs (graph propagation, PageRank) cut their lineage with reliable
checkpoints.  The folder comes from the session: ``SparkContext``'s checkpoint
folder, or the ``spark.checkpoint.dir`` setting.  Only a local-mode session with
neither set gets a fresh temporary folder, so a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session, setting it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orchard-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{purpose}-{uuid.uuid4().hex}"


def local_session(app: str = "orchard", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for command-line runs and tests (UI off, UTC clock)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def stored(df, purpose: str):
    """Write ``df`` as a table under the checkpoint folder and read it back.

    Later reads scan the written files instead of recomputing the plan, and
    nothing stays cached in the session.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def discard(*tables):
    """Delete tables that ``stored`` has written and returned, once nothing reads them any more."""
    for table in tables:
        sc = table.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(table._stored_at)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
