"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a large table that one task gets.
TASK_ROWS = 250_000
#: The longest list of keys that every executor gets whole.
SENT_KEYS = 2_000_000

# Settings every tradewind job relies on.  Adaptive execution re-plans joins
# at run time (a side under the broadcast threshold is broadcast, anything
# larger stays a sort-merge join) and splits skewed shuffle partitions, which
# matters because one product and a few customers hold a large share of lines.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tradewind",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, exports of the registered jobs and streaming state live
    under it.  On a cluster the setting must be given; only a local session
    without it gets a fresh private folder, as in tests.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not _is_local(spark):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster"
                )
            path = tempfile.mkdtemp(prefix="tradewind-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new table in the shared folder, and read back.

    What follows starts from the files, so it survives lost executors and computes
    nothing twice, and Spark knows the table's size when it plans joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(df: DataFrame, rows: int | None = None) -> int:
    """How many tasks should share ``df``, so that none gets more rows as it grows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // (rows or TASK_ROWS)))


def key_list(keys: DataFrame, name: str) -> DataFrame:
    """``keys``, a few of a large table's, stored for semi and anti joins with it.

    Every executor gets the list, so the large table isn't shuffled; a list of more
    than ``SENT_KEYS`` is joined as Spark sees fit.
    """
    listed = stored(keys, name)
    return F.broadcast(listed) if listed.count() <= SENT_KEYS else listed


def export_root(spark: SparkSession) -> str:
    """Where the registered batch jobs write their exports.

    ``spark.tradewind.exportDir`` wins; otherwise a stable ``exports`` folder
    under the shared folder, so that a rerun replaces the previous exports.
    """
    path = spark.conf.get("spark.tradewind.exportDir", None)
    if path:
        return path
    root = shared_dir(spark)
    # getCheckpointDir() appends a per-application folder; exports sit beside it.
    return os.path.join(os.path.dirname(root.rstrip("/")), "exports")
