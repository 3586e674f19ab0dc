"""Exports in versions: readers always find the last complete one.

An export folder holds ``versions/<name>`` for each run and ``current``, small JSON
files that name the finished ones.  A run writes its version first and is listed last,
so a run that stops at any point leaves the export as it was.  The version with the
highest number is the current one.  Nothing is overwritten or deleted; old versions can
be removed once no reader uses them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTED = "number long, version string"


def _latest(spark: SparkSession, path: str):
    listed = spark.read.schema(LISTED).json(os.path.join(path, "current"))
    return listed.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder for the next version of the export at ``path``.

    It becomes the current version when the block ends without an error.
    """
    current = os.path.join(path, "current")
    spark.createDataFrame([], LISTED).coalesce(1).write.mode("append").json(current)
    version = uuid.uuid4().hex
    yield os.path.join(path, "versions", version)
    last = _latest(spark, path)
    row = [(last["number"] + 1 if last else 1, version)]
    spark.createDataFrame(row, LISTED).coalesce(1).write.mode("append").json(current)


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the current version of the export at ``path``."""
    last = _latest(spark, path)
    if last is None:
        raise FileNotFoundError(f"no complete export at {path}")
    return os.path.join(path, "versions", last["version"])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the Parquet table at ``path``, and read it back.

    ``df`` may read the current version, as that stays.
    """
    with new_version(df.sparkSession, path) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
