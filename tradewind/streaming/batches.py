"""Tables made of batches that count in full or not at all.

A batch writes all its parts (say, lines and their totals) into a new folder, and is
then listed in a small JSON file.  Readers see listed batches only.  A run that stops
before the listing leaves nothing behind that counts, and the next run does the batch
anew; a batch that is already listed is not done again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

LISTED = "batch string, folder string"


class BatchTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.list = os.path.join(path, "listed")
        spark.createDataFrame([], LISTED).coalesce(1).write.mode("append").json(self.list)

    def listed(self) -> dict[str, str]:
        """Folder of each complete batch."""
        return {r["batch"]: r["folder"] for r in self.spark.read.schema(LISTED).json(self.list).collect()}

    def add(self, batch: str, write: Callable[[str], None]) -> None:
        """Let ``write`` fill a folder with the parts of ``batch``, unless it is complete already."""
        if batch in self.listed():
            return
        folder = uuid.uuid4().hex
        write(os.path.join(self.path, "batches", folder))
        self.spark.createDataFrame([(batch, folder)], LISTED).coalesce(1).write.mode("append").json(self.list)

    def read(self, part: str, schema: str) -> DataFrame:
        """One part of all complete batches."""
        folders = [os.path.join(self.path, "batches", f, part) for f in self.listed().values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
