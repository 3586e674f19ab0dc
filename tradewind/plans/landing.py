"""The nightly landing: the extract's four files as typed tables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators.extract_checks import left_out_rows
from tradewind.session import export_root, stored
from tradewind.sources.landing import FAULT, TEXT, land_csv
from tradewind.sources.tables import read_table, table_path
from tradewind.sources.versions import new_version

EXTRACTS = ("invoice_lines", "customer_master", "customer_points", "visit_plans")


def extract_landing_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str | Mapping[str, str] = "parquet"
) -> DataFrame:
    """Replace the landed tables by tonight's extract, and count the rows that jobs will leave out, by reason.

    ``fmt`` is the format of all files, or of each table by name.  The current version
    of the export ``landing`` is a data folder for every job: it holds the four tables,
    all of one night, and ``set_aside.parquet``, the damaged CSV rows with their faults.
    """
    with new_version(spark, os.path.join(out_dir or export_root(spark), "landing")) as folder:
        aside = spark.createDataFrame([], f"table_name string, {FAULT} string, {TEXT} string")
        for name in EXTRACTS:
            format_ = fmt if isinstance(fmt, str) else fmt.get(name, "parquet")
            path, schema = table_path(data_dir, name, format_), schemas.TABLE_SCHEMAS[name]
            if format_ == "csv":
                rows = stored(land_csv(spark, path, schema), f"{name}-rows")
                aside = aside.union(rows.where(F.col(FAULT).isNotNull()).select(F.lit(name), FAULT, TEXT))
                landed = rows.where(F.col(FAULT).isNull()).drop(FAULT, TEXT)
            else:
                landed = read_table(spark, path, schema, format_)
            landed.write.parquet(table_path(folder, name))
        aside.write.parquet(table_path(folder, "set_aside"))
    tables = [read_table(spark, table_path(folder, name), schemas.TABLE_SCHEMAS[name]) for name in EXTRACTS]
    aside = spark.read.schema(aside.schema).parquet(table_path(folder, "set_aside"))

    sizes = aside.select("table_name", F.lit(0).alias("kept"), F.lit(1).alias("aside"))
    for name, table in zip(EXTRACTS, tables):
        kept = table.agg(F.count("*").alias("kept"))
        sizes = sizes.union(kept.select(F.lit(name), "kept", F.lit(0)))
    sizes = sizes.groupBy("table_name").agg(F.sum(F.col("kept") + F.col("aside")).alias("rows_read"), F.sum("aside").alias("rows_failed"))
    sizes = stored(sizes, "extract-sizes")
    checks = left_out_rows(*tables).join(sizes.select("table_name", "rows_read"), "table_name")
    unreadable = sizes.withColumn("check_name", F.lit("unreadable"))
    columns = ["table_name", "check_name", "rows_read", "rows_failed"]
    return unreadable.select(*columns).union(checks.select(*columns))
