"""Rows of the extract that jobs leave out, counted by reason.

Codes compare exactly as stored, and a missing code is never known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _listed(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``listed``: whether ``known`` has their ``keys``."""
    known = known.select(*keys).dropna().distinct().withColumn("listed", F.lit(True))
    return rows.join(known, keys, "left").withColumn("listed", F.col("listed").isNotNull())


def _counts(table: str, rows: DataFrame, **checks: Column) -> DataFrame:
    """One row per check with the number of ``rows`` for which it holds, 0 included."""
    counted = rows.agg(*[F.count_if(failed).alias(name) for name, failed in checks.items()])
    named = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("rows_failed")) for name in checks])
    return counted.select(F.lit(table).alias("table_name"), F.inline(named))


def _repeated(master: DataFrame) -> DataFrame:
    """Per customer: its rows, and those at its lowest ``line_id``, which aren't repeats."""
    places = master.where("customer_code is not null").groupBy("customer_code", "line_id").agg(F.count("*").alias("n"))
    return places.groupBy("customer_code").agg((F.sum("n") - F.min_by("n", "line_id")).alias("repeats"))


def left_out_rows(lines: DataFrame, master: DataFrame, points: DataFrame, visits: DataFrame) -> DataFrame:
    """``table_name``, ``check_name`` and ``rows_failed`` for every check, repeated rows included."""
    known = _listed(lines.select("customer_code", "product_code"), master, ["customer_code"])
    buyers = lines.where("product_code is not null")
    repeats = _repeated(master).agg(F.coalesce(F.sum("repeats"), F.lit(0)).alias("rows_failed"))
    parts = [
        _counts("invoice_lines", known, no_product=F.col("product_code").isNull(), unknown_customer=~F.col("listed")),
        repeats.select(F.lit("customer_master").alias("table_name"), F.lit("repeated_customer").alias("check_name"), "rows_failed"),
        _counts(
            "customer_points",
            _listed(points.select("customer_code", "latitude", "longitude"), buyers, ["customer_code"]),
            no_location=F.col("latitude").isNull() | F.col("longitude").isNull(),
            no_purchase=~F.col("listed"),
        ),
        _counts(
            "visit_plans",
            _listed(visits.select("customer_code", "salesman_code"), master, ["customer_code", "salesman_code"]),
            unknown_pair=~F.col("listed"),
        ),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
