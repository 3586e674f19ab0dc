"""Cleaning the sales extract: each sale once, whatever was delivered again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions.stats import join_null_safe
from tradewind.operators.prep import each_line_once
from tradewind.session import key_list, stored

#: What a sale is; the other columns say how a line was extracted.
SALE = [f.name for f in schemas.INVOICE_LINES.fields if f.name not in ("line_id", "extracted_at")]


def extraction_day() -> Column:
    """UTC day of ``extracted_at``, as a number, in any session time zone."""
    return F.floor(F.unix_seconds("extracted_at") / 86400)


def each_sale_once(lines: DataFrame) -> DataFrame:
    """Invoice lines with each sale once, and clean customer codes.

    Rows with equal ``line_id`` are one line.  Spaces around customer codes go.
    Lines that then agree in all of ``SALE`` are one sale extracted again if they
    were extracted on different UTC days: those of the first day stay, as equal
    lines of one day are separate sales.

    Few lines are ever extracted again.  Hashes of the sales find the candidates, and
    only these are compared and shuffled; the lines to leave out are then a short list.
    """
    lines = lines.withColumn("customer_code", F.trim("customer_code"))
    dated = lines.select("line_id", *SALE, extraction_day().alias("day"), F.xxhash64(*SALE).alias("hash"))
    days = [F.min("day").alias("first_day"), F.max("day").alias("last_day")]
    suspects = key_list(dated.groupBy("hash").agg(*days).where("first_day < last_day").select("hash"), "suspect-sales")
    suspected = stored(dated.join(suspects, "hash", "left_semi"), "suspected-lines")
    first = suspected.groupBy("hash", *SALE).agg(F.min("day").alias("first_day"))
    again = join_null_safe(suspected, first, ["hash", *SALE], "inner").where("day > first_day")
    again = key_list(again.select(F.col("line_id").alias("again_id"), "day").distinct(), "repeated-sales")
    late = (F.col("line_id") == F.col("again_id")) & (extraction_day() == F.col("day"))
    return each_line_once(lines.join(again, late, "left_anti"))


def clean_sales(lines: DataFrame, master: DataFrame) -> DataFrame:
    """``each_sale_once``, with ``known_customer``: whether the master lists the line's customer."""
    known = master.select(F.trim("customer_code").alias("known")).where("known is not null").distinct()
    marked = each_sale_once(lines).join(known, F.col("customer_code") == F.col("known"), "left")
    return marked.withColumn("known_customer", F.col("known").isNotNull()).drop("known")
