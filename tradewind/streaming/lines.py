"""Structured Streaming over the nightly invoice-line extract.

Lines arrive as Parquet files or folders of part files, in any order.  A line may be
delivered twice (an exact copy with the same ``line_id``); each batch keeps only lines
that no earlier batch has.  Its lines, their totals and the names of its files count
together or not at all, so a run that stops anywhere resumes without lost, doubled or
stale figures.

The file source reads each file name once.  After the stream has caught up, files that
were replaced under their old name are recognised by their modification time and read
again.  Totals are sums over batches, so a run reads old lines only to compare them
with new ones, and none where no file is new.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators.prep import each_line_once, unique_customers
from tradewind.session import key_list, shared_dir
from tradewind.streaming.batches import BatchTable

LINE_FILES = "invoice_lines*.parquet"
TYPES = {f.name: f.dataType.simpleString() for f in schemas.INVOICE_LINES.fields}
LINES = ", ".join(f"{name} {kind}" for name, kind in TYPES.items())
FILES = "file string, modified timestamp"

#: Figures of a batch, from its new lines and all lines before it.
Totals = Callable[[DataFrame, DataFrame], DataFrame]


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for one stream over one source, so a rerun resumes it."""
    where = source if "://" in source else os.path.abspath(source)
    tag = f"{zlib.crc32(where.encode('utf-8')):08x}"
    return os.path.join(os.path.dirname(shared_dir(spark).rstrip("/")), "line-streams", f"{name}-{tag}")


def with_file(lines: DataFrame) -> DataFrame:
    return lines.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))


def read_line_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice-line files, and part files in folders named like them, as a stream."""
    return spark.readStream.schema(schemas.INVOICE_LINES).parquet(f"{source_dir}/{LINE_FILES}")


def new_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The lines whose ``line_id`` isn't among the ``known`` ones, each once.

    Copies carry the same extraction time, so only known lines of the new ones'
    extraction times are looked through.
    """
    if known.isEmpty():
        return each_line_once(lines)
    span = lines.agg(F.min("extracted_at").alias("low"), F.max("extracted_at").alias("high")).first()
    if span["low"] is not None:
        known = known.where(F.col("extracted_at").isNull() | F.col("extracted_at").between(span["low"], span["high"]))
    same = F.col("line_id").eqNullSafe(F.col("known_id"))
    seen = known.select(F.col("line_id").alias("known_id")).join(lines.select("line_id"), same, "left_semi")
    return each_line_once(lines.join(key_list(seen, "known-lines"), same, "left_anti"))


def ingest_lines(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str,
    totals: tuple[str, Totals] | None = None, columns: Sequence[str] = (),
) -> BatchTable:
    """Bring the table up to date with the source folder, and return it.

    Its parts are ``lines`` and ``files``, and the named ``totals`` if given.  Lines
    are read and kept with the ``columns`` that their totals need, or else with all,
    besides those that tell known lines.
    """
    batches = BatchTable(spark, table)
    kept = ["line_id", "extracted_at", *columns] if columns else list(TYPES)
    schema = ", ".join(f"{name} {TYPES[name]}" for name in kept)

    def delivered(lines: DataFrame) -> DataFrame:
        return with_file(lines).select(*kept, "file", "modified")

    def store(lines: DataFrame, name: str) -> None:
        def write(folder: str) -> None:
            known = batches.read("lines", schema)
            lines.select("file", "modified").distinct().write.parquet(f"{folder}/files")
            new_lines(lines.drop("file", "modified"), known).write.parquet(f"{folder}/lines")
            if totals is not None:
                part, total = totals
                total(spark.read.schema(schema).parquet(f"{folder}/lines"), known).write.parquet(f"{folder}/{part}")

        batches.add(name, write)

    stream = delivered(read_line_stream(spark, source_dir)).writeStream.foreachBatch(lambda lines, number: store(lines, f"stream {number}"))
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    # reads no lines, only which files hold them
    source = with_file(spark.read.schema(schemas.INVOICE_LINES).parquet(f"{source_dir}/{LINE_FILES}"))
    found = source.select("file", "modified").distinct()
    replaced = sorted(found.join(batches.read("files", FILES), ["file", "modified"], "left_anti").collect())
    if replaced:
        paths = [r["file"] for r in replaced]
        times = {r["modified"].isoformat() for r in replaced}
        store(delivered(spark.read.schema(schemas.INVOICE_LINES).parquet(*paths)), f"replaced {zlib.crc32(repr((paths, times)).encode()):08x}")
    return batches


def ingested_lines(spark: SparkSession, source_dir: str, table: str, checkpoint: str) -> DataFrame:
    """All lines of the source folder, each once."""
    return ingest_lines(spark, source_dir, table, checkpoint).read("lines", LINES)


def daily_dc_sales(spark: SparkSession, source_dir: str, master: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Daily net amount and lines per DC, late lines updating their own invoice day.

    Totals are kept per customer and take their DC from ``master`` when they are read,
    so a customer that is new there, or moved, brings its earlier sales along.
    """

    def total(lines: DataFrame, _: DataFrame) -> DataFrame:
        per_customer = lines.groupBy("invoice_date", "customer_code")
        return per_customer.agg(F.sum("net_amount").cast("decimal(28,4)").alias("net_amount"), F.count("*").alias("lines"))

    columns = ["invoice_date", "customer_code", "net_amount"]
    batches = ingest_lines(spark, source_dir, table, checkpoint, ("days", total), columns)
    days = batches.read("days", "invoice_date date, customer_code string, net_amount decimal(28,4), lines long")
    centres = unique_customers(master.select("line_id", "customer_code", "dc_code")).select("customer_code", "dc_code")
    return days.join(centres, "customer_code", "left").groupBy("invoice_date", "dc_code").agg(
        F.sum("net_amount").cast("decimal(28,4)").alias("net_amount"), F.sum("lines").alias("lines")
    )


def product_totals(spark: SparkSession, source_dir: str, table: str, checkpoint: str) -> DataFrame:
    """Running net amount, quantity and distinct invoices per product."""

    def total(lines: DataFrame, known: DataFrame) -> DataFrame:
        sold = lines.where("product_code is not null")
        invoices = sold.select("product_code", "invoice_id").distinct()
        if not known.isEmpty():
            # an invoice counts for a product with its first line only, whichever batch brought that
            before = known.join(invoices, ["product_code", "invoice_id"], "left_semi").select("product_code", "invoice_id")
            invoices = invoices.join(before, ["product_code", "invoice_id"], "left_anti")
        first = invoices.groupBy("product_code").agg(F.count("invoice_id").alias("invoices"))
        sums = sold.groupBy("product_code").agg(F.sum("net_amount").cast("decimal(28,4)").alias("net_amount"), F.sum("qty").alias("qty"))
        return sums.join(first, "product_code", "left")

    columns = ["product_code", "invoice_id", "net_amount", "qty"]
    batches = ingest_lines(spark, source_dir, table, checkpoint, ("products", total), columns)
    found = batches.read("products", "product_code long, net_amount decimal(28,4), qty double, invoices long")
    return found.groupBy("product_code").agg(
        F.sum("net_amount").cast("decimal(28,4)").alias("net_amount"),
        F.sum("qty").alias("qty"),
        F.coalesce(F.sum("invoices"), F.lit(0).cast("long")).alias("invoices"),
    )
