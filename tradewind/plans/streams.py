"""Streaming queries over an extract folder: its invoice-line file is the landing folder's content."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradewind.sources.tables import Tables
from tradewind.streaming import lines as st


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = st.stream_folder(spark, "invoice_ingest", data_dir)
    return st.ingested_lines(
        spark, data_dir, os.path.join(base, "table"), os.path.join(base, "checkpoint")
    )


def stream_daily_dc_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    base = st.stream_folder(spark, "daily_dc_sales", data_dir)
    master = Tables(spark, data_dir).customer_master
    return st.daily_dc_sales(
        spark, data_dir, master, os.path.join(base, "table"), os.path.join(base, "checkpoint")
    )


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    base = st.stream_folder(spark, "product_totals", data_dir)
    return st.product_totals(
        spark, data_dir, os.path.join(base, "table"), os.path.join(base, "checkpoint")
    )
