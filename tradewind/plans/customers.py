"""Jobs about single customers: who lapsed, and whether reported calls match invoices."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import customers
from tradewind.operators.intake import each_sale_once
from tradewind.operators.prep import first_rows
from tradewind.session import export_root, stored
from tradewind.sources.exports import write_csv_export
from tradewind.sources.tables import Tables


def _inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    points = first_rows(t.customer_points.select("line_id", "customer_code", "salesman_code"), ["customer_code"])
    sales = each_sale_once(t.invoice_lines).select("customer_code", "invoice_date", "qty", "net_amount")
    return sales, points, t.visit_plans


def lapsed_customers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Customers worth winning back, as an export for their salesmen."""
    sales, points, visits = _inputs(Tables(spark, data_dir, fmt))
    lapsed = stored(customers.lapsed_customers(stored(sales, "sales"), points, visits), "lapsed-customers")
    write_csv_export(lapsed, os.path.join(out_dir or export_root(spark), "lapsed_customers"), ["salesman_code", "rank"])
    return lapsed


def call_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which calls were reported as sales but not invoiced, or the other way round."""
    return customers.checked_calls(*_inputs(Tables(spark, data_dir)))
