"""Jobs that prepare the salesmen's days and the depots' stock."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import demand, field_days, prep
from tradewind.operators.intake import each_sale_once
from tradewind.plans.recommend import customer_pitches
from tradewind.session import export_root, stored, tasks_for
from tradewind.sources.exports import write_csv_export
from tradewind.sources.tables import Tables


def daily_route_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Every salesman's stops of each day in driving order, with the products to pitch; the export joins these by commas."""
    t = Tables(spark, data_dir, fmt)
    points = prep.first_rows(t.customer_points.select("line_id", "customer_code", "latitude", "longitude"), ["customer_code"])
    routes = field_days.daily_routes(field_days.planned_stops(t.visit_plans), points)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "product_code")))
    pitches = customer_pitches(t).groupBy("customer_code").agg(ranked["product_code"].alias("pitches"))
    pitched = F.coalesce("pitches", F.array().cast("array<bigint>")).alias("pitches")
    sheets = stored(routes.join(pitches, "customer_code", "left").select(*routes.columns, pitched), "daily-routes")
    flat = sheets.withColumn("pitches", F.array_join(F.col("pitches").cast("array<string>"), ","))
    write_csv_export(flat, os.path.join(out_dir or export_root(spark), "daily_routes"), ["salesman_code", "date_plan", "sequence_id"])
    return sheets


def van_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """What to load on every salesman's van each day, as an export for the depots."""
    t = Tables(spark, data_dir, fmt)
    sales = stored(each_sale_once(t.invoice_lines).select("customer_code", "product_code", "invoice_date", "qty"), "sales")
    loads = field_days.van_loads(stored(field_days.planned_stops(t.visit_plans), "stops"), sales)
    named = loads.join(prep.product_dimension(t.invoice_lines), "product_code").select(
        "salesman_code", "date_plan", "product_code", "product_name", "category", "customers", "units"
    )
    named = stored(named, "van-loads")
    write_csv_export(named, os.path.join(out_dir or export_root(spark), "van_loads"), ["salesman_code", "date_plan", "product_code"], tasks_for(named))
    return named


def demand_forecast_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Units that each distribution centre will need of each product in the coming four weeks."""
    t = Tables(spark, data_dir, fmt)
    centres = prep.first_rows(t.customer_master.select("line_id", "customer_code", "dc_code"), ["customer_code"])
    sales = each_sale_once(t.invoice_lines).join(centres.select("customer_code", "dc_code"), "customer_code")
    return demand.demand_forecast(stored(sales.select("dc_code", "product_code", "invoice_date", "qty"), "centre-sales"))
