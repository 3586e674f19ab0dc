"""Customers' purchase days against the calls made on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import stored


def sale_days(sales: DataFrame) -> DataFrame:
    """Each customer's days with a line of positive quantity; ``net_amount`` sums all lines of the day."""
    days = sales.where("customer_code is not null and invoice_date is not null").groupBy("customer_code", F.col("invoice_date").alias("day"))
    found = days.agg(F.max(F.col("qty") > 0).alias("bought"), F.sum("net_amount").cast("decimal(28,4)").alias("net_amount"))
    return found.where("bought").drop("bought")


def lapsed_customers(sales: DataFrame, customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Customers silent for longer than ever between two purchases, biggest spenders first per salesman.

    ``customers`` has one row per ``customer_code`` with its ``salesman_code``.  Today is
    the latest invoice date.  ``calls_since`` counts days with a call after the last purchase.
    """
    today = sales.agg(F.max("invoice_date")).scalar()
    # a customer has at most one entry per calendar day
    bought = sale_days(sales).groupBy("customer_code").agg(F.array_sort(F.collect_list("day")).alias("days")).where(F.size("days") > 1)
    gaps = F.transform(F.sequence(F.lit(1), F.size("days") - 1), lambda i: F.date_diff(F.get("days", i), F.get("days", i - 1)))
    last = F.element_at("days", -1)
    silent = bought.select(
        "customer_code",
        last.alias("last_purchase"),
        F.date_diff(today, last).cast("long").alias("days_silent"),
        F.array_max(gaps).cast("long").alias("longest_gap"),
        F.size("days").cast("long").alias("purchase_days"),
    ).where("days_silent > longest_gap")
    lapsed = customers.select("customer_code", "salesman_code").join(silent, "customer_code")
    spent = sales.groupBy("customer_code").agg(F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(28,4)").alias("net_amount"))
    called = visits.where("visit_call = 1").select("customer_code", "date_plan").distinct()
    since = called.join(lapsed.select("customer_code", "last_purchase"), "customer_code").where(
        (F.col("date_plan") > F.col("last_purchase")) & (F.col("date_plan") <= today)
    )
    calls = since.groupBy("customer_code").agg(F.count("*").alias("calls_since"))
    rank = F.row_number().over(Window.partitionBy("salesman_code").orderBy(F.col("net_amount").desc(), "customer_code"))
    return lapsed.join(spent, "customer_code").join(calls, "customer_code", "left").select(
        "salesman_code", rank.cast("int").alias("rank"), "customer_code", "last_purchase", "days_silent", "longest_gap",
        "purchase_days", F.coalesce("calls_since", F.lit(0).cast("long")).alias("calls_since"), "net_amount",
    )


def checked_calls(sales: DataFrame, customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Every reported call against that day's invoices, and every sale day without a call.

    ``status`` is ``confirmed`` (a reported sale with an invoice), ``no_invoice``,
    ``not_reported``, ``no_sale`` or ``no_call``.
    """
    days = stored(sale_days(sales), "sale-days")
    made = visits.where("visit_call = 1 or effective_call = 1").groupBy("salesman_code", "customer_code", F.col("date_plan").alias("day"))
    calls = made.agg(F.max(F.coalesce(F.col("effective_call") == 1, F.lit(False))).alias("reported"))
    checked = calls.join(days.withColumn("sold", F.lit(True)), ["customer_code", "day"], "left")
    sold = F.col("sold").isNotNull()
    status = (
        F.when(F.col("reported") & sold, "confirmed").when(F.col("reported"), "no_invoice").when(sold, "not_reported").otherwise("no_sale")
    )
    columns = ["salesman_code", "customer_code", "day", "status", "net_amount"]
    uncalled = days.join(calls, ["customer_code", "day"], "left_anti").join(customers.select("customer_code", "salesman_code"), "customer_code", "left")
    return checked.withColumn("status", status).select(*columns).unionByName(uncalled.withColumn("status", F.lit("no_call")).select(*columns))
