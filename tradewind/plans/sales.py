"""Sales reporting and preparation queries over one extract folder.

Each function takes a session and the folder holding the extract tables and
returns the lazily planned result; nothing is collected.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import prep, sales
from tradewind.operators.intake import clean_sales
from tradewind.plans import recommend, rules
from tradewind.session import export_root, run_folder, stored
from tradewind.sources.tables import Tables, read_customers, table_path
from tradewind.sources.versions import new_version, replace_table

# The dashboards' shared filters.
DASHBOARD_START, DASHBOARD_END = "2022-02-01", "2022-07-31"
DC_RANGE = ("D100", "D499")
CATEGORY_MEMBERS = ["ENERGY DRINK", "SODA", None]
CROSS_SELECTION = [("ENERGY DRINK", 2022, 3), ("SODA", 2022, 7), (None, 2022, 5)]


def _facts(t: Tables) -> DataFrame:
    return prep.sales_facts(t.invoice_lines, t.customer_master)


# ---------------------------------------------------------------- preparation


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.product_dimension(Tables(spark, data_dir).invoice_lines)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount and revenue per product over all its lines, rounded half-even."""
    lines = Tables(spark, data_dir).invoice_lines.where(F.col("product_code").isNotNull())
    return lines.groupBy("product_code").agg(
        F.bround(F.sum("net_amount"), 2).cast("decimal(28,2)").alias("net_total"),
        F.bround(prep.revenue_sum(), 2).cast("double").alias("revenue_total"),
    )


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Tables(spark, data_dir).invoice_lines
    return lines.select("line_id", "invoice_id", "product_code", prep.revenue_col().alias("revenue"))


def located_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.located_customers(Tables(spark, data_dir).customer_points)


def first_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.first_purchase_lines(Tables(spark, data_dir).invoice_lines)


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    master = Tables(spark, data_dir).customer_master
    return prep.unique_customers(master).select(
        "line_id", "customer_code", "dc_code", "salesman_code", "region", "province", "district",
        "latitude", "longitude",
    )


def sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(Tables(spark, data_dir))


def sales_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Tables(spark, data_dir).invoice_lines
    return prep.filter_dates(lines, DASHBOARD_START, DASHBOARD_END)


def sales_for_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.filter_members(Tables(spark, data_dir).invoice_lines, "category", CATEGORY_MEMBERS)


def sales_in_code_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.filter_range(_facts(Tables(spark, data_dir)), "dc_code", *DC_RANGE)


def cross_filtered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Tables(spark, data_dir).invoice_lines
    selection = prep.selection_frame(spark, CROSS_SELECTION, "category string, year int, month int")
    on = {
        "category": F.col("category"),
        "year": F.year("invoice_date"),
        "month": F.month("invoice_date"),
    }
    # Null dates give null year/month, which never equal a selected (non-null) year.
    return prep.cross_filter(lines, selection.where(F.col("year").isNotNull()), on)


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prep.customer_purchases(t.customer_points, t.invoice_lines)


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prep.customer_visits(t.customer_master, t.visit_plans)


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.preview(Tables(spark, data_dir).invoice_lines, 10)


# ---------------------------------------------------------------- profiling


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.column_profile(
        {"invoice_lines": t.invoice_lines, "customer_master": t.customer_master, "visit_plans": t.visit_plans}
    )


def customers_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.value_counts(Tables(spark, data_dir).customer_master, "customer_type", ascending=True)


def customers_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.value_counts(Tables(spark, data_dir).customer_master, "district_local", ascending=False)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.distinct_categories(Tables(spark, data_dir).invoice_lines)


def sales_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_month_name(Tables(spark, data_dir).invoice_lines)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_share(Tables(spark, data_dir).invoice_lines)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return read_customers(
        spark, table_path(data_dir, "customer_master", t.fmt), table_path(data_dir, "customer_points", t.fmt), t.fmt
    )


# ---------------------------------------------------------------- invoice figures


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_totals(Tables(spark, data_dir).invoice_lines)


def product_invoice_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_invoice_stats(Tables(spark, data_dir).invoice_lines)


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.line_stats(Tables(spark, data_dir).invoice_lines)


def median_invoice_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.median_invoice_amount(Tables(spark, data_dir).invoice_lines)


def median_invoice_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.median_invoice_qty(Tables(spark, data_dir).invoice_lines)


# ---------------------------------------------------------------- dashboard sheets


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.total_sales(Tables(spark, data_dir).invoice_lines)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(Tables(spark, data_dir).invoice_lines)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_trend(Tables(spark, data_dir).invoice_lines)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_mix(Tables(spark, data_dir).invoice_lines)


def monthly_category_sales(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    return sales.monthly_category_sales(Tables(spark, data_dir).invoice_lines, year)


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_month_matrix(Tables(spark, data_dir).invoice_lines)


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_table(Tables(spark, data_dir).invoice_lines)


def region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.region_table(_facts(Tables(spark, data_dir)))


def sales_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_drill_down(_facts(Tables(spark, data_dir)))


def province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.province_map(_facts(t), t.customer_master)


def province_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.province_tiers(_facts(Tables(spark, data_dir)))


def dc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.dc_ranking(_facts(Tables(spark, data_dir)))


def dc_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.dc_by_district(_facts(t), t.invoice_lines)


def top_dcs_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_dcs_by_amount(_facts(Tables(spark, data_dir)), 3)


def top_dcs_by_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.top_dcs_by_qty(_facts(t), t.invoice_lines, 3)


def filtered_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mix under the shared filters: April-June 2022 and DCs D100 to D499."""
    facts = _facts(Tables(spark, data_dir))
    kept = prep.filter_range(prep.filter_dates(facts, "2022-04-01", "2022-06-30"), "dc_code", *DC_RANGE)
    agg = kept.groupBy("category").agg(F.sum("net_amount").alias("net_amount"))
    return prep.percent_of_total(agg, "net_amount", prep.scalar_total(kept, "net_amount"))


def top_dc_sales_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_dc_sales_filtered(_facts(Tables(spark, data_dir)), "2022-05-01", "2022-05-31", 3)


# ---------------------------------------------------------------- loads


def load_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered lines with the fixed schema and store them as a typed table."""
    return replace_table(Tables(spark, data_dir).invoice_lines, os.path.join(export_root(spark), "invoice_lines_table"))


def sales_intake_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Replace the table of clean sales, which every report can sum, by tonight's extract in ``fmt``."""
    t = Tables(spark, data_dir, fmt)
    return replace_table(clean_sales(t.invoice_lines, t.customer_master), os.path.join(out_dir or export_root(spark), "sales"))


def load_visit_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).visit_plans


# ---------------------------------------------------------------- approximate figures


def approx_distinct_customers_by_dc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying customers per DC from a HyperLogLog++ sketch (1% relative error)."""
    facts = _facts(Tables(spark, data_dir))
    return (
        facts.where(F.col("dc_code").isNotNull())
        .groupBy("dc_code")
        .agg(F.approx_count_distinct("customer_code", 0.01).cast("double").alias("approx_customers"))
    )


def approx_invoice_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of invoice value per DC from a quantile sketch.

    The sketch's rank error is at most ``n / 10000`` per centre; an invoice
    counts in every centre that has one of its lines.
    """
    t = Tables(spark, data_dir)
    facts = _facts(t)
    totals = sales.invoice_totals(t.invoice_lines).select("invoice_id", F.col("net_amount").alias("total"))
    per_dc = (
        facts.where(F.col("dc_code").isNotNull()).select("dc_code", "invoice_id").distinct()
        .join(totals, "invoice_id")
        .where(F.col("total").isNotNull())
    )
    q = F.percentile_approx(F.col("total").cast("double"), F.array(F.lit(0.5), F.lit(0.9)), 10000)
    return per_dc.groupBy("dc_code").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q")).select(
        "dc_code", "invoices", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90")
    )


# ---------------------------------------------------------------- jobs


def profiling_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the three source tables, write each section, return them as one long report.

    Sections: column types, numeric summaries, customers per type and per
    district, distinct categories, sales per month name and per category.
    Report rows are ``(section, item, detail, number)``.
    """
    t = Tables(spark, data_dir)
    tables = {"invoice_lines": t.invoice_lines, "customer_master": t.customer_master, "visit_plans": t.visit_plans}
    types = spark.createDataFrame(
        [(name, c, dtype) for name, df in tables.items() for c, dtype in df.dtypes],
        "table_name string, column_name string, data_type string",
    )
    sections = {
        "column_types": types,
        "numeric_summary": sales.column_profile(tables),
        "customers_per_type": sales.value_counts(t.customer_master, "customer_type", ascending=True),
        "customers_per_district": sales.value_counts(t.customer_master, "district_local", ascending=False),
        "distinct_categories": sales.distinct_categories(t.invoice_lines),
        "sales_by_month_name": sales.sales_by_month_name(t.invoice_lines),
        "category_share": sales.category_share(t.invoice_lines),
    }
    with new_version(spark, os.path.join(out_dir or export_root(spark), "profile")) as out:
        for name, df in sections.items():
            df.write.parquet(os.path.join(out, name))
    read = {name: spark.read.parquet(os.path.join(out, name)) for name in sections}
    s = F.col

    def rows(name: str, item, detail, number) -> DataFrame:
        return read[name].select(
            F.lit(name).alias("section"), item.cast("string").alias("item"),
            detail.cast("string").alias("detail"), number.cast("double").alias("number"),
        )

    report = [
        rows("column_types", F.concat_ws(".", s("table_name"), s("column_name")), s("data_type"), F.lit(None)),
        rows("customers_per_type", s("customer_type"), F.lit(None), s("customers")),
        rows("customers_per_district", s("district_local"), F.lit(None), s("customers")),
        rows("distinct_categories", s("value"), s("level"), F.lit(None)),
        rows("sales_by_month_name", s("month_name"), F.lit(None), s("net_amount")),
        rows("category_share", s("category"), s("percent"), s("net_amount")),
    ]
    summary = read["numeric_summary"]
    for stat in ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]:
        report.append(
            summary.select(
                F.lit("numeric_summary").alias("section"),
                F.concat_ws(".", s("table_name"), s("column_name")).alias("item"),
                F.lit(stat).alias("detail"),
                s(stat).cast("double").alias("number"),
            )
        )
    out_df = report[0]
    for part in report[1:]:
        out_df = out_df.unionByName(part)
    return out_df


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DASHBOARD_START,
    end: str = DASHBOARD_END,
    dc_range: tuple[str, str] | None = None,
) -> DataFrame:
    """Recompute every sales and rules sheet under one set of shared filters.

    The shared filters (date range, optional DC code range) restrict the
    facts and the products recommended; invoice totals and top-N sets are taken
    over all sales first, as the dashboards apply them before ordinary filters,
    and rules hold for all sales.  The facts are joined once and kept as a table
    in the shared folder.  Each sheet is written as a Parquet table, and all of them
    replace the previous ones at once; the result lists the sheets with their row counts.
    """
    t = Tables(spark, data_dir)
    joined = run_folder(spark, "sales-facts")
    _facts(t).write.parquet(joined)
    all_facts = spark.read.parquet(joined)
    # one row per invoice gives the sheets the same whole totals as its lines
    lines = stored(sales.invoice_totals(t.invoice_lines).select("invoice_id", "net_amount", "qty"), "invoice-totals")
    facts = prep.filter_dates(all_facts, start, end)
    if dc_range:
        facts = prep.filter_range(facts, "dc_code", *dc_range)
    top = sales.top_dcs_by_amount(all_facts, 3).select("rank", "dc_code")
    sheets = {
        "total_sales": sales.total_sales(facts),
        "median_invoice_amount": sales.median_invoice_amount(facts, lines),
        "median_invoice_qty": sales.median_invoice_qty(facts, lines),
        "monthly_sales": sales.monthly_sales(facts),
        "sales_trend": sales.sales_trend(facts),
        "category_mix": sales.category_mix(facts),
        "monthly_category_sales": reduce(
            DataFrame.unionByName,
            [sales.monthly_category_sales(facts, year) for year in range(int(start[:4]), int(end[:4]) + 1)],
        ),
        "category_month_matrix": sales.category_month_matrix(facts),
        "product_table": sales.product_table(facts, lines),
        "region_table": sales.region_table(facts, lines),
        "province_map": sales.province_map(facts, t.customer_master),
        "province_tiers": sales.province_tiers(facts),
        "dc_ranking": sales.dc_ranking(facts),
        "dc_by_district": sales.dc_by_district(facts, lines),
        "top_dcs_by_amount": top.join(sales.dc_totals(facts), "dc_code", "left"),
        "top_dcs_by_qty": sales.top_dc_units_filtered(all_facts, facts, lines, 3),
        "recommendations": recommend.recommendations(spark, data_dir).join(facts.select("product_code"), "product_code", "left_semi"),
        "rule_pairs": rules.rule_pairs(spark, data_dir),
    }
    written = []
    with new_version(spark, os.path.join(out_dir or export_root(spark), "dashboards")) as out:
        for name, df in sheets.items():
            path = os.path.join(out, name)
            df.write.parquet(path)
            written.append(spark.read.parquet(path).select(F.lit(name).alias("sheet"), F.count(F.lit(1)).alias("rows")))
    index = written[0]
    for part in written[1:]:
        index = index.unionByName(part)
    return index


def visit_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned calls kept and calls that led to a sale, per salesman and week.

    ``planned`` counts rows with a plan, ``made`` calls made (planned or
    not, the ``visit_call`` flag), ``kept`` planned calls made, ``effective`` calls that sold;
    ``strike_rate`` is effective over made and ``plan_kept`` kept over
    planned, null when the base is 0.  Minutes are summed over made calls.
    """
    visits = Tables(spark, data_dir).visit_plans
    agg = visits.groupBy("salesman_code", "period_time").agg(
        F.sum("plan").alias("planned"),
        F.sum("visit_call").alias("made"),
        F.sum("call_plan").alias("kept"),
        F.sum("effective_call").alias("effective"),
        F.sum("visit_minute").alias("minutes"),
    )
    return agg.select(
        "salesman_code", "period_time", "planned", "made", "kept", "effective", "minutes",
        F.try_divide(F.col("effective").cast("double"), F.col("made").cast("double")).alias("strike_rate"),
        F.try_divide(F.col("kept").cast("double"), F.col("planned").cast("double")).alias("plan_kept"),
    )
