"""Preparation: derived columns, first-row selection, filters and joins.

These are the building blocks every report and miner starts from.  Codes
always compare exactly as stored: a trailing space makes a different
customer, and a null key never matches in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.session import key_list, tasks_for

# Customer attributes each sales line takes from the customer master.
FACT_ATTRIBUTES = ["dc_code", "salesman_code", "region", "province", "district"]


def revenue_col() -> Column:
    """Line revenue ``unit_price * qty - discount`` as a double; null if any operand is."""
    return F.col("unit_price") * F.col("qty") - F.col("discount").cast("double")


def revenue_sum() -> Column:
    """Total line revenue, the same in any row order: each line is a decimal before it is added."""
    return F.sum(revenue_col().cast("decimal(28,6)"))


def with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", revenue_col())


def located_customers(points: DataFrame) -> DataFrame:
    """Customers with both coordinates; (0, 0) is kept as a real location."""
    return points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def first_rows(df: DataFrame, keys: Sequence[str], order_by: str = "line_id", last: bool = False) -> DataFrame:
    """One row per ``keys`` group: the row with the lowest (or highest) ``order_by``.

    Null keys form their own groups.  ``min_by`` over a struct is a partial
    aggregate, so a hot key is reduced map-side before the shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(pick(packed, F.col(order_by)).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def each_line_once(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows that share one are copies.

    Few lines are delivered twice.  Only these are shuffled; the others stay where they are.
    """
    counts = lines.groupBy("line_id").agg(F.count("*").alias("copies"))
    repeated = key_list(counts.where("copies > 1").select(F.col("line_id").alias("repeated_id")), "repeated-lines")
    same = F.col("line_id").eqNullSafe(F.col("repeated_id"))
    return lines.join(repeated, same, "left_anti").unionByName(lines.join(repeated, same, "left_semi").dropDuplicates(["line_id"]))


def first_purchase_lines(lines: DataFrame) -> DataFrame:
    """The lowest-``line_id`` line of each (customer, product) pair.

    There are nearly as many pairs as lines, so the lines are dealt to as many tasks as they need.
    """
    pair = ["customer_code", "product_code"]
    return first_rows(lines.repartition(tasks_for(lines), *pair), pair)


def unique_customers(master: DataFrame) -> DataFrame:
    """One row per customer code, the first listed (lowest ``line_id``) winning."""
    return first_rows(master, ["customer_code"])


def product_dimension(lines: DataFrame) -> DataFrame:
    """Name and both category levels per product, from its highest-``line_id`` line.

    Products have few different attributes, so lines are first reduced to these by
    hashing; ``max_by`` over all lines would sort them.
    """
    names = ["product_name", "category", "subcategory"]
    return (
        lines.where(F.col("product_code").isNotNull())
        .groupBy("product_code", *names)
        .agg(F.max("line_id").alias("line_id"))
        .groupBy("product_code")
        .agg(F.max_by(F.struct(*names), F.col("line_id")).alias("_a"))
        .select("product_code", "_a.product_name", "_a.category", "_a.subcategory")
    )


def sales_facts(lines: DataFrame, master: DataFrame, line_columns: Sequence[str] | None = None) -> DataFrame:
    """Every line with its customer's DC, salesman and geography, lines never multiplied.

    The customer side is first reduced to one row per code, so the left join
    keeps exactly one output row per line.  Adaptive execution broadcasts it
    when it is under the broadcast threshold and sort-merge joins it (with
    skew splitting for heavy buyers) when it is not.
    """
    cols = list(line_columns or [
        "line_id", "invoice_id", "invoice_date", "customer_code", "product_code", "qty",
        "net_amount", "product_name", "category", "subcategory",
    ])
    customers = unique_customers(master.select("line_id", "customer_code", *FACT_ATTRIBUTES)).select(
        "customer_code", *FACT_ATTRIBUTES
    )
    return lines.select(*cols).join(customers, "customer_code", "left").select(*cols, *FACT_ATTRIBUTES)


def filter_dates(df: DataFrame, start: str, end: str, col: str = "invoice_date") -> DataFrame:
    """Rows dated ``start`` to ``end``, both inclusive; null dates drop."""
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_year(df: DataFrame, year: int, col: str = "invoice_date") -> DataFrame:
    """Rows of one calendar year, as a date range that the Parquet scan can skip by."""
    return filter_dates(df, f"{year:04d}-01-01", f"{year:04d}-12-31", col)


def filter_members(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``values``; a ``None`` in the list selects nulls."""
    values = list(values)
    listed = [v for v in values if v is not None]
    cond = F.col(col).isin(listed) if listed else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (binary order for text); nulls drop."""
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def cross_filter(df: DataFrame, selection: DataFrame, on: dict[str, Column]) -> DataFrame:
    """Rows matching one of the selected tuples, null matching null.

    ``on`` maps ``selection`` columns to expressions over ``df``.  Spark
    broadcasts the selection only while it is under the broadcast threshold.
    """
    keyed = df.select("*", *[expr.alias(f"_sel_{name}") for name, expr in on.items()])
    cond = F.lit(True)
    for name in on:
        cond = cond & keyed[f"_sel_{name}"].eqNullSafe(selection[name])
    return keyed.join(selection, cond, "left_semi").select(*df.columns)


def selection_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small selection table from driver-side tuples."""
    return spark.createDataFrame(list(rows), schema)


def customer_purchases(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Route-planning customers joined to their lines; customers without lines drop."""
    return points.select("customer_code", "salesman_code", "latitude", "longitude").join(
        lines.select("customer_code", "line_id", "invoice_id", "product_code", "qty"), "customer_code", "inner"
    )


def customer_visits(master: DataFrame, visits: DataFrame) -> DataFrame:
    """Customers related to their planned calls on customer and salesman."""
    m = master.select(
        F.col("line_id").alias("customer_line_id"), "customer_code", "salesman_code", "dc_code"
    )
    v = visits.select(
        F.col("customer_code").alias("_vc"),
        F.col("salesman_code").alias("_vs"),
        F.col("line_id").alias("visit_line_id"),
        "date_plan",
        "visit_call",
        "effective_call",
    )
    joined = m.join(v, (m.customer_code == v._vc) & (m.salesman_code == v._vs), "left")
    return joined.select(
        "customer_line_id", "customer_code", "salesman_code", "dc_code",
        "visit_line_id", "date_plan", "visit_call", "effective_call",
    )


def percent_of_total(df: DataFrame, measure: str, total: Column, alias: str = "percent") -> DataFrame:
    """``100 * measure / total`` as a double; ``total`` is usually a scalar subquery."""
    return df.withColumn(
        alias, F.try_divide(F.col(measure).cast("double") * F.lit(100.0), total.cast("double"))
    )


def scalar_total(df: DataFrame, measure: str) -> Column:
    """The sum of ``measure`` over ``df`` as a scalar subquery, computed once."""
    return df.select(F.sum(measure)).scalar()


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None = None, alias: str = "rank") -> DataFrame:
    """Number rows from 1 within each ``keys`` group by ``order``; keep the first ``k`` when given.

    ``order`` should be a total order (end with a unique column) so ties are
    broken the same way on every run.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(alias, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(alias) <= k) if k is not None else ranked


def sort_by_members(df: DataFrame, col: str, members: Sequence) -> DataFrame:
    """Order rows by an explicit member list; values not listed come last, by value."""
    position = F.array_position(F.array(*[F.lit(m) for m in members]), F.col(col))
    return df.orderBy(F.when(position > 0, position).otherwise(F.lit(len(members) + 1)), F.col(col))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append results with the same columns, matched by name."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
