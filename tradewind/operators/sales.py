"""Sales reporting: totals, shares, trends, subtotals, medians and rankings.

The dashboards' measure is always summed net amount (decimal, so sums never
depend on row order).  Invoice-level figures (an invoice's total value and
units) are computed once over all lines of the invoice, whatever the report's
grouping, and an invoice counts once in every group that holds any of its
lines; medians are exact (see ``tradewind.functions.stats``).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.columns import month_name
from tradewind.functions.stats import exact_quantiles, join_null_safe
from tradewind.operators.prep import filter_year, percent_of_total, scalar_total, unique_customers
from tradewind.session import stored, tasks_for


# ---------------------------------------------------------------- totals


def total_sales(lines: DataFrame) -> DataFrame:
    return lines.agg(F.sum("net_amount").alias("net_amount"))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Net amount, units and line count of every invoice."""
    return lines.groupBy("invoice_id").agg(
        F.sum("net_amount").alias("net_amount"),
        F.sum("qty").alias("qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def _whole_invoices(lines: DataFrame, all_lines: DataFrame | None) -> DataFrame:
    """Totals of the invoices in ``lines``, over their lines in ``all_lines`` where given."""
    if all_lines is None:
        return invoice_totals(lines)
    return invoice_totals(all_lines).join(lines.select("invoice_id"), "invoice_id", "left_semi")


def median_invoice_amount(lines: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    return exact_quantiles(_whole_invoices(lines, all_lines), [], {"median_amount": ("net_amount", 0.5)})


def median_invoice_qty(lines: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    return exact_quantiles(_whole_invoices(lines, all_lines), [], {"median_qty": ("qty", 0.5)})


def _with_medians(base: DataFrame, source: DataFrame, keys: Sequence[str], medians: dict[str, str]) -> DataFrame:
    """Left-join exact medians of ``source`` columns (``alias -> column``) onto ``base``."""
    if not medians:
        return base
    found = exact_quantiles(source, keys, {alias: (column, 0.5) for alias, column in medians.items()})
    return join_null_safe(base, found, keys, "left")


def invoice_stats(groups: DataFrame, keys: Sequence[str], lines: DataFrame, medians: dict[str, str]) -> DataFrame:
    """Sums and exact medians of whole-invoice totals per group.

    ``groups`` holds ``keys`` plus ``invoice_id`` for every line of a group;
    each invoice is reduced to one row per group before totals are joined, so
    it counts once however many lines it has there.
    """
    keys = list(keys)
    totals = invoice_totals(lines).select(
        "invoice_id", F.col("net_amount").alias("inv_amount"), F.col("qty").alias("inv_qty")
    )
    per_invoice = groups.select(*keys, "invoice_id").distinct().join(totals, "invoice_id", "inner")
    base = per_invoice.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("inv_qty").alias("qty_sum"),
        F.avg("inv_qty").alias("qty_mean"),
        F.sum("inv_amount").cast("decimal(28,4)").alias("amount_sum"),
    )
    return _with_medians(base, per_invoice, keys, medians)


def product_invoice_stats(lines: DataFrame) -> DataFrame:
    """Per product: whole-invoice totals of the invoices containing it."""
    groups = lines.where(F.col("product_code").isNotNull()).select("product_code", "invoice_id")
    stats = invoice_stats(
        groups, ["product_code"], lines, {"qty_median": "inv_qty", "amount_median": "inv_amount"}
    )
    return stats.select(
        "product_code", "invoices", "qty_sum", "qty_mean", "qty_median", "amount_sum", "amount_median"
    )


def line_stats(lines: DataFrame) -> DataFrame:
    """Per category: distinct invoices, total and median line qty, median line amount."""
    base = lines.groupBy("category").agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("qty").alias("total_qty"),
    )
    out = _with_medians(base, lines, ["category"], {"median_qty": "qty", "median_net_amount": "net_amount"})
    return out.select("category", "invoices", "total_qty", "median_qty", "median_net_amount")


# ---------------------------------------------------------------- shares


def category_mix(lines: DataFrame) -> DataFrame:
    """Net amount and percent of all sales per category, the null category a row of its own."""
    agg = lines.groupBy("category").agg(F.sum("net_amount").alias("net_amount"))
    out = percent_of_total(agg, "net_amount", scalar_total(lines, "net_amount"))
    return out.orderBy(F.col("net_amount").desc(), F.col("category").asc_nulls_last())


def category_share(lines: DataFrame) -> DataFrame:
    """Like ``category_mix`` but uncategorised sales get no row while counting in the total."""
    agg = lines.groupBy("category").agg(F.sum("net_amount").alias("net_amount"))
    out = percent_of_total(agg, "net_amount", scalar_total(lines, "net_amount"))
    return out.where(F.col("category").isNotNull()).orderBy(F.col("net_amount").desc(), F.col("category"))


def sales_by_month_name(lines: DataFrame) -> DataFrame:
    """Net amount per English month name, years merged."""
    return (
        lines.where(F.col("invoice_date").isNotNull())
        .groupBy(month_name("invoice_date").alias("month_name"))
        .agg(F.sum("net_amount").alias("net_amount"))
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("invoice_date").isNotNull())
        .groupBy(F.trunc("invoice_date", "month").alias("month"))
        .agg(F.sum("net_amount").alias("net_amount"))
        .orderBy("month")
    )


def sales_trend(lines: DataFrame) -> DataFrame:
    """Ordinary least-squares line through the monthly points (x in days since 1970)."""
    pts = monthly_sales(lines).select(
        F.unix_date("month").cast("double").alias("x"), F.col("net_amount").cast("double").alias("y")
    )
    enough = F.count(F.lit(1)) >= 2
    return pts.agg(
        F.count(F.lit(1)).alias("points"),
        F.when(enough, F.regr_slope("y", "x")).alias("slope"),
        F.when(enough, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(enough & (F.var_pop("y") > 0), F.regr_r2("y", "x")).alias("r2"),
    )


def monthly_category_sales(lines: DataFrame, year: int) -> DataFrame:
    """Year x month x category amounts plus one total row per month."""
    dated = filter_year(lines, year).select(
        F.month("invoice_date").alias("month"), "category", "net_amount"
    )
    agg = dated.groupingSets([["month", "category"], ["month"]], "month", "category").agg(
        F.sum("net_amount").alias("net_amount"), F.grouping("category").alias("_gc")
    )
    return agg.select(
        F.lit(year).alias("year"),
        F.col("month").cast("int").alias("month"),
        "category",
        (F.col("_gc") == 1).alias("is_total"),
        "net_amount",
    )


def category_month_pivot(lines: DataFrame) -> DataFrame:
    """The wide form of the category x month matrix: one column per month 1-12 plus a row total."""
    dated = lines.where(F.col("invoice_date").isNotNull()).select(
        "category", F.month("invoice_date").alias("month"), "net_amount"
    )
    wide = dated.groupBy("category").pivot("month", list(range(1, 13))).agg(F.sum("net_amount"))
    totals = dated.groupBy("category").agg(F.sum("net_amount").alias("total"))
    return wide.join(totals, wide["category"].eqNullSafe(totals["category"])).drop(totals["category"])


def category_month_matrix(lines: DataFrame) -> DataFrame:
    """Category x month-of-year cells with category, month and grand totals."""
    dated = lines.where(F.col("invoice_date").isNotNull()).select(
        "category", F.month("invoice_date").alias("month"), "net_amount"
    )
    agg = dated.groupingSets(
        [["category", "month"], ["category"], ["month"], []], "category", "month"
    ).agg(F.sum("net_amount").alias("net_amount"), F.grouping_id("category", "month").alias("_g"))
    cell_type = (
        F.when(F.col("_g") == 0, "cell")
        .when(F.col("_g") == 1, "category_total")
        .when(F.col("_g") == 2, "month_total")
        .otherwise("grand_total")
    )
    return agg.select(
        "category",
        F.ceil(F.col("month") / 3).cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        cell_type.alias("cell_type"),
        "net_amount",
    )


# ---------------------------------------------------------------- subtotals


def _levels(df: DataFrame, hierarchy: Sequence[str], level_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Copy every row once per level, nulling the columns a level rolls up.

    Subtotals are then ordinary groups keyed by ``level``, so null members and
    subtotal rows never collide, and per-group medians stay exact.
    """
    levels = F.explode(F.array(*[F.lit(i) for i in range(len(level_sets))])).alias("level")
    expanded = df.select("*", levels)
    cols = []
    for c in hierarchy:
        keep = None
        for i, kept in enumerate(level_sets):
            if c in kept:
                keep = (F.col("level") == i) if keep is None else (keep | (F.col("level") == i))
        cols.append(F.when(keep, F.col(c)).alias(c) if keep is not None else F.lit(None).alias(c))
    return expanded.select(*[c for c in df.columns if c not in hierarchy], *cols, "level")


def drill(facts: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Net amount and line count at each level of ``hierarchy`` with subtotals.

    Level 0 is the full grouping; each further level rolls up one more
    trailing column, ending with the grand total.  ``grouping_id`` tells
    subtotal rows from null members.
    """
    hierarchy = list(hierarchy)
    agg = facts.rollup(*hierarchy).agg(
        F.sum("net_amount").alias("net_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id(*hierarchy).alias("_gid"),
    )
    # rollup grouping ids are 0, 1, 3, 7, ...: the level is the number of set bits.
    level = F.lit(0)
    for i in range(len(hierarchy)):
        level = level + F.when(F.col("_gid").bitwiseAND(1 << i) != 0, 1).otherwise(0)
    return agg.select(*hierarchy, level.cast("int").alias("level"), "net_amount", "lines")


def sales_drill_down(facts: DataFrame) -> DataFrame:
    return drill(facts, ["region", "province", "district"]).select(
        "region", "province", "district", "level", "net_amount", "lines"
    )


def _leveled_table(
    lines: DataFrame,
    hierarchy: Sequence[str],
    level_sets: Sequence[Sequence[str]],
    medians: dict[str, str],
    all_lines: DataFrame | None,
) -> DataFrame:
    keys = ["level", *hierarchy]
    lines = stored(lines.select(*hierarchy, "invoice_id", "net_amount", "qty"), "table-lines")
    # dealt by invoice first, levels and whole-invoice totals need no further shuffle to meet
    dealt = lines.drop("qty").repartition(tasks_for(lines), "invoice_id")
    exp = _levels(dealt, hierarchy, level_sets)
    totals = invoice_totals(lines if all_lines is None else all_lines).select("invoice_id", F.col("qty").alias("inv_qty"))
    per_invoice = exp.groupBy(*keys, "invoice_id").agg(F.sum("net_amount").alias("_net")).join(totals, "invoice_id", "left")
    per_invoice = stored(per_invoice.drop("invoice_id"), "invoice-levels")
    amounts = per_invoice.groupBy(*keys).agg(
        F.sum("_net").cast("decimal(28,4)").alias("net_amount"), F.sum("inv_qty").alias("qty_sum")
    )
    out = _with_medians(amounts, per_invoice, keys, medians)
    return percent_of_total(out, "net_amount", scalar_total(lines, "net_amount"))


def product_table(lines: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    """Category -> product amounts, percent, and whole-invoice quantity sum and median.

    Where ``lines`` are filtered, ``all_lines`` gives the invoices their whole totals.
    """
    t = _leveled_table(
        lines, ["category", "product_code"], [["category", "product_code"], ["category"]],
        {"invoice_qty_median": "inv_qty"}, all_lines,
    )
    return t.select(
        "category", "product_code", F.col("level").cast("int").alias("level"), "net_amount", "percent",
        F.col("qty_sum").alias("invoice_qty_sum"), "invoice_qty_median",
    )


def region_table(facts: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    """Province -> region -> district amounts, percent and median invoice quantity.

    Where ``facts`` are filtered, ``all_lines`` gives the invoices their whole totals.
    """
    h = ["province", "region", "district"]
    t = _leveled_table(facts, h, [h, h[:2], h[:1], []], {"invoice_qty_median": "inv_qty"}, all_lines)
    return t.select(
        "province", "region", "district", F.col("level").cast("int").alias("level"),
        "net_amount", "percent", "invoice_qty_median",
    )


def dc_by_district(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Province, district, DC: amount, invoice medians and sums; DCs ascending by amount."""
    keys = ["province", "district", "dc_code"]
    amounts = facts.groupBy(*keys).agg(F.sum("net_amount").alias("net_amount"))
    stats = invoice_stats(
        facts.select(*keys, "invoice_id"), keys, lines,
        {"invoice_amount_median": "inv_amount", "invoice_qty_median": "inv_qty"},
    )
    out = join_null_safe(amounts, stats, keys, "left")
    w = Window.partitionBy("province", "district").orderBy(
        F.col("net_amount").asc_nulls_first(), F.col("dc_code").asc_nulls_last()
    )
    return out.select(
        *keys, "net_amount", "invoice_amount_median", F.col("qty_sum").alias("invoice_qty_sum"),
        "invoice_qty_median", F.row_number().over(w).cast("int").alias("dc_order"),
    )


# ---------------------------------------------------------------- geography


def province_map(facts: DataFrame, master: DataFrame) -> DataFrame:
    """Amount per province and the mean location of its customers, each at its own grain."""
    amounts = (
        facts.where(F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.sum("net_amount").alias("net_amount"))
    )
    places = (
        unique_customers(master.select("line_id", "customer_code", "province", "latitude", "longitude"))
        .groupBy("province")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
    return amounts.join(places, "province", "left").select("province", "net_amount", "latitude", "longitude")


def best_splits(values: list[float], counts: list[int], most: int) -> list[tuple[float, list[int]]]:
    """Least within-group sum of squares of ascending ``values`` in 1 to ``most`` runs, and where the runs start."""
    total, square, weight = [0.0], [0.0], [0]
    for v, n in zip(values, counts):
        total.append(total[-1] + n * v)
        square.append(square[-1] + n * v * v)
        weight.append(weight[-1] + n)

    def spread(i: int, j: int) -> float:
        return max(0.0, square[j] - square[i] - (total[j] - total[i]) ** 2 / (weight[j] - weight[i]))

    size = len(values)
    best = [(spread(0, j), [0]) for j in range(1, size + 1)]
    found = [best[-1]]
    for k in range(2, most + 1):
        best = [
            min((best[i - 1][0] + spread(i, j), best[i - 1][1] + [i]) for i in range(k - 1, j)) if j >= k else (math.inf, [])
            for j in range(1, size + 1)
        ]
        found.append(best[-1])
    return found


def province_tiers(facts: DataFrame, k: int | None = None, max_k: int = 10) -> DataFrame:
    """Sales tiers of provinces: the best one-dimensional clusters of their summed amounts.

    With ``k`` unset, the number of tiers is the first local maximum of the
    Calinski-Harabasz index over 2..``max_k``; fewer than three provinces are
    one tier.  Tiers are numbered by ascending mean, so more sales never means a
    lower tier.  There are 77 provinces at any data size, so their sums are
    split on the driver, exactly; the order of rows has no influence.
    Provinces without any amount are in the lowest tier.
    """
    amounts = facts.where(F.col("province").isNotNull()).groupBy("province").agg(F.sum("net_amount").alias("net_amount"))
    sums = Counter(r["net_amount"] for r in amounts.collect() if r["net_amount"] is not None)
    ordered, n = sorted(sums), sum(sums.values())
    most = min(k or max_k, len(ordered) if k else min(len(ordered), n - 1))
    starts = [0]
    if ordered and most > 1 and (k or n >= 3):
        centre = float(sum(v * c for v, c in sums.items())) / n  # smaller numbers lose fewer digits
        splits = best_splits([float(v) - centre for v in ordered], [sums[v] for v in ordered], most)
        starts = splits[-1][1]
        if k is None:
            whole, last = splits[0][0], -1.0
            for tiers, (within, at) in enumerate(splits[1:], start=2):
                score = (whole - within) / (tiers - 1) / (within / (n - tiers)) if within > 0 else math.inf
                if score < last:
                    break
                starts, last = at, score
    bounds = F.array(*(F.lit(ordered[i]) for i in starts[1:])) if len(starts) > 1 else None
    tier = F.lit(1) if bounds is None else F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col("net_amount"))), F.lit(0)) + 1
    return amounts.select("province", "net_amount", tier.cast("int").alias("tier"), F.lit(len(starts)).cast("int").alias("tiers"))


# ---------------------------------------------------------------- rankings


def dc_totals(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("dc_code").isNotNull())
        .groupBy("dc_code")
        .agg(F.sum("net_amount").alias("net_amount"))
    )


def dc_ranking(facts: DataFrame) -> DataFrame:
    """Amount per (DC, salesman) with the DC's total and its dense rank."""
    pairs = facts.groupBy("dc_code", "salesman_code").agg(F.sum("net_amount").alias("net_amount"))
    centres = facts.groupBy("dc_code").agg(F.sum("net_amount").alias("dc_total"))
    # One row per DC: a small, fixed dimension, so a global rank is cheap.
    ranked = centres.withColumn(
        "dc_rank", F.dense_rank().over(Window.orderBy(F.col("dc_total").desc_nulls_last())).cast("int")
    )
    return join_null_safe(pairs, ranked, ["dc_code"], "left").select(
        "dc_code", "salesman_code", "net_amount", "dc_total", "dc_rank"
    )


def top_n(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """The ``n`` highest rows by ``measure``, ties by ``key``, ranked from 1."""
    top = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, measure)


def top_dcs_by_amount(facts: DataFrame, n: int = 3) -> DataFrame:
    return top_n(dc_totals(facts), "net_amount", "dc_code", n)


def top_dcs_by_qty(facts: DataFrame, lines: DataFrame, n: int = 3) -> DataFrame:
    """DCs whose invoices carry the most units, each invoice once per DC."""
    groups = facts.where(F.col("dc_code").isNotNull()).select("dc_code", "invoice_id")
    stats = invoice_stats(groups, ["dc_code"], lines, {})
    return top_n(stats.select("dc_code", F.col("qty_sum").alias("invoice_qty")), "invoice_qty", "dc_code", n)


def top_dc_units_filtered(all_facts: DataFrame, facts: DataFrame, lines: DataFrame, n: int = 3) -> DataFrame:
    """Top centres by units chosen over ``all_facts``, then shown with the units of the invoices in ``facts``."""
    chosen = top_dcs_by_qty(all_facts, lines, n).select("rank", "dc_code")
    shown = invoice_stats(facts.select("dc_code", "invoice_id"), ["dc_code"], lines, {})
    return chosen.join(shown, "dc_code", "left").select("rank", "dc_code", F.coalesce("qty_sum", F.lit(0.0)).alias("invoice_qty"))


def top_dc_sales_filtered(facts: DataFrame, start: str, end: str, n: int = 3) -> DataFrame:
    """Top centres chosen over all facts, then shown with amounts inside a date filter."""
    chosen = top_dcs_by_amount(facts, n).select("rank", "dc_code")
    window = (
        facts.where(F.col("invoice_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy("dc_code")
        .agg(F.sum("net_amount").alias("net_amount"))
    )
    return chosen.join(window, "dc_code", "left").select(
        "rank", "dc_code", F.coalesce("net_amount", F.lit(0).cast("decimal(28,4)")).alias("net_amount")
    )


# ---------------------------------------------------------------- profiling


def column_profile(tables: dict[str, DataFrame], exclude: Sequence[str] = ("line_id",)) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column.

    Each table is aggregated as it is, all columns at once, and only the one
    row of results is turned into a row per column.  Quartiles are exact with
    linear interpolation.
    """
    measures = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    profiles = []
    for name, df in tables.items():
        numeric = [
            (c, t) for c, t in df.dtypes
            if c not in exclude and (t in ("bigint", "int", "double", "float", "smallint") or t.startswith("decimal"))
        ]
        if not numeric:
            continue
        simple = df.agg(*[
            measure(F.col(c).cast("double")).alias(f"{c}.{m}") for c, _ in numeric for m, measure in measures.items()
        ])
        ranked = exact_quantiles(df, [], {f"{c}.{q}": (c, p) for c, _ in numeric for q, p in quartiles.items()})
        both = simple.withColumn("_q", ranked.select(F.struct("*")).scalar())
        rows = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                *[F.col(f"`{c}.{m}`").alias(m) for m in measures],
                *[F.col("_q").getField(f"{c}.{q}").alias(q) for q in quartiles],
            )
            for c, t in numeric
        ]
        profiles.append(both.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, profiles).select(
        "table_name", "column_name", "data_type", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def value_counts(df: DataFrame, col: str, ascending: bool, alias: str = "customers") -> DataFrame:
    """Rows per non-null value of ``col``; ordered by count, then value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(alias))
    order = F.col(alias).asc() if ascending else F.col(alias).desc()
    return counts.orderBy(order, F.col(col))


def distinct_categories(lines: DataFrame) -> DataFrame:
    """Distinct values of both category levels, null included once per level."""
    cat = lines.select(F.lit("category").alias("level"), F.col("category").alias("value")).distinct()
    sub = lines.select(F.lit("subcategory").alias("level"), F.col("subcategory").alias("value")).distinct()
    return cat.unionByName(sub)


def preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in file order (lowest ``line_id``)."""
    return lines.orderBy("line_id").limit(n)
