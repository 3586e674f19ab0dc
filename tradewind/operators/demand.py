"""Weekly demand per distribution centre and product, forecast from earlier weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weeks forecast at a time.
BLOCK = 4
#: What a week counts for against the week after it; 1 is the plain mean.
DECAYS = (1.0, 0.95, 0.9)


def full_weeks(first: dt.date, last: dt.date) -> tuple[dt.date, int]:
    """Monday of the first week that lies wholly in ``first`` to ``last``, and how many do."""
    monday = first + dt.timedelta(days=-first.weekday() % 7)
    return monday, max(0, ((last - monday).days + 1) // 7)


def _quantity(week: int | Column) -> Column:
    return F.aggregate(F.filter("weeks", lambda w: w["week"] == week), F.lit(0.0), lambda total, w: total + w["qty"])


def _expected(start: int, decay: float) -> Column:
    """Weighted mean of the full weeks before ``start``, those without sales included."""
    before = F.filter("weeks", lambda w: (w["week"] >= 0) & (w["week"] < start))
    total = F.aggregate(before, F.lit(0.0), lambda total, w: total + w["qty"] * F.pow(F.lit(decay), start - 1 - w["week"]))
    return F.greatest(total / sum(decay**age for age in range(start)), F.lit(0.0))


def _sold_before(start: int) -> Column:
    return F.exists("weeks", lambda w: w["week"] < start)


def _best_decay(pairs: DataFrame, start: int) -> float:
    """The decay that would have forecast the block before ``start`` best; the plain mean without enough weeks."""
    tested = start - BLOCK
    if tested < BLOCK:
        return DECAYS[0]
    errors = [
        F.sum(sum((_quantity(week) - F.col(f"by_{i}")) ** 2 for week in range(tested, start))).alias(f"error_{i}")
        for i in range(len(DECAYS))
    ]
    expected = [_expected(tested, decay).alias(f"by_{i}") for i, decay in enumerate(DECAYS)]
    found = pairs.where(_sold_before(tested)).select("weeks", *expected).agg(*errors).first()
    return min(zip((round(e or 0.0, 3) for e in found), range(len(DECAYS)), DECAYS))[2]


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Weekly units per centre and product for the four weeks after the last full one, and for the last four.

    ``sales`` has ``dc_code``, ``product_code``, ``invoice_date`` and ``qty``.  Every block
    of weeks is forecast from earlier ones only, for the pairs sold before it, so the
    last four weeks' ``actual`` shows how far forecasts can be trusted.  ``actual`` is null
    in weeks to come.  No rows with fewer than five full weeks.
    """
    sales = sales.where("dc_code is not null and product_code is not null and invoice_date is not null")
    span = sales.agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")).first()
    monday, count = full_weeks(span["first"], span["last"]) if span["first"] else (dt.date(1970, 1, 5), 0)
    week = F.floor(F.date_diff("invoice_date", F.lit(monday)) / 7).cast("int")
    # decimals add up to the same sum in any order
    quantity = F.coalesce(F.sum(F.col("qty").cast("decimal(28,9)")), F.lit(0)).cast("double")
    weekly = sales.groupBy("dc_code", "product_code", week.alias("week")).agg(quantity.alias("qty"))
    pairs = weekly.groupBy("dc_code", "product_code").agg(F.array_sort(F.collect_list(F.struct("week", "qty"))).alias("weeks"))
    if count <= BLOCK:
        pairs, count = pairs.limit(0), BLOCK + 1
    else:
        pairs = pairs.persist()

    def block(start: int, actual: Column) -> DataFrame:
        forecast = _expected(start, _best_decay(pairs, start))
        rows = pairs.where(_sold_before(start)).withColumn("forecast", forecast)
        rows = rows.withColumn("number", F.explode(F.sequence(F.lit(start), F.lit(start + BLOCK - 1))))
        return rows.select("dc_code", "product_code", F.date_add(F.lit(monday), F.col("number") * 7).alias("week"), actual.alias("actual"), "forecast")

    return block(count - BLOCK, _quantity(F.col("number"))).union(block(count, F.lit(None).cast("double")))
