"""A salesman's planned days: the order of the stops, and what to load on the van."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import tasks_for

#: A route is left as it is once no reversed run of stops shortens it by more, in degrees.
TOLERANCE = 1e-7
#: Reversals compared at once.
TASK_GAINS = 1_000_000
#: Stops whose products are summed in one task.
TASK_STOPS = 10_000
DAY = ["salesman_code", "date_plan"]


def planned_stops(visits: DataFrame) -> DataFrame:
    """Each customer planned for a salesman's day, once."""
    return visits.where("plan = 1").select(*DAY, "customer_code").distinct()


# ---------------------------------------------------------------- routes


def _legs(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    gap = points - others
    return np.hypot(gap[..., 0], gap[..., 1])


def _gains(path: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What reversing the stops from each of ``starts`` to every later one saves."""
    own, before = path[starts], path[starts - 1]
    # reversing i..j swaps the legs into i and out of j; the path's ends have just one
    gain = np.zeros((len(starts), len(path)))
    gain[:, :-1] += _legs(path[:-1], path[1:]) - _legs(path[1:], own[:, None])
    into = _legs(own, before)[:, None] - _legs(path, before[:, None])
    gain += np.where(starts[:, None] > 0, into, 0.0)
    return np.where(np.arange(len(path)) < starts[:, None], -np.inf, gain)


def short_path(points: np.ndarray) -> np.ndarray:
    """Order of ``points`` (n x 2) along a short open path.

    Starts at the first point and goes to the nearest one left (ties: the earliest).
    Then runs of stops are reversed for as long as that shortens the path.  Memory
    grows with n, time with its square.
    """
    left, order = np.arange(len(points)), []
    at = 0
    while len(left):
        order.append(left[at])
        left = np.delete(left, at)
        at = int(np.argmin(_legs(points[left], points[order[-1]]))) if len(left) else 0
    order = np.array(order, dtype=int)
    shortened = len(order) > 2
    while shortened:
        shortened = False
        i = 0
        while i < len(order) - 1:
            starts = np.arange(i, min(i + max(1, TASK_GAINS // len(order)), len(order) - 1))
            gain = _gains(points[order], starts)
            better = np.flatnonzero(gain.max(axis=1) > TOLERANCE)
            i = int(starts[-1]) + 1
            if len(better):
                i, best = int(starts[better[0]]), int(np.argmax(gain[better[0]]))
                order[i : best + 1] = order[i : best + 1][::-1]
                shortened, i = True, i + 1
    return order


def _sheets(stops: pd.DataFrame) -> pd.DataFrame:
    """Every day of ``stops`` in driving order."""
    stops = stops.sort_values(["date_plan", "customer_code"], ignore_index=True)
    points = stops[["latitude", "longitude"]].to_numpy(float)
    located = ~np.isnan(points).any(axis=1)
    first = np.flatnonzero(np.diff(pd.factorize(stops["date_plan"], use_na_sentinel=False)[0], prepend=-1))
    order, lengths = [], []
    for day in np.split(np.arange(len(stops)), first[1:]):
        way = day[located[day]]
        way = way[short_path(points[way])]
        order += [way, day[~located[day]]]
        lengths.append(float(_legs(points[way[1:]], points[way[:-1]]).sum()))
    size = np.diff(first, append=len(stops))
    place = np.arange(len(stops)) - np.repeat(first, size)
    return stops.iloc[np.concatenate(order)].assign(sequence_id=place.astype(np.int32), route_length=np.repeat(lengths, size))


def daily_routes(stops: DataFrame, points: DataFrame) -> DataFrame:
    """The driving order of every salesman's day, with the length of its path in degrees.

    ``points`` has one row per ``customer_code``.  Customers without a location come
    last, by code.  One task orders a salesman's month day by day; a day holds as many
    stops as a salesman is given for it.
    """
    located = stops.join(points.select("customer_code", "latitude", "longitude"), "customer_code", "left")
    columns = "salesman_code string, date_plan date, sequence_id int, customer_code string, latitude double, longitude double, route_length double"
    names = [c.split()[0] for c in columns.split(", ")]
    month = F.trunc("date_plan", "month")
    return located.groupBy("salesman_code", month).applyInPandas(lambda stops: _sheets(stops)[names], columns)


# ---------------------------------------------------------------- van loads


def van_loads(stops: DataFrame, sales: DataFrame) -> DataFrame:
    """Units of each product that the customers of a salesman's day usually buy.

    A customer's usual quantity is what it bought before the day, over its purchase
    days till then; nothing if returns outweigh purchases.  ``customers`` counts the
    stops that bought the product before.  Products without units have no row.

    Running totals per customer, product and day hold from one purchase until the
    next, so each stop meets one row per product, however long its history.

    A stop has up to as many rows as there are products.  Stops are dealt to as many
    tasks as they need, by customer for their history and by day for its sums.
    """
    tasks = tasks_for(stops, TASK_STOPS)
    stops = stops.repartition(tasks, "customer_code")
    sales = sales.where("customer_code is not null and product_code is not null and invoice_date is not null")
    sales = sales.repartition(tasks, "customer_code")
    daily = sales.groupBy("customer_code", "product_code", "invoice_date").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"))
    # at most a row per calendar day
    product = Window.partitionBy("customer_code", "product_code").orderBy("invoice_date")
    totals = daily.select(
        "customer_code", "product_code", "invoice_date",
        F.sum("qty").over(product.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("bought"),
        F.lead("invoice_date").over(product).alias("until"),
    )
    days = sales.groupBy("customer_code").agg(F.collect_set("invoice_date").alias("days"))
    past = F.size(F.filter("days", lambda day: day < F.col("date_plan")))
    known = stops.join(days, "customer_code").select(*DAY, "customer_code", past.alias("past")).where("past > 0")
    history = known.join(totals, "customer_code").where("invoice_date < date_plan and (until is null or until >= date_plan)")
    usual = F.greatest(F.col("bought") / F.col("past"), F.lit(0.0))
    bought = history.select(*DAY, "product_code", "bought", "past").repartition(tasks, *DAY)
    loads = bought.groupBy(*DAY, "product_code").agg(F.count("*").alias("customers"), F.sum(usual).alias("units"))
    return loads.where(F.round("units", 6) > 0)
