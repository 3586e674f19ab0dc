"""Salesmen's days, stock forecasts and the landing of damaged extracts, against plain Python."""

import csv
import datetime as dt
import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.test_jobs import csv_twin
from tradewind.operators import demand, field_days
from tradewind.plans import customers, depots, landing, recommend
from tradewind.sources.tables import Tables
from tradewind.sources.versions import current_version


def length(path):
    return sum(math.dist(a, b) for a, b in zip(path, path[1:]))


def nearest_path(points):
    left, path = list(points[1:]), [points[0]]
    while left:
        path.append(left.pop(min(range(len(left)), key=lambda i: math.dist(left[i], path[-1]))))
    return path


def assert_short(path, by_code):
    assert length(path) <= length(nearest_path(by_code)) + 1e-9
    for i in range(len(path)):
        for j in range(i + 1, len(path)):
            turned = path[:i] + path[i : j + 1][::-1] + path[j + 1 :]
            assert length(turned) >= length(path) - 1e-6


@pytest.mark.parametrize("n", [0, 1, 2, 3, 12, 40])
def test_short_path(n):
    points = np.random.default_rng(n).random((n, 2)).round(1)  # some stops share a place
    order = field_days.short_path(points)
    assert sorted(order) == list(range(n))
    if n:
        assert_short([tuple(points[i]) for i in order], [tuple(p) for p in points])


def test_one_task_orders_each_day_by_itself():
    """Two made-up days of one salesman; the second has a customer without a location."""
    monday, tuesday = dt.date(2022, 2, 7), dt.date(2022, 2, 8)
    stops = [(tuesday, "A", 0, 0), (monday, "A", 0, 0), (monday, "B", 9, 0), (monday, "C", 1, 0), (tuesday, "B", None, None), (tuesday, "C", 3, 4)]
    sheets = field_days._sheets(pd.DataFrame(stops, columns=["date_plan", "customer_code", "latitude", "longitude"]))
    found = list(zip(sheets.date_plan, sheets.customer_code, sheets.sequence_id, sheets.route_length))
    assert found == [(monday, "A", 0, 9), (monday, "C", 1, 9), (monday, "B", 2, 9), (tuesday, "A", 0, 5), (tuesday, "C", 1, 5), (tuesday, "B", 2, 5)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_routes(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    sheets = depots.daily_route_job(spark, data_dir)
    rows, tables = sheets.collect(), Tables(spark, data_dir)
    planned = {(r.salesman_code, r.date_plan, r.customer_code) for r in tables.visit_plans.where("plan = 1").collect()}
    assert sorted((r.salesman_code, r.date_plan, r.customer_code) for r in rows) == sorted(planned)
    pitches = defaultdict(list)
    for r in recommend.customer_pitch_job(spark, data_dir).orderBy("rank").collect():
        pitches[r.customer_code].append(r.product_code)
    places = {r.customer_code: (r.latitude, r.longitude) for r in tables.customer_points.collect()}
    days = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.sequence_id):
        assert r.pitches == pitches[r.customer_code]
        assert (r.latitude, r.longitude) == places.get(r.customer_code, (None, None))
        days[r.salesman_code, r.date_plan].append(r)
    for day in days.values():
        assert [r.sequence_id for r in day] == list(range(len(day)))
        located = [r for r in day if None not in (r.latitude, r.longitude)]
        others = [r.customer_code for r in day[len(located) :]]
        assert day[: len(located)] == located and others == sorted(others)
        path = {r.customer_code: (r.latitude, r.longitude) for r in located}
        assert {round(r.route_length, 9) for r in day} == {round(length(list(path.values())), 9)}
        if path:
            assert_short(list(path.values()), [path[c] for c in sorted(path)])
    again = depots.daily_route_job(spark, data_dir)
    assert again.exceptAll(sheets).isEmpty()


def test_van_load_of_a_small_history(spark):
    day = dt.date(2022, 5, 1)
    after = [day + dt.timedelta(days=i) for i in range(10)]
    sales = [("A", 1, after[0], 4.0), ("A", 1, after[2], 2.0), ("A", 2, after[2], -3.0), ("A", 3, after[5], 9.0), ("B", 1, after[1], None), ("B", 2, after[1], 5.0)]
    sales = spark.createDataFrame(sales, "customer_code string, product_code long, invoice_date date, qty double")
    stops = [("S", after[i], c) for i in (0, 2, 5) for c in "AB"] + [("T", after[9], "A"), ("T", after[9], "new")]
    found = field_days.van_loads(spark.createDataFrame(stops, "salesman_code string, date_plan date, customer_code string"), sales)
    loads = {(r.salesman_code, r.date_plan, r.product_code): (r.customers, r.units) for r in found.collect()}
    assert loads == {
        ("S", after[2], 1): (2, 4.0), ("S", after[2], 2): (1, 5.0),
        ("S", after[5], 1): (2, 3.0), ("S", after[5], 2): (2, 5.0),  # returns of one customer don't lower another's load
        ("T", after[9], 1): (1, 2.0), ("T", after[9], 3): (1, 3.0),
    }


def test_demand_forecast(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = depots.demand_forecast_job(spark, data_dir).toPandas()
    assert not found.duplicated(["dc_code", "product_code", "week"]).any()
    assert (np.isfinite(found.forecast) & (found.forecast >= 0)).all()
    weeks = sorted(found.week.unique())
    assert len(weeks) == 8 and all(b - a == dt.timedelta(days=7) for a, b in zip(weeks, weeks[1:])) and weeks[0].weekday() == 0
    assert found[found.week >= weeks[4]].actual.isna().all()

    inputs = Tables(spark, data_dir)
    sales = customers.each_sale_once(inputs.invoice_lines).toPandas().dropna(subset=["invoice_date", "product_code", "customer_code"])
    master = inputs.customer_master.toPandas().sort_values("line_id").drop_duplicates("customer_code")
    sales = sales.merge(master[["customer_code", "dc_code"]], on="customer_code").dropna(subset=["dc_code"])
    first = sales.invoice_date.min()
    monday = first + dt.timedelta(days=-first.weekday() % 7)
    full = (weeks[4] - monday).days // 7
    assert weeks[4] + dt.timedelta(days=6) > sales.invoice_date.max() >= weeks[4] - dt.timedelta(days=1)
    keys = ["dc_code", "product_code"]
    sales["week"] = [d - dt.timedelta(days=d.weekday()) for d in sales.invoice_date]
    weekly = sales.groupby([*keys, "week"]).qty.sum()
    for block in (weeks[:4], weeks[4:]):
        sold = sales[sales.invoice_date < block[0]][keys].drop_duplicates()
        assert len(found[found.week.isin(block)]) == 4 * len(sold)
    past = sales[(sales.invoice_date >= monday) & (sales.invoice_date < weeks[0])].groupby(keys).qty.sum() / (full - 4)
    tested = found[found.week < weeks[4]].set_index([*keys, "week"])
    actual = weekly.reindex(tested.index).fillna(0)
    assert np.allclose(tested.actual, actual)
    mean = past.reindex(tested.index.droplevel("week")).fillna(0).to_numpy()
    assert ((tested.forecast - actual) ** 2).sum() <= 1.05 * ((mean - actual) ** 2).sum()


@pytest.mark.parametrize("days, rows", [(0, 0), (34, 0), (35, 8)])
def test_demand_forecast_needs_five_full_weeks(spark, days, rows):
    monday = dt.date(2022, 5, 2)
    sales = [("D", 1, monday + dt.timedelta(days=i), 2.0) for i in range(days)]
    sales = spark.createDataFrame(sales, "dc_code string, product_code long, invoice_date date, qty double")
    found = demand.demand_forecast(sales).collect()
    assert [r.forecast for r in found] == pytest.approx([14.0] * rows)


def test_landing_from_csv_sets_damaged_rows_aside(spark, data_root):
    data_dir, out = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="tw-landing-")
    typed = {(r.table_name, r.check_name): (r.rows_read, r.rows_failed) for r in landing.extract_landing_job(spark, data_dir, out).collect()}
    twin = csv_twin(spark, data_dir, landing.EXTRACTS)
    same = landing.extract_landing_job(spark, twin, out, "csv")
    assert {(r.table_name, r.check_name): (r.rows_read, r.rows_failed) for r in same.collect()} == typed
    landed = current_version(spark, os.path.join(out, "landing"))
    for name in landing.EXTRACTS:
        before, after = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (data_dir, landed))
        assert after.select(before.columns).exceptAll(before).isEmpty() and after.count() == before.count()

    # made-up rows, deliberately damaged, under the file's other header spelling
    rows = [
        ["", "CustomerCode", "SalesmanCode", "Latitude", "Longitude"],
        ["1", "C1", "S1", "13.5", "100.5"], ["2.0", "C2, \"north\"", "S1", "", "100"], ["3", "C3", "S1", "north", "100"],
        ["4.5", "C4", "S1", "13", "east"], ["5", "C5", "S1"], ["6", "C6", "S1", "1", "2", "3"],
    ]
    os.makedirs(f"{twin}/damaged/customer_points.csv")
    with open(f"{twin}/damaged/customer_points.csv/part.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    for name in ("invoice_lines", "customer_master", "visit_plans"):
        os.symlink(f"{data_dir}/{name}.parquet", f"{twin}/damaged/{name}.parquet")
    mixed = landing.extract_landing_job(spark, f"{twin}/damaged", out, {"customer_points": "csv"})
    found = {r.check_name: (r.rows_read, r.rows_failed) for r in mixed.where("table_name = 'customer_points'").collect()}
    assert found == {"unreadable": (6, 4), "no_location": (6, 1), "no_purchase": (6, 2)}
    landed = current_version(spark, os.path.join(out, "landing"))
    aside = spark.read.parquet(f"{landed}/set_aside.parquet").collect()
    assert sorted(r.fault for r in aside) == ["latitude", "line_id, longitude", "number of fields", "number of fields"]
    assert {r.line_id: r.customer_code for r in Tables(spark, landed).customer_points.collect()} == {1: "C1", 2: 'C2, "north"'}
