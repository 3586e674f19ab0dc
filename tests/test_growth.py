"""More rows make more tasks, not larger ones, and nothing costly is computed twice."""

import datetime

import pytest

from tradewind import session
from tradewind.operators import baskets, customers, field_days, prep, sales, similarity


@pytest.fixture
def lines(spark):
    return session.stored(
        spark.range(200).selectExpr(
            "id as line_id", "concat('I', id div 4) as invoice_id", "concat('C', id div 8) as customer_code", "id % 5 as product_code",
            "cast(id % 3 as double) as qty", "cast(id as decimal(18,4)) as net_amount", "concat('G', id % 2) as category",
            "date'2022-02-01' as invoice_date",
        ),
        "growth-lines",
    )


def test_van_loads_take_more_tasks_for_more_stops(spark, lines, monkeypatch):
    monkeypatch.setattr(field_days, "TASK_STOPS", 1)
    stops = spark.createDataFrame([("S1", datetime.date(2022, 2, 2), f"C{i}") for i in range(25)], "salesman_code string, date_plan date, customer_code string")
    loads = field_days.van_loads(stops, lines)
    assert loads.rdd.getNumPartitions() == 25
    assert loads.agg({"units": "sum"}).first()[0] == sum(i % 3 for i in range(200))


def test_invoice_quantities_take_more_tasks_for_more_lines(lines, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    assert similarity.invoice_quantities(lines).rdd.getNumPartitions() == 20


def test_first_purchases_take_more_tasks_for_more_lines(lines, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    assert prep.first_purchase_lines(lines).rdd.getNumPartitions() == 20


def test_itemsets_are_mined_once(lines):
    itemsets, n = baskets.frequent_itemsets(baskets.invoice_baskets(lines), 0.1)
    assert n == 50 and itemsets.inputFiles()


def test_the_product_table_reads_its_lines_once(lines):
    assert not set(sales.product_table(lines).inputFiles()) & set(lines.inputFiles())


def test_invoice_totals_stand_for_the_lines_of_whole_invoices(lines):
    some, totals = lines.where("line_id % 7 = 0"), sales.invoice_totals(lines)
    assert sorted(sales.product_table(some, totals).collect(), key=str) == sorted(sales.product_table(some, lines).collect(), key=str)


def test_call_checks_add_up_the_sales_once(spark, lines):
    points = spark.createDataFrame([("C1", "S1")], "customer_code string, salesman_code string")
    visits = spark.createDataFrame([("S1", "C1", datetime.date(2022, 2, 1), 1, 1)], "salesman_code string, customer_code string, date_plan date, visit_call long, effective_call long")
    checked = customers.checked_calls(lines, points, visits)
    assert not set(checked.inputFiles()) & set(lines.inputFiles())
    assert {r.customer_code: r.status for r in checked.collect()} == {f"C{i}": "confirmed" if i == 1 else "no_call" for i in range(25)}
