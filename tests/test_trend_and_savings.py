"""Monthly rule trend, planned-route cost, exact revenue and whole-number columns, on small made-up rows."""

import datetime as dt

import pytest

from tradewind import schemas
from tradewind.operators import baskets as mb
from tradewind.operators import routes as rt
from tradewind.plans import rules, sales
from tradewind.sources.tables import read_invoice_lines


def line(number, invoice, product, date=None, qty=1.0, price=1.0):
    return (number, invoice, date, "C1", product, qty, None, 0, price, None, None, None, None)


def invoice_lines(spark, rows):
    from decimal import Decimal

    return spark.createDataFrame([(*r[:7], Decimal(r[7]), *r[8:]) for r in rows], schemas.INVOICE_LINES)


def test_rule_trend_counts_each_months_baskets(spark):
    may, june = dt.datetime(2022, 5, 3), dt.datetime(2022, 6, 9)
    rows = [
        line(1, "A", 1, may), line(2, "A", 2, june), line(3, "A", 2, june),  # of May, by its earliest date
        line(4, "B", 1, may), line(5, "C", 2, may), line(6, "D", 3, may),
        line(7, "E", 3, june), line(8, "F", None, june),  # no products: no basket
        line(9, "G", 1), line(10, "G", 2),  # undated
    ]
    found = mb.rule_trend(
        spark.createDataFrame([([1], [2])], "antecedents array<bigint>, consequents array<bigint>"), invoice_lines(spark, rows)
    )
    got = {r.month: (r.baskets, r.support, r.lift) for r in found.collect()}
    assert got == {dt.date(2022, 5, 1): (4, 0.25, 1.0), dt.date(2022, 6, 1): (1, 0.0, None)}


def test_rule_trend_without_rules_or_lines(spark):
    one = spark.createDataFrame([([1], [2])], "antecedents array<bigint>, consequents array<bigint>")
    assert mb.rule_trend(one, invoice_lines(spark, [])).count() == 0
    assert mb.rule_trend(one.limit(0), invoice_lines(spark, [line(1, "A", 1, dt.datetime(2022, 5, 3))])).count() == 0


def test_route_savings(spark):
    stops = spark.createDataFrame(
        [("s", "C1", "S_0", 0.0, 0.0), ("s", "C2", "S_0", 0.0, 1.0), ("s", "C3", "S_0", 0.0, 3.0), ("t", "C4", "T_0", 0.0, 0.0)],
        "salesman_code string, customer_code string, segment string, latitude double, longitude double",
    )
    day, next_day = dt.date(2022, 5, 3), dt.date(2022, 5, 4)
    visits = spark.createDataFrame(
        [
            ("s", "C1", day, 1, 1), ("s", "C3", day, 1, 2), ("s", "C2", day, 1, 3), ("s", "C2", day, 1, 9),
            ("s", "C3", next_day, 1, 1),
            ("s", "C1", next_day, 0, 2), ("s", "C2", next_day, 1, None), ("t", "C1", next_day, 1, 1),  # not stops
        ],
        "salesman_code string, customer_code string, date_plan date, plan int, seq_no int",
    )
    got = {r.segment: tuple(r)[1:] for r in rt.route_savings(stops, visits).collect()}
    assert got == {"S_0": (2, 4, 5.0, 3.0, 2.0), "T_0": (0, 0, 0.0, 0.0, 0.0)}


def test_territory_balance(spark):
    customers = spark.createDataFrame(
        [("s", "C1", 0.0, 0.0), ("s", "C2", 0.0, 1.0), ("s", "C3", 0.0, 3.0), ("s", "C4", 5.0, 5.0)],
        "salesman_code string, customer_code string, latitude double, longitude double",
    )
    segments = spark.createDataFrame(
        [("s", "C1", "s_0", 1.0), ("s", "C2", "s_0", 1.0), ("s", "C3", "s_0", 2.0), ("s", "C4", "s_1", 0.0)],
        "salesman_code string, customer_code string, segment string, distance double",
    )
    assert [tuple(r) for r in rt.territory_balance(segments, customers).collect()] == [("s", 4, 2, 1, 3, 1.0, 3.0, 0.0, 3.0)]


def test_revenue_does_not_depend_on_row_order(spark, tmp_path):
    prices = [0.1, 0.2, 0.3, 1e9, 0.005, -1e9] * 50
    totals = set()
    for n, order in enumerate([prices, prices[::-1], sorted(prices)]):
        folder = tmp_path / str(n)
        rows = [line(i, "A", 1, price=p) for i, p in enumerate(order)]
        invoice_lines(spark, rows).coalesce(1).write.parquet(str(folder / "invoice_lines.parquet"))
        totals.add(sales.product_totals(spark, str(folder)).first().revenue_total)
    assert totals == {30.25}


def test_csv_integers_are_read_whole_or_refused(spark, tmp_path):
    def codes(*values):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_text("product_code,invoice_id\n" + "".join(f"{v},A\n" for v in values))
        return [r.product_code for r in read_invoice_lines(spark, str(path), "csv").select("product_code").collect()]

    assert codes("12", "12.0", "", "9007199254740993") == [12, 12, None, 9007199254740993]
    for bad in ("12.7", "abc"):
        with pytest.raises(Exception, match="not a whole number"):
            codes(bad)


def test_nightly_rules_follow_given_thresholds(spark, sf001, tmp_path):
    usual = rules.nightly_rules_job(spark, sf001, str(tmp_path / "usual"))
    found = [r.confidence for r in usual.select("confidence").collect()]
    between = round((min(found) + max(found)) / 2, 6)
    strict = rules.nightly_rules_job(spark, sf001, str(tmp_path / "strict"), confidence=between)
    expected = usual.where(usual["confidence"] >= between)
    assert 0 < strict.count() == expected.count() < usual.count()
