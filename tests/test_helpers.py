"""Small helpers: ranking, member ordering, tokens, labels, the month pivot and rule export reads."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tradewind.functions import columns as C
from tradewind.operators import prep, sales
from tradewind.plans import rules
from tradewind.sources.exports import read_rules


def test_rank_within_and_members(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 5, "w")], "g string, v int, k string")
    top = prep.rank_within(df, ["g"], [F.col("v").desc(), F.col("k")], 2).collect()
    assert sorted((r.g, r.rank, r.v) for r in top) == [("a", 1, 3), ("a", 2, 2), ("b", 1, 5)]
    order = [r.k for r in prep.sort_by_members(df, "k", ["z", "x"]).collect()]
    assert order == ["z", "x", "w", "y"]
    assert prep.union_all(df, df).count() == 8


def test_column_helpers(spark):
    df = spark.createDataFrame([("2022-05-17", "ENERGY DRINK, SODA ,WATER", "S1", None)], "d string, cats string, s string, n string")
    r = df.select(
        C.month_name(F.to_date("d")).alias("m"),
        C.truncate_date(F.to_date("d"), "quarter").alias("q"),
        C.nth_token("cats", 2).alias("t2"),
        C.nth_token("cats", 4).alias("t4"),
        C.label("s", "n", F.lit("0")).alias("lab"),
    ).first()
    assert (r.m, str(r.q), r.t2, r.t4, r.lab) == ("May", "2022-04-01", "SODA", None, "S1_0")


def test_category_month_pivot(spark):
    rows = [("A", "2022-02-01", Decimal("1.5")), ("A", "2022-03-01", Decimal("2")), (None, "2022-02-09", Decimal("4"))]
    df = spark.createDataFrame(rows, "category string, d string, net_amount decimal(18,4)").select(
        "category", F.to_date("d").alias("invoice_date"), "net_amount"
    )
    wide = {r.category: r for r in sales.category_month_pivot(df).collect()}
    assert float(wide["A"]["2"]) == 1.5 and float(wide["A"]["3"]) == 2 and wide["A"]["4"] is None
    assert float(wide[None]["2"]) == 4 and float(wide["A"].total) == 3.5


def test_rule_export_reads_back(spark, sf001):
    out = tempfile.mkdtemp(prefix="tw-rules-")
    rows = rules.nightly_rules_job(spark, sf001, out)
    back = read_rules(spark, os.path.join(out, "rules"))
    assert back.count() == rows.count()
    assert dict(back.dtypes)["lift"] == "double"
    assert "antecedents_0" in back.columns and "consequent" in back.columns


def test_revenue_and_year_filter(spark):
    df = spark.createDataFrame(
        [(2.0, 10.0, Decimal("1.5"), "2022-03-01"), (-1.0, 10.0, Decimal("0"), "2021-12-31"), (None, 5.0, Decimal("0"), None)],
        "qty double, unit_price double, discount decimal(18,4), d string",
    ).withColumn("invoice_date", F.to_date("d"))
    revenue = [r.revenue for r in prep.with_revenue(df).collect()]
    assert revenue == [18.5, -10.0, None]
    assert [r.d for r in prep.filter_year(df, 2022).collect()] == ["2022-03-01"]


def test_only_repeated_lines_are_shuffled_whole(spark):
    lines = spark.range(1000).selectExpr("id % 990 as line_id", "concat('name ', id % 990) as product_name")
    once = prep.each_line_once(lines)
    assert sorted(tuple(r) for r in once.collect()) == [(i, f"name {i}") for i in range(990)]
    unique, repeated = once._jdf.queryExecution().optimizedPlan().children().apply(0), once._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in unique.toString() and "SortMergeJoin" not in repeated


def test_a_null_line_id_is_kept_once(spark):
    lines = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b")], "line_id long, product_name string")
    assert sorted(prep.each_line_once(lines).collect(), key=str) == [(1, "b"), (None, "a")]
