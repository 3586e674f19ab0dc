"""Small baskets with hand-computed expected values for the miner, recommender and invoice figures."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators import baskets as mb
from tradewind.operators import prep, sales
from tradewind.operators import similarity as sim

# Made-up invoices for the test: (invoice, product, qty); invoice 8 has two lines for product 5.
LINES = [
    (1, 1, 2), (1, 2, 1), (1, 3, 1),
    (2, 1, 1), (2, 2, 3), (2, 3, 2),
    (3, 1, 1), (3, 2, 1),
    (4, 4, 5), (4, 5, 1),
    (5, 4, 1), (5, 5, 2),
    (6, 1, 1), (6, 4, 2),
    (7, 6, 4),
    (8, 5, 1), (8, 5, 1),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for i, (inv, code, qty) in enumerate(LINES, start=1):
        rows.append((i, f"IV{inv:011d}", None, "C00000001", code, float(qty),
                     Decimal(10 * code * qty), Decimal(0), 10.0 * code, f"p{code}", "CAT", "SUB", None))
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def test_itemsets_and_rules(lines):
    itemsets, n = mb.frequent_itemsets(mb.invoice_baskets(lines), 0.25)
    got = {tuple(r["items"]): r["count"] for r in itemsets.collect()}
    assert n == 8
    assert got == {(1,): 4, (2,): 3, (3,): 2, (4,): 3, (5,): 3, (1, 2): 3, (1, 3): 2, (2, 3): 2, (4, 5): 2, (1, 2, 3): 2}
    rules = mb.association_rules(itemsets, n)
    assert rules.count() == 14
    kept = mb.filter_rules(rules, 0.5, 2.0)
    assert kept.count() == 12
    assert mb.explode_consequents(kept).count() == 15
    by_key = {(tuple(r.antecedents), tuple(r.consequents)): r for r in rules.collect()}
    r = by_key[((1,), (2,))]
    assert (r.support, r.confidence, r.lift, r.leverage, r.conviction) == pytest.approx((3 / 8, 3 / 4, 2, 3 / 16, 5 / 2))
    assert math.isinf(by_key[((2,), (1,))].conviction)
    r = by_key[((1,), (2, 3))]
    assert (r.support, r.confidence, r.lift) == pytest.approx((1 / 4, 1 / 2, 2))
    r = by_key[((1, 2), (3,))]
    assert (r.confidence, r.lift, r.leverage, r.conviction) == pytest.approx((2 / 3, 8 / 3, 5 / 32, 9 / 4))
    kept_keys = {(tuple(x.antecedents), tuple(x.consequents)) for x in kept.collect()}
    assert ((1,), (2, 3)) in kept_keys and ((4,), (5,)) not in kept_keys


def test_net_and_pruned_baskets(spark):
    rows = [(1, "IV1", None, "C1", 7, 2.0, None, None, None, None, None, None, None),
            (2, "IV1", None, "C1", 7, -2.0, None, None, None, None, None, None, None),
            (3, "IV1", None, "C1", 8, 0.5, None, None, None, None, None, None, None),
            (4, "IV1", None, "C1", 9, 1.0, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    assert [list(r["items"]) for r in mb.invoice_baskets(df).collect()] == [[7, 8, 9]]
    assert [list(r["items"]) for r in mb.net_baskets(df).collect()] == [[9]]
    baskets = spark.createDataFrame([("a", [1, 2]), ("b", [1, 3]), ("c", [4]), ("d", [5, 6])], "invoice_id string, items array<bigint>")
    pruned = {r.invoice_id: list(r["items"]) for r in mb.prune_baskets(baskets, 2, 0.5).collect()}
    assert pruned == {"a": [1], "b": [1], "d": []}


def test_cooccurrence_and_similarity(lines):
    q = sim.invoice_quantities(lines)
    c = {(r.product_a, r.product_b): r.weight for r in sim.cooccurrence(q).collect()}
    assert c == {(1, 2): 6, (1, 3): 4, (1, 4): 2, (2, 3): 7, (4, 5): 7}
    s = {(r.product_a, r.product_b): r.score for r in sim.item_similarity(sim.cooccurrence(q)).collect()}
    expected = {(1, 2): 0.405840, (1, 3): 0.696143, (1, 5): 0.267261, (2, 3): 0.322883, (2, 4): 0.178786, (3, 4): 0.136300}
    assert set(s) == set(expected)
    for k, v in expected.items():
        assert s[k] == pytest.approx(v, abs=1e-6)


def test_top_similar_fills_with_zero_scores(lines):
    q = sim.invoice_quantities(lines)
    scores = sim.item_similarity(sim.cooccurrence(q))
    top = sim.top_similar(scores, lines.select("product_code"), 10)
    ranked = {}
    for r in top.orderBy("product_input", "rank").collect():
        ranked.setdefault(r.product_input, []).append(r.product_code)
    assert ranked[1] == [3, 2, 5, 4, 6]
    assert ranked[6] == [1, 2, 3, 4, 5]
    assert all(p not in codes for p, codes in ranked.items())


def test_product_totals_and_invoice_figures(lines, spark):
    totals = {r.product_code: r.total for r in lines.groupBy("product_code").agg(F.sum("net_amount").alias("total")).collect()}
    assert {k: float(v) for k, v in totals.items()} == {1: 50, 2: 100, 3: 90, 4: 320, 5: 250, 6: 240}
    assert float(sales.total_sales(lines).first().net_amount) == 1050
    assert sales.median_invoice_amount(lines).first().median_amount == pytest.approx(115)
    assert sales.median_invoice_qty(lines).first().median_qty == pytest.approx(3.5)
    stats = {r.product_code: r for r in sales.product_invoice_stats(lines).collect()}
    assert stats[1].qty_sum == 15 and stats[1].qty_median == pytest.approx(3.5) and stats[1].invoices == 4


def test_first_rows_take_lowest_and_highest_line(spark):
    rows = [(5, "IV1", None, "C1", 1, 1.0, None, None, None, "old", "A", "a", None),
            (9, "IV2", None, "C1", 1, 1.0, None, None, None, "new", None, None, None),
            (7, "IV3", None, None, 1, 1.0, None, None, None, "x", "B", "b", None)]
    df = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    dim = prep.product_dimension(df).first()
    assert (dim.product_name, dim.category, dim.subcategory) == ("new", None, None)
    first = {(r.customer_code, r.product_code): r.line_id for r in prep.first_purchase_lines(df).collect()}
    assert first == {("C1", 1): 5, (None, 1): 7}


def test_province_tiers_fixture(spark):
    # Made-up province totals with three clear levels.
    totals = [10, 11, 12, 50, 51, 52, 100, 101, 102]
    facts = spark.createDataFrame(
        [(f"P{i}", Decimal(v)) for i, v in enumerate(totals)], "province string, net_amount decimal(18,4)"
    )
    tiers = {r.province: (r.tier, r.tiers) for r in sales.province_tiers(facts).collect()}
    assert [tiers[f"P{i}"][0] for i in range(9)] == [1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert {t for _, t in tiers.values()} == {3}


def test_widen_pads_to_longest_list(lines):
    itemsets, n = mb.frequent_itemsets(mb.invoice_baskets(lines), 0.25)
    rules = mb.filter_rules(mb.association_rules(itemsets, n), 0.5, 2.0).select("antecedents", "consequents", "lift")
    wide = mb.widen(rules, ["antecedents", "consequents"])
    assert [c for c in wide.columns if c.startswith("antecedents_")] == ["antecedents_0", "antecedents_1"]
    assert [c for c in wide.columns if c.startswith("consequents_")] == ["consequents_0", "consequents_1"]
    for r in wide.collect():
        ants = [r.antecedents_0, r.antecedents_1]
        assert ants[0] is not None and (ants[1] is None or ants[1] > ants[0])


def test_province_tiers_ignore_row_order(spark):
    amounts = [1, 2, 4, 7, 11, 30, 33, 41, 90, 95, 120, 300]
    rows = [(f"p{i}", Decimal(a)) for i, a in enumerate(amounts)]
    found = []
    for parts, order in ((1, rows), (5, rows[::-1]), (3, rows[::2] + rows[1::2])):
        facts = spark.createDataFrame(order, "province string, net_amount decimal(18,4)").repartition(parts)
        found.append(sorted((r.province, r.tier, r.tiers) for r in sales.province_tiers(facts).collect()))
    assert found[0] == found[1] == found[2]
    tiers = {p: t for p, t, _ in found[0]}
    groups = {}
    for p, a in rows:
        groups.setdefault(tiers[p], []).append(float(a))
    means = {t: sum(v) / len(v) for t, v in groups.items()}
    assert all(min(means, key=lambda t: abs(means[t] - a)) == tiers[p] for p, a in ((p, float(a)) for p, a in rows))
