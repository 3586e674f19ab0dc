"""Segments and routes: laws that SQL cannot state, checked by brute force and invariants."""

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest

from tradewind.operators import routes as rt
from tradewind.operators import segments as sg
from tradewind.plans import recommend
from tradewind.plans import segments as plans


def brute_force_cost(cost, capacity):
    n, k = cost.shape
    best = math.inf
    for labels in itertools.product(range(k), repeat=n):
        if max(labels.count(c) for c in range(k)) <= capacity:
            best = min(best, sum(cost[i, c] for i, c in enumerate(labels)))
    return best


def test_capped_assignment_fixture():
    # Points 0, 1, 2 and 10 on a line; centres at 1 and 10; two per centre.
    points = np.array([0.0, 1.0, 2.0, 10.0])
    centres = np.array([1.0, 10.0])
    cost = np.abs(points[:, None] - centres[None, :])
    assign = sg.capped_assignment(cost, 2)
    assert sorted(np.nonzero(assign == 0)[0]) == [0, 1]
    assert sorted(np.nonzero(assign == 1)[0]) == [2, 3]
    assert cost[np.arange(4), assign].sum() == pytest.approx(9.0)


@pytest.mark.parametrize("seed", range(12))
def test_capped_assignment_is_optimal(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 8))
    k = int(rng.integers(2, 4))
    capacity = int(math.ceil(n / k)) + int(rng.integers(0, 2))
    cost = rng.random((n, k)) * 10
    if seed % 3 == 0:
        cost = np.round(cost)  # ties
    assign = sg.capped_assignment(cost, capacity)
    assert np.bincount(assign, minlength=k).max() <= capacity
    assert cost[np.arange(n), assign].sum() == pytest.approx(brute_force_cost(cost, capacity))


def test_nearest_neighbour_route_fixture(spark):
    rows = [("s", "A", 0.0, 0.0), ("s", "B", 1.0, 0.0), ("s", "C", 3.0, 0.0),
            ("s", "D", 3.0, 4.0), ("s", "E", 1.0, 0.0), ("s", "F", -2.0, 0.0),
            ("t", "Z", 5.0, 5.0)]
    stops = spark.createDataFrame(rows, "segment string, customer_code string, latitude double, longitude double")
    routes = rt.sequence_routes(stops)
    order = [r.customer_code for r in routes.where("segment = 's'").orderBy("sequence_id").collect()]
    assert order == ["A", "B", "E", "C", "D", "F"]
    lengths = {r.customer_code: (r.leg, r.route_length) for r in rt.route_lengths(routes, stops).collect()}
    assert lengths["A"][0] is None
    assert [lengths[c][0] for c in "BECDF"] == pytest.approx([1, 0, 2, 4, math.sqrt(41)])
    assert lengths["Z"] == (None, 0.0)
    lone = routes.where("segment = 't'").collect()
    assert [(r.customer_code, r.sequence_id) for r in lone] == [("Z", 0)]


def test_kmeans_fixed_point_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    vectors = plans.customer_vectors(spark, data_dir)
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    assignment, _ = sg.territory_kmeans(vectors)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached
    vec = vectors.toPandas()
    asg = assignment.toPandas()
    assert asg.customer_code.is_unique
    for salesman, members in asg.groupby("salesman_code"):
        products = sorted(vec[vec.salesman_code == salesman].product_code.unique())
        idx = {p: i for i, p in enumerate(products)}
        x = {}
        for c, grp in vec[vec.salesman_code == salesman].groupby("customer_code"):
            row = np.zeros(len(products))
            row[[idx[p] for p in grp.product_code]] = 1
            x[c] = row
        k = int(math.ceil(len(members) / 45))
        assert set(members.cluster) <= set(range(k))
        centres = {c: np.mean([x[m] for m in grp.customer_code], axis=0) for c, grp in members.groupby("cluster")}
        for row in members.itertuples():
            own = np.linalg.norm(x[row.customer_code] - centres[row.cluster])
            for c, centre in centres.items():
                assert own <= np.linalg.norm(x[row.customer_code] - centre) + 1e-9


def test_capped_segments_invariants(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    segs = plans.capped_segments(spark, data_dir).toPandas()
    customers = plans.territory_sizes(spark, data_dir).toPandas()
    assert segs.customer_code.is_unique
    assert len(segs) == customers.customers.sum()
    assert segs.groupby("segment").size().max() <= 45
    for row in customers.itertuples():
        labels = segs[segs.salesman_code == row.salesman_code].segment
        assert labels.nunique() <= row.segments
        assert all(s.startswith(row.salesman_code + "_") for s in labels)


def test_route_plan(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    plan = plans.route_plan_job(spark, data_dir).toPandas()
    per_customer = plan.groupby("customer_code")
    assert (per_customer.size() == 10).all()
    assert all(sorted(g.slot) == list(range(10)) for _, g in per_customer)
    recs = recommend.recommendations(spark, data_dir).toPandas().groupby("product_input")
    pitched = {p: dict(zip(g["rank"] - 1, g.product_code)) for p, g in recs}
    bought = plans.customer_vectors(spark, data_dir).toPandas().groupby("customer_code").product_code.agg(set)
    for row in plan.itertuples():
        assert row.product_reco == pitched.get(row.product_code, {}).get(row.slot, 0)
    for _, seg in plan[plan.slot == 0].groupby("segment"):
        assert len(seg) <= 45
        buyers = Counter(p for c in seg.customer_code for p in bought[c])
        assert set(seg.product_code) == {min(buyers, key=lambda p: (-buyers[p], p))}
        left = {r.customer_code: (r.latitude, r.longitude) for r in seg.itertuples()}
        at = min(left)
        for row in seg.sort_values("sequence_id").itertuples():
            assert row.customer_code == at
            here = left.pop(at)
            at = min(left, key=lambda c: (math.hypot(left[c][0] - here[0], left[c][1] - here[1]), c), default=None)


def test_signature_ties_take_lowest_code(spark):
    profile = spark.createDataFrame(
        [("g", 5, 3, 4, 0.75), ("g", 2, 3, 4, 0.75), ("g", 9, 1, 4, 0.25)],
        "segment string, product_code bigint, buyers bigint, members bigint, share double",
    )
    products = spark.createDataFrame([(2, "two", None, None)], "product_code bigint, product_name string, category string, subcategory string")
    sig = sg.signature_products(profile, products).collect()
    assert [(r.product_code, r.product_name) for r in sig] == [(2, "two")]


def test_large_territories_cost_no_more(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    vectors = plans.customer_vectors(spark, data_dir)
    km = sg.territory_kmeans(vectors)
    one_task = sg.capped_segments(vectors, km).toPandas()
    rounds = sg.capped_segments(vectors, km, one_task_cells=0).toPandas()
    assert sorted(rounds.customer_code) == sorted(one_task.customer_code)
    assert rounds.groupby("segment").size().max() <= 45
    assert rounds.groupby("salesman_code").distance.sum().to_dict() == pytest.approx(one_task.groupby("salesman_code").distance.sum().to_dict())


def test_rounds_of_joins_are_optimal(spark):
    """Twelve small made-up territories at once, some with ties, some with room to spare."""
    rng, rows, best = np.random.default_rng(5), [], {}
    for t in range(12):
        n = int(rng.integers(4, 9))
        cost = rng.random((n, 3)) * 10 if t % 3 else np.round(rng.random((n, 3)) * 4)
        best[f"s{t}"] = brute_force_cost(cost, 3)
        rows += [(f"s{t}", f"s{t}-{i}", k, float(cost[i, k]) ** 2) for i in range(n) for k in range(3)]
    distances = spark.createDataFrame(rows, "salesman_code string, customer_code string, cluster int, d2 double")
    found = sg.least_cost_rounds(distances, 3).toPandas()
    assert len(found) == found.customer_code.nunique() == len(rows) / 3
    assert found.groupby(["salesman_code", "cluster"]).size().max() <= 3
    assert found.groupby("salesman_code").distance.sum().to_dict() == pytest.approx(best)


def test_equally_near_centres_tie_exactly(spark):
    """Centres of 3 and 6 members with equal means: the lowest number wins, whatever doubles would round to."""
    centres = [("s", c, p, s * f, 3 * f, 14 * f * f) for c, f in ((0, 2), (1, 1), (2, 7)) for p, s in ((None, 3), (1, 1), (2, 2), (3, 3))]
    centres = spark.createDataFrame(centres, "salesman_code string, cluster int, product_code long, s long, m long, squares long")
    vectors = [("s", c, p) for c, bought in (("A", [1]), ("B", [1, 2]), ("C", [9]), ("D", [1, 2, 3])) for p in [None, *bought]]
    found = sg.nearest_centre(spark.createDataFrame(vectors, "salesman_code string, customer_code string, product_code long"), centres)
    assert {r.customer_code: r.cluster for r in found.collect()} == dict.fromkeys("ABCD", 0)


def test_one_task_and_joins_find_the_same_clusters(spark, data_root):
    vectors = plans.customer_vectors(spark, os.path.join(data_root, "sf0.001"))
    one_task = sg.territory_kmeans(vectors, 5)
    joins = sg.territory_kmeans(vectors, 5, one_task_cells=0)
    assert one_task[0].select("cluster").distinct().count() > 2
    for found, expected in zip(one_task, joins):
        columns = sorted(expected.columns)
        assert sorted(map(repr, found.select(columns).collect())) == sorted(map(repr, expected.select(columns).collect()))
