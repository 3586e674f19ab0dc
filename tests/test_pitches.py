"""Pitches against plain Python, with so little room that customers and products are split."""

from itertools import combinations

import numpy as np
import pytest

from tradewind.operators import pitches


@pytest.mark.parametrize("scores, purchases", [(30, 20), (4_000_000, 200_000)])
def test_similar_pitches_in_groups_and_blocks(spark, monkeypatch, scores, purchases):
    monkeypatch.setattr(pitches, "TASK_SCORES", scores)
    monkeypatch.setattr(pitches, "GROUP_PURCHASES", purchases)
    rng, products = np.random.default_rng(3), list(range(100, 112))
    alike = {p: float(rng.integers(-2, 4)) / 4 for p in combinations(products, 2)}
    bought = {f"c{i}": set(rng.choice(products, int(rng.integers(1, 12)), replace=False).tolist()) for i in range(20)} | {"all": set(products)}
    found = pitches.similar_pitches(
        spark.createDataFrame([(c, p) for c, own in bought.items() for p in own], "customer_code string, product_code long"),
        spark.createDataFrame([(*p, s) for p, s in alike.items() if s], "product_a long, product_b long, score double"),
        spark.createDataFrame([(p,) for p in products], "product_code long"),
        4,
    )
    expected = set()
    for customer, own in bought.items():
        total = {p: sum(alike[min(p, o), max(p, o)] for o in own) for p in products if p not in own}
        best = sorted(total, key=lambda p: (-total[p], p))[:4]
        expected |= {(customer, rank, p, total[p]) for rank, p in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
