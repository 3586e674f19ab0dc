"""Exact quantiles of several columns at once, against numpy."""

import numpy as np
import pytest

from tradewind.functions.stats import exact_quantiles


def test_several_columns_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = ["a", "b", None]
    rows = [(groups[int(rng.integers(3))], float(rng.integers(50)), float(rng.normal()) if rng.random() > 0.2 else None) for _ in range(3000)]
    rows += [("ties", 1.0, None)] * 5 + [("none", None, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    wanted = {"x_mid": ("x", 0.5), "x_high": ("x", 0.9), "y_low": ("y", 0.25)}
    found = {r.g: r for r in exact_quantiles(df, ["g"], wanted).collect()}
    assert set(found) == {"a", "b", None, "ties"}
    for g in ["a", "b", None]:
        for name, (column, p) in wanted.items():
            values = [r[1 if column == "x" else 2] for r in rows if r[0] == g]
            assert found[g][name] == pytest.approx(np.quantile([v for v in values if v is not None], p))
    assert (found["ties"].x_mid, found["ties"].y_low) == (1.0, None)
    whole = exact_quantiles(df, [], wanted).first()
    assert whole.x_high == pytest.approx(np.quantile([r[1] for r in rows if r[1] is not None], 0.9))


def test_no_values_give_one_null_row_without_keys(spark):
    empty = spark.createDataFrame([], "x double")
    assert [r.mid for r in exact_quantiles(empty, [], {"mid": ("x", 0.5)}).collect()] == [None]
