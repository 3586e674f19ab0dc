"""Every query with reference SQL returns what the SQL returns, on clean and odd data."""

import importlib
import os

import pytest

from tests.compare import assert_same
from tradewind.plans.reference import reference_names, reference_sql

PLAN_MODULES = ["sales", "rules", "recommend", "segments", "streams", "customers", "depots", "landing"]


def plan_function(name):
    for mod in PLAN_MODULES:
        try:
            module = importlib.import_module(f"tradewind.plans.{mod}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = plan_function(name)(spark, data_dir)
    assert_same(df, data_dir, reference_sql(name))
