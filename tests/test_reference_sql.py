"""Each query with reference SQL returns the same rows as that SQL, on the
regular tables and on the small copy with nulls, repeats and repeated keys."""

import importlib

import pytest

from shoplens.plans.duckdb_sql import ORACLES
from tests.support import assert_same_rows

PLAN_MODULES = [
    "shoplens.plans.sessions",
    "shoplens.plans.categories",
    "shoplens.plans.sampling",
    "shoplens.plans.records",
    "shoplens.plans.ads",
    "shoplens.plans.pages",
    "shoplens.plans.trends",
    "shoplens.plans.jobs",
    "shoplens.plans.profile_updates",
    "shoplens.streaming.ad_stream",
    "shoplens.streaming.blacklisting",
    "shoplens.streaming.trends",
]


def query(name):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(module_name)
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(name)(spark, data_dir), data_dir, ORACLES[name])
