"""Every query with a DuckDB statement of its result matches it on sf0.01."""

from __future__ import annotations

import glob
import importlib
import os

import pytest

from tests.oracle import assert_same

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "quarry", "plans")
MODULES = ["catalog", "encounters", "readmission", "retrieval", "streams", "targeting"]
ORACLES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(PLANS, "*.sql")))


def query_function(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"quarry.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", ORACLES)
def test_query_matches_sql(spark, sf001, name):
    with open(os.path.join(PLANS, name + ".sql"), encoding="utf-8") as fh:
        sql = fh.read()
    assert_same(query_function(name)(spark, sf001), sql, sf001)
