"""Every plan query that has expected-result SQL must match DuckDB on the same tables."""

import importlib
import pkgutil

import pytest

import ranklane.plans
from tests.oracle import assert_same


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(ranklane.plans.__path__):
        module = importlib.import_module(f"ranklane.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((f"{mod.name}.{fn.__name__}", fn, getattr(module, attr)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, sf_small, name, fn, sql):
    assert_same(fn(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    odd = f"{data_root}/odd"
    assert_same(fn(spark, odd), odd, sql)
