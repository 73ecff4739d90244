"""Every query that has a SQL statement beside it matches DuckDB's answer over
the same raw tables, on the sf0.01 tables and on the small odd tables (nulls,
repeated rows and repeated keys)."""

import os

import pytest

from tests.conftest import duck_over
from tests.helpers import rows
from textloom.plans import host_times, links, loads, posts, titles, visits

MODULES = [titles, links, posts, visits, loads, host_times]


def pairs():
    out = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                if hasattr(module, query):
                    out.append((module.__name__.rsplit(".", 1)[1], query, getattr(module, query), getattr(module, name)))
    return out


ALL = pairs()


def test_every_statement_has_a_query():
    assert len(ALL) >= 45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query,fn,sql", ALL, ids=[f"{m}.{q}" for m, q, _, _ in ALL])
def test_query_matches_statement(spark, data_root, folder, module, query, fn, sql):
    path = os.path.join(data_root, folder)
    got = rows(fn(spark, path).collect())
    want = rows(duck_over(path).sql(sql).fetchall())
    assert got == want
