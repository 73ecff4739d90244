"""Click depth and hub scores against plain Python."""

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import lines_df
from textloom.operators.hubs import hubs_and_authorities
from textloom.plans import links, tables
from textloom.sources.adjacency import parse_adjacency


def found(df):
    return sorted(tuple(r) for r in df.collect())


def nodes(spark, ids):
    return spark.createDataFrame([(x,) for x in ids], "node bigint")


def expected_clicks(pages, edges, starts):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    nearest = {x: (0, x) for x in starts if x in pages}
    level = dict(nearest)
    while level:
        reached = {}
        for a, (clicks, start) in level.items():
            for b in out[a] - nearest.keys():
                reached[b] = min(reached.get(b, (clicks + 1, start)), (clicks + 1, start))
        nearest |= reached
        level = reached
    return sorted((page, *nearest.get(page, (None, None))) for page in pages)


def test_clicks_of_a_table(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    pages = {r["node"] for r in links.graph(spark, path).pieces.selectExpr("id as node").distinct().collect()}
    edges = [tuple(r) for r in links.adjacency_edges(spark, path).collect()]
    league = {r["node"] for r in tables.league(spark, path).collect()}
    assert found(links.page_click_depth(spark, path)) == expected_clicks(pages, edges, league)


def expected_scores(pages, edges, k):
    def passed_on(scores, ends):
        sums = dict.fromkeys(pages, 0.0)
        for near, far in ends:
            sums[far] += scores[near]
        total = sum(sums.values()) or 1.0
        return {page: x / total for page, x in sums.items()}

    hub = dict.fromkeys(pages, 1.0)
    for _ in range(k):
        authority = passed_on(hub, edges)
        hub = passed_on(authority, [(b, a) for a, b in edges])
    return [(page, pytest.approx(authority[page], rel=1e-9, abs=1e-15), pytest.approx(hub[page], rel=1e-9, abs=1e-15)) for page in sorted(pages)]


def test_scores(spark):
    lines = ["1: 2 3", "2: 3"]
    expected = [(1, 0.0, pytest.approx(3 / 5)), (2, pytest.approx(1 / 3), pytest.approx(2 / 5)), (3, pytest.approx(2 / 3), 0.0)]
    for copies in (1, 2):
        assert found(hubs_and_authorities(parse_adjacency(lines_df(spark, lines * copies)), 1)) == expected
    assert found(hubs_and_authorities(parse_adjacency(lines_df(spark, ["1:", "2:"])))) == [(1, 0.0, 0.0), (2, 0.0, 0.0)]
    assert found(hubs_and_authorities(parse_adjacency(lines_df(spark, [])))) == []


def test_scores_with_heavy_pages(spark):
    pick = random.Random(4)
    edges = [(1, b) for b in range(2, 90)] + [(a, 90) for a in range(2, 80)] + [(pick.randint(1, 90), pick.randint(1, 90)) for _ in range(100)]
    got = found(hubs_and_authorities(parse_adjacency(lines_df(spark, [f"{a}: {b}" for a, b in edges])), 3))
    assert got == expected_scores({x for edge in edges for x in edge}, edges, 3)


def test_scores_of_a_table(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    pages = {r["node"] for r in links.graph(spark, path).pieces.selectExpr("id as node").distinct().collect()}
    edges = [tuple(r) for r in links.adjacency_edges(spark, path).collect()]
    assert found(links.hubs_and_authorities(spark, path)) == expected_scores(pages, edges, 15)
