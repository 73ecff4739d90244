import pytest

from tests.conftest import lines_df
from textloom.operators import links
from textloom.sources.adjacency import parse_adjacency

LINKS = ["1: 2 3 3", "2: 3 9", "3: 3", "4: 2 8 8", "5:"]


@pytest.fixture()
def graph(spark):
    return parse_adjacency(lines_df(spark, LINKS))


@pytest.fixture()
def league(spark):
    return spark.createDataFrame([(v,) for v in [1, 2, 3, 8, 9, 9]], "node bigint")


def pairs(df, a, b):
    return {r[a]: r[b] for r in df.collect()}


def test_in_degree(graph):
    assert pairs(links.in_degree(graph.edges), "node", "in_links") == {2: 2, 3: 4, 8: 2, 9: 1}


def test_orphans_both_modes(graph):
    assert sorted(r[0] for r in links.orphan_pages(graph).collect()) == [1, 4, 5, 9]
    assert sorted(r[0] for r in links.orphan_pages_declared_only(graph).collect()) == [1, 4, 5]


def test_top_linked(graph):
    got = [tuple(r) for r in links.top_linked_pages(graph.edges, 2).orderBy("position").collect()]
    assert got == [(1, 3, 4), (2, 2, 2)]


def test_league_counts_and_ranks(graph, league):
    assert pairs(links.league_link_counts(graph.edges, league), "node", "in_links") == {2: 2, 3: 4, 8: 2, 9: 1}
    assert pairs(links.league_rank(graph.edges, league), "node", "league_rank") == {9: 0, 2: 1, 8: 1, 3: 3}
    full = links.league_rank(graph.edges, league, include_unlinked=True)
    assert pairs(full, "node", "league_rank") == {1: 0, 9: 1, 2: 2, 8: 2, 3: 4}
    assert pairs(full, "node", "in_links") == {1: 0, 9: 1, 2: 2, 8: 2, 3: 4}


def test_repeated_declarations_and_blank_lines(spark):
    g = parse_adjacency(lines_df(spark, ["7: 8", "", "   ", "7:  9  9 ", "8:"]))
    assert sorted(r[0] for r in g.nodes.collect()) == [7, 7, 8]
    assert sorted(tuple(r) for r in g.edges.collect()) == [(7, 8), (7, 9), (7, 9)]
    out = {r["node"]: (r["out_links"], r["lines"]) for r in links.out_degree(g).collect()}
    assert out == {7: (3, 2), 8: (0, 1)}
    # 7 is declared twice, so it is mentioned twice and is no orphan.
    assert sorted(r[0] for r in links.orphan_pages(g).collect()) == []
    assert sorted(r[0] for r in links.orphan_pages_declared_only(g).collect()) == [7]


def test_dead_ends_dangling_and_summary(spark, graph):
    assert pairs(links.dead_end_pages(graph), "node", "in_links") == {5: 0}
    dangling = {r["node"]: (r["in_links"], r["sources"]) for r in links.dangling_targets(graph).collect()}
    assert dangling == {8: (2, 1), 9: (1, 1)}
    lines = lines_df(spark, LINKS + ["", " "])
    row = links.link_quality_summary(lines, parse_adjacency(lines)).first().asDict()
    assert row == {"blank_lines": 2, "declared_pages": 5, "repeated_declarations": 0, "links": 9,
                   "self_links": 1, "repeated_links": 2, "dangling_targets": 2, "dead_ends": 1}


def test_non_integer_id_fails(spark):
    g = parse_adjacency(lines_df(spark, ["1: 2x"]))
    with pytest.raises(Exception):
        g.edges.collect()


def test_string_ids(spark):
    g = parse_adjacency(lines_df(spark, ["A: B C", "C:"]), id_type="string")
    assert sorted(tuple(r) for r in g.edges.collect()) == [("A", "B"), ("A", "C")]


def test_counts_below_with_tolerance(spark):
    from textloom.operators.relational import count_clearly_below, count_strictly_below
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0 + 1e-13), ("c", 2.0), ("d", 2.0), ("e", 3.0), ("f", 1.0 + 1e-9)],
                               "node string, rank double")
    exact = {r["node"]: r["below"] for r in count_strictly_below(df, "rank").collect()}
    assert exact == {"a": 0, "b": 1, "f": 2, "c": 3, "d": 3, "e": 5}
    loose = {r["node"]: r["below"] for r in count_clearly_below(df, "rank", 1e-12).collect()}
    assert loose == {"a": 0, "b": 0, "f": 2, "c": 3, "d": 3, "e": 5}


def test_league_list_rejects_non_integers(spark):
    from textloom.sources.lines import lookup_values
    assert sorted(r[0] for r in lookup_values(lines_df(spark, ["3", "1", "3"]), "bigint").collect()) == [1, 3]
    with pytest.raises(Exception):
        lookup_values(lines_df(spark, ["3", "x1"]), "bigint").collect()


def test_nodes_alone_fail_on_a_target_that_is_no_integer(spark):
    with pytest.raises(Exception, match="non-integer"):
        parse_adjacency(lines_df(spark, ["5: 6 x7"])).nodes.collect()
