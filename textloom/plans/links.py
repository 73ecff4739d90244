"""Link-popularity queries over ``link_lines`` and ``league_lines``.

SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.operators import click_depth, hubs, link_groups, links
from textloom.plans import tables
from textloom.sources.adjacency import Graph, parse_adjacency

# The adjacency parse in SQL: pieces at single spaces, empty pieces ignored.
_GRAPH_CTE = """
lp AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS p FROM link_lines),
nodes AS (SELECT CAST(replace(p[1], ':', '') AS BIGINT) AS node FROM lp WHERE len(p) > 0),
edges AS (SELECT src, CAST(t AS BIGINT) AS dst FROM (
            SELECT CAST(replace(p[1], ':', '') AS BIGINT) AS src, unnest(p[2:]) AS t
            FROM lp WHERE len(p) > 1)),
indeg AS (SELECT dst AS node, count(*) AS in_links FROM edges GROUP BY dst),
outdeg AS (SELECT n.node, count(e.src) AS out_links FROM (SELECT DISTINCT node FROM nodes) n
           LEFT JOIN edges e ON e.src = n.node GROUP BY n.node),
league AS (SELECT DISTINCT CAST(line AS BIGINT) AS node FROM league_lines),
league_counts AS (SELECT i.node, i.in_links FROM indeg i JOIN league l ON l.node = i.node)
"""

ADJACENCY_NODES_SQL = f"WITH {_GRAPH_CTE} SELECT node FROM nodes"
ADJACENCY_EDGES_SQL = f"WITH {_GRAPH_CTE} SELECT src, dst FROM edges"
PAGE_IN_DEGREE_SQL = f"WITH {_GRAPH_CTE} SELECT node, in_links FROM indeg"
PAGE_OUT_DEGREE_SQL = f"""WITH {_GRAPH_CTE}
SELECT o.node, o.out_links, l.lines FROM outdeg o
JOIN (SELECT node, count(*) AS lines FROM nodes GROUP BY node) l USING (node)"""
ORPHAN_PAGES_SQL = f"""WITH {_GRAPH_CTE}
SELECT node FROM (SELECT node FROM nodes UNION ALL SELECT dst FROM edges)
GROUP BY node HAVING count(*) = 1"""
ORPHAN_PAGES_DECLARED_ONLY_SQL = f"""WITH {_GRAPH_CTE}
SELECT DISTINCT node FROM nodes WHERE node NOT IN (SELECT dst FROM edges)"""
TOP_POPULAR_LINKS_SQL = f"""WITH {_GRAPH_CTE}
SELECT CAST(row_number() OVER (ORDER BY in_links DESC, node) AS INTEGER) AS position, node, in_links
FROM indeg ORDER BY in_links DESC, node LIMIT 10"""
LEAGUE_MEMBERS_SQL = f"WITH {_GRAPH_CTE} SELECT node FROM league"
LEAGUE_LINK_COUNTS_SQL = f"WITH {_GRAPH_CTE} SELECT node, in_links FROM league_counts"
POPULARITY_LEAGUE_SQL = f"""WITH {_GRAPH_CTE}
SELECT node, CAST(rank() OVER (ORDER BY in_links) - 1 AS BIGINT) AS league_rank FROM league_counts"""
LEAGUE_RANK_WITH_UNLINKED_SQL = f"""WITH {_GRAPH_CTE}
SELECT node, in_links, CAST(rank() OVER (ORDER BY in_links) - 1 AS BIGINT) AS league_rank FROM (
  SELECT l.node, CAST(coalesce(c.in_links, 0) AS BIGINT) AS in_links
  FROM league l LEFT JOIN league_counts c USING (node))"""
DEAD_END_PAGES_SQL = f"""WITH {_GRAPH_CTE}
SELECT o.node, coalesce(i.in_links, 0) AS in_links FROM outdeg o LEFT JOIN indeg i USING (node)
WHERE o.out_links = 0"""
DANGLING_TARGETS_SQL = f"""WITH {_GRAPH_CTE}
SELECT dst AS node, count(*) AS in_links, count(DISTINCT src) AS sources FROM edges
WHERE dst NOT IN (SELECT node FROM nodes) GROUP BY dst"""
LINK_QUALITY_SUMMARY_SQL = f"""WITH {_GRAPH_CTE}
SELECT
  (SELECT count(*) FROM lp WHERE len(p) = 0) AS blank_lines,
  (SELECT count(DISTINCT node) FROM nodes) AS declared_pages,
  (SELECT count(*) FROM (SELECT node FROM nodes GROUP BY node HAVING count(*) >= 2)) AS repeated_declarations,
  (SELECT count(*) FROM edges) AS links,
  (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
  (SELECT count(*) FROM edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS repeated_links,
  (SELECT count(DISTINCT dst) FROM edges WHERE dst NOT IN (SELECT node FROM nodes)) AS dangling_targets,
  (SELECT count(*) FROM outdeg WHERE out_links = 0) AS dead_ends"""


def graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The link file of ``tables_dir`` parsed into pages and links (integer ids)."""
    return parse_adjacency(tables.lines(spark, tables_dir, "link_lines"))


def adjacency_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty adjacency line: the declared page."""
    return graph(spark, tables_dir).nodes


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link target listed on an adjacency line."""
    return graph(spark, tables_dir).edges


def page_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links of every page that has any, repeated links and self-links included."""
    return links.in_degree(graph(spark, tables_dir).edges)


def page_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-links and declaring lines of every declared page, zero included."""
    return links.out_degree(graph(spark, tables_dir))


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids mentioned exactly once in the link file, as a line head or as a target."""
    return links.orphan_pages(graph(spark, tables_dir))


def orphan_pages_declared_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared pages that no link points to."""
    return links.orphan_pages_declared_only(graph(spark, tables_dir))


def top_popular_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pages with the most in-links, highest first."""
    return links.top_linked_pages(graph(spark, tables_dir).edges, 10)


def league_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The league: distinct page ids of the league list."""
    return tables.league(spark, tables_dir)


def league_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links of league members, counting links from any page."""
    return links.league_link_counts(graph(spark, tables_dir).edges, tables.league(spark, tables_dir))


def popularity_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each linked league member, the number of linked members with fewer in-links."""
    return links.league_rank(graph(spark, tables_dir).edges, tables.league(spark, tables_dir))


def league_rank_with_unlinked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League ranks where members without in-links take part with a count of zero."""
    return links.league_rank(graph(spark, tables_dir).edges, tables.league(spark, tables_dir),
                             include_unlinked=True)


def dead_end_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared pages without out-links (where link-based rank leaks), with their in-links."""
    return links.dead_end_pages(graph(spark, tables_dir))


def dangling_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets no line declares, with their in-links and distinct linking pages."""
    return links.dangling_targets(graph(spark, tables_dir))


def link_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the link file: lines, pages, links and their irregularities."""
    lines = tables.lines(spark, tables_dir, "link_lines")
    return links.link_quality_summary(lines, parse_adjacency(lines))


def link_trap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its group of mutually reachable pages, and whether the group traps rank."""
    return link_groups.link_traps(graph(spark, tables_dir))


def page_click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many links lead to every page from the nearest league page, and which page that is."""
    return click_depth.click_depth(graph(spark, tables_dir), tables.league(spark, tables_dir))


def hubs_and_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's score as an authority and as a hub after 15 rounds."""
    return hubs.hubs_and_authorities(graph(spark, tables_dir), k=15)
