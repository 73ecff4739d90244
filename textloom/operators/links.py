"""Link popularity over a parsed adjacency ``Graph``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.relational import count_strictly_below, top_k
from textloom.sources.adjacency import Graph


def in_degree(edges: DataFrame) -> DataFrame:
    """``node, in_links`` for every page with at least one in-link; repeated
    links and self-links count.  Map-side partial counts absorb hub pages."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))


def page_profile(graph: Graph) -> DataFrame:
    """``node, lines, out_links, in_links`` for every id of the link file.

    ``lines`` counts the lines declaring the page.  Every piece of the file
    contributes to its line's page (a declaration or an out-link) and, for a
    target, to the target's in-links; both are emitted from one scan and
    summed in one aggregation."""
    p = graph.pieces
    head = F.col("pos") == 0
    contributions = F.when(head, F.array(F.struct(
        F.col("src").alias("node"), F.lit(1).alias("l"), F.lit(0).alias("o"), F.lit(0).alias("i"))
    )).otherwise(F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("l"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("id").alias("node"), F.lit(0).alias("l"), F.lit(0).alias("o"), F.lit(1).alias("i"))))
    rows = p.select(F.explode(contributions).alias("c")).select("c.*")
    return rows.groupBy("node").agg(F.sum("l").cast("bigint").alias("lines"),
                                    F.sum("o").cast("bigint").alias("out_links"),
                                    F.sum("i").cast("bigint").alias("in_links"))


def out_degree(graph: Graph) -> DataFrame:
    """``node, out_links, lines`` for every declared page, zero included."""
    return graph.pieces.groupBy(F.col("src").alias("node")).agg(
        F.count_if(F.col("pos") > 0).alias("out_links"), F.count_if(F.col("pos") == 0).alias("lines"))


def orphan_pages(graph: Graph) -> DataFrame:
    """Ids mentioned exactly once in the link file, as a line head or as a
    target: a declared page nobody links to, or an undeclared page linked
    exactly once.  A page declared twice or linking to itself is not one."""
    return (graph.pieces.groupBy(F.col("id").alias("node"))
            .agg(F.count(F.lit(1)).alias("mentions"))
            .where(F.col("mentions") == 1).select("node"))


def orphan_pages_declared_only(graph: Graph) -> DataFrame:
    """Distinct declared pages that no link points to."""
    return (graph.pieces.groupBy(F.col("id").alias("node"))
            .agg(F.max((F.col("pos") == 0).cast("int")).alias("declared"),
                 F.max((F.col("pos") > 0).cast("int")).alias("linked"))
            .where((F.col("declared") == 1) & (F.col("linked") == 0)).select("node"))


def top_linked_pages(edges: DataFrame, n: int = 10) -> DataFrame:
    """``position, node, in_links`` of the ``n`` most linked pages, by
    in-links descending then node ascending."""
    return top_k(in_degree(edges), n, [F.col("in_links").desc(), F.col("node").asc()]) \
        .select("position", "node", "in_links")


def league_link_counts(edges: DataFrame, league: DataFrame) -> DataFrame:
    """In-link counts of league members (column ``node``), counting links
    from any page.  Links are counted first: partial counts take up the links
    of a hub page before anything is shuffled by target."""
    return in_degree(edges).join(league.select("node").distinct(), "node", "left_semi")


def league_rank(edges: DataFrame, league: DataFrame, include_unlinked: bool = False) -> DataFrame:
    """For each member, the number of members with strictly fewer in-links
    (``league_rank``).  Without ``include_unlinked`` members with no in-link
    are absent and raise nobody's rank; with it they take part with a count
    of 0 and the result keeps ``in_links``."""
    counts = league_link_counts(edges, league)
    if include_unlinked:
        members = league.select("node").distinct()
        counts = (members.join(counts, "node", "left")
                  .select("node", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")))
    ranked = count_strictly_below(counts, "in_links", "league_rank")
    cols = ["node", "in_links", "league_rank"] if include_unlinked else ["node", "league_rank"]
    return ranked.select(*cols)


def dead_end_pages(graph: Graph) -> DataFrame:
    """Declared pages without any out-link, with their in-link count."""
    return (page_profile(graph).where((F.col("lines") > 0) & (F.col("out_links") == 0))
            .select("node", "in_links"))


def dangling_targets(graph: Graph) -> DataFrame:
    """Targets no line declares: ``node, in_links, sources`` (distinct
    linking pages).  The distinct count is planned as an aggregation on
    ``(dst, src)`` first, so a hub target does not land on one task whole."""
    per_target = (graph.edges.groupBy(F.col("dst").alias("node"))
                  .agg(F.count(F.lit(1)).alias("in_links"),
                       F.count_distinct("src").alias("sources")))
    declared = graph.nodes.distinct()
    return per_target.join(declared, "node", "left_anti")


def link_quality_summary(lines: DataFrame, graph: Graph) -> DataFrame:
    """One-row profile of a link file: blank lines, declared pages, pages
    declared twice or more, links, self-links, repeated links, dangling
    targets and dead ends.  Three partial profiles (per line, per page, per
    link pair) are each reduced to one row and summed."""
    names = ["blank_lines", "declared_pages", "repeated_declarations", "links",
             "self_links", "repeated_links", "dangling_targets", "dead_ends"]

    def row(**values):
        return [values.get(n, F.lit(0)).cast("bigint").alias(n) for n in names]

    nonempty = F.size(F.filter(F.split(F.col("line"), " ", -1), lambda p: p != "")) > 0
    per_line = lines.agg(*row(blank_lines=F.count_if(~nonempty)))
    prof = page_profile(graph)
    per_page = prof.agg(*row(
        declared_pages=F.count_if(F.col("lines") > 0),
        repeated_declarations=F.count_if(F.col("lines") >= 2),
        dangling_targets=F.count_if((F.col("lines") == 0) & (F.col("in_links") > 0)),
        dead_ends=F.count_if((F.col("lines") > 0) & (F.col("out_links") == 0))))
    pairs = graph.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))
    per_pair = pairs.agg(*row(
        links=F.coalesce(F.sum("c"), F.lit(0)),
        self_links=F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("c"))), F.lit(0)),
        repeated_links=F.coalesce(F.sum(F.col("c") - 1), F.lit(0))))
    both = per_line.unionByName(per_page).unionByName(per_pair)
    return both.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
