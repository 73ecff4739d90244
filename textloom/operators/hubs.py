"""Hubs and authorities: pages that link to good pages, and pages that good
link lists point to.

A round sums hub scores along the links, and the authority scores that this
gives back against them (see ``link_blocks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.link_blocks import SOURCES, TARGETS, LinkBlocks
from textloom.sources.adjacency import Graph


def _total(scores: DataFrame) -> float:
    return scores.agg(F.sum("total")).first()[0] or 1.0


def hubs_and_authorities(graph: Graph, k: int = 15) -> DataFrame:
    """``node, authority, hub`` for every page after ``k`` rounds (at least one)
    that start from equal hub scores.  Each kind of score adds up to 1; a page
    without in-links has authority 0, one without out-links hub score 0.
    Repeated links count each time."""
    links = LinkBlocks(graph)
    try:
        hubs, total = links.step(lambda sums, leaving, _: sums + 1.0), 1.0
        for left in reversed(range(max(1, k))):
            # The scale of authorities cancels out.
            authorities = links.step(lambda sums, leaving, _, total=total: sums / total, hubs, go=TARGETS, keep=not left)
            hubs = links.step(lambda sums, leaving, _: sums, authorities, come=SOURCES)
            total = _total(hubs)
    finally:
        links.release()
    return links.by_page(authority=authorities, hub=hubs).select(
        "node", (F.col("authority") / F.lit(_total(authorities))).alias("authority"), (F.col("hub") / F.lit(total)).alias("hub"))
