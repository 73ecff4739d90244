"""Adjacency lists: ``SRC: DST DST ...``, one line per declared page.

A line is cut at single spaces and empty pieces are ignored, so blank lines
and double spaces carry no meaning.  The first piece, with every ``:``
removed, is the declared page; every later piece is a link target.  A line
``SRC:`` declares a page with no links.  Repeated targets, self-links,
undeclared targets and pages declared on several lines are all kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.sources.lines import read_lines


@dataclass(frozen=True)
class Graph:
    """A parsed link file.

    ``pieces`` has one row per non-empty piece: ``src`` (the line's page),
    ``pos`` (0 for the head) and ``id`` (the page the piece names).
    ``nodes`` and ``edges`` are views of it, so a query that needs both still
    scans the link file once.
    """

    pieces: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """One row per non-empty line: ``node``."""
        return self.pieces.where(F.col("pos") == 0).select(F.col("id").alias("node"))

    @property
    def edges(self) -> DataFrame:
        """One row per link: ``src, dst``."""
        return self.pieces.where(F.col("pos") > 0).select("src", F.col("id").alias("dst"))


def _typed_id(piece: Column, id_type: str) -> Column:
    if id_type == "string":
        return piece
    value = piece.try_cast(id_type)
    return F.coalesce(value, F.raise_error(
        F.concat(F.lit("adjacency line holds a non-integer page id: "), piece)).cast(id_type))


def adjacency_pieces(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Explode adjacency lines into ``src, pos, id`` rows (see ``Graph``).
    All pieces of a line are read before any is used, so a malformed target
    fails a job that only needs the declared pages too."""
    pieces = F.filter(F.split(F.col("line"), " ", -1), lambda p: p != "")
    ids = F.transform("pieces", lambda piece, pos: _typed_id(
        F.when(pos == 0, F.replace(piece, F.lit(":"), F.lit(""))).otherwise(piece), id_type))
    return (lines.select(pieces.alias("pieces")).where(F.size("pieces") > 0)
            .select(ids.alias("ids")).select(F.get("ids", F.lit(0)).alias("src"), F.posexplode("ids").alias("pos", "id")))


def parse_adjacency(lines: DataFrame, id_type: str = "bigint") -> Graph:
    """Parse a line table (column ``line``) into a ``Graph``.

    ``id_type`` is ``'bigint'`` (a non-integer id fails the job) or
    ``'string'`` (ids are opaque text)."""
    return Graph(adjacency_pieces(lines, id_type))


def read_adjacency(spark: SparkSession, path: str, id_type: str = "bigint") -> Graph:
    """Read and parse an adjacency file, folder or line table."""
    return parse_adjacency(read_lines(spark, path), id_type)
