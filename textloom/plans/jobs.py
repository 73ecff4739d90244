"""The report jobs: each reads its input paths, computes one report and
writes it as a text folder.

Inputs may be plain text files or folders (one record per line) or Parquet
line tables.  A job fails if its output exists; with ``--replace`` it writes the
new output first and keeps the old one beside it.  Run one from the command line
with::

    python -m textloom.plans.jobs title_count --titles T --stop-words S \\
        --delimiters D --output OUT

``python -m textloom.plans.jobs --help`` lists the jobs and their options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import click_depth, hubs
from textloom.operators import links as link_ops
from textloom.operators import pagerank as pr
from textloom.operators import posts as post_ops
from textloom.operators import visits as visit_ops
from textloom.operators import words
from textloom.operators.reports import (punctuality_lines, span_lines, stats_lines, tag_lines,
                                        tsv_lines)
from textloom.sources.adjacency import read_adjacency
from textloom.plans.loads import add_months, load_posts, load_visits
from textloom.sources.lines import read_delimiters, read_lines, read_lookup
from textloom.sources.posts import read_posts
from textloom.sources.reports import write_lines
from textloom.sources.visits import read_visits
from textloom.storage import replaced


def _counts(spark, titles, stop_words, delimiters) -> DataFrame:
    return words.word_count(read_lines(spark, titles), read_delimiters(spark, delimiters),
                            read_lookup(spark, stop_words))


def title_count(spark: SparkSession, titles: str, stop_words: str, delimiters: str, output: str) -> None:
    """``word TAB count`` for every title word left after stop-word removal."""
    write_lines(tsv_lines(_counts(spark, titles, stop_words, delimiters), ["word", "count"]), output)


def top_titles(spark: SparkSession, titles: str, stop_words: str, delimiters: str, output: str, n: int = 10) -> None:
    """The ``n`` most frequent title words, ``word TAB count`` in order."""
    top = words.top_words(_counts(spark, titles, stop_words, delimiters), n)
    write_lines(tsv_lines(top, ["word", "count"], keep=["position"]), output,
                order_by=[F.col("position")], single_file=True)


def top_title_statistics(spark: SparkSession, titles: str, stop_words: str, delimiters: str, output: str,
                         n: int = 10) -> None:
    """Mean, Sum, Min, Max and Var lines of the ``n`` largest word counts."""
    stats = words.top_word_stats(_counts(spark, titles, stop_words, delimiters), n)
    write_lines(stats_lines(stats), output, order_by=[F.col("seq")], single_file=True)


def orphan_pages(spark: SparkSession, links: str, output: str) -> None:
    """Ids mentioned exactly once in the link file, one per line."""
    graph = read_adjacency(spark, links)
    write_lines(tsv_lines(link_ops.orphan_pages(graph), ["node"]), output)


def top_popular_links(spark: SparkSession, links: str, output: str, n: int = 10) -> None:
    """The ``n`` most linked pages, ``node TAB in_links`` in order."""
    top = link_ops.top_linked_pages(read_adjacency(spark, links).edges, n)
    write_lines(tsv_lines(top, ["node", "in_links"], keep=["position"]), output,
                order_by=[F.col("position")], single_file=True)


def popularity_league(spark: SparkSession, links: str, league: str, output: str) -> None:
    """``node TAB league_rank`` for every linked league member."""
    members = read_lookup(spark, league, "bigint").withColumnRenamed("value", "node")
    ranked = link_ops.league_rank(read_adjacency(spark, links).edges, members)
    write_lines(tsv_lines(ranked, ["node", "league_rank"]), output)


def top_visit_pairs(spark: SparkSession, visits: str, output: str, n: int = 10) -> None:
    """The ``n`` most frequent visitor/visitee pairs, ascending."""
    top = visit_ops.top_visit_pairs(visit_ops.visit_pair_counts(read_visits(spark, visits)), n)
    write_lines(tsv_lines(top, ["pair", "visits"], keep=["position"]), output,
                order_by=[F.col("position")], single_file=True)


def visitor_span(spark: SparkSession, visits: str, output: str) -> None:
    """``visitor TAB first last count`` with classic long dates."""
    write_lines(span_lines(visit_ops.visitor_span(read_visits(spark, visits))), output)


def incomplete_visits_with_sample(spark: SparkSession, visits: str, output: str, fraction: float = 0.1,
                                  seed: int | None = None, single_file: bool = False) -> None:
    """Every incomplete log line plus a random ``fraction`` of the others,
    sorted by line.  The folder is globally sorted across its part files;
    ``single_file=True`` writes one file through one task instead."""
    kept = visit_ops.sample_keep_incomplete(read_visits(spark, visits), fraction=fraction, seed=seed)
    write_lines(kept.select("line"), output, order_by=[F.col("line")], single_file=single_file)


def hourly_punctuality(spark: SparkSession, visits: str, output: str) -> None:
    """One line of named punctuality values per appointment hour."""
    stats = visit_ops.hourly_punctuality(visit_ops.arrival_delays(read_visits(spark, visits)))
    write_lines(punctuality_lines(stats), output)


def pagerank_ideal(spark: SparkSession, links: str, output: str, k: int = 15, n: int | None = None,
                   state_dir: str | None = None) -> None:
    """Undamped PageRank after exactly ``k`` rounds, ``node TAB rank``.
    Passing the same ``state_dir`` again resumes after its last written
    round."""
    pagerank_taxed(spark, links, output, k=k, beta=1.0, n=n, state_dir=state_dir)


def pagerank_taxed(spark: SparkSession, links: str, output: str, k: int = 15, beta: float = 1.0,
                   n: int | None = None, state_dir: str | None = None) -> None:
    """PageRank with teleport, ``k`` rounds, ``node TAB rank``.  Ids are
    opaque text, as in the classic job."""
    graph = read_adjacency(spark, links, id_type="string")
    ranks = pr.pagerank(graph, k=k, beta=beta, n=n, run_dir=state_dir)
    write_lines(tsv_lines(ranks, ["node", "rank"]), output)


def hubs_and_authorities(spark: SparkSession, links: str, output: str, k: int = 15) -> None:
    """``node TAB authority TAB hub`` of every page after ``k`` rounds."""
    write_lines(tsv_lines(hubs.hubs_and_authorities(read_adjacency(spark, links), k), ["node", "authority", "hub"]), output)


def page_click_depth(spark: SparkSession, links: str, league: str, output: str) -> None:
    """``node TAB clicks TAB start_page`` for every page that links from league pages lead to."""
    members = read_lookup(spark, league, "bigint").withColumnRenamed("value", "node")
    reached = click_depth.click_depth(read_adjacency(spark, links), members).where("clicks is not null")
    write_lines(tsv_lines(reached, ["node", "clicks", "start_page"]), output)


def visitor_companions(spark: SparkSession, visits: str, output: str) -> None:
    """Every two visitors who come to the same meetings, with the number of meetings and of hosts."""
    pairs = visit_ops.companions(read_visits(spark, visits))
    write_lines(tsv_lines(pairs, ["visitor_a", "visitor_b", "meetings", "hosts", "first_at", "last_at"]), output)


def _tag_report(spark, posts, output, answer_types, single_file):
    counts = post_ops.question_answer_counts(read_posts(spark, posts), answer_types=answer_types)
    report = post_ops.tag_report(counts)
    write_lines(tag_lines(report), output, order_by=[F.col("position")], single_file=single_file)


def tag_report(spark: SparkSession, posts: str, output: str, single_file: bool = False) -> None:
    """Per-tag report, every non-question post counted as an answer."""
    _tag_report(spark, posts, output, None, single_file)


def tag_report_type2(spark: SparkSession, posts: str, output: str, single_file: bool = False) -> None:
    """Per-tag report counting only type-2 posts as answers."""
    _tag_report(spark, posts, output, [2], single_file)


def _print(account: DataFrame) -> None:
    print("\t".join(account.columns))
    for row in account.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))


def visit_log_load(spark: SparkSession, visits: str, output: str) -> None:
    """Tables of visits and of bad lines, and an account per month."""
    _print(load_visits(read_lines(spark, visits), output).orderBy("month"))


def post_dump_load(spark: SparkSession, posts: str, output: str) -> None:
    """Tables of posts and of bad lines, and an account by outcome."""
    _print(load_posts(read_lines(spark, posts), output).orderBy("outcome"))


def visit_log_by_month(spark: SparkSession, visits: str, output: str) -> None:
    """Add the release months that the table at ``output`` doesn't hold yet."""
    for month in add_months(read_lines(spark, visits), output):
        print(month)


# Jobs that fill tables; all others write text reports.
LOADS = {"visit_log_load": (visit_log_load, ["visits"]), "post_dump_load": (post_dump_load, ["posts"]),
         "visit_log_by_month": (visit_log_by_month, ["visits"])}

# Job name -> (function, input options); the suite runs these.
JOBS = {
    "title_count": (title_count, ["titles", "stop_words", "delimiters"]),
    "top_titles": (top_titles, ["titles", "stop_words", "delimiters"]),
    "top_title_statistics": (top_title_statistics, ["titles", "stop_words", "delimiters"]),
    "orphan_pages": (orphan_pages, ["links"]),
    "top_popular_links": (top_popular_links, ["links"]),
    "popularity_league": (popularity_league, ["links", "league"]),
    "top_visit_pairs": (top_visit_pairs, ["visits"]),
    "visitor_span": (visitor_span, ["visits"]),
    "incomplete_visits_with_sample": (incomplete_visits_with_sample, ["visits"]),
    "hourly_punctuality": (hourly_punctuality, ["visits"]),
    "pagerank_ideal": (pagerank_ideal, ["links"]),
    "pagerank_taxed": (pagerank_taxed, ["links"]),
    "tag_report": (tag_report, ["posts"]),
    "tag_report_type2": (tag_report_type2, ["posts"]),
}

# Reports that are only run by name.
SINGLE = {"hubs_and_authorities": (hubs_and_authorities, ["links"]),
          "page_click_depth": (page_click_depth, ["links", "league"]),
          "visitor_companions": (visitor_companions, ["visits"])}

_NUMERIC = {"n": int, "k": int, "beta": float, "fraction": float, "seed": int}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m textloom.plans.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (fn, inputs) in (JOBS | SINGLE | LOADS).items():
        p = sub.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0])
        for opt in inputs:
            p.add_argument("--" + opt.replace("_", "-"), required=True, dest=opt)
        p.add_argument("--output", required=True)
        params = fn.__code__.co_varnames[:fn.__code__.co_argcount]
        for opt, kind in _NUMERIC.items():
            if opt in params:
                p.add_argument("--" + opt, type=kind)
        if "state_dir" in params:
            p.add_argument("--state-dir", dest="state_dir")
        if name not in LOADS:
            p.add_argument("--replace", action="store_true")
        if "single_file" in params:
            p.add_argument("--single-file", action="store_true", dest="single_file")
    suite = sub.add_parser("suite", help="Run the classic reports, each into OUTPUT/<job>.")
    for opt in ["titles", "stop_words", "delimiters", "links", "league", "visits", "posts"]:
        suite.add_argument("--" + opt.replace("_", "-"), required=True, dest=opt)
    suite.add_argument("--output", required=True)
    args = vars(parser.parse_args(argv))
    name = args.pop("job")
    from textloom.session import build_session
    spark = build_session(app_name=f"textloom-{name}")
    if name == "suite":
        from textloom.plans.suite import run_jobs
        root = args.pop("output")
        for row in run_jobs(spark, args, root).orderBy("job").collect():
            print(f"{row['job']}\t{row['lines']}\t{row['output']}")
        return 0
    fn = (JOBS | SINGLE | LOADS)[name][0]
    replace = args.pop("replace", False)
    kwargs = {k: v for k, v in args.items() if v is not None}
    if replace:
        replaced(spark, kwargs.pop("output"), lambda path: fn(spark, output=path, **kwargs))
    else:
        fn(spark, **kwargs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
