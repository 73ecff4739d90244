"""Groups of alike titles and of mutually reachable pages against plain Python."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from textloom.functions.text import token_array
from textloom.operators import title_groups
from textloom.plans import links, titles


def closure(start, neighbours):
    seen, todo = {start}, [start]
    while todo:
        new = neighbours.get(todo.pop(), set()) - seen
        seen |= new
        todo += new
    return seen


def expected_groups(word_sets, copies):
    near = {a: {b for b, y in word_sets.items() if b != a and 4 * len(x & y) >= 3 * len(x | y)}
            for a, x in word_sets.items() if x}
    return sorted((a, min(closure(a, near)), copies[a]) for a in near if near[a])


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_alike_titles(spark):
    stops = spark.createDataFrame([("the",), (None,)], "value string")
    lines = ["Red_Fox", "fox red", "The fox", "the", "", None, "a b c d", "a b c", "a b c d", "b c d e f", "c d e f", "lone"]
    got = found(title_groups.duplicate_titles(lines_df(spark, lines), " _", stops))
    assert got == [("Red_Fox", "Red_Fox", 1), ("a b c", "a b c", 1), ("a b c d", "a b c", 2),
                   ("b c d e f", "b c d e f", 1), ("c d e f", "b c d e f", 1), ("fox red", "Red_Fox", 1)]


def test_alike_titles_of_all_sizes(spark):
    pick = random.Random(5)
    base = [[f"w{pick.randrange(60)}" for _ in range(size)] for size in (3, 4, 5, 7, 9, 12, 16, 21, 28, 40) for _ in range(4)]
    lines = [" ".join(pick.sample(words, len(words) - pick.randrange(len(words) // 4 + 1))) for words in base for _ in range(6)]
    want = expected_groups({x: set(x.split()) for x in lines}, {x: lines.count(x) for x in lines})
    stops = spark.createDataFrame([], "value string")
    assert found(title_groups.duplicate_titles(lines_df(spark, lines), " ", stops)) == want


def test_alike_titles_of_a_table(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    lines, delims, stops = titles._inputs(spark, path)
    stop_set = {r["value"] for r in stops.collect()}
    all_lines = [r["line"] for r in lines.where("line is not null").collect()]
    sets = {r["line"]: set(r["w"]) - stop_set for r in
            lines.where("line is not null").select("line", token_array(F.col("line"), delims).alias("w")).collect()}
    copies = {x: 0 for x in sets}
    for line in all_lines:
        copies[line] += 1
    assert found(titles.duplicate_title_groups(spark, path)) == expected_groups(sets, copies)


def test_links_grow_with_the_number_of_alike_titles(spark):
    words = [[f"w{i}" for i in range(6)] + [f"x{k}"] for k in range(300)]
    sets = spark.createDataFrame(list(enumerate(words)), "node bigint, words array<string>")
    assert found(title_groups.alike_sets(sets).distinct()) == [(i, 0) for i in range(1, 300)]


def test_no_titles(spark):
    stops = spark.createDataFrame([], "value string")
    assert found(title_groups.duplicate_titles(lines_df(spark, []), " ", stops)) == []
    assert found(title_groups.word_associations(lines_df(spark, []), " ", stops)) == []


def expected_traps(pages, edges):
    out, back = {}, {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    rows = []
    for page in pages:
        group = closure(page, out) & closure(page, back)
        ends = [b for a in group for b in out.get(a, ())]
        rows.append((page, min(group), len(group), bool(ends) and set(ends) <= group))
    return sorted(rows)


def test_link_traps_of_a_table(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    pages = [r["node"] for r in links.graph(spark, path).pieces.selectExpr("id as node").distinct().collect()]
    edges = [tuple(r) for r in links.adjacency_edges(spark, path).collect()]
    assert found(links.link_trap_groups(spark, path)) == expected_traps(pages, edges)
