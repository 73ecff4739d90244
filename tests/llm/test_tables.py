"""Operators on embeddings, pages, conversations and graphs, and the pipeline."""

import hashlib
import os
import re
from datetime import datetime, timezone
from itertools import product

import numpy as np
import pytest

import corpus_pipeline
from textloom.llm import chat, near_vectors, queries, warc


def smallest_reachable(nodes, links):
    found = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_near_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(12, 20))
    vectors = [(base[i % 12] + rng.normal(size=20) * rng.choice([0.05, 0.25, 0.4]), i % 3) for i in range(300)]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(vectors)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(40)]  # exact copies
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [float("inf"), *[0.0] * 19]]
    rows += [(400 + i, v, 1) for i, v in enumerate(odd)] + [(500, rows[0][1], None), (501, [1e200] * 20, 1), (502, [1e-200] * 20, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = [(i, np.array(v) / max(map(abs, v)), label) for i, v, label in rows if i < 400 or i > 500]
    links = [(i, j) for (i, a, x), (j, b, y) in product(good, good)
             if i < j and x == y and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93]
    expected = smallest_reachable([r[0] for r in rows], links)
    for tile in (8192, 25):
        got = {r["vec_id"]: r for r in near_vectors.near_vectors(df, tile=tile).collect()}
        assert len(got) == len(rows) and len(links) > 500
        for i, found in expected.items():
            assert got[i]["n_links"] == sum(i in pair for pair in links)
            assert (got[i]["component_id"], got[i]["kept"]) == (found, found == i)
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_many_near_copies_are_compared_in_bounded_memory():
    import tracemalloc
    rng = np.random.default_rng(1)
    base = rng.normal(size=64)
    block = near_vectors.units(base + rng.normal(size=(4096, 64)) * 0.05)
    tracemalloc.start()
    i, j = near_vectors.close_pairs(block[:near_vectors.ROWS], block, np.eye(64), 0.93)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(i) == near_vectors.ROWS * 4096 and peak < 200e6


def test_repeated_vectors_count_as_others(spark):
    rows = [(1, [1.0, 2.0], 0)] * 3 + [(2, [-1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(df).collect())
    assert got == [(1, 2, 1)] * 3 + [(2, 0, 2)]


def test_archive(spark, tmp_path):
    big = "<p>é</p>" * 200
    rows = [(1, "http://a\r\nWARC-Type: x", big), (2, None, big), (7, "u", big), (3, "u", "small"), (4, "u", "small"),
            (5, "u", None), (-6, "u", ""), (9, "u", "x" * 999), (10, "u", "x" * 999), (11, "u", "y" * 1000), (12, "u", "y" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path, captured=datetime(2024, 2, 3, 4, 5, 6, tzinfo=timezone.utc))
    records = warc.read_archive(spark, path)
    got = {r["page_id"]: r for r in warc.record_summary(records).collect()}
    holder = {1: 7, 2: 7, 11: 12}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert tuple(got[page_id]) == (page_id, len(payload), hashlib.sha1(payload).hexdigest(),
                                       "revisit" if page_id in holder else "response", holder.get(page_id))
    assert spark.read.parquet(f"{path}/payloads").count() == 5
    warc.write_files(records, str(tmp_path / "files"))
    whole, blocks = [], {}
    for file in (tmp_path / "files").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            header, rest = rest.split(b"\r\n\r\n", 1)
            size = int(re.search(rb"\r\nContent-Length: (\d+)$", header)[1])
            blocks[int(re.search(rb"WARC-Record-ID: <urn:page:(-?\d+)>", header)[1])] = rest[:size]
            assert rest[size:size + 4] == b"\r\n\r\n"
            whole, rest = [*whole, header + b"\r\n"], rest[size + 4:]
    assert blocks == {page_id: b"" if page_id in holder else (html or "").encode() for page_id, _, html in rows}
    assert all(x.startswith(b"WARC/1.1\r\n") and x.count(b"\r\nWARC-Type: ") == 1 for x in whole)
    assert all(b"\r\nWARC-Date: 2024-02-03T04:05:06Z\r\n" in x for x in whole)
    assert sum(b"\r\nWARC-Profile: " in x for x in whole) == len(holder)
    warc.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_archive_of_repeated_pages_and_pages_without_id(spark, tmp_path):
    big = "made-up page " * 100
    rows = [(1, "u", big, "x"), (2, "u", big, "x"), (2, "u", big, "y"), (None, "u", big, "x"), (None, None, "z" * 2000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    got = warc.record_summary(warc.read_archive(spark, str(tmp_path / "archive"))).select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, "revisit", 2), (2, "response", None), (2, "response", None), (None, "response", None), (None, "revisit", 2)]


def cheapest(roles):
    """The least cost over all ways to label, merge and insert, by brute force."""
    best = {0: 0}
    for role in roles:
        new = {}
        for (state, cost), target in product(best.items(), (1, 2, 3)):
            new[target] = min(new.get(target, float("inf")), cost + chat.STEPS[role][state][target].cost)
        best = new
    return min(cost + chat.END_COSTS[state] for state, cost in best.items())


def test_steps():
    user, assistant, system = 2, 3, 1
    assert chat.STEPS[user][0][user].cost == 0 and chat.STEPS[assistant][user][assistant].cost == 0
    assert chat.STEPS[user][user][user] == (chat.MERGE, (), True)
    assert chat.STEPS[assistant][0][assistant] == (chat.INSERT, (user,), False)
    assert chat.STEPS[system][user][system].cost == float("inf")  # a system turn comes first only


def test_repair_costs_least():
    for roles in product(range(4), repeat=4):
        states, before, cost = chat.repair(list(roles)), 0, 0
        for role, state in zip(roles, states):
            cost += chat.STEPS[role][before][state].cost
            before = state
        assert cost + chat.END_COSTS[before] == cheapest(roles)


def test_conversations_over_several_tasks(spark):
    rng = np.random.default_rng(3)
    names = ["user", "assistant", "system", "bot", None]
    # Made-up turns; conversation 1 is far longer than a task's share.
    rows = [(1, i, names[k], f"t{i}") for i, k in enumerate(rng.choice(5, 400, p=[.4, .4, .05, .1, .05]))]
    rows += [(c, i, names[k], None if i == 2 else "<|im_end|>") for c in (0, 2, 3) for i, k in enumerate(rng.choice(5, 5))]
    rows += [(None, None, "user", "lost")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    got = chat.formatted(df).collect()
    assert len(got) == len(rows)
    for conversation in (0, 1, 2, 3, None):
        turns = sorted((r for r in got if r["conv_id"] == conversation), key=lambda r: r["turn"] or 0)
        markup = "".join(r["rendered"] for r in turns)
        parts = markup.split(chat.CLOSE)
        assert parts.pop() == "" and all(p.startswith(chat.OPEN) and p.count(chat.OPEN) == 1 for p in parts)
        roles = [p[len(chat.OPEN):].split("\n")[0] for p in parts]
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)
        codes = [chat.ROLES.index(r["role"]) if r["role"] in chat.ROLES else 0 for r in turns]
        inserted = sum(r["inserted"] for r in turns) + (turns[-1]["repaired_role"] == "user") + 2 * (turns[-1]["repaired_role"] == "system")
        merged, relabelled = (sum(x in r["action"] for r in turns) for x in ("merged", "relabelled"))
        assert chat.INSERT * inserted + chat.MERGE * merged + chat.RELABEL * relabelled == cheapest(codes)
    assert chat.formatted(df.limit(0)).count() == 0


def test_repair_does_not_depend_on_later_tasks(spark):
    # Made-up turns of one conversation, some repeated, over several tasks.
    rng = np.random.default_rng(4)
    rows = [(1, int(i) // 2, ["user", "assistant", "bot"][k], f"t{i // 3}", "x") for i, k in enumerate(rng.choice(3, 300))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rendered string").repartition(6)
    done = chat.formatted(df)
    expected = sorted(map(tuple, done.collect()))
    assert len(expected) == len(rows)
    assert sorted(map(tuple, done.coalesce(1).collect())) == expected
    assert sorted(map(tuple, done.limit(0).union(done).union(done).collect())) == sorted(expected * 2)


def test_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        sizes.append(docs.count())
        if name != "packing":
            assert docs.columns == queries.table(spark, folder, "documents").columns
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] <= sizes[5]
    nothing = queries.table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        nothing = corpus_pipeline.stored(stage(spark, nothing, folder), "nothing")
    assert nothing.count() == 0


LONG_TEXT = " ".join(f"word{i}" for i in range(400))


def left(spark, stage, rows):
    """The rows that ``stage`` leaves of made-up ones."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    return sorted(map(tuple, stage(spark, docs, "").collect()), key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_equal, corpus_pipeline.drop_similar])
def test_dropping_a_copy_spares_other_texts_of_its_id(spark, stage):
    rows = [(1, "a", "x"), (2, "a", "y"), (2, LONG_TEXT, "z")]
    assert left(spark, stage, rows) == [rows[0], rows[2]]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_equal, corpus_pipeline.drop_similar])
def test_one_copy_stays_of_repeated_rows_and_rows_without_id(spark, stage):
    rows = [(3, "a", "x")] * 4 + [(None, "a", "y")] * 2 + [(None, LONG_TEXT, "z")] * 3
    assert left(spark, stage, rows) == [rows[0], rows[-1]]
