"""Spelling variants, top inner products and proofs of rows against plain
Python over small made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from textloom.llm import manifest, spelling, top_products


def apart(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected_forms(counts):
    near = {w: [x for x in counts if apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    found = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return found


def test_spelling_forms(spark):
    choose = random.Random(1)
    words = {"".join(choose.choices("abé", k=choose.randint(5, 8))) for _ in range(300)}
    words |= {"a" * n for n in range(5, 9)} | {"x" * 3000, "x" * 3001, "straße", "strasse", "strase", "étude", "etude"}
    counts = {w: choose.choice([3, 4, 7, 15, 40, 100]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = [tuple(r) for r in spelling.spelling_forms(df).collect()]
    expected = expected_forms(counts)
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[2] != r[1] and r[1] for r in got)  # a form that has a form
    assert spelling.spelling_forms(df.limit(0)).count() == 0


def test_words_of_texts(spark):
    long = "ab" * 50_000
    docs = spark.createDataFrame([("Écoles ÉCOLES école's STRAßE, four",), (None,), ("",), (long,)], "text string")
    words = docs.select(F.explode(spelling.word_runs(F.col("text"), 5)).alias("word"))
    assert sorted(r["word"] for r in words.collect()) == sorted(["Écoles", "Écoles", "école", "straße", long])
    again = words.union(words).union(words).union(spark.createDataFrame([(None,), ("four",)] * 3, "word string"))
    assert {tuple(r) for r in spelling.word_counts(again).collect()} == {("Écoles", 6), ("école", 3), ("straße", 3), (long, 3)}


def expected_products(rows, k=10):
    vectors = {}
    for i, v, _ in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v):
            new = [int(np.floor(1024 * x)) for x in v]
            vectors[i] = min(vectors.get(i, new), new)
    found = []
    for query in (i for i in vectors if i % 10 == 0):
        scores = [(-sum(x * y for x, y in zip(vectors[query], v)), i) for i, v in vectors.items()
                  if i != query and len(v) == len(vectors[query])]
        found += [(query, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_top_products(spark, monkeypatch, parts):
    rng = np.random.default_rng(parts)
    rows = [(i, [float(x) for x in rng.normal(size=6)], "x") for i in range(150)]
    rows += [(200 + i, rows[7][1], "x") for i in range(60)]  # many equal vectors, more than a result holds
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf"), *[0.0] * 5], [1.0, -1.0], [0.5, 2.0], [0.0] * 6, [1e5] * 6, [-1e5] * 6]
    rows += [(1000 + 10 * i, v, "x") for i, v in enumerate(odd)] + [rows[0], (None, rows[0][1], "x"), (10, [9.0] * 6, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    monkeypatch.setattr(top_products, "VECTORS", 50)  # several blocks
    monkeypatch.setattr(top_products, "QUERIES", 8)
    got = top_products.top_products(df, F.col("vec_id") % 10 == 0, parts=parts)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected_products(rows)
    assert top_products.top_products(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_products_are_exact_or_refused():
    large = np.array([[2**30 + 1, 3]])
    assert top_products.products(large, large)[0, 0] == (2**30 + 1) ** 2 + 9
    with pytest.raises(OverflowError):
        top_products.products(large * 4, large * 4)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        start = place // 16 * 16
        yield level[start:place], level[place + 1:start + 16]
        place //= 16


def expected_proofs(rows):
    def leaf(*fields):
        return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))

    groups = defaultdict(list)
    for doc_id, source, text, received in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text), leaf(doc_id, source, received), doc_id))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: tree([r[2] for r in sorted(groups[name], key=lambda r: r[:3])]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    found = []
    for n, name in enumerate(names):
        for place, (_, _, own, folded, doc_id) in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            way = [*siblings(trees[name], place), *siblings(top, n)]
            for left, right in way:
                folded = digest("".join([*left, folded, *right]))
            proof = digest("".join(x for left, right in way for x in left + right))
            found.append((doc_id, own, trees[name][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return found


# Made-up rows; some have arrived changed.
SOURCES = {
    "one row": [(5, "a", "text", "text")],
    "one changed row": [(5, None, "text", "next")],
    "a run that is just full": [(i, "a", "x", "x") for i in range(16)],
    "a hot source and small ones": [(i, "hot", f"t{i}", f"t{i}" if i % 3 else None) for i in range(300)]
                                   + [(1000 + i, f"s{i}", None, None) for i in range(20)] + [(2000, None, "é", "e"), (2001, "", "", None)],
    "repeated rows and ids": [(1, "a", "x", "x")] * 3 + [(1, "a", "y", "x"), (None, "a", "z", "z"), (None, None, "z", "z")],
    "a long text": [(1, "a", "ab " * 700_000, "ab " * 700_000), (2, "a", "x", "x")],
}


@pytest.mark.parametrize("name", SOURCES)
def test_proofs(spark, tmp_path, name):
    docs = spark.createDataFrame([(*r, 1) for r in SOURCES[name]], "doc_id long, source string, text string, received string, leaf int")
    leaves = manifest.leaves(docs.repartition(4), fields=("doc_id", "source", "text"), received={"text": "received"})
    manifest.write_manifest(leaves, str(tmp_path / "manifest"))
    got = sorted(map(tuple, manifest.proofs(spark, str(tmp_path / "manifest")).collect()), key=str)
    assert got == sorted(expected_proofs(SOURCES[name]), key=str)


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    manifest.write_manifest(manifest.leaves(docs), str(tmp_path / "manifest"))
    assert manifest.proofs(spark, str(tmp_path / "manifest")).count() == 0
