"""Operators on documents against plain Python over small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from textloom.llm import bpe, exact_dedup, packing, quality, secrets, simhash, token_counts
from textloom.storage import stored

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LONG = "A sentence that comes again and again, Émile's own. " * 400

# Invented texts; the credentials in them are made up too.
TEXTS = [
    None, "", " \t\n", "one", "one", "One  two\nthree", "One two three", "a b c d e f g h",
    LONG, LONG + "x", LONG.replace(" ", "\n"), "Ünïcödé ΣΑΣ ﬁ é 日本語テキスト 😀😀 it's <|endoftext|> end<|endoftext|>",
    'password = "hunter22" token:abc API_KEY=abcdefgh secret=token:abcdefgh', "AKIA" + "Q7" * 8 + " AKIA1234",
    "😀 0123456789abcdef0123456789abcdef tokEN='deadbeefdeadbeefdeadbeef00'", "x" * 5000, "...", "a b c\x1cd",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Clashing names and a repeated row, as tables may hold them.
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, found string, length long"), "test-docs")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(VOCABULARY)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def raw(ids):
    return np.array(ids, "<u4").tobytes()


def test_equal_texts(docs):
    plain = [re.sub("[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    got = by_id(exact_dedup.exact_duplicates(docs))
    for i, text in enumerate(plain):
        same = [k for k, other in enumerate(plain) if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (same[0], len(same), same[0] == i)
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_give_back_the_text(docs):
    from pyspark.sql import functions as F
    text = exact_dedup.normalised(F.col("text"))
    assert docs.where(F.array_join(exact_dedup.chunks(text), "") != text).isEmpty()
    assert docs.where(F.size(exact_dedup.chunks(text)) > 5).count() > 1


def test_weak_identifiers_are_refused(docs):
    from pyspark.sql import functions as F
    with pytest.raises(ValueError):
        exact_dedup.exact_duplicates(docs, identify=F.length)


def test_repeated_rows_and_rows_without_id(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"])
                 for r in exact_dedup.exact_duplicates(rows).collect())
    assert got == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]


def expected_findings(text):
    rules = [("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_secrets(spark, docs, tmp_path):
    ledger = secrets.update_ledger(docs, str(tmp_path / "ledger"))
    got = by_id(secrets.summary(secrets.findings(docs, ledger)))
    spans = {i: expected_findings(t) for i, t in enumerate(TEXTS)}
    assert sum(map(bool, spans.values())) == 3
    for i, listed in spans.items():
        assert got[i]["spans"] == listed
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert got[i]["n_hex"] == listed.count("hex")


def test_only_unseen_blobs_and_rules_are_scanned(spark, docs, tmp_path):
    path = str(tmp_path / "ledger")
    blobs = len({t or "" for t in TEXTS})
    assert secrets.update_ledger(docs, path).count() == 3 * blobs
    assert secrets.update_ledger(docs, path).count() == 3 * blobs
    newer = [secrets.RULES[0]._replace(version=2, least=9), *secrets.RULES[1:]]
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(99, "new")], "doc_id long, text string"))
    ledger = secrets.update_ledger(more, path, newer)
    assert ledger.count() == 3 * blobs + blobs + 3
    assert by_id(secrets.summary(secrets.findings(docs, ledger, newer)))[12]["n_assign"] == 0
    assert by_id(secrets.summary(secrets.findings(docs, ledger)))[12]["n_assign"] == 2


@pytest.mark.parametrize("sent", [0, 100_000])
def test_only_new_texts_are_moved(spark, docs, tmp_path, monkeypatch, sent):
    monkeypatch.setattr(secrets, "SENT", sent)
    ledger = secrets.update_ledger(docs, str(tmp_path / "ledger"))
    assert secrets.unseen(docs, ledger, secrets.RULES).isEmpty()
    more = docs.select("text").union(spark.createDataFrame([("new",), ("new",)], "text string"))
    assert [(r["text"], r["done"]) for r in secrets.unseen(more, ledger, secrets.RULES).collect()] == [("new", [])]


def test_masking(spark, docs, tmp_path):
    from pyspark.sql import functions as F
    found = secrets.findings(docs, secrets.update_ledger(docs, str(tmp_path / "ledger")))
    masked = by_id(found.select("doc_id", secrets.redacted(F.col("text"), F.col("found")).alias("text")))
    assert masked[12]["text"] == '[secret]" token:abc [secret] secret=token:abcdefgh'
    assert masked[14]["text"] == "😀 [secret] [secret]'"
    assert masked[0]["text"] is None and masked[8]["text"] == LONG


def test_masking_texts_with_many_findings(spark):
    from pyspark.sql import functions as F
    # Made-up digests between words, some of them in the value of a made-up password.
    digest = "0123456789abcdef" * 2
    texts = ["é\n" * 700 + f"word {digest} " * n + f"password={digest}x" * (n % 2) + " end" for n in (1, 2, 3, 5000, 5001)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = F.udf(lambda t: sorted((m.start(), m.end()) for p in ("password=[0-9a-z]+", "[0-9a-f]{24,}") for m in re.finditer(p, t)),
                  "array<struct<start:bigint,end:bigint>>")
    found = stored(df.withColumn("found", spans("text")), "made-up-findings")
    for i, masked in found.select("doc_id", secrets.redacted(F.col("text"), F.col("found"))).collect():
        assert masked == re.sub("password=[0-9a-z]+|[0-9a-f]{24,}", "[secret]", texts[i])


def test_encoding_equals_the_library(docs, tokenizer):
    got = by_id(bpe.encoded(docs, VOCABULARY))
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(got[i]) == (i, len(ids), hashlib.sha256(raw(ids)).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest())


def test_merges_follow_rank_then_position():
    ranks = {("a", "a"): 0, ("aa", "a"): 1, ("b", "aa"): 2}
    assert bpe.merge(list("aaaaa"), ranks) == ["aa", "aaa"]
    assert bpe.merge(list("baab"), ranks) == ["baa", "b"]
    assert bpe.merge([], ranks) == []


def check_packing(pieces, texts, tokenizer, window):
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces.collect():
        documents[piece["doc_id"]].append(piece)
        sequences[piece["sequence_id"]].append(piece)
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece in sorted(documents[i], key=lambda p: p["start"]):
            assert (piece["start"], piece["doc_tokens"]) == (at, len(ids))
            at += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(raw(ids[piece["start"]:at]))
        assert at == len(ids)
    padding = 0
    for members in sequences.values():
        at = 0
        for piece in sorted(members, key=lambda p: p["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= window
        padding += window - at if at & (at - 1) else 0
    return padding


@pytest.mark.parametrize("window", [2048, 16])
def test_packing(docs, tokenizer, window):
    assert check_packing(packing.packed(docs, VOCABULARY, window=window), TEXTS, tokenizer, window) == 0


def test_plan_uses_every_piece_once():
    histogram = np.random.default_rng(1).integers(0, 50, 257)
    histogram[0], histogram[100] = 0, 5000  # one length has most pieces
    plan = packing.plan(histogram)
    placed = np.bincount(plan.slots[:, 0], plan.slots[:, 2], 257)
    assert (placed + plan.left == histogram).all() and (plan.left >= 0).all()
    assert plan.left.sum() < histogram.sum()
    with pytest.raises(ValueError):
        packing.plan(np.ones(100, int))


def test_context_limits(docs, tokenizer):
    lengths = np.array([len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS])
    rows = token_counts.context_limits(token_counts.length_histogram(docs, VOCABULARY)).collect()
    assert sorted(r["context_limit"] for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        limit = r["context_limit"]
        assert (r["docs_within"], r["docs_longer"]) == ((lengths <= limit).sum(), (lengths > limit).sum())
        assert r["truncated_tokens"] == np.minimum(lengths, limit).sum() and r["total_tokens"] == lengths.sum()


def test_fingerprint_of_few_words():
    from xxhash import xxh64_intdigest

    def as_signed(x):
        return x - (1 << 64) if x >> 63 else x

    assert simhash.fingerprint(b" \n", 4) == 0
    assert simhash.fingerprint("Ä B\x0bc".encode(), 4) == as_signed(xxh64_intdigest("Ä b c".encode(), 42))
    two = [xxh64_intdigest(x, 42) for x in ("a b c d", "b c d e")]
    assert simhash.fingerprint(b"A b c d e", 4) == as_signed(two[0] & two[1])  # over half of two is both


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_all_close_fingerprints_are_found(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    prints = {int(x) for x in base}
    for x in base:  # chains of small changes, and some bits that go together
        for _ in range(6):
            for bit in rng.integers(0, 64, rng.integers(1, 4)):
                x ^= np.int64(np.uint64(1) << np.uint64(bit))
            prints.add(int(x))
    prints = sorted(prints)
    df = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    total, both = simhash.bit_counts(df.select("fingerprint"))
    assert total == len(prints)
    parts = simhash.allocate(total, both, distance)
    assert sum(p.threshold + 1 for p in parts) == distance + 1
    got = {(min(a, b), max(a, b)) for a, b in simhash.close_pairs(df, parts, distance).collect()}
    values = np.array(prints).view(np.uint64)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    assert got == {(i, j) for i, j in np.argwhere(apart <= distance).tolist() if i < j}


def test_near_duplicates(docs):
    got = by_id(simhash.near_duplicates(docs))
    assert got[0]["fingerprint"] == "0" * 16
    assert [got[i]["component_id"] for i in (0, 1, 2, 3, 4, 5, 6)] == [0, 0, 0, 3, 3, 5, 5]
    assert got[10]["component_id"] == 8


def expected_fingerprint(text, shingle):
    from xxhash import xxh64_intdigest
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return "0" * 16
    hashes = [xxh64_intdigest(" ".join(words[i:i + shingle]).encode(), 42) for i in range(max(1, len(words) - shingle + 1))]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicates_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    # Made-up texts: copies with a few other words, and one of more shingles than are counted at once.
    base = [[f"W{x}" for x in rng.integers(0, 500, 300)] for _ in range(8)]
    texts = [" ".join([*words[:at], "other", *words[at + 1:]]) for words in base for at in (5, 150, 298)]
    texts += [" ".join(f"w{x}" for x in rng.integers(0, 5000, 70_000)), None, "", "few words", texts[0]]
    df = spark.createDataFrame([(2 * i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = by_id(simhash.near_duplicates(df))
    prints = [expected_fingerprint(t, 4) for t in texts]
    assert [got[2 * i]["fingerprint"] for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:  # the smallest row that links lead to
        group = [min(group[j] for j, y in enumerate(prints) if (int(x, 16) ^ int(y, 16)).bit_count() <= 4) for x in prints]
    assert [got[2 * i]["component_id"] for i in range(len(texts))] == [2 * g for g in group]
    assert 8 < len(set(group)) < len(texts) - 2


def test_very_long_texts(spark, tokenizer):
    # Made-up texts beyond the length that is encoded at once, with and without spaces.
    texts = ["It's a long, long way. " * 60_000, "no-spaces" * 130_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = by_id(bpe.encoded(df, VOCABULARY))
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [got[i]["ids_sha256"] for i in (0, 1)] == [hashlib.sha256(raw(x)).hexdigest() for x in ids]
    assert check_packing(packing.packed(df, VOCABULARY), texts, tokenizer, 2048) == 0
    lengths = token_counts.context_limits(token_counts.length_histogram(df, VOCABULARY)).collect()
    assert sorted(r["context_limit"] for r in lengths) == sorted(map(len, ids))


def test_quality_of_odd_rows(spark):
    # Made-up texts; an id on two texts, clashing names and a very long text.
    rows = [(i, f"word{i % 7} " + ("awful" if i % 2 else "fine"), 9, 9.0) for i in range(100)]
    rows += [(1, "word1 fine", 9, 9.0), (200, "fine word3 " * 100_000, 9, 9.0), (None, "word1 awful", 9, 9.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, expected_grade double")
    ratings = spark.createDataFrame([(i, 2 - i % 2 * 2) for i in range(2, 100)], "doc_id long, grade int")
    got = quality.scored(docs, quality.train(docs, ratings)).collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["kept"]) for r in got) == sorted(
        (i if i is not None else -1, "fine" in text) for i, text, _, _ in rows)


def test_quality_learns_grades(spark):
    rng = np.random.default_rng(0)
    words = [f"word{i}" for i in range(300)]
    marks = {0: ["awful"], 1: ["!!!", "$$$"], 2: []}  # invented signs of a grade
    grades = rng.integers(0, 3, 900).tolist()
    texts = [" ".join([*rng.choice(words, 40), *marks[g], *rng.choice(words, 5)]) for g in grades]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i % 3] + [(-5, 1), (None, 2), (7, None)],
                                    "doc_id long, grade int")
    model = quality.train(docs, ratings)
    got = by_id(quality.scored(docs, model))
    held_out = [i for i in range(900) if i % 3 == 0]
    assert np.mean([got[i]["kept"] == (grades[i] == 2) for i in held_out]) > 0.97
    assert len(got) == 902 and 0 <= got[-1]["expected_grade"] <= 2
    kept = {r["doc_id"] for r in quality.selected(docs, model).collect()}
    assert kept == {i for i, r in got.items() if r["kept"]}


def test_quality_learns_from_ratings_of_few_documents_among_many(spark):
    # Made-up texts; most ratings are of other documents.
    rows = [(i, f"word{i % 7} " + ("awful" if i % 2 else "fine")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.range(100_000).selectExpr("id as doc_id", "int(2 - id % 2 * 2) as grade")
    got = by_id(quality.scored(docs, quality.train(docs, ratings, sample=150)))
    assert all(got[i]["kept"] == (i % 2 == 0) for i in range(200))


def test_repeated_ids_train_once(spark, monkeypatch):
    # Made-up texts; three ids make up all rows.
    docs = spark.range(3000).selectExpr("id % 3 as doc_id", "concat('text ', id) as text", "'x' as grade", "0 as features")
    ratings = spark.createDataFrame([(i, g) for i in range(3) for g in (2, 1)] * 5, "doc_id long, grade int")
    used = []
    monkeypatch.setattr(quality, "fit", lambda documents, grades: used.append((len(documents), grades.tolist())))
    quality.train(docs, ratings, sample=3)
    assert used == [(3, [1, 1, 1])]


def test_unrated_documents_are_kept(spark, docs):
    none = spark.createDataFrame([], "doc_id long, grade int")
    model = quality.train(docs, none)
    assert model is None
    assert quality.scored(docs, model).where("kept").count() == len(TEXTS)


def test_empty_tables(spark, empty, tmp_path):
    ledger = secrets.update_ledger(empty, str(tmp_path / "ledger"))
    results = [exact_dedup.exact_duplicates(empty), secrets.summary(secrets.findings(empty, ledger)),
               bpe.encoded(empty, VOCABULARY), packing.packed(empty, VOCABULARY), simhash.near_duplicates(empty),
               token_counts.context_limits(token_counts.length_histogram(empty, VOCABULARY))]
    assert [r.count() for r in results] == [0] * 6
