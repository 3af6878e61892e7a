"""Corpus operators on small tables that the tests build; all texts are made up for the tests."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import line_dedup
from riskline.llm.exact_dedup import exact_duplicates
from riskline.llm.language import fit_languages, languages
from riskline.llm.line_dedup import drop_repeated_lines, similar_lines
from riskline.llm.mixing import fair_schedule, mix_sources
from riskline.llm.packing import hilbert_keys, pack_documents
from riskline.llm.privacy import find_personal_data, protected_spans
from riskline.llm.quality import assess_quality, measure
from riskline.llm.sharding import assign_shards
from riskline.llm.simhash import drop_near_duplicates, near_duplicates, near_fingerprints
from riskline.llm.toxicity import CompressionClassifier

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string"
ODD = [(1, "same words here", "en", "a", "x", "y"), (2, "same words here", None, "a", None, "y"),
       (2, "same words here", None, "a", None, "y"), (3, None, "en", None, "x", None), (4, "", None, "b", "x", "y"),
       (None, "no id " * 60, "en", "b", "x", "y"), (6, "long " * 30_000, "en", "a", "x", "y")]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_every_operator_takes_odd_and_empty_tables(docs):
    n = docs.count()
    assert exact_duplicates(docs).count() == n
    assert near_duplicates(docs).count() == n
    assert assign_shards(docs, 4).count() == n
    assert fair_schedule(docs).count() == n
    assert assess_quality(docs).count() == n
    assert find_personal_data(docs).count() == n
    assert docs.select(languages(F.col("text"), fit_languages(docs)).alias("l")).count() == n
    assert pack_documents(docs).select("id").distinct().count() == docs.select("doc_id").distinct().count()
    for kept in (drop_repeated_lines(docs), drop_near_duplicates(docs), mix_sources(docs)):
        assert kept.columns == docs.columns
        assert kept.count() <= 2 * n


def test_texts_that_share_a_digest_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, "ab"), (5, "cd"), (6, "x")], "doc_id int, text string")
    for digest in (F.length, F.md5):
        rows = {r.id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, digest=digest).collect()}
        assert rows == {1: (1, 3, True), 2: (2, 2, True), 3: (1, 3, False), 4: (1, 3, False), 5: (2, 2, False),
                        6: (6, 1, True)}


def test_slots_are_gapless_and_growth_only_moves_to_the_new_shard(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    shards = defaultdict(list)
    for r in assign_shards(docs, 7).collect():
        shards[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values()) and len(shards) == 7
    grown = {r.id: r.shard for r in assign_shards(docs, 8).collect()}
    assert grown == {r.id: r.grown_shard for r in assign_shards(docs, 7).collect()}


def test_sources_reach_their_targets(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "a").when(F.col("id") < 3800, "b").otherwise("c").alias("source"),
        F.lit("one two three four").alias("text"))
    rows = fair_schedule(docs).groupBy("source").agg(
        F.sum(F.size("finishes") * F.col("size")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in rows) == pytest.approx(1.5 * 16000)
    for r in rows:
        assert abs(r.taken - r.target) <= 4 and r.target <= 2 * r.size + 1e-6


@pytest.mark.parametrize("dense", [1, 64])
def test_near_fingerprints_connect_like_brute_force(spark, dense):
    draw = random.Random(1)
    prints = {draw.getrandbits(63) for _ in range(30)}
    prints |= {p ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for p in list(prints) for _ in range(4)}

    def groups(links):
        of = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                of[a] = of[b] = min(of[a], of[b])
        return of

    links = near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), dense_block=dense).collect()
    assert groups(links) == groups([p for p in combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 2])


@pytest.mark.parametrize("dense", [1, 1000])
def test_similar_lines_equal_brute_force(spark, monkeypatch, dense):
    monkeypatch.setattr(line_dedup, "DENSE_SEGMENT", dense)
    draw = random.Random(2)
    texts = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(120)})
    lines = spark.createDataFrame([(t,) for t in texts], "line string").withColumn("key", F.xxhash64("line")).withColumn(
        "crc", F.crc32(F.col("line").cast("binary")))
    names = {r.key: r.line for r in lines.collect()}
    found = {frozenset((names[r.a], names[r.b])) for r in similar_lines(lines, 2).collect()}
    assert found == {frozenset(p) for p in combinations(texts, 2) if distance(*p) <= 2}


def test_later_copies_of_a_line_go(spark):
    line = "a line that is long enough to be compared with others"
    docs = spark.createDataFrame([(1, f"{line}\nshort"), (2, f"short\n{line}!\nother"), (3, line)], "doc_id int, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {
        1: f"{line}\nshort", 2: "other", 3: ""}


def test_short_lines_repeat_within_edits_that_fit_their_length(spark):
    docs = spark.createDataFrame([
        (1, "yes\n\na line of medium length\n "), (2, "yes\n\nyet\na line of medium length!\n "),
        (3, "a line of medium lengthy!!\nYes\nyes")], "doc_id int, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {
        1: "yes\n\na line of medium length\n ", 2: "\nyet\n ", 3: "a line of medium lengthy!!\nYes"}


def test_packing_round_trip(spark):
    docs = spark.createDataFrame([(k, f"word{k} " * (k * 13 % 700)) for k in range(60)], "doc_id long, text string")
    pieces = pack_documents(docs, length=256).toPandas()
    for _, part in pieces.sort_values("start").groupby("id"):
        assert part["length"].sum() == part["doc_tokens"].iloc[0]
        assert np.concatenate(part["ids"].to_list())[-1] == 1
        assert list(part["start"]) == [0, *part["length"].cumsum()[:-1]]
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(part["offset"]) == [0, *part["length"].cumsum()[:-1]] and part["length"].sum() <= 256


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_protected_spans():
    text = "to a.b@mail.example.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 or +1 (555) 010-9999"
    assert [(k, text[s:e]) for k, s, e in protected_spans(text)] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]


def test_a_term_that_always_stands_by_an_address_is_found(spark):
    rows = [(k, f"{'plain talk ' * k} zanzibar writes from z@example.org today number {'i' * (k + 3)}") for k in range(6)]
    rows += [(k, f"today plain talk writes from number {k}") for k in range(6, 300)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    terms = {r.doc.text[t.start:t.end] for r in found for t in r.terms}
    assert terms == {"zanzibar"}


def test_text_measures():
    assert measure("a b c a b c\n# x\n# x\n\n") == (10, 10, 2, 1, 6)
    assert measure(None) == (0, 0, 0, 0, 0)


def test_toxicity_on_held_out_texts():
    draw = random.Random(4)
    make = lambda: ["".join(draw.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(draw.randint(1, 4))) for _ in range(80)]
    bad = ["dreckskerl", "vollpfosten", "schwachkopf"]
    texts, labels = [], []
    for k in range(600):
        words = make()
        if k % 3 == 0:
            words[10], words[40], words[60] = bad
        texts.append(" ".join(words))
        labels.append(int(k % 3 == 0))
    model = CompressionClassifier(texts[:450], labels[:450])
    right = [(model.score(t) >= 0.5) == bool(label) for t, label in zip(texts[450:], labels[450:])]
    assert np.mean(right) > 0.95
