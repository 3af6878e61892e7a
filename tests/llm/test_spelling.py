"""Spelling variants against brute force; all words are made up for the tests."""

import random
from collections import Counter

import pytest

from riskline.llm import spelling
from riskline.llm.spelling import similar_words, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("per_index", [10, 50_000])
def test_pairs_equal_brute_force(spark, monkeypatch, per_index):
    monkeypatch.setattr(spelling, "WORDS_PER_INDEX", per_index)
    draw = random.Random(3)
    words = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(3, 8))) for _ in range(250)})
    words += ["x" * 2000, "x" * 2001]
    pairs = similar_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(pairs) == len(set(pairs))
    assert {tuple(p) for p in pairs} == {(a, b) for a in words for b in words if a != b and one_edit(a, b)}


def test_forms_lead_to_the_most_frequent_neighbour(spark):
    times = {"letter": 130, "leter": 999, "lettr": 9, "lettre": 5, "Lettera": 26, "letterab": 5, "lessen": 5, "lesson": 5,
             "bitter": 25, "better": 25, "botter": 5}
    texts = [(k, f"{word} {word}") for word, n in times.items() for k in range(n // 2)]
    texts += [(k, word) for word, n in times.items() for k in range(n % 2)]
    docs = spark.createDataFrame(texts + [(1, None), (2, ""), (3, "rareword")], "n int, text string")
    rows = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert rows == {
        "letter": (None, "letter", 130, 2, None), "lettre": (None, "lettre", 5, 0, None),
        "lettera": ("letter", "letter", 26, 2, 130), "letterab": ("lettera", "letter", 5, 1, 26),
        "lessen": (None, "lessen", 5, 1, None), "lesson": (None, "lesson", 5, 1, None),
        "bitter": (None, "bitter", 25, 2, None), "better": ("letter", "letter", 25, 3, 130),
        "botter": ("better", "letter", 5, 2, 25)}


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("ÀBCDEFG-abcdefg2ÀBCDEFG short",)] * 3 + [("abcdefg " * 100_000,)], "text string")
    counted = Counter({r.word: r.n for r in spelling_variants(docs).collect()})
    assert counted == {"Àbcdefg": 6, "abcdefg": 100_003}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string, word string, n int")).count() == 0
