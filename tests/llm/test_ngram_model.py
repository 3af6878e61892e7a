"""The n-gram model keeps all n-grams apart, in one part or several; all texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import ngrams
from riskline.llm.quality import assess_quality


def test_unseen_ngrams_stay_unseen_in_a_large_model(spark):
    even = spark.range(1 << 22).select(F.lit(5).alias("order"), (F.col("id") * 2).alias("key"), F.lit(-1.0).alias("value"))
    found = ngrams.NgramModel(even).log_probabilities(np.arange(10_000, dtype=np.uint64))
    assert (found[::2] == -1).all() and (found[1::2] == 0).all()


def test_a_model_in_parts_gives_the_same_bits(spark, monkeypatch):
    draw = random.Random(6)
    docs = spark.createDataFrame([(k, "".join(draw.choices("abcdefgh ", k=400)), "en") for k in range(20)],
                                 "doc_id int, text string, lang string")
    whole = {r.doc.doc_id: r.bits for r in assess_quality(docs).collect()}
    monkeypatch.setattr(ngrams, "PART_ENTRIES", 6000)
    parts = {r.doc.doc_id: r.bits for r in assess_quality(docs).collect()}
    assert parts == pytest.approx(whole, rel=1e-5)
