"""Hard negatives against brute force; all vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import negatives
from riskline.llm.negatives import hard_negatives, packed_products

SCHEMA = "vec_id long, label int, embedding array<float>, row string"


@pytest.mark.parametrize("most", [1, 300, 10 ** 6, 2 ** 40])
def test_packed_products_are_exact(most):
    draw = np.random.default_rng(1)
    left, right = draw.integers(-most, most, (7, 64)), draw.integers(-most, most, (101, 64))
    assert (packed_products(left, right) == left.astype(object) @ right.T.astype(object)).all()
    assert packed_products(left, right[:0]).shape == (7, 0)


def expected(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, v in rows:
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            other = [r for r in ranked if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:10]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(other, 1)} \
                if anchor % 10 == 0 else set()
    return out


@pytest.mark.parametrize("at_once", [30, 20_000])
def test_mined_rows_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(negatives, "CANDIDATES_AT_ONCE", at_once)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once // 5)
    draw = np.random.default_rng(2)
    rows = [(k, int(draw.integers(4)), [x / 4 for x in draw.integers(-3, 5, 6).tolist()], "x") for k in range(200)]
    rows += [(200, None, [1.0] * 6, "x"), (210, 1, None, "x"), (220, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"),
             (230, 1, [float("nan")] * 6, "x"), (240, 1, [float("-inf")] * 6, "x"), (250, 99, [1.0] * 6, "x")]
    found = hard_negatives(spark.createDataFrame(rows + rows[:20], SCHEMA), is_anchor=F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), is_anchor=F.lit(True)).count() == 0
