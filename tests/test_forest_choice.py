"""Choosing the forest's depth and measuring its inputs."""

import pytest

from riskline.operators import forest as rf
from riskline.operators.importance import INPUTS
from riskline.plans import model
from riskline.plans.artifacts import trained


def test_ranking_quality_counts_pairs(spark):
    scores = [(0.1, 0), (0.4, 0), (0.4, 1), (0.4, 1), (0.9, 1), (0.9, 0), (0.2, 1)]
    above = [(p > q) + (p == q) / 2 for p, a in scores if a for q, b in scores if not b]
    found = rf.ranking_quality(spark.createDataFrame(scores, "probability double, stroke int"))
    assert found == pytest.approx(sum(above) / len(above))


def test_best_depth_prefers_the_smaller_of_equals():
    assert rf.best_depth([(8, 0, 9, 3, 0.7), (3, 0, 9, 3, 0.7), (5, 0, 9, 3, 0.6), (5, 1, 9, 3, None)]) == 3
    assert rf.best_depth([(3, 0, 9, 3, None)]) is None


def test_folds_without_a_class_have_no_quality(spark):
    rows = spark.createDataFrame([(k % 2, 0, [float(k)]) for k in range(8)] + [(0, 1, [1.0])] * 2,
                                 "stroke int, fold int, features array<double>")
    found = rf.cross_validate(rows, depths=[2], folds=2, trees=2)
    assert found == [(2, 0, 2, 8, None), (2, 1, 8, 2, None)]


def test_fewer_forests_learn_at_once_from_many_rows():
    assert rf.forests_at_once(300_000, cores=8, most=4) == 4
    assert rf.forests_at_once(800_000, cores=8, most=4) == 2
    assert rf.forests_at_once(50_000_000, cores=8, most=4) == 1
    assert rf.forests_at_once(0, cores=8, most=4) == 4


def test_depths_are_tuned_beside_the_forest_in_use(spark, tables_dir):
    before = trained(spark, tables_dir)
    rows = model.tune_stroke_forest(spark, tables_dir).collect()
    assert {(r.max_depth, r.fold) for r in rows} == {(d, f) for d in (3, 5, 8) for f in range(4)}
    assert len({r.trained_rows + r.scored_rows for r in rows}) == 1
    assert len({r.max_depth for r in rows if r.chosen}) == 1 and sum(r.chosen for r in rows) == 4
    assert all(0.5 < r.auc <= 1 for r in rows if r.max_depth == 5)
    assert trained(spark, tables_dir) == before


def test_importance_of_inputs(spark, tables_dir):
    rows = {r.input: r for r in model.forest_input_importance(spark, tables_dir).collect()}
    metrics = {r.metric: r.value for r in model.evaluate_stroke_forest(spark, tables_dir).collect()}
    assert set(rows) == set(INPUTS)
    assert len({r.skill for r in rows.values()}) == 1
    assert rows["age"].skill == pytest.approx((metrics["Recall"] + metrics["Specificity"]) / 2)
    assert max(rows.values(), key=lambda r: r.loss).input == "age"
