"""Saved feature states and forests, and the sinks that must not lose rows."""

import os
import subprocess
import sys

import pytest

from riskline.plans import artifacts
from riskline.plans import model as Mo
from riskline.sources.jdbc import rows_to_store
from tests.conftest import data_dir


@pytest.fixture
def model_dir(spark, tmp_path):
    spark.conf.set(artifacts.MODEL_DIR, str(tmp_path / "models"))
    yield str(tmp_path / "models")
    spark.conf.unset(artifacts.MODEL_DIR)


def test_preparing_again_follows_the_records(spark, model_dir, tmp_path):
    records = spark.read.parquet(f"{data_dir('sf0.001')}/patient_records.parquet")
    path = str(tmp_path / "tables" / "patient_records.parquet")
    records.limit(200).write.parquet(path)
    before = Mo.prepare_patient_features(spark, str(tmp_path / "tables"))
    few = before.count()
    records.write.mode("overwrite").parquet(path)
    assert Mo.prepare_patient_features(spark, str(tmp_path / "tables")).count() > few
    assert before.count() == few


def test_another_application_scores_with_the_saved_forest(spark, model_dir, tmp_path):
    tables = data_dir("sf0.001")
    Mo.train_stroke_forest(spark, tables)
    saved = artifacts.trained(spark, tables)
    ours = Mo.score_patient_records(spark, tables)
    out = str(tmp_path / "scores")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "riskline", "run", "score_patient_records", tables, "--out", out,
                           "--master", "local[2]", "--model-dir", model_dir],
                          cwd=root, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    theirs = spark.read.parquet(out)
    assert ours.exceptAll(theirs).count() == 0 and theirs.count() == ours.count()
    assert artifacts.trained(spark, tables) == saved


def test_a_retried_batch_stores_only_what_is_missing(spark):
    batch = spark.range(10).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "1.0 AS prediction")
    half = batch.where("offset < 5").select("topic", "partition", "offset")
    assert sorted(r["offset"] for r in rows_to_store(batch, half).collect()) == [5, 6, 7, 8, 9]
    assert rows_to_store(batch, half.limit(0)).count() == 10
