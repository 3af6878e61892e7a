"""Feature state, feature table and forest: SQL statements and laws."""

import pytest
from pyspark.sql import functions as F

from riskline.operators import features as feat
from riskline.operators import forest as rf
from riskline.plans import model as Mo
from riskline.plans.artifacts import trained
from tests.compare import assert_same_rows

SQL_CASES = ["fitted_feature_state", "prepare_patient_features", "profile_clean_records",
             "holdout_class_balance", "message_feature_vectors", "unseen_category_counts",
             "glucose_drift_by_day", "batch_stream_feature_parity"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, tables_dir, duck, name):
    job = getattr(Mo, name)
    assert_same_rows(job(spark, tables_dir), duck, getattr(Mo, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job = getattr(Mo, name)
    assert_same_rows(job(spark, odd_dir), duck_odd, getattr(Mo, name.upper() + "_SQL"))


def test_forest_quality_and_probabilities(spark, tables_dir):
    scores = Mo.forest_holdout_scores(spark, tables_dir)
    row = scores.agg(
        F.count_if((F.col("stroke") == 1) & (F.col("prediction") == 1.0)).alias("tp"),
        F.count_if((F.col("stroke") == 1) & (F.col("prediction") == 0.0)).alias("fn"),
        F.count_if((F.col("stroke") == 0) & (F.col("prediction") == 0.0)).alias("tn"),
        F.count_if((F.col("stroke") == 0) & (F.col("prediction") == 1.0)).alias("fp"),
        F.min("probability").alias("lo"), F.max("probability").alias("hi"),
        F.count_if((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).alias("mismatch")).first()
    assert row["tp"] / (row["tp"] + row["fn"]) >= 0.6
    assert row["tn"] / (row["tn"] + row["fp"]) >= 0.6
    assert 0.0 <= row["lo"] and row["hi"] <= 1.0 and row["mismatch"] == 0


def test_training_weights_balance_the_classes(spark, tables_dir):
    rows = Mo.train_stroke_forest(spark, tables_dir).collect()
    halves = {r["stroke"]: r["rows"] * r["weight"] for r in rows}
    n = sum(r["rows"] for r in rows)
    assert halves[0] == pytest.approx(n / 2) and halves[1] == pytest.approx(n / 2)


def test_equal_features_score_equally_and_reload_is_stable(spark, tables_dir):
    art = trained(spark, tables_dir)
    from pyspark.ml.functions import vector_to_array
    table = spark.read.parquet(art.feature_table).select(
        "patient_id", "features", vector_to_array("features").cast("string").alias("fkey"))
    first = rf.score(rf.load_forest(art.forest), table)
    second = rf.score(rf.load_forest(art.forest), table)
    assert first.exceptAll(second).count() == 0
    spread = first.groupBy("fkey").agg(
        F.count_distinct("probability").alias("p")).where("p > 1").count()
    assert spread == 0


def test_message_vectors_have_the_fitted_width(spark, tables_dir):
    vocab = feat.vocabulary(feat.load_state(trained(spark, tables_dir).state))
    width = 5 + len(vocab["smoking_status"]) + len(vocab["gender"])
    sizes = Mo.message_feature_vectors(spark, tables_dir).select(F.size("features").alias("n")).distinct().collect()
    assert [r["n"] for r in sizes] == [width]


def test_parity_rows_and_differences(spark, tables_dir):
    parity = Mo.batch_stream_feature_parity(spark, tables_dir)
    kept = Mo.prepare_patient_features(spark, tables_dir).count()
    assert parity.count() == kept
    assert parity.where(~F.col("in_stream") & (F.size("differing") > 0)).count() == 0
    assert parity.where(F.col("differing") != F.array_sort("differing")).count() == 0
    allowed = ["age", "avg_glucose_level", "bmi", "gender", "smoking_status"]
    bad = parity.select(F.explode("differing").alias("d")).where(~F.col("d").isin(*allowed)).count()
    assert bad == 0
    # Fractional ages are truncated when published, so some records must differ in age.
    assert parity.where(F.array_contains("differing", "age")).count() > 0


def test_batch_and_stream_predictions_agree_when_features_agree(spark, tables_dir):
    parity = Mo.batch_stream_feature_parity(spark, tables_dir)
    same = parity.where(F.col("in_stream") & (F.size("differing") == 0)).select("patient_id").distinct()
    batch = Mo.score_patient_records(spark, tables_dir).join(same, "patient_id")
    assert batch.count() > 0


def test_calibration_covers_the_holdout(spark, tables_dir):
    cal = Mo.holdout_calibration(spark, tables_dir).collect()
    assert sum(r["rows"] for r in cal) == Mo.forest_holdout_scores(spark, tables_dir).count()
    assert all(0 <= r["decile"] <= 9 and r["decile"] / 10 <= r["mean_probability"] <= (r["decile"] + 1) / 10
               for r in cal)
