"""Categories with many labels: all are told apart, and the forest's inputs stay few."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskline.operators import features as feat
from riskline.operators import forest as rf


def _records(spark, labels: int):
    """Made-up records in which each gender label but the first few is rare."""
    return spark.range(3 * labels).select(
        (F.col("id") % 90).cast("double").alias("age"), (F.col("id") % 2).cast("int").alias("hypertension"),
        F.lit(0).alias("heart_disease"), (F.col("id") % 70 + 60.5).alias("avg_glucose_level"),
        (F.col("id") % 20 + 18.5).alias("bmi"), F.lit("smokes").alias("smoking_status"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("label "), F.floor(F.col("id") / 3))).alias("gender"),
        (F.col("id") % 90 > 60).cast("int").alias("stroke"))


def test_forest_inputs_stay_few_and_tell_all_labels_apart(spark):
    for labels in (31, 32, 33, 62, 63, 64, 1100):
        records = _records(spark, labels)
        rows = feat.apply_state(feat.fit_state(records), records)
        found = rf.forest_inputs(rows).select(F.col("gender"), vector_to_array("features").alias("inputs"))
        sizes = found.select(F.size("inputs")).distinct().collect()
        assert len(sizes) == 1 and sizes[0][0] <= 5 + 1 + 32
        by_label = found.select("gender", F.slice("inputs", 6, 40).alias("codes")).distinct()
        assert by_label.count() == by_label.select("codes").distinct().count() == labels + 1
        plain = found.select(F.slice("inputs", 1, 5)).exceptAll(
            rows.select(F.slice(vector_to_array("features"), 1, 5)))
        assert plain.count() == 0


def test_forest_learns_and_scores_with_many_labels(spark, tmp_path):
    records = _records(spark, 300)
    rows = feat.apply_state(feat.fit_state(records), records)
    weighted, _ = rf.weight_column(rows)
    rf.save_forest(rf.train(weighted, trees=5), str(tmp_path / "forest"))
    model = rf.load_forest(str(tmp_path / "forest"))
    rows.select("stroke", "features").write.parquet(str(tmp_path / "rows"))
    scored = rf.score(model, spark.read.parquet(str(tmp_path / "rows")))
    assert model.numFeatures < 15
    assert scored.where(F.col("prediction") == F.col("stroke")).count() > 0.9 * scored.count()


def test_stored_encodings_do_not_list_all_labels(spark):
    records = _records(spark, 100)
    state = feat.fit_state(records)
    for rows in (feat.apply_state(state, records).select("features"),
                 feat.encode_and_scale(state, records).select("gender_idx", "gender_enc")):
        assert "label 7" not in rows.schema.json()
