"""Saved models used on other records than they were fitted on, and columns or streams without content."""

import pytest
from pyspark.sql import functions as F

from riskline.operators.intake import decode, field_health
from riskline.plans import artifacts, log, model, records
from riskline.schemas import TOPIC_ROWS
from riskline.sources.tables import read_patient_records, table_path
from tests.conftest import data_dir


@pytest.fixture
def model_dir(spark, tmp_path):
    spark.conf.set(artifacts.MODEL_DIR, str(tmp_path / "models"))
    yield
    spark.conf.unset(artifacts.MODEL_DIR)


def _tables(spark, folder, rows, **others):
    rows.write.mode("overwrite").parquet(table_path(str(folder), "patient_records"))
    for name, table in others.items():
        table.write.mode("overwrite").parquet(table_path(str(folder), name))
    return str(folder)


@pytest.fixture(scope="module")
def patients(spark):
    return read_patient_records(spark, table_path(data_dir("sf0.001"), "patient_records"))


def test_jobs_work_on_the_records_they_are_given(spark, model_dir, patients, tmp_path):
    many = _tables(spark, tmp_path / "many", patients)
    few = _tables(spark, tmp_path / "few", patients.orderBy("patient_id").limit(60))
    model.train_stroke_forest(spark, many)
    first = artifacts.trained(spark, few)
    usable = model.profile_clean_records(spark, few).where("section = 'shape' AND measure = 'rows'").first().value
    assert model.score_patient_records(spark, few).count() == usable <= 60
    assert model.assess_saved_forest(spark, few).first().holdout_rows == model.forest_holdout_scores(spark, few).count() < 60
    assert artifacts.trained(spark, few) == first and first.version == 1  # nothing was fitted for the other table
    model.prepare_patient_features(spark, few)
    assert artifacts.trained(spark, many) == first  # a version without a forest does not hide the one that has it
    artifacts.train(spark, many)
    assert artifacts.trained(spark, few).version == 3


def test_changed_records_are_fitted_anew_without_a_model_folder(spark, patients, tmp_path):
    folder = _tables(spark, tmp_path, patients.limit(100))
    before = model.fitted_feature_state(spark, folder).collect()
    _tables(spark, tmp_path, patients)
    assert model.fitted_feature_state(spark, folder).collect() != before


def test_a_category_without_labels_has_width_zero(spark, patients, tmp_path):
    for names in (["gender"], ["gender", "smoking_status"]):
        folder = _tables(spark, tmp_path / str(len(names)), patients.withColumns({c: F.lit(None).cast("string") for c in names}))
        sizes = records.one_hot_categories(spark, folder).select(F.size("gender_enc")).distinct().collect()
        assert [tuple(r) for r in sizes] == [(0,)]
        width = 5 + len({r.label for r in model.fitted_feature_state(spark, folder).where("kind = 'label'").collect()})
        assert {len(r.features) for r in model.prepare_patient_features(spark, folder).collect()} == {width}
        assert model.score_patient_records(spark, folder).count() > 0


def _messages(spark, *values):
    return spark.createDataFrame([(None, v.encode(), "t", 0, k, None, 0) for k, v in enumerate(values)], TOPIC_ROWS)


def test_messages_are_one_object_with_numbers_as_written(spark):
    # Made-up messages, some deliberately broken.
    found = decode(_messages(
        spark, '{"age": 1} trailing', '{"age": 1} {"age": 2}', '{"age": 1}, {"age": 2}', ' {"age": 1}\n', '{"bmi": 28.10}',
        '{"bmi": 1E2, "gender": "1E2"}', '{"bmi": "28.10"}', '{"avg_glucose_level": +Infinity}',
        '{"avg_glucose_level": -Infinity, "age": "x"}', '{"avg_glucose_level": "NaN", "age": 5}', "[]", "")).orderBy("offset")
    rows = [(r.age, r.avg_glucose_level, r.bmi, r.gender) for r in found.collect()]
    assert rows == [
        (None,) * 4, (None,) * 4, (None,) * 4, (1, None, None, None), (None, None, "28.10", None),
        (None, None, "1E2", "1E2"), (None, None, "28.10", None), (None,) * 4, (None, float("-inf"), None, None),
        (5, None, None, None), (None,) * 4, (None,) * 4]


def test_field_health_without_any_object(spark):
    rows = field_health(_messages(spark, "nope")).collect()
    assert len(rows) == 7 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in rows)


def test_cohort_jobs_take_ages_and_classes(spark, tables_dir):
    rows = log.filter_cohort(spark, tables_dir, lo=50, hi=60, classes=[1])
    assert rows.where("age NOT BETWEEN 50 AND 60 OR prediction != 1").count() == 0 < rows.count()
