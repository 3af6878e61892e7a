"""Recovery, reconciliation, delays and rescoring of intake messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from riskline.operators import reports as R
from riskline.operators import scoring
from riskline.operators.intake import recover_rejected
from riskline.plans import log, model
from riskline.schemas import PREDICTION_LOG, SCORED_MESSAGES, TOPIC_ROWS
from riskline.sources.versions import finished_versions, new_version, read_table, replace_table
from tests.compare import assert_same_rows

NOON = dt.datetime(2026, 9, 1, 12)


@pytest.mark.parametrize("job, sql", [
    (log.refresh_dashboard_reports, log.REFRESH_DASHBOARD_REPORTS_SQL)])
@pytest.mark.parametrize("odd", [False, True])
def test_jobs_match_sql(spark, tables_dir, odd_dir, duck, duck_odd, job, sql, odd):
    assert_same_rows(job(spark, odd_dir if odd else tables_dir), duck_odd if odd else duck, sql)


def _capture(spark, values):
    return spark.createDataFrame([(None, v.encode(), "t", 0, k, NOON, 0) for k, v in enumerate(values)], TOPIC_ROWS)


def test_numbers_are_recovered_by_how_they_were_meant(spark):
    # Made-up messages: all but the last three only write their numbers in another way.
    rest = '"avg_glucose_level": "99.5", "bmi": 28.1, "smoking_status": null'
    ages = ['63.0', '" 63 "', '-0.64', '"1e2"', 'true', '3000000000.5']
    found = recover_rejected(_capture(spark, [
        f'{{"age": {age}, "hypertension": "1", "heart_disease": 0.0, {rest}}}' for age in ages])).collect()
    assert {r.offset: r.age for r in found} == {0: 63, 1: 63, 2: 0}
    assert {tuple(r)[4:] for r in found} == {(1, 0, 99.5, 28.1, "unknown", None)}


def test_empty_logs(spark):
    capture, scored = spark.createDataFrame([], TOPIC_ROWS), spark.createDataFrame([], SCORED_MESSAGES)
    for result in (recover_rejected(capture), scoring.reconcile(capture, scored), scoring.lag_by_day(capture, scored)):
        assert result.count() == 0
    figures = {r.measure: r.value for r in R.dashboard(spark.createDataFrame([], PREDICTION_LOG)).collect()}
    assert figures == {"predictions": 0, "avg_risk_percent": None, "mean_age": None}


def test_rescoring_keeps_rows_and_ignores_the_old_outcome(spark, tables_dir):
    rows = model.rescore_prediction_log(spark, tables_dir)
    old = log.predictions_newest_first(spark, tables_dir).drop("position")
    assert rows.drop("new_prediction").exceptAll(old).count() == 0 and rows.count() == old.count()
    inputs = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi", "smoking_status", "gender"]
    assert rows.groupBy(*inputs).agg(F.count_distinct("new_prediction").alias("n")).where("n > 1").count() == 0
    missing = F.isnan("bmi") | F.isnan("avg_glucose_level")
    assert rows.where(missing != F.col("new_prediction").isNull()).count() == 0


def test_reports_are_replaced_for_each_choice(spark, tables_dir, tmp_path):
    out = str(tmp_path)
    log.refresh_dashboard_reports(spark, tables_dir, out=out)
    log.refresh_dashboard_reports(spark, tables_dir, lo=50, hi=60, classes=[1], out=out)
    points = read_table(spark, f"{out}/scatter_points")
    assert points.where("age NOT BETWEEN 50 AND 60 OR prediction != 1").count() == 0 < points.count()
    assert read_table(spark, f"{out}/latest").count() == 10


def test_a_replacement_that_stops_leaves_the_old_table(spark, tmp_path):
    folder = str(tmp_path / "table")
    replace_table(spark.range(3), folder)
    held = read_table(spark, folder)
    spark.range(5).write.parquet(new_version(spark, folder))  # the writer stops before it finishes the version
    assert read_table(spark, folder).count() == 3
    replace_table(read_table(spark, folder).where("id > 0"), folder)
    assert read_table(spark, folder).count() == 2 and held.count() == 3
    assert len(finished_versions(spark, folder)) == 2


def test_preview_shows_both_stages(spark, tables_dir):
    rows = model.preview_patient_records(spark, tables_dir).collect()
    assert [sum(r.stage == stage for r in rows) for stage in ("before", "after")] == [20, 20]
    assert all(r.bmi is None if r.stage == "before" else r.bmi_text is None and r.bmi is not None for r in rows)
