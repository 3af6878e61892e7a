"""Jobs over empty tables return zero counts and null ratios instead of failing."""

import tempfile

import pytest

from riskline.plans import log, records
from riskline.schemas import PATIENT_RECORDS, PREDICTION_LOG, TOPIC_ROWS


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="riskline-empty-")
    for name, schema in [("patient_records", PATIENT_RECORDS), ("intake_messages", TOPIC_ROWS),
                         ("prediction_log", PREDICTION_LOG)]:
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


LOG_JOBS = ["confusion_counts", "accuracy_score", "precision_score", "recall_score", "specificity_score",
            "weighted_f1_score", "metrics_table", "metrics_by_age_band", "metrics_by_day", "filter_cohort",
            "prediction_kpis", "prediction_counts", "prediction_breakdown", "flag_shares", "risk_trend",
            "latest_predictions", "predictions_newest_first", "scatter_points", "daily_risk_by_cohort",
            "duplicate_log_rows", "dedupe_prediction_log"]
RECORD_JOBS = ["table_shape", "parse_bmi_text", "coerce_wire_records", "encode_wire_json", "flag_prevalence",
               "category_counts", "missing_profile", "stroke_rate_by_group", "conflicting_patient_ids",
               "dedupe_patient_records", "approx_numeric_quantiles", "category_variant_groups",
               "validate_patient_records", "keyed_holdout_split", "class_balance_weights", "index_categories"]


def test_empty_figures(spark, empty_dir):
    counts = log.confusion_counts(spark, empty_dir).first()
    assert tuple(counts) == (0, 0, 0, 0)
    assert [r["value"] for r in log.metrics_table(spark, empty_dir).collect()] == [None, 0.0, None, None, None]
    kpi = log.prediction_kpis(spark, empty_dir).first()
    assert (kpi["predictions"], kpi["avg_risk_percent"], kpi["mean_age"]) == (0, None, None)
    shape = records.table_shape(spark, empty_dir).first()
    assert (shape["rows"], shape["columns"]) == (0, 12)
    assert {r["percent"] for r in records.flag_prevalence(spark, empty_dir).collect()} == {None}
    assert {r["percent"] for r in records.missing_profile(spark, empty_dir).collect()} == {None}


def test_imputation_of_an_empty_table_fails_clearly(spark, empty_dir):
    with pytest.raises(ValueError, match="no row has a known value"):
        records.impute_bmi_mean(spark, empty_dir)
