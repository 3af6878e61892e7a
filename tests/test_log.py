"""Log jobs agree with their SQL statements on the regular and the odd tables."""

import pytest

from riskline.plans import log as L
from tests.compare import assert_same_rows

NAMES = ["confusion_counts", "accuracy_score", "precision_score", "recall_score", "specificity_score",
         "weighted_f1_score", "metrics_table", "metrics_by_age_band", "metrics_by_day", "filter_cohort",
         "prediction_kpis", "prediction_counts", "prediction_breakdown", "flag_shares", "risk_trend",
         "latest_predictions", "predictions_newest_first", "scatter_points", "daily_risk_by_cohort",
         "duplicate_log_rows", "dedupe_prediction_log"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, tables_dir, duck, name):
    job = getattr(L, name)
    assert_same_rows(job(spark, tables_dir), duck, getattr(L, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job = getattr(L, name)
    assert_same_rows(job(spark, odd_dir), duck_odd, getattr(L, name.upper() + "_SQL"))
