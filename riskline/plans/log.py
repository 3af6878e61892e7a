"""Jobs over the stored prediction log: evaluation, cohort reports, repeats.

Each job takes the folder holding ``prediction_log.parquet``. Cohort reports
take an age range and predicted classes, by default ages 0 to 100 and both.
The SQL constants state the same results in DuckDB's dialect over a view named
``prediction_log``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskline.config import fresh_folder
from riskline.functions.time import utc_date
from riskline.operators import metrics as M
from riskline.operators import reports as R
from riskline.sources.tables import read_prediction_log, table_path
from riskline.sources.versions import read_table, replace_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_prediction_log(spark, table_path(tables_dir, "prediction_log"))


def _cohort(spark: SparkSession, tables_dir: str, lo: int, hi: int, classes: Sequence[int]) -> DataFrame:
    return R.cohort(_log(spark, tables_dir), lo, hi, classes)


_COUNTS_SQL = """WITH c AS (SELECT
  count(*) FILTER (WHERE prediction = 1 AND stroke = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND stroke = 0) AS fp,
  count(*) FILTER (WHERE prediction = 0 AND stroke = 1) AS fn, count(*) FILTER (WHERE prediction = 0 AND stroke = 0) AS tn,
  count(*) AS n {extra_select} FROM prediction_log WHERE stroke IN (0, 1) {group_by})"""
_F1_SQL = """CASE WHEN n = 0 THEN NULL ELSE
  (tp + fn) / n * (CASE WHEN (CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END) + (CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) = 0 THEN 0
    ELSE 2 * (CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END) * (CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END)
       / ((CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END) + (CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END)) END)
  + (tn + fp) / n * (CASE WHEN (CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END) + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END) = 0 THEN 0
    ELSE 2 * (CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END) * (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END)
       / ((CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END) + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END)) END) END"""
_ACCURACY_SQL = "(tp + tn) / nullif(n, 0)"
_PRECISION_SQL = "CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END"
_RECALL_SQL = "tp / nullif(tp + fn, 0)"
_SPECIFICITY_SQL = "tn / nullif(tn + fp, 0)"
_GLOBAL_COUNTS_SQL = _COUNTS_SQL.format(extra_select="", group_by="")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, FP, FN and TN of logged predictions against observed outcomes."""
    return M.confusion(_log(spark, tables_dir)).drop("rows")


CONFUSION_COUNTS_SQL = _GLOBAL_COUNTS_SQL + " SELECT tp, fp, fn, tn FROM c"


def accuracy_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of logged predictions matching the outcome."""
    return M.confusion(_log(spark, tables_dir)).select(M.accuracy().alias("accuracy"))


ACCURACY_SCORE_SQL = _GLOBAL_COUNTS_SQL + f" SELECT {_ACCURACY_SQL} AS accuracy FROM c"


def precision_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of logged positive predictions that had a stroke."""
    return M.confusion(_log(spark, tables_dir)).select(M.precision().alias("precision"))


PRECISION_SCORE_SQL = _GLOBAL_COUNTS_SQL + f" SELECT {_PRECISION_SQL} AS precision FROM c"


def recall_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of observed strokes predicted positive."""
    return M.confusion(_log(spark, tables_dir)).select(M.recall().alias("recall"))


RECALL_SCORE_SQL = _GLOBAL_COUNTS_SQL + f" SELECT {_RECALL_SQL} AS recall FROM c"


def specificity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of observed non-strokes predicted negative."""
    return M.confusion(_log(spark, tables_dir)).select(M.specificity().alias("specificity"))


SPECIFICITY_SCORE_SQL = _GLOBAL_COUNTS_SQL + f" SELECT {_SPECIFICITY_SQL} AS specificity FROM c"


def weighted_f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of both classes weighted by class size."""
    return M.confusion(_log(spark, tables_dir)).select(M.weighted_f1().alias("weighted_f1"))


WEIGHTED_F1_SCORE_SQL = _GLOBAL_COUNTS_SQL + f" SELECT {_F1_SQL} AS weighted_f1 FROM c"


def metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five evaluation metrics as (metric, value) rows."""
    return M.metrics_table(_log(spark, tables_dir))


METRICS_TABLE_SQL = _GLOBAL_COUNTS_SQL + f""" SELECT 'Accuracy' AS metric, {_ACCURACY_SQL} AS value FROM c
UNION ALL SELECT 'Precision', {_PRECISION_SQL} FROM c UNION ALL SELECT 'Recall', {_RECALL_SQL} FROM c
UNION ALL SELECT 'Specificity', {_SPECIFICITY_SQL} FROM c UNION ALL SELECT 'F1-score', {_F1_SQL} FROM c"""


def metrics_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and the five metrics per ten-year age band."""
    return M.metrics_by(_log(spark, tables_dir), [R.age_band().alias("age_band")]).select(
        "age_band", "rows", "accuracy", "precision", "recall", "specificity", "weighted_f1")


METRICS_BY_AGE_BAND_SQL = _COUNTS_SQL.format(
    extra_select=", CAST(10 * floor(age / 10) AS INTEGER) AS age_band", group_by="GROUP BY 6") + f"""
SELECT age_band, n AS rows, {_ACCURACY_SQL} AS accuracy, {_PRECISION_SQL} AS precision, {_RECALL_SQL} AS recall,
  {_SPECIFICITY_SQL} AS specificity, {_F1_SQL} AS weighted_f1 FROM c"""


def metrics_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily confusion counts, recall and specificity."""
    return M.metrics_by(_log(spark, tables_dir), [utc_date(F.col("timestamp")).alias("day")]).select(
        "day", "tp", "fp", "fn", "tn", "recall", "specificity")


METRICS_BY_DAY_SQL = _COUNTS_SQL.format(
    extra_select=", CAST(timezone('UTC', timestamp) AS DATE) AS day", group_by="GROUP BY 6") + f"""
SELECT day, tp, fp, fn, tn, {_RECALL_SQL} AS recall, {_SPECIFICITY_SQL} AS specificity FROM c"""

_COHORT_SQL = "SELECT * FROM prediction_log WHERE age BETWEEN 0 AND 100 AND prediction IN (0.0, 1.0)"


def filter_cohort(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100,
                  classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Log rows of the default cohort with all columns."""
    return _cohort(spark, tables_dir, lo, hi, classes)


FILTER_COHORT_SQL = _COHORT_SQL


def prediction_kpis(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100,
                    classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Number of predictions, average risk in percent and mean age of the cohort."""
    return R.kpis(_cohort(spark, tables_dir, lo, hi, classes))


PREDICTION_KPIS_SQL = f"SELECT count(*) AS predictions, 100 * avg(prediction) AS avg_risk_percent, avg(age) AS mean_age FROM ({_COHORT_SQL})"


def prediction_counts(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100,
                      classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Cohort rows per predicted class."""
    return R.class_counts(_cohort(spark, tables_dir, lo, hi, classes))


PREDICTION_COUNTS_SQL = f"SELECT prediction, count(*) AS rows FROM ({_COHORT_SQL}) GROUP BY prediction"


def prediction_breakdown(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100,
                         classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Cohort rows per gender and per smoking status, split by predicted class."""
    return R.breakdown(_cohort(spark, tables_dir, lo, hi, classes))


PREDICTION_BREAKDOWN_SQL = f"""SELECT 'gender' AS dimension, gender AS value, prediction, count(*) AS rows FROM ({_COHORT_SQL}) GROUP BY 2, 3
UNION ALL SELECT 'smoking_status', smoking_status, prediction, count(*) FROM ({_COHORT_SQL}) GROUP BY 2, 3"""


def flag_shares(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100,
                classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Count and share of each hypertension and heart disease value in the cohort."""
    return R.value_shares(_cohort(spark, tables_dir, lo, hi, classes))


FLAG_SHARES_SQL = f"""SELECT 'hypertension' AS flag, hypertension AS value, count(*) AS rows,
  count(*) / sum(count(*)) OVER () AS share FROM ({_COHORT_SQL}) GROUP BY hypertension
UNION ALL SELECT 'heart_disease', heart_disease, count(*), count(*) / sum(count(*)) OVER ()
FROM ({_COHORT_SQL}) GROUP BY heart_disease"""


def risk_trend(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100,
               classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Cohort risk percentage and mean age per five-minute bucket, in time order."""
    return R.trend(_cohort(spark, tables_dir, lo, hi, classes))


RISK_TREND_SQL = f"""SELECT to_timestamp(floor(epoch_us(timestamp) / 300000000) * 300) AS bucket_start, count(*) AS rows,
  100 * avg(prediction) AS avg_risk_percent, avg(age) AS mean_age FROM ({_COHORT_SQL}) GROUP BY 1"""


def latest_predictions(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100,
                       classes: Sequence[int] = (0, 1)) -> DataFrame:
    """The ten newest cohort predictions with a fixed tie-break."""
    return R.latest(_cohort(spark, tables_dir, lo, hi, classes))


_NEWEST_ORDER_SQL = ("timestamp DESC, age ASC NULLS FIRST, hypertension ASC NULLS FIRST, heart_disease ASC NULLS FIRST, "
                     "avg_glucose_level ASC NULLS FIRST, bmi ASC NULLS FIRST, smoking_status COLLATE \"C\" ASC NULLS FIRST, "
                     "gender COLLATE \"C\" ASC NULLS FIRST, prediction ASC NULLS FIRST, stroke ASC NULLS FIRST")
_LOG_COLUMNS_SQL = "age, hypertension, heart_disease, avg_glucose_level, bmi, smoking_status, gender, prediction, timestamp, stroke"
LATEST_PREDICTIONS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_ORDER_SQL}) AS INTEGER) AS rank, {_LOG_COLUMNS_SQL}
FROM ({_COHORT_SQL}) ORDER BY {_NEWEST_ORDER_SQL} LIMIT 10"""


def predictions_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log numbered from newest to oldest."""
    return R.newest_first(_log(spark, tables_dir))


PREDICTIONS_NEWEST_FIRST_SQL = f"""SELECT row_number() OVER (ORDER BY {_NEWEST_ORDER_SQL}) AS position, {_LOG_COLUMNS_SQL}
FROM prediction_log"""


def scatter_points(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 100,
                   classes: Sequence[int] = (0, 1)) -> DataFrame:
    """One point per cohort prediction for the age-versus-glucose scatter."""
    return R.scatter_points(_cohort(spark, tables_dir, lo, hi, classes))


SCATTER_POINTS_SQL = f"SELECT age, avg_glucose_level, prediction, bmi, smoking_status, gender FROM ({_COHORT_SQL})"


def daily_risk_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily predicted-risk share per ten-year age band and gender."""
    return R.daily_risk(_log(spark, tables_dir))


DAILY_RISK_BY_COHORT_SQL = """SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(10 * floor(age / 10) AS INTEGER) AS age_band,
  gender, count(*) AS rows, count(*) FILTER (WHERE prediction = 1) AS positives,
  100.0 * count(*) FILTER (WHERE prediction = 1) / count(*) AS risk_percent
FROM prediction_log GROUP BY 1, 2, 3"""


def duplicate_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows stored more than once, with their number of copies."""
    return R.repeated_rows(_log(spark, tables_dir))


DUPLICATE_LOG_ROWS_SQL = f"SELECT {_LOG_COLUMNS_SQL}, count(*) AS copies FROM prediction_log GROUP BY ALL HAVING count(*) >= 2"


def dedupe_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a working copy of the log with each stored row once.

    The copy is a versioned table (the input tables are never written), so
    readers find either the old rows or the new ones, also if the job stops.
    """
    store = fresh_folder(spark, "prediction-store")
    replace_table(_log(spark, tables_dir), store)
    replace_table(R.distinct_rows(read_table(spark, store)), store)
    return read_table(spark, store)


DEDUPE_PREDICTION_LOG_SQL = f"SELECT DISTINCT {_LOG_COLUMNS_SQL} FROM prediction_log"


def refresh_dashboard_reports(spark: SparkSession, tables_dir: str, lo: int = 40, hi: int = 80,
                              classes: Sequence[int] = (0, 1), out: str | None = None) -> DataFrame:
    """All dashboard reports for ages ``lo`` to ``hi`` and the predicted ``classes``.

    ``out`` keeps three tables for the dashboard: ``reports``, the ``scatter_points`` of the cohort and its ten
    ``latest`` predictions. Each is replaced at once, so a viewer never meets a half-written one. The default is a
    folder of this run.
    """
    out = out or fresh_folder(spark, "dashboard")
    cohort = R.cohort(_log(spark, tables_dir), lo, hi, classes)
    replace_table(R.scatter_points(cohort), f"{out}/scatter_points")
    replace_table(R.latest(cohort), f"{out}/latest")
    replace_table(R.dashboard(cohort), f"{out}/reports")
    return read_table(spark, f"{out}/reports")


def _counts_sql(report: str, extra: str = "") -> str:
    return f"""SELECT '{report}' AS report, CAST({report} AS VARCHAR) AS item, {extra or "NULL"} AS prediction, 'rows' AS measure,
  CAST(count(*) AS DOUBLE) AS value FROM c GROUP BY ALL"""


def _shares_sql(flag: str) -> str:
    return f"""{_counts_sql(flag)} UNION ALL
SELECT '{flag}', CAST({flag} AS VARCHAR), NULL, 'share', count(*) / (SELECT count(*) FROM c) FROM c GROUP BY ALL"""


DASHBOARD_TOTALS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{report}' AS report, {item} AS item, age, prediction, count(*) AS rows FROM prediction_log GROUP BY ALL"""
    for report, item in [
        ("gender", "gender"), ("smoking_status", "smoking_status"), ("hypertension", "CAST(hypertension AS VARCHAR)"),
        ("heart_disease", "CAST(heart_disease AS VARCHAR)"),
        ("trend", """strftime(time_bucket(INTERVAL 5 MINUTES, timezone('UTC', "timestamp")), '%Y-%m-%d %H:%M')""")])

REFRESH_DASHBOARD_REPORTS_SQL = f"""WITH c AS (SELECT *, strftime(time_bucket(INTERVAL 5 MINUTES, timezone('UTC', "timestamp")), '%Y-%m-%d %H:%M') AS b
  FROM prediction_log WHERE age BETWEEN 40 AND 80 AND prediction IN (0.0, 1.0))
SELECT 'kpis' AS report, NULL AS item, NULL AS prediction, 'predictions' AS measure, CAST(count(*) AS DOUBLE) AS value FROM c
UNION ALL SELECT 'kpis', NULL, NULL, 'avg_risk_percent', 100 * avg(prediction) FROM c
UNION ALL SELECT 'kpis', NULL, NULL, 'mean_age', avg(age) FROM c
UNION ALL SELECT 'class', NULL, prediction, 'rows', count(*) FROM c GROUP BY ALL
UNION ALL {_counts_sql("gender", "prediction")} UNION ALL {_counts_sql("smoking_status", "prediction")}
UNION ALL {_shares_sql("hypertension")} UNION ALL {_shares_sql("heart_disease")}
UNION ALL SELECT 'trend', b, NULL, 'avg_risk_percent', 100 * avg(prediction) FROM c GROUP BY ALL
UNION ALL SELECT 'trend', b, NULL, 'mean_age', avg(age) FROM c GROUP BY ALL"""
