"""Jobs over the raw patient records.

Each job takes the folder holding ``patient_records.parquet``. The SQL
constants state the same results in DuckDB's dialect over a view named
``patient_records``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.config import fresh_folder
from riskline.operators import features as feat
from riskline.operators import forest as rf
from riskline.operators import profile, records as rec
from riskline.schemas import CATEGORIES, FLAGS, NUMERIC
from riskline.sources.tables import read_patient_records, table_path


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_patient_records(spark, table_path(tables_dir, "patient_records"))


# Parsed BMI in DuckDB: 'N/A' is null, a trimmed decimal number or 'NaN' is read, else null.
PARSED_BMI_SQL = """CASE WHEN bmi = 'N/A' THEN NULL
  WHEN regexp_full_match(trim(bmi), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    THEN CAST(trim(bmi) AS DOUBLE)
  WHEN trim(bmi) = 'NaN' THEN CAST('NaN' AS DOUBLE) END"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the raw records."""
    return profile.table_shape(_records(spark, tables_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS rows, 12 AS columns FROM patient_records"


def parse_bmi_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's BMI text and its parsed number."""
    return rec.bmi_text_parsed(_records(spark, tables_dir))


PARSE_BMI_TEXT_SQL = f"SELECT patient_id, bmi AS bmi_text, {PARSED_BMI_SQL} AS bmi FROM patient_records"


def impute_bmi_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed BMI with missing values filled by the mean of the known values."""
    return rec.impute_bmi(_records(spark, tables_dir))


IMPUTE_BMI_MEAN_SQL = f"""WITH p AS (SELECT patient_id, {PARSED_BMI_SQL} AS bmi FROM patient_records),
m AS (SELECT avg(bmi) AS mean FROM p WHERE bmi IS NOT NULL AND NOT isnan(bmi))
SELECT patient_id, CASE WHEN bmi IS NULL OR isnan(bmi) THEN m.mean ELSE bmi END AS bmi,
       (bmi IS NULL OR isnan(bmi)) AS imputed
FROM p, m"""


def coerce_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records cast to the seven wire fields with the producer's defaults."""
    return rec.to_wire(_records(spark, tables_dir), keep=["patient_id"])


COERCE_WIRE_RECORDS_SQL = """SELECT patient_id,
  CASE WHEN age IS NULL OR isnan(age) THEN 0 ELSE CAST(trunc(age) AS INTEGER) END AS age,
  coalesce(hypertension, 0) AS hypertension, coalesce(heart_disease, 0) AS heart_disease,
  coalesce(avg_glucose_level, 0.0) AS avg_glucose_level, coalesce(bmi, 'N/A') AS bmi,
  coalesce(smoking_status, 'unknown') AS smoking_status, coalesce(gender, 'unknown') AS gender
FROM patient_records"""


def encode_wire_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coerced record as the UTF-8 JSON value of an intake message."""
    return rec.to_wire_json(_records(spark, tables_dir), keep=["patient_id"])


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min, max and sample stddev of age, glucose and imputed BMI."""
    parsed = rec.parse_bmi(_records(spark, tables_dir))
    return profile.numeric_summary(parsed, NUMERIC, imputed={"bmi"})


NUMERIC_SUMMARY_SQL = f"""WITH p AS (SELECT age, avg_glucose_level, {PARSED_BMI_SQL} AS bmi FROM patient_records),
m AS (SELECT avg(bmi) AS mean FROM p WHERE bmi IS NOT NULL AND NOT isnan(bmi)),
f AS (SELECT CASE WHEN age IS NULL OR isnan(age) THEN NULL ELSE age END AS age,
             CASE WHEN avg_glucose_level IS NULL OR isnan(avg_glucose_level) THEN NULL ELSE avg_glucose_level END AS g,
             CASE WHEN bmi IS NULL OR isnan(bmi) THEN m.mean ELSE bmi END AS bmi FROM p, m)
SELECT 'age' AS "column", avg(age) AS mean, min(age) AS min, max(age) AS max, stddev_samp(age) AS stddev FROM f
UNION ALL SELECT 'avg_glucose_level', avg(g), min(g), max(g), stddev_samp(g) FROM f
UNION ALL SELECT 'bmi', avg(bmi), min(bmi), max(bmi), stddev_samp(bmi) FROM f"""


def flag_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with hypertension and with heart disease, and their percentage."""
    return profile.flag_prevalence(_records(spark, tables_dir), FLAGS)


FLAG_PREVALENCE_SQL = """SELECT 'hypertension' AS flag, count(*) FILTER (WHERE hypertension = 1) AS cases,
  100.0 * count(*) FILTER (WHERE hypertension = 1) / nullif(count(*), 0) AS percent FROM patient_records
UNION ALL
SELECT 'heart_disease', count(*) FILTER (WHERE heart_disease = 1),
  100.0 * count(*) FILTER (WHERE heart_disease = 1) / nullif(count(*), 0) FROM patient_records"""


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per smoking status and per gender label, exactly as stored."""
    return profile.category_counts(_records(spark, tables_dir), CATEGORIES)


CATEGORY_COUNTS_SQL = """SELECT 'smoking_status' AS "column", smoking_status AS label, count(*) AS rows
FROM patient_records GROUP BY smoking_status
UNION ALL SELECT 'gender', gender, count(*) FROM patient_records GROUP BY gender"""


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percentage of every record column."""
    return profile.missing_profile(_records(spark, tables_dir))


MISSING_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0) AS percent FROM patient_records"
    for c in ["patient_id", "gender", "age", "hypertension", "heart_disease", "ever_married", "work_type",
              "residence_type", "avg_glucose_level", "bmi", "smoking_status", "stroke"])


def stroke_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed stroke rate per smoking status, gender and flag value."""
    return profile.outcome_rate_by_group(_records(spark, tables_dir),
                                         ["smoking_status", "gender", "hypertension", "heart_disease"])


STROKE_RATE_BY_GROUP_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS rows, "
    f"count(*) FILTER (WHERE stroke = 1) AS strokes, count(*) FILTER (WHERE stroke = 1) / count(*) AS rate "
    f"FROM patient_records WHERE stroke IN (0, 1) GROUP BY {c}"
    for c in ["smoking_status", "gender", "hypertension", "heart_disease"])


def conflicting_patient_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored with differing values: distinct versions and stored rows."""
    return rec.conflicting_ids(_records(spark, tables_dir))


CONFLICTING_PATIENT_IDS_SQL = """WITH v AS (SELECT patient_id, count(*) AS copies FROM patient_records
  GROUP BY ALL_COLUMNS)
SELECT patient_id, count(*) AS versions, sum(copies)::BIGINT AS rows FROM v GROUP BY patient_id HAVING count(*) >= 2"""
CONFLICTING_PATIENT_IDS_SQL = CONFLICTING_PATIENT_IDS_SQL.replace(
    "ALL_COLUMNS", "patient_id, gender, age, hypertension, heart_disease, ever_married, work_type, "
    "residence_type, avg_glucose_level, bmi, smoking_status, stroke")


def dedupe_patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct record row."""
    return rec.distinct_records(_records(spark, tables_dir))


DEDUPE_PATIENT_RECORDS_SQL = "SELECT DISTINCT * FROM patient_records"


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of age, glucose and parsed BMI with exact counts."""
    return profile.approx_quantiles(rec.parse_bmi(_records(spark, tables_dir)), NUMERIC)


def category_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category labels that only differ in case or spacing, grouped."""
    return rec.category_variants(_records(spark, tables_dir),
                                 ["smoking_status", "gender", "ever_married", "work_type", "residence_type"])


CATEGORY_VARIANT_GROUPS_SQL = """WITH l AS (
  SELECT c AS "column", label, count(*) AS rows FROM (
    SELECT 'smoking_status' AS c, smoking_status AS label FROM patient_records
    UNION ALL SELECT 'gender', gender FROM patient_records
    UNION ALL SELECT 'ever_married', ever_married FROM patient_records
    UNION ALL SELECT 'work_type', work_type FROM patient_records
    UNION ALL SELECT 'residence_type', residence_type FROM patient_records) s
  WHERE label IS NOT NULL GROUP BY c, label),
n AS (SELECT *, lower(regexp_replace(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normalized FROM l)
SELECT "column", normalized, label, rows FROM n
WHERE ("column", normalized) IN (SELECT ("column", normalized) FROM n GROUP BY "column", normalized HAVING count(*) >= 2)"""


def validate_patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's problems and whether the preparation can use it.

    The checked records are written once, partitioned by ``ok``: the
    ``ok=false`` partition is the quarantine table of unusable rows with
    their issues, and the result is read back from the same folder.
    """
    folder = fresh_folder(spark, "validated-records")
    validated = rec.validate(_records(spark, tables_dir))
    write_validated(validated, folder)
    return spark.read.schema(validated.schema).parquet(folder).select("patient_id", "issues", "ok")


def write_validated(validated: DataFrame, folder: str) -> str:
    """Write checked records partitioned by ``ok``; returns the quarantine (``ok=false``) path."""
    validated.write.mode("overwrite").partitionBy("ok").parquet(folder)
    return f"{folder.rstrip('/')}/ok=false"


def keyed_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or hold-out for each record by a seeded hash of its id."""
    return rec.with_holdout(_records(spark, tables_dir).select("patient_id"))


KEYED_HOLDOUT_SPLIT_SQL = """SELECT patient_id,
  CAST(CAST(('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket,
  CAST(('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 >= 80 AS holdout
FROM patient_records"""


def class_balance_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class weights that balance stroke and no-stroke records."""
    return rf.balance_weights(_records(spark, tables_dir))


CLASS_BALANCE_WEIGHTS_SQL = """WITH c AS (SELECT stroke, count(*) AS rows FROM patient_records WHERE stroke IN (0, 1) GROUP BY stroke)
SELECT stroke, rows, (SELECT sum(rows) FROM c) / (2.0 * rows) AS weight FROM c"""


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label vocabulary of smoking status and gender over all records."""
    return feat.category_index(_records(spark, tables_dir))


INDEX_CATEGORIES_SQL = """WITH l AS (
  SELECT c AS "column", label, count(*) AS rows FROM (
    SELECT 'smoking_status' AS c, smoking_status AS label FROM patient_records
    UNION ALL SELECT 'gender', gender FROM patient_records) s
  WHERE label IS NOT NULL GROUP BY c, label)
SELECT "column", label, rows,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, label COLLATE "C" ASC) - 1 AS INTEGER) AS idx
FROM l"""


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot arrays of each record's smoking status and gender."""
    return feat.one_hot_all_rows(_records(spark, tables_dir)).select(
        "patient_id", "smoking_status_enc", "gender_enc")


ONE_HOT_CATEGORIES_SQL = """WITH vs AS (SELECT smoking_status AS label, row_number() OVER (ORDER BY count(*) DESC, smoking_status COLLATE "C") - 1 AS idx
       FROM patient_records WHERE smoking_status IS NOT NULL GROUP BY smoking_status),
vg AS (SELECT gender AS label, row_number() OVER (ORDER BY count(*) DESC, gender COLLATE "C") - 1 AS idx
       FROM patient_records WHERE gender IS NOT NULL GROUP BY gender),
ks AS (SELECT count(*) AS k FROM vs), kg AS (SELECT count(*) AS k FROM vg)
SELECT patient_id, list_transform(range(ks.k), lambda i: CASE WHEN i = vs.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS smoking_status_enc,
  list_transform(range(kg.k), lambda i: CASE WHEN i = vg.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS gender_enc
FROM patient_records r LEFT JOIN vs ON r.smoking_status = vs.label LEFT JOIN vg ON r.gender = vg.label, ks, kg"""


def standardize_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of age, glucose and parsed BMI over complete records."""
    return feat.standardize(_records(spark, tables_dir))


STANDARDIZE_NUMERICS_SQL = f"""WITH p AS (SELECT patient_id, age, avg_glucose_level AS g, {PARSED_BMI_SQL} AS bmi FROM patient_records),
k AS (SELECT * FROM p WHERE age IS NOT NULL AND NOT isnan(age) AND g IS NOT NULL AND NOT isnan(g)
      AND bmi IS NOT NULL AND NOT isnan(bmi)),
s AS (SELECT avg(age) ma, stddev_samp(age) sa, avg(g) mg, stddev_samp(g) sg, avg(bmi) mb, stddev_samp(bmi) sb FROM k)
SELECT patient_id,
  CASE WHEN coalesce(sa, 0) = 0 THEN 0.0 ELSE (age - ma) / sa END AS age_z,
  CASE WHEN coalesce(sg, 0) = 0 THEN 0.0 ELSE (g - mg) / sg END AS glucose_z,
  CASE WHEN coalesce(sb, 0) = 0 THEN 0.0 ELSE (bmi - mb) / sb END AS bmi_z
FROM k, s"""


_ALL_RECORD_COLUMNS = ("patient_id, gender, age, hypertension, heart_disease, ever_married, work_type, "
                       "residence_type, avg_glucose_level, bmi, smoking_status, stroke")
VALIDATE_PATIENT_RECORDS_SQL = f"""WITH p AS (SELECT *, {PARSED_BMI_SQL} AS bmi_num,
    count(*) OVER (PARTITION BY {_ALL_RECORD_COLUMNS}) AS copies FROM patient_records),
v AS (SELECT patient_id AS vid, count(*) AS versions FROM (SELECT DISTINCT * FROM patient_records) d GROUP BY patient_id),
i AS (SELECT patient_id, list_sort(list_filter([
    CASE WHEN age IS NULL OR isnan(age) THEN 'age_missing' END,
    CASE WHEN NOT (age IS NULL OR isnan(age)) AND (age < 0 OR age > 100) THEN 'age_range' END,
    CASE WHEN avg_glucose_level IS NULL OR isnan(avg_glucose_level) THEN 'glucose_missing' END,
    CASE WHEN hypertension IS NULL OR heart_disease IS NULL THEN 'flag_missing' END,
    CASE WHEN hypertension NOT IN (0, 1) OR heart_disease NOT IN (0, 1) THEN 'flag_value' END,
    CASE WHEN bmi IS NULL OR bmi = 'N/A' OR isnan(bmi_num) THEN 'bmi_missing' END,
    CASE WHEN bmi IS NOT NULL AND bmi <> 'N/A' AND bmi_num IS NULL THEN 'bmi_invalid' END,
    CASE WHEN smoking_status IS NULL OR gender IS NULL THEN 'category_missing' END,
    CASE WHEN stroke IS NULL OR stroke NOT IN (0, 1) THEN 'label_invalid' END,
    CASE WHEN copies > 1 THEN 'repeated' END,
    CASE WHEN versions > 1 THEN 'id_conflict' END], lambda x: x IS NOT NULL)) AS issues
  FROM p JOIN v ON p.patient_id = v.vid)
SELECT patient_id, issues, NOT list_has_any(issues, ['age_missing', 'glucose_missing', 'flag_missing']) AS ok FROM i"""
