"""Record jobs agree with their SQL statements on the regular and the odd tables."""

import pytest

from riskline.plans import records as R
from tests.compare import assert_same_rows

CASES = [
    (R.table_shape, R.TABLE_SHAPE_SQL, ["rows", "columns"]),
    (R.parse_bmi_text, R.PARSE_BMI_TEXT_SQL, ["patient_id", "bmi_text", "bmi"]),
    (R.impute_bmi_mean, R.IMPUTE_BMI_MEAN_SQL, ["patient_id", "bmi", "imputed"]),
    (R.coerce_wire_records, R.COERCE_WIRE_RECORDS_SQL, None),
    (R.numeric_summary, R.NUMERIC_SUMMARY_SQL, ["column", "mean", "min", "max", "stddev"]),
    (R.flag_prevalence, R.FLAG_PREVALENCE_SQL, ["flag", "cases", "percent"]),
    (R.category_counts, R.CATEGORY_COUNTS_SQL, ["column", "label", "rows"]),
    (R.missing_profile, R.MISSING_PROFILE_SQL, ["column", "nulls", "percent"]),
    (R.stroke_rate_by_group, R.STROKE_RATE_BY_GROUP_SQL, ["column", "value", "rows", "strokes", "rate"]),
    (R.conflicting_patient_ids, R.CONFLICTING_PATIENT_IDS_SQL, ["patient_id", "versions", "rows"]),
    (R.dedupe_patient_records, R.DEDUPE_PATIENT_RECORDS_SQL, None),
    (R.category_variant_groups, R.CATEGORY_VARIANT_GROUPS_SQL, ["column", "normalized", "label", "rows"]),
    (R.keyed_holdout_split, R.KEYED_HOLDOUT_SPLIT_SQL, ["patient_id", "bucket", "holdout"]),
    (R.class_balance_weights, R.CLASS_BALANCE_WEIGHTS_SQL, ["stroke", "rows", "weight"]),
    (R.index_categories, R.INDEX_CATEGORIES_SQL, ["column", "label", "rows", "idx"]),
    (R.standardize_numerics, R.STANDARDIZE_NUMERICS_SQL, ["patient_id", "age_z", "glucose_z", "bmi_z"]),
    (R.validate_patient_records, R.VALIDATE_PATIENT_RECORDS_SQL, ["patient_id", "issues", "ok"]),
    (R.one_hot_categories, R.ONE_HOT_CATEGORIES_SQL, ["patient_id", "smoking_status_enc", "gender_enc"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, job, sql, columns):
    assert_same_rows(job(spark, tables_dir), duck, sql, columns)


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql, columns):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, columns)


def test_validation_writes_unusable_rows_to_quarantine(spark, odd_dir):
    import tempfile

    from pyspark.sql import functions as F

    from riskline.operators import records as rec
    from riskline.sources.tables import read_patient_records
    validated = rec.validate(read_patient_records(spark, f"{odd_dir}/patient_records.parquet"))
    folder = tempfile.mkdtemp(prefix="riskline-validated-")
    quarantine = R.write_validated(validated, folder)
    held = spark.read.parquet(quarantine)
    assert held.count() == validated.where(~F.col("ok")).count() > 0
    assert "issues" in held.columns and "patient_id" in held.columns
