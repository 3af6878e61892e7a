"""Streams equal the batch jobs over the same input, and sinks round-trip."""

import os
import tempfile

import pytest
from riskline.plans.artifacts import trained
from riskline.sources.csv_records import read_records_csv, write_records_csv
from riskline.sources.tables import read_patient_records


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request, tables_dir, odd_dir):
    return tables_dir if request.param == "sf0.01" else odd_dir


@pytest.fixture
def any_duck(any_dir, tables_dir, duck, duck_odd):
    return duck if any_dir == tables_dir else duck_odd


def test_csv_export_reads_back_unchanged(spark, odd_dir):
    records = read_patient_records(spark, f"{odd_dir}/patient_records.parquet")
    folder = tempfile.mkdtemp(prefix="riskline-csv-")
    write_records_csv(records.repartition(3), f"{folder}/csv")
    back = read_records_csv(spark, f"{folder}/csv", quarantine=f"{folder}/quarantine")
    _same(back, records)
    assert spark.read.parquet(f"{folder}/quarantine").count() == 0


def test_malformed_csv_lines_are_set_aside(spark):
    folder = tempfile.mkdtemp(prefix="riskline-csv-")
    # Made-up rows for the test: one good line, one with a text age, one short line.
    lines = ["patient_id,gender,age,hypertension,heart_disease,ever_married,work_type,residence_type,"
             "avg_glucose_level,bmi,smoking_status,stroke",
             "1,Female,50.0,0,0,Yes,private,Urban,100.0,25.1,smokes,0",
             "2,Male,old,0,0,No,private,Rural,90.0,N/A,smokes,0",
             "3,Male,40.0,0"]
    os.makedirs(f"{folder}/csv")
    with open(f"{folder}/csv/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    back = read_records_csv(spark, f"{folder}/csv", quarantine=f"{folder}/quarantine")
    assert [r["patient_id"] for r in back.collect()] == [1]
    assert spark.read.parquet(f"{folder}/quarantine").count() == 2


def _arrive(df, folder):
    df.write.mode("append").parquet(folder)
