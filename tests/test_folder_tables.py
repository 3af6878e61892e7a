"""Streaming jobs on tables that are folders of part files."""

import pytest

from riskline.sources.csv_records import read_records_csv, write_records_csv


@pytest.fixture(scope="module")
def folder_tables(spark, tables_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("intake_messages", "prediction_log"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_csv_records_can_be_counted(spark, tables_dir, tmp_path):
    records = spark.read.parquet(f"{tables_dir}/patient_records.parquet")
    write_records_csv(records, str(tmp_path / "records"))
    assert read_records_csv(spark, str(tmp_path / "records")).count() == records.count()
