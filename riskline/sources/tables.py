"""Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.schemas import PATIENT_RECORDS, PREDICTION_LOG, SCORED_MESSAGES, TOPIC_ROWS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_patient_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw patient records, read with the declared twelve-column schema."""
    return spark.read.schema(PATIENT_RECORDS).parquet(path)


def read_topic_capture(spark: SparkSession, path: str) -> DataFrame:
    """A capture of the intake topic with Kafka's source schema."""
    return spark.read.schema(TOPIC_ROWS).parquet(path)


def read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored prediction log."""
    return spark.read.schema(PREDICTION_LOG).parquet(path)


def read_scored_messages(spark: SparkSession, path: str) -> DataFrame:
    """The scorer's log of the messages it has scored."""
    return spark.read.schema(SCORED_MESSAGES).parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write a table; ``overwrite`` replaces it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
