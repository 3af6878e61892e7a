"""Headered CSV exports of patient records, read with a declared schema.

Format: UTF-8, comma separated, double-quote quoting, a null as an empty
unquoted field and empty text as ``""``. Fields keep their surrounding
spaces and may span lines inside quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from riskline.config import fresh_folder
from riskline.schemas import PATIENT_RECORDS

CORRUPT = "_corrupt_record"
# Read-side null marker: no real field holds it, so only an empty unquoted
# field (which the parser yields as null) reads as null and "" stays text.
_NO_NULL_TEXT = "\u0000"


def write_records_csv(records: DataFrame, path: str) -> None:
    """Write records as headered CSV files in that format."""
    (records.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_records_csv(spark: SparkSession, path: str, quarantine: str | None = None,
                     schema: T.StructType = PATIENT_RECORDS) -> DataFrame:
    """Read CSV records with ``schema``; lines that do not fit go to ``quarantine``.

    No type-inference pass runs. Lines whose field count or types do not fit
    the schema keep their raw text in the corrupt-record column. The text is
    parsed once, into the shared work folder; lines that do not fit are
    written to the quarantine folder and left out of the result.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = (spark.read.schema(with_corrupt).option("header", True).option("multiLine", True)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("nullValue", _NO_NULL_TEXT).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8").csv(path))
    staged = fresh_folder(spark, "csv-records")
    parsed.write.parquet(staged)
    parsed = spark.read.schema(with_corrupt).parquet(staged)
    if quarantine:
        parsed.where(F.col(CORRUPT).isNotNull()).select(*schema.fieldNames(), CORRUPT) \
              .write.mode("overwrite").parquet(quarantine)
    return parsed.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV; types are inferred (one extra pass) only when no schema is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
