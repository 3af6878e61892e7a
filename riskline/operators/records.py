"""Operators over raw patient records: parsing, imputation, checks, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from riskline.functions.keys import holdout_bucket
from riskline.functions.text import is_missing, normalize_label, parse_decimal_text
from riskline.functions.wire import coerce_wire, encode_wire
from riskline.operators.reshape import melt
from riskline.schemas import PATIENT_RECORDS, WIRE_FIELDS

RECORD_COLUMNS = [f.name for f in PATIENT_RECORDS.fields]


def parse_bmi(df: DataFrame, source: str = "bmi", target: str = "bmi") -> DataFrame:
    """Replace BMI text by its number: ``'N/A'`` and unreadable text become null."""
    return df.withColumn(target, parse_decimal_text(F.col(source)))


def bmi_text_parsed(records: DataFrame) -> DataFrame:
    """Each record's stored BMI text beside the parsed number."""
    return records.select("patient_id", F.col("bmi").alias("bmi_text"),
                          parse_decimal_text(F.col("bmi")).alias("bmi"))


def known_mean(df: DataFrame, column: str) -> float:
    """Mean of the values that are neither null nor NaN; raises when there are none.

    One aggregate value returns to the driver, as when an imputer is fitted.
    """
    c = F.col(column)
    row = df.agg(F.avg(F.when(~is_missing(c), c)).alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError(f"cannot impute {column}: no row has a known value")
    return float(row["m"])


def impute_mean(df: DataFrame, column: str, mean: float, flag: str | None = None) -> DataFrame:
    """Fill null or NaN ``column`` with ``mean``; ``flag`` marks the filled rows."""
    c = F.col(column)
    if flag:
        df = df.withColumn(flag, is_missing(c))
    return df.withColumn(column, F.when(is_missing(c), F.lit(mean)).otherwise(c))


def impute_bmi(records: DataFrame) -> DataFrame:
    """Parsed BMI with missing values filled by the mean of the known ones."""
    parsed = parse_bmi(records)
    mean = known_mean(parsed, "bmi")
    return impute_mean(parsed, "bmi", mean, flag="imputed").select("patient_id", "bmi", "imputed")


def to_wire(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The seven wire fields with the producer's defaults for missing values."""
    fields = coerce_wire({name: F.col(name) for name in WIRE_FIELDS})
    return records.select(*(keep or []), *[fields[n].alias(n) for n in WIRE_FIELDS])


def to_wire_json(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each record as the UTF-8 JSON message value the intake topic carries."""
    fields = coerce_wire({name: F.col(name) for name in WIRE_FIELDS})
    return records.select(*(keep or []), encode_wire(fields).alias("value"))


def with_holdout(df: DataFrame, id_column: str = "patient_id", seed: int = 42,
                 threshold: int = 80) -> DataFrame:
    """Add the hash bucket of the id and whether it falls in the hold-out share."""
    return (df.withColumn("bucket", holdout_bucket(F.col(id_column), seed))
              .withColumn("holdout", F.col("bucket") >= F.lit(threshold)))


def split_train_test(df: DataFrame, holdout_share: float = 0.2, seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Training and hold-out shares.

    With ``key`` the split is the keyed hash bucket, identical in every job
    and under any partitioning; without it Spark's seeded ``randomSplit`` is
    used, which is only repeatable for the same input partitioning.
    """
    if key is not None:
        tagged = with_holdout(df, key, seed, threshold=int(round(100 * (1 - holdout_share))))
        return (tagged.where(~F.col("holdout")).drop("bucket", "holdout"),
                tagged.where(F.col("holdout")).drop("bucket", "holdout"))
    train, test = df.randomSplit([1 - holdout_share, holdout_share], seed=seed)
    return train, test


def preview(df: DataFrame, columns: list[str], n: int = 20, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows of ``columns``; in a defined order only when ``order_by`` is given."""
    out = df.select(*columns)
    return (out.orderBy(*order_by) if order_by else out).limit(n)


def _fingerprint(columns: list[str]):
    # Whole-row identity: grouping and joins on a struct treat nulls as equal
    # and normalise NaN, which is what "equal in every column" means here.
    return F.struct(*[F.col(c) for c in columns])


def row_versions(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows with how many stored copies each has.

    Counting combines map-side, so a row repeated many times is reduced
    before the shuffle.
    """
    columns = columns or records.columns
    return records.groupBy(_fingerprint(columns).alias("row")).agg(F.count("*").alias("copies"))


def id_versions(records: DataFrame, id_column: str = "patient_id") -> DataFrame:
    """Per id: number of distinct versions and of stored rows."""
    versions = row_versions(records)
    return (versions.groupBy(F.col(f"row.{id_column}").alias(id_column))
                    .agg(F.count("*").alias("versions"), F.sum("copies").alias("rows")))


def conflicting_ids(records: DataFrame, id_column: str = "patient_id") -> DataFrame:
    """Ids stored with at least two differing versions."""
    return id_versions(records, id_column).where(F.col("versions") >= 2)


def distinct_records(records: DataFrame) -> DataFrame:
    """One copy of each distinct row; differing rows with the same id all stay."""
    return records.dropDuplicates()


def _row_hash(fields: list[tuple]):
    # 64-bit hash of a whole row given as (column, type) pairs. Doubles are
    # normalised first (one NaN, no negative zero) so that rows which group
    # as equal also hash as equal.
    parts = []
    for col, dtype in fields:
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            col = F.when(F.isnan(col), F.lit(float("nan"))).otherwise(col + F.lit(0.0))
        parts.append(col)
    return F.xxhash64(*parts)


def validate(records: DataFrame) -> DataFrame:
    """Every record with its columns, the sorted list of problems found, and whether it is usable.

    Repeats and id conflicts come from one aggregate of distinct rows (with
    the versions per id counted from it) joined back to every record. The join key is a 64-bit hash of the normalised row, so
    the shuffle and sort work on one long; exact row equality is then
    checked, so a hash collision cannot pair different rows. Adaptive
    execution broadcasts the aggregate when it is small and splits skewed
    join partitions when one row or id dominates.
    """
    columns = records.columns
    versions = row_versions(records, columns)
    # Versions per id as a grouped count (combined map-side, so an id with
    # very many versions never gathers them in one task), joined back on the id.
    per_id = versions.groupBy(F.col("row.patient_id").alias("_pid")).agg(F.count("*").alias("_versions"))
    info = (versions.join(per_id, F.col("row.patient_id").eqNullSafe(F.col("_pid")))
            .select(F.col("row").alias("_vrow"), "copies", "_versions"))
    types = {f.name: f.dataType for f in records.schema.fields}
    info = info.select("*", _row_hash([(F.col(f"_vrow.{c}"), types[c]) for c in columns]).alias("_h"))
    rows = records.select(_fingerprint(columns).alias("row"),
                          _row_hash([(F.col(c), types[c]) for c in columns]).alias("_h"))
    # Exact row equality written as "neither smaller nor greater": Spark keeps
    # it as a join condition instead of adding the 12-field struct to the
    # join keys, so partitioning and sorting stay on the hash alone.
    same_row = ~(F.col("row") < F.col("_vrow")) & ~(F.col("row") > F.col("_vrow"))
    joined = rows.join(info, (rows["_h"] == info["_h"]) & same_row).select("row.*", "copies", "_versions")

    age, glucose = F.col("age"), F.col("avg_glucose_level")
    bmi_text = F.col("bmi")
    bmi = parse_decimal_text(bmi_text)
    hyp, heart = F.col("hypertension"), F.col("heart_disease")

    def code(cond, name):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    checks = [
        code(is_missing(age), "age_missing"),
        code(~is_missing(age) & ((age < 0) | (age > 100)), "age_range"),
        code(is_missing(glucose), "glucose_missing"),
        code(hyp.isNull() | heart.isNull(), "flag_missing"),
        code(~hyp.isin(0, 1) | ~heart.isin(0, 1), "flag_value"),
        code(bmi_text.isNull() | (bmi_text == "N/A") | F.isnan(bmi), "bmi_missing"),
        code(bmi_text.isNotNull() & (bmi_text != "N/A") & bmi.isNull(), "bmi_invalid"),
        code(F.col("smoking_status").isNull() | F.col("gender").isNull(), "category_missing"),
        code(~F.coalesce(F.col("stroke").isin(0, 1), F.lit(False)), "label_invalid"),
        code(F.col("copies") > 1, "repeated"),
        code(F.col("_versions") > 1, "id_conflict"),
    ]
    issues = F.array_sort(F.array_compact(F.array(*checks)))
    blocking = F.array(*[F.lit(c) for c in ("age_missing", "glucose_missing", "flag_missing")])
    return joined.select(
        *columns,
        issues.alias("issues"),
        (F.size(F.array_intersect(issues, blocking)) == 0).alias("ok"),
    )


def category_variants(records: DataFrame, columns: list[str]) -> DataFrame:
    """Labels that differ only in case or spacing, grouped by their normal form."""
    labels = (melt(records, columns).where(F.col("label").isNotNull())
              .groupBy("column", "label").agg(F.count("*").alias("rows"))
              .withColumn("normalized", normalize_label(F.col("label"))))
    shared = (labels.groupBy("column", "normalized").agg(F.count("*").alias("_spellings"))
              .where(F.col("_spellings") >= 2).drop("_spellings"))
    return labels.join(shared, ["column", "normalized"]).select("column", "normalized", "label", "rows")
