"""Reports over the prediction log: cohort, headline figures, breakdowns, trends.

Every report takes the cohort first (an age range and a set of predicted
classes) so the filter is pushed into the scan of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskline.functions.time import floor_timestamp, utc_date
from riskline.operators.ordering import number_rows
from riskline.operators.reshape import melt
from riskline.schemas import PREDICTION_LOG_COLUMNS

TIE_BREAK = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi",
             "smoking_status", "gender", "prediction", "stroke"]


def newest_order():
    """Newest first, then every other log column ascending with nulls first."""
    return [F.col("timestamp").desc()] + [F.col(c).asc_nulls_first() for c in TIE_BREAK]


def cohort(log: DataFrame, lo: int = 0, hi: int = 100, classes=(0, 1)) -> DataFrame:
    """Log rows with ``lo <= age <= hi`` and prediction in ``classes``."""
    classes = [float(c) for c in classes]
    if not classes:
        return log.where(F.lit(False))
    return log.where(F.col("age").between(lo, hi) & F.col("prediction").isin(*classes))


def kpis(rows: DataFrame) -> DataFrame:
    """Number of predictions, share predicted positive in percent, and mean age."""
    return rows.agg(F.count("*").alias("predictions"),
                    (F.avg("prediction") * 100.0).alias("avg_risk_percent"),
                    F.avg("age").alias("mean_age"))


def class_counts(rows: DataFrame) -> DataFrame:
    """Rows per predicted class."""
    return rows.groupBy("prediction").agg(F.count("*").alias("rows"))


def breakdown(rows: DataFrame, dimensions=("gender", "smoking_status")) -> DataFrame:
    """Rows per (dimension, value, predicted class)."""
    long = melt(rows, list(dimensions), name="dimension", value="value", keep=["prediction"])
    return long.groupBy("dimension", "value", "prediction").agg(F.count("*").alias("rows"))


def value_shares(rows: DataFrame, flags=("hypertension", "heart_disease")) -> DataFrame:
    """Count and share of each value of each flag."""
    long = melt(rows, list(flags), name="flag", value="value", cast="int")
    counts = long.groupBy("flag", "value").agg(F.count("*").alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("flag")))


def trend(rows: DataFrame, seconds: int = 300) -> DataFrame:
    """Rows, risk percentage and mean age per epoch-aligned time bucket, in time order."""
    return (rows.groupBy(floor_timestamp(F.col("timestamp"), seconds).alias("bucket_start"))
                .agg(F.count("*").alias("rows"), (F.avg("prediction") * 100.0).alias("avg_risk_percent"),
                     F.avg("age").alias("mean_age"))
                .orderBy("bucket_start"))


def latest(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows with a fixed tie-break, ranked from 1.

    ``orderBy`` followed by ``limit`` plans as a distributed top-k; only the
    ``n`` survivors are ranked.
    """
    top = rows.orderBy(*newest_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_order())).cast("int"))
    return ranked.select("rank", *PREDICTION_LOG_COLUMNS)


def newest_first(log: DataFrame) -> DataFrame:
    """The whole log numbered from newest to oldest."""
    numbered = number_rows(log, newest_order(), "position")
    return numbered.select("position", *PREDICTION_LOG_COLUMNS)


def scatter_points(rows: DataFrame) -> DataFrame:
    """One point per row for the age-versus-glucose scatter."""
    return rows.select("age", "avg_glucose_level", "prediction", "bmi", "smoking_status", "gender")


def daily_risk(log: DataFrame) -> DataFrame:
    """Rows, positives and risk percentage per (UTC day, ten-year age band, gender)."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (log.groupBy(utc_date(F.col("timestamp")).alias("day"), band.alias("age_band"), "gender")
               .agg(F.count("*").alias("rows"), F.count_if(F.col("prediction") == 1.0).alias("positives"))
               .withColumn("risk_percent", F.col("positives") * 100.0 / F.col("rows")))


def age_band(column: str = "age"):
    """Ten-year band: 10 * floor(age / 10)."""
    return (F.floor(F.col(column) / 10) * 10).cast("int")


def repeated_rows(log: DataFrame) -> DataFrame:
    """Distinct log rows stored at least twice, with their number of copies."""
    return (log.groupBy(*log.columns).agg(F.count("*").alias("copies"))
               .where(F.col("copies") >= 2))


def distinct_rows(log: DataFrame) -> DataFrame:
    """Each distinct log row once; rows differing in any column all stay."""
    return log.dropDuplicates()


def _report_items() -> dict[str, Column]:
    """What the dashboard groups log rows by in each report with items, as text."""
    bucket = F.to_utc_timestamp(floor_timestamp(F.col("timestamp"), 300), F.current_timezone())
    return {"gender": F.col("gender"), "smoking_status": F.col("smoking_status"),
            "hypertension": F.col("hypertension").cast("string"), "heart_disease": F.col("heart_disease").cast("string"),
            "trend": F.date_format(bucket, "yyyy-MM-dd HH:mm")}


#: Reports that are split by predicted class.
_SPLIT = ("gender", "smoking_status")


def totals_by_age(log: DataFrame) -> DataFrame:
    """Log rows per (report, item, age, prediction), from which ``dashboard_from_totals`` answers any cohort.

    Each log row counts once in every report. The groups are sums, so they can be kept up to date on a stream.
    """
    items = F.array(*[F.struct(F.lit(name).alias("report"), item.alias("item")) for name, item in _report_items().items()])
    return log.select("age", "prediction", F.inline(items)).groupBy("report", "item", "age", "prediction").agg(
        F.count("*").alias("rows"))


def dashboard_from_totals(totals: DataFrame, lo: int = 0, hi: int = 100, classes=(0, 1)) -> DataFrame:
    """The figures of ``dashboard`` for a cohort, from the totals alone."""
    nothing, predicted = F.lit(None).cast("string"), F.col("prediction")
    no_split = F.lit(None).cast("double")

    def group(report, item, split) -> Column:
        return F.struct(report.alias("report"), item.alias("item"), split.alias("split"))

    own = group(F.col("report"), F.col("item"), F.when(F.col("report").isin(*_SPLIT), predicted))
    overall = F.array(group(F.lit("kpis"), nothing, no_split), group(F.lit("class"), nothing, predicted), own)
    groups = F.when(F.col("report") == "gender", overall).otherwise(F.array(own))
    weighted = cohort(totals, lo, hi, classes).select("age", "prediction", "rows", F.explode(groups).alias("g"))
    return _figures(weighted.groupBy("g.report", "g.item", "g.split").agg(
        F.sum("rows").alias("rows"), (F.sum(F.col("prediction") * F.col("rows")) / F.sum("rows") * 100.0).alias("risk"),
        (F.sum(F.col("age") * F.col("rows")) / F.sum("rows")).alias("age")))


def dashboard(rows: DataFrame) -> DataFrame:
    """All figures of the dashboard for one cohort, as (report, item, prediction, measure, value).

    The cohort is read once: each row counts towards all seven reports, and their groups combine before the shuffle.
    Shares are of the whole cohort. Without rows only the headline figures are left, with 0 predictions.
    """
    nothing, predicted = F.lit(None).cast("string"), F.col("prediction")
    reports = {"kpis": (nothing, None), "class": (nothing, predicted),
               **{name: (item, predicted if name in _SPLIT else None) for name, item in _report_items().items()}}
    groups = F.array(*[
        F.struct(F.lit(name).alias("report"), item.alias("item"),
                 (F.lit(None).cast("double") if split is None else split).alias("split"))
        for name, (item, split) in reports.items()])
    return _figures(rows.select("prediction", "age", F.inline(groups)).groupBy("report", "item", "split").agg(
        F.count("*").alias("rows"), (F.avg("prediction") * 100.0).alias("risk"), F.avg("age").alias("age")))


def _figures(totals: DataFrame) -> DataFrame:
    """The dashboard's measures from rows, risk and mean age per (report, item, split)."""
    headline = totals.sparkSession.range(1).select(F.lit("kpis").alias("report")).join(
        totals.where(F.col("report") == "kpis"), "report", "left")
    others = totals.where(F.col("report") != "kpis").withColumn(
        "share", F.col("rows") / F.sum("rows").over(Window.partitionBy("report")))

    def measures(table: DataFrame, **named) -> DataFrame:
        values = [F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
                  for name, value in named.items()]
        return table.select("report", "item", F.col("split").alias("prediction"), F.inline(F.array(*values)))

    counted = F.col("report").isin("class", "gender", "smoking_status")
    shared = F.col("report").isin("hypertension", "heart_disease")
    return (
        measures(headline, predictions=F.coalesce("rows", F.lit(0)), avg_risk_percent=F.col("risk"), mean_age=F.col("age"))
        .union(measures(others.where(counted), rows=F.col("rows")))
        .union(measures(others.where(shared), rows=F.col("rows"), share=F.col("share")))
        .union(measures(others.where(F.col("report") == "trend"), avg_risk_percent=F.col("risk"), mean_age=F.col("age")))
    )
