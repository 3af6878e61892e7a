"""Profiles of a record table: shape, summaries, prevalence, counts, missing values.

Each profile is one aggregate over a single scan; long results are produced
by reshaping the one aggregate row, not by running one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskline.functions.text import is_missing
from riskline.operators.reshape import melt, percent, stack_measures


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count("*").alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("int"))


def _known(column: str):
    c = F.col(column)
    return F.when(~is_missing(c), c)


def numeric_summary(df: DataFrame, columns: list[str], imputed: dict | None = None) -> DataFrame:
    """Mean, min, max and sample stddev per column over values neither null nor NaN.

    ``imputed`` names columns whose missing values are to be counted as filled
    with the mean of the known ones. Their summary follows from one pass:
    the fill leaves mean, min and max unchanged and adds nothing to the sum
    of squared deviations, so the sample variance is rescaled from
    ``n_known - 1`` to ``n_all - 1`` degrees of freedom. A column without a
    known value has four nulls.
    """
    imputed = set(imputed or ())
    aggs = []
    for c in columns:
        k = _known(c)
        aggs += [F.avg(k).alias(f"{c}__mean"), F.min(k).alias(f"{c}__min"),
                 F.max(k).alias(f"{c}__max"), F.var_samp(k).alias(f"{c}__var"),
                 F.count(k).alias(f"{c}__n")]
    aggs.append(F.count("*").alias("__rows"))
    row = df.agg(*aggs)
    structs = []
    for c in columns:
        n_known = F.col(f"{c}__n")
        var = F.col(f"{c}__var")
        if c in imputed:
            n_all = F.col("__rows")
            var = F.when((n_known == 0) | (n_all < 2), F.lit(None).cast("double")) \
                   .otherwise(F.coalesce(var, F.lit(0.0)) * (n_known - 1) / (n_all - 1))
        structs.append(F.struct(F.lit(c).alias("column"), F.col(f"{c}__mean").alias("mean"),
                                F.col(f"{c}__min").cast("double").alias("min"),
                                F.col(f"{c}__max").cast("double").alias("max"),
                                F.sqrt(var).alias("stddev")))
    return row.select(F.inline(F.array(*structs)))


def flag_prevalence(df: DataFrame, flags: list[str]) -> DataFrame:
    """Rows where each flag equals 1, and their percentage of all rows."""
    row = df.agg(F.count("*").alias("__rows"),
                 *[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    structs = [F.struct(F.lit(f).alias("flag"), F.col(f).alias("cases"),
                        percent(F.col(f), F.col("__rows")).alias("percent")) for f in flags]
    return row.select(F.inline(F.array(*structs)))


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, label) with labels exactly as stored; null is its own label."""
    return melt(df, columns).groupBy("column", "label").agg(F.count("*").alias("rows"))


def missing_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count and percentage per column; NaN and sentinel text are not null."""
    columns = columns or df.columns
    row = df.agg(F.count("*").alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in columns])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls"),
                        percent(F.col(f"{c}__nulls"), F.col("__rows")).alias("percent"))
               for c in columns]
    return row.select(F.inline(F.array(*structs)))


def outcome_rate_by_group(df: DataFrame, columns: list[str], label: str = "stroke") -> DataFrame:
    """Rows, positive outcomes and their rate per (column, value as text)."""
    used = df.where(F.col(label).isin(0, 1))
    long = melt(used, columns, name="column", value="value", keep=[label])
    return (long.groupBy("column", "value")
                .agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("strokes"))
                .withColumn("rate", F.col("strokes") / F.col("rows")))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(df: DataFrame, columns: list[str], quantiles=QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per column, ignoring null and NaN, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the job
    is one pass with no shuffle of the values; with ``accuracy`` 10000 each
    returned value's rank is within 0.0001 * n of the target.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    aggs = []
    for c in columns:
        aggs += [F.percentile_approx(_known(c), qs, accuracy).alias(f"{c}__q"),
                 F.count(_known(c)).alias(f"{c}__n")]
    row = df.agg(*aggs)
    structs = []
    for c in columns:
        for i, q in enumerate(quantiles):
            structs.append(F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("q"),
                                    F.col(f"{c}__q")[i].cast("double").alias("value"),
                                    F.col(f"{c}__n").alias("n")))
    return row.select(F.inline(F.array(*structs)))


def profile_sections(df: DataFrame, numeric: list[str], flags: list[str],
                     categories: list[str]) -> DataFrame:
    """The full profile as (section, subject, measure, value) rows.

    Shape, numeric summaries, flag prevalence and missing values come from one
    aggregate; category counts from one grouped aggregate; the two are unioned.
    """
    aggs = [F.count("*").alias("__rows")]
    for c in numeric:
        k = _known(c)
        aggs += [F.avg(k).alias(f"{c}__mean"), F.min(k).alias(f"{c}__min"),
                 F.max(k).alias(f"{c}__max"), F.stddev_samp(k).alias(f"{c}__stddev"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    for f in flags:
        aggs.append(F.count_if(F.col(f) == 1).alias(f"{f}__count"))
    row = df.agg(*aggs)
    rows = F.col("__rows")
    items = [("shape", "table", "rows", rows), ("shape", "table", "columns", F.lit(len(df.columns)))]
    for c in numeric:
        for m in ("mean", "min", "max", "stddev"):
            items.append(("numeric", c, m, F.col(f"{c}__{m}")))
    for f in flags:
        items.append(("flag", f, "count", F.col(f"{f}__count")))
        items.append(("flag", f, "percent", percent(F.col(f"{f}__count"), rows)))
    for c in numeric:
        items.append(("missing", c, "count", F.col(f"{c}__nulls")))
        items.append(("missing", c, "percent", percent(F.col(f"{c}__nulls"), rows)))
    names = ["section", "subject", "measure", "value"]
    summary = stack_measures(row, items, names)
    counts = (melt(df, categories).groupBy("column", "label").agg(F.count("*").alias("n"))
              .select(F.lit("category").alias("section"),
                      F.when(F.col("label").isNull(), F.col("column"))
                       .otherwise(F.concat_ws("=", "column", "label")).alias("subject"),
                      F.lit("count").alias("measure"), F.col("n").cast("double").alias("value")))
    return summary.unionByName(counts)
