"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def _sized(docs: DataFrame, carry: Sequence[str], id_col: str, source_col: str, text_col: str, seed: int) -> DataFrame:
    """Each document as a struct of the ``carry`` columns, with its source, size in words and shuffled place."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
        F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("place"),
    ).withColumn("bin", F.pmod(F.shiftright("place", 52), F.lit(BINS)))


def _targets(totals: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source: proportional to its weight, at most ``max_repeats`` times its size.

    What a capped source cannot give is shared among the others by weight.
    Sources cap in the order of cap per unit of weight, so the level at which
    the rest is served follows from running sums over one row per source.
    """
    everything = Window.partitionBy(F.lit(1))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_level = everything.orderBy("cap_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        totals.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1)))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("open_budget", F.sum("source_size").over(everything) * float(budget_share)
                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("open_budget") / F.col("open_weight"))
        .withColumn("served", F.max(F.when(F.col("level") <= F.col("cap_level"), F.col("level"))).over(everything))
        .select("source", "source_size",
                F.least(F.col("cap"), F.coalesce(F.col("weight") * F.col("served"), F.col("cap"))).alias("target"))
    )


def fair_schedule(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5,
                  max_repeats: int = 2, carry: Sequence[str] | None = None, id_col: str = "doc_id",
                  source_col: str = "source", text_col: str = "text", seed: int = 7) -> DataFrame:
    """Virtual finish times of every document and how often the mix takes it.

    Sources take ``weights`` in turn, by name with null last; together they
    fill ``budget_share`` of all words, none giving more than ``max_repeats``
    times its own. Documents of a source queue in a hashed order, once per
    pass over the source; a document finishes at (words of its source queued
    up to and including it) / (target of the source). Served in this order,
    every source reaches its target at time 1, which is where the whole budget
    is spent, so the mix is what finishes by then; the document that a source is
    serving at time 1 is in the mix if at least half of it is served.

    Returns ``doc`` (a struct of the ``carry`` columns of the input row, all
    by default), ``place`` (the hashed order), ``source``, ``size``, ``source_size``, ``target`` and ``finishes``: the
    finish time of each time that the mix takes the document.
    Documents without words take no share of the budget and are in no mix.

    Running sums are taken in 4096 hashed bins per source, so one source may
    hold most rows without filling one task.
    """
    rows = _sized(docs, docs.columns if carry is None else carry, id_col, source_col, text_col, seed).withColumns(
        {"named": F.col("source").isNotNull(), "name": F.coalesce(F.col("source").cast("string"), F.lit(""))})
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    targets = _targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")),
                       weights, budget_share, max_repeats)
    queued = bins.select(F.col("source").alias("bin_source"), "bin",
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    starts = queued.join(targets, F.col("bin_source").eqNullSafe(F.col("source"))).select(
        F.col("bin_source").isNotNull().alias("named"),
        F.coalesce(F.col("bin_source").cast("string"), F.lit("")).alias("name"),
        "bin", "before", "source_size", "target")
    # The window and the join have the same keys, none of them null, so whole documents are dealt out once for both.
    keys = ["named", "name", "bin"]
    inside = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    passes = F.array(*[F.lit(k) for k in range(max_repeats)])
    return (
        rows.withColumn("within", F.sum("size").over(inside))
        .join(starts, keys)
        .withColumn("finishes", F.filter(
            F.transform(passes, lambda k: F.try_divide(
                k * F.col("source_size") + F.col("before") + F.col("within"), F.col("target"))),
            lambda finish: (F.col("size") > 0) & (finish - F.try_divide(F.col("size"), 2 * F.col("target")) <= 1.0)))
        .select("doc", "place", "source", "size", "source_size", "target", "finishes")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` in order of virtual finish time, repeated where the mix repeats them.

    Options are those of ``fair_schedule``. The order is one range sort over
    all rows. An empty table gives an empty mix.
    """
    return (
        fair_schedule(docs, **options)
        .select("doc", "place", F.explode("finishes").alias("finish"))
        .orderBy("finish", "place")
        .select("doc.*")
    )
