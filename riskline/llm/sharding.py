"""Placing rows in shards with jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_JUMPS = 128
SLOT_BINS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Struct of ``shard`` among ``shards`` and ``grown_shard`` among ``shards + 1``.

    Jump consistent hashing (Lamping and Veach, 2014): a key jumps to ever
    higher shard numbers, each drawn from the key alone, and stays at the last
    one below the shard count. With one more shard a key therefore either
    stays or moves to the new shard. The draws are ``xxhash64(key, step)``.

    A jump moves up by at least one shard, so ``shards`` steps always suffice;
    the expected number is the logarithm of ``shards``, and the steps are
    bounded at 128, which a key exceeds with a chance below 1e-40. A null key
    is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        ahead = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw))
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("shard"), ahead.alias("next"))
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), start, jump,
        lambda end: F.struct(
            end["shard"].cast("int").alias("shard"),
            F.when(end["next"] == shards, F.lit(shards)).otherwise(end["shard"]).cast("int").alias("grown_shard")))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and gapless position in it for every document.

    Returns one row per input row: ``id``, ``size`` (UTF-8 bytes of the text
    plus one separator), ``text_crc32``, ``shard``, ``slot`` (0, 1, ... within
    the shard) and ``grown_shard``, the shard of the same id once one more
    shard is appended. Only the id and text columns are read.

    Slots come from two narrow aggregations instead of numbering a whole shard
    in one task: rows fall into hashed bins, the row counts of the bins give
    each bin its first slot, and rows are numbered inside their bin.

    Null text has size 1; rows with a null id all share one shard; repeated
    rows get a slot each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("place", jump_shard(F.col("id"), shards))
        .select("id", "size", "text_crc32", "place.shard", "place.grown_shard",
                F.pmod(F.xxhash64("id", "text_crc32", "size"), F.lit(SLOT_BINS)).alias("bin"))
    )
    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        rows.groupBy("shard", "bin").agg(F.count("*").alias("n"))
        .select("shard", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot"))
    )
    inside = Window.partitionBy("shard", "bin").orderBy("id", "text_crc32", "size")
    return (
        rows.withColumn("rank", F.row_number().over(inside))
        .join(bins, ["shard", "bin"])
        .select("id", "size", "text_crc32", "shard",
                (F.col("first_slot") + F.col("rank") - 1).alias("slot"), "grown_shard")
    )
