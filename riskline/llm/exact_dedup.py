"""Exact deduplication by content hash, with a byte comparison inside each hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def md5_digest(text: Column) -> Column:
    """The 128-bit content hash."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     digest: Callable[[Column], Column] = md5_digest) -> DataFrame:
    """Class of every document among documents with identical text.

    Returns one row per input row: ``id``, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and ``text_sha256``. Only the id and text columns
    are read, so other columns may have any name.

    Rows are grouped by ``digest`` and, inside a digest, by the text itself:
    the aggregation compares whole strings, so texts that merely share a
    digest form separate classes. Copies collapse before the shuffle, however
    many there are. Rows find their class by digest and SHA-256, without
    moving their text again.

    Null text counts as empty. A null id never stays while its class has
    another id. Rows that repeat the id that stays are all marked ``kept``.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    classes = (
        rows.groupBy("digest", "text").agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("id", "digest", F.sha2("text", 256).alias("text_sha256"))
    repeated = F.col("group_size").isNotNull()
    return (
        members.join(classes, ["digest", "text_sha256"], "left")
        .select(
            "id",
            F.when(repeated, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            "text_sha256")
        .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))
    )
