"""Numbering the rows of a whole table in a global order without one-partition windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskline.config import checkpoint_root

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` across the whole table.

    A window without a partition would move every row into one task. Instead
    the table is range-partitioned by the sort, each row gets its partition
    and position inside it from ``monotonically_increasing_id``, and the
    sorted table is checkpointed so those ids are fixed. Per-partition row
    counts (one number per partition) then give each partition's starting
    position, which is added back as a literal map.
    """
    checkpoint_root(df.sparkSession)
    sorted_ids = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    fixed = sorted_ids.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    sizes = fixed.groupBy(part.alias("p")).agg(F.count("*").alias("n")).orderBy("p").collect()
    starts, total = {}, 0
    for r in sizes:
        starts[int(r["p"])] = total
        total += int(r["n"])
    offsets = F.create_map(*[x for p, s in starts.items() for x in (F.lit(p), F.lit(s).cast("bigint"))]) \
        if starts else F.create_map().cast("map<bigint,bigint>")
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    position = F.element_at(offsets, part) + local + F.lit(1)
    return fixed.withColumn(name, position.cast("bigint")).drop("_rid")
