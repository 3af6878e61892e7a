"""Deterministic, partitioning-independent row assignment."""

from pyspark.sql import Column, functions as F


def holdout_bucket(record_id: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the MD5 of ``'<seed>:<id>'``.

    The first eight hex digits of the digest are read as an unsigned 32-bit
    integer and reduced modulo ``buckets``. Equal ids always share a bucket,
    whatever the row order or partitioning, so a split built on it can be
    recomputed by any job.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), record_id.cast("string")))
    word = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(word, F.lit(buckets)).cast("int")
