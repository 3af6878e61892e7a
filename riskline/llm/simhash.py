"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskline.llm.components import connected_components
from riskline.llm.tables import stored

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased. Each shingle,
    repeats included, votes with the bits of its XXH64; a bit is set if more
    than half of them have it. A text with fewer words is one shingle, a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of a text column."""
    @F.pandas_udf("long")
    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return batches(text)


def _block_masks(max_distance: int, blocks: int) -> list[int]:
    """Bit masks of every choice of blocks that some pair within ``max_distance`` bits must share."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_distance)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_fingerprints(prints: DataFrame, max_distance: int = 2, blocks: int = 5, dense_block: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``max_distance`` bits (0 or 2).

    Cut into ``blocks`` blocks, two fingerprints this close agree in all but
    ``max_distance`` of them, so they meet in a join on some choice of blocks,
    where their Hamming distance is verified.

    Where more than ``dense_block`` fingerprints share a choice of blocks, as
    in a large family of near copies, pairs would grow with its square. Those
    fingerprints are linked through the patterns one bit away instead: two
    fingerprints are within two bits exactly if they have such a pattern (or
    themselves) in common, so every pattern links all of its fingerprints to
    its smallest. This gives the same components from 65 rows a fingerprint.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance must be 0 or 2")
    keys = F.array(*[
        F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("shared"))
        for k, mask in enumerate(_block_masks(max_distance, blocks))])
    keyed = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.choice", "key.shared")
    met = keyed.groupBy("choice", "shared").agg(F.count("*").alias("n")).where("n > 1")
    keyed = stored(keyed.join(met, ["choice", "shared"]), "simhash-blocks")
    sparse = keyed.where(F.col("n") <= dense_block).drop("n")
    pairs = (
        sparse.withColumnRenamed("fp", "a").join(sparse.withColumnRenamed("fp", "b"), ["choice", "shared"])
        .where((F.col("a") > F.col("b"))
               & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b"))
    flips = F.array(*[F.lit(_signed(mask)) for mask in [0, *(1 << k for k in range(BITS if max_distance else 0))]])
    patterns = (
        keyed.where(F.col("n") > dense_block).select("fp").distinct()
        .select("fp", F.explode(flips).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("pattern")))
    smallest = patterns.groupBy("pattern").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = patterns.join(smallest, "pattern").select(F.col("fp").alias("a"), "b").where("a != b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns one row per input row: ``id``, ``text_key`` (a hash of the text),
    ``fingerprint`` (signed 64-bit), ``component_id``, the smallest id
    reachable over links of at most ``max_distance`` differing bits, and
    ``kept``, true for the document that stays for its component. Only the id
    and text columns are read.

    Documents are reduced to distinct fingerprints before any link is sought,
    so a group of copies costs one row. Null and empty texts share fingerprint
    0. A null id is reported only if its component has no other. Rows that
    repeat the id and text that stay are all marked ``kept``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    prints = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                                fingerprint(text, shingle_words).alias("fp")), "simhash")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first")
    firsts = prints.groupBy("fp").agg(first)
    members = connected_components(near_fingerprints(firsts.select("fp"), max_distance))
    linked = firsts.join(members, firsts["fp"] == members["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    classes = linked.join(heads, "component").select("fp", "head")
    kept = F.col("id").eqNullSafe(F.col("head.id")) & (F.col("text_key") == F.col("head.text_key"))
    return prints.join(classes, "fp").select(
        "id", "text_key", F.col("fp").alias("fingerprint"), F.col("head.id").alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each component of ``near_duplicates``: the one with the smallest id."""
    kept = (near_duplicates(docs, shingle_words, max_distance, id_col, text_col).where("kept")
            .select(F.col("id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"))
    return (
        rows.join(kept, (F.col("text_key") == F.col("kept_key")) & F.col("id").eqNullSafe(F.col("kept_id")))
        .dropDuplicates(["id", "text_key"]).select("doc.*"))
