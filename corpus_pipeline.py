"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns the pieces of the packed
sequences. ``run`` writes every stage's result to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.llm.line_dedup import drop_repeated_lines
from riskline.llm.mixing import mix_sources
from riskline.llm.packing import pack_documents
from riskline.llm.quality import keep_good_documents
from riskline.llm.simhash import drop_near_duplicates
from riskline.llm.tables import read_documents, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or lie outside their language's perplexity band."""
    return keep_good_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that repeat an earlier line, up to two edits."""
    return drop_repeated_lines(docs, edits=2)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are at most two bits apart."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources 3:1:2 to half again the corpus, in the order in which training reads them."""
    return mix_sources(docs, weights=(3, 1, 2), budget_share=1.5, max_repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, similar ones side by side."""
    return pack_documents(docs, length=2048)


STAGES = [
    ("quality", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
