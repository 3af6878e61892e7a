"""Corpus jobs: each applies one operator to ``documents.parquet`` in a folder of tables."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.bpe import Vocabulary
from riskline.llm.exact_dedup import exact_duplicates
from riskline.llm.language import fit_languages, languages
from riskline.llm.line_dedup import repeated_lines
from riskline.llm.mixing import fair_schedule
from riskline.llm.packing import pack_documents
from riskline.llm.privacy import KINDS, find_personal_data
from riskline.llm.quality import assess_quality
from riskline.llm.sharding import assign_shards
from riskline.llm.simhash import near_duplicates
from riskline.llm.tables import read_documents
from riskline.llm.toxicity import fit_toxicity, toxicity


def _held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents, by hashed id, that no model learns from; documents without id are in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def exact_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the text of another; the largest id of each text stays."""
    return (
        exact_duplicates(read_documents(spark, tables_dir), keep="largest")
        .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
    )


def mixed_source_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a 3:1:2 mix of half again the corpus takes from every document."""
    return (
        fair_schedule(read_documents(spark, tables_dir), carry=["doc_id"])
        .select("doc.doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                (F.col("size") * F.size("finishes")).alias("taken"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen training shards, placed by document id, with each document's shard after growing to seventeen."""
    return (
        assign_shards(read_documents(spark, tables_dir), shards=16)
        .select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"),
                "shard", "slot", "grown_shard")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents: SimHash over three-word shingles, at most two bits apart."""
    return (
        near_duplicates(read_documents(spark, tables_dir), shingle_words=3, max_distance=2)
        .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                "component_id")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of 2048 tokens over the whole corpus: which piece of which document lies where."""
    return (
        pack_documents(read_documents(spark, tables_dir), length=2048, with_ids=False)
        .withColumnRenamed("id", "doc_id")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document, and whether it passes the text rules and its language's perplexity band."""
    return (
        assess_quality(read_documents(spark, tables_dir), carry=["doc_id"])
        .select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "bits", "lower", "upper")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, tables_dir).withColumn("held_out", _held_out(F.col("doc_id")))
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(~_held_out(F.col("doc_id")))
    return (
        docs.select("doc_id", "held_out", toxicity(F.col("text"), fit_toxicity(docs, labels)).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of every document, learned from the language column of those that are not held out."""
    docs = read_documents(spark, tables_dir).withColumn("held_out", _held_out(F.col("doc_id")))
    model = fit_languages(docs.where(~F.col("held_out")))
    return (
        docs.select("doc_id", "held_out", languages(F.col("text"), model).alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")
    )


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    placed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["kind"].alias("kind"),
        s["end"].alias("end")))
    return F.array_join(F.transform(F.array_sort(placed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that would give masked data away."""
    entities = F.col("entities")
    return (
        find_personal_data(read_documents(spark, tables_dir), carry=["doc_id"])
        .select("doc.doc_id",
                *[_count_kind(entities, kind) for kind in KINDS[:4]],
                F.sha2(_span_list(entities), 256).alias("base_sha256"),
                _span_list(F.concat("entities", "terms")).alias("spans"))
    )


def repeated_line_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, up to two edits."""
    return (
        repeated_lines(read_documents(spark, tables_dir), edits=2)
        .select(F.col("id").alias("doc_id"), "n_lines", F.size("repeats").alias("n_repeats"), "repeats")
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = Vocabulary(spark)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = vocabulary.encoder(), vocabulary.decoder()
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text)
                written = ",".join(map(str, ids.tolist())), decoder.decode(ids)
                rows.append((len(ids), *[sha256(part.encode()).hexdigest() for part in written]))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    text = F.coalesce("text", F.lit(""))
    return read_documents(spark, tables_dir).select("doc_id", digests(text).alias("found")).select("doc_id", "found.*")
