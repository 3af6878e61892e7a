"""Packing token sequences with similar documents side by side."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END_ID = 1
#: A marker in texts that is one token; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
DIMENSIONS = 3
GRID_BITS = 10
SPREAD = 6.0
BYTES_AT_ONCE = 1 << 20
#: Token ids that a worker gathers before it hands them on.
IDS_AT_ONCE = 1 << 19
#: The pattern that cuts a text into the pieces that byte-pair merges stay within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=tokens,
                             special_tokens={END_OF_TEXT: max(tokens.values()) + 1})


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """For each dimension, a random component per pair of adjacent bytes."""
    return np.random.default_rng(11).standard_normal((DIMENSIONS, 1 << 16), dtype=np.float32)


def project(text: str) -> np.ndarray:
    """The text's vector of byte-pair frequencies, projected to ``DIMENSIONS`` numbers."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.intp)
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(data) - 1, BYTES_AT_ONCE):
        part = data[at:at + BYTES_AT_ONCE + 1]
        pairs = (part[:-1] << 8) | part[1:]
        total += [np.take(direction, pairs).sum() for direction in _directions()]
    return total / max(1, len(data) - 1)


def hilbert_keys(points: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (n, dimensions) below ``2**bits``.

    Follows the transform of Skilling (2004), for all points at once:
    neighbours along the curve are neighbours in space.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            set_here = (axis >> level) & 1 == 1
            swap = np.where(set_here, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(set_here, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def curve_key(text: Column) -> Column:
    """Hilbert key of a text's projected vector; texts of fewer than two bytes lie at the centre of the grid."""
    @F.pandas_udf("long")
    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            points = np.array([project(t) for t in texts]).reshape(-1, DIMENSIONS)
            yield pd.Series(hilbert_keys((np.tanh(SPREAD * points) + 1) / 2 * ((1 << GRID_BITS) - 1)))

    return batches(text)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Cut the corpus into sequences of ``length`` token ids, similar documents next to each other.

    Documents are projected to three dimensions, range-sorted by Hilbert key
    and laid end to end along the curve. Each range partition fills its own
    sequences, so only its last one can be short.

    Returns a row per piece of a document: ``id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence and, unless ``with_ids`` is false, ``ids`` themselves.

    Every document ends with id 1, so a null or empty one is a single id.
    ``ranks_path`` is a byte-pair rank file, by default ``byte_bpe_50k.tiktoken``
    in the folder that ``TOKENIZER_DIR`` names; the driver reads it and sends it
    along. Copies share a key and are spread over partitions by their ids.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    schema = T.StructType([
        T.StructField(n, {"id": rows.schema["id"].dataType, "ids": T.ArrayType(T.IntegerType())}.get(n, T.LongType()))
        for n in names])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = partial(_encoding(ranks.value).encode, allowed_special="all")
        sequence, offset = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            pieces, held = [], 0
            for doc, text in zip(batch["id"].array, batch["text"]):
                ids = np.array([*encode(text), END_ID], dtype="<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start:start + length - offset]
                    pieces.append((doc, start, len(piece), crc32(piece), len(ids), sequence, offset)
                                  + (piece.astype("i4"),) * with_ids)
                    start += len(piece)
                    offset += len(piece)
                    if offset == length:
                        sequence, offset = sequence + 1, 0
                held += len(ids)
                if held >= IDS_AT_ONCE:
                    yield pd.DataFrame(pieces, columns=names)
                    pieces, held = [], 0
            if pieces:
                yield pd.DataFrame(pieces, columns=names)

    return (
        rows.withColumn("key", curve_key(F.col("text")))
        .repartitionByRange("key", F.xxhash64("id"))
        .sortWithinPartitions("key", F.xxhash64("id"), "id")
        .select("id", "text")
        .mapInPandas(pack, schema)
    )
