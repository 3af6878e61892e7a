"""Hard negatives for contrastive training: other-label vectors that score close below an anchor's positives.

Scores are exact integer inner products. Several candidates' components lie in
separate bit fields of one integer, so one multiplication by an anchor's
component serves them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.tables import stored

#: Rows that one task holds of each side, about; more rows make more tasks.
CANDIDATES_AT_ONCE = 20_000
ANCHORS_AT_ONCE = 2_000


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, several candidates to a multiplication.

    A bias makes the candidates' components non-negative, and another one the sums of products, so no field borrows
    from the next. The width of a field follows from the largest sum that can occur; where not even one field fits
    into 63 bits, Python's unbounded integers take over.
    """
    bias = max(0, -int(candidates.min(initial=0)))
    most = int(np.abs(anchors).sum(axis=1).max(initial=0)) * (int(candidates.max(initial=0)) + bias)
    width = (2 * most).bit_length()
    fields = max(1, 63 // max(1, width))
    kind = np.int64 if width <= 63 else object
    lifted = np.zeros((-(-len(candidates) // fields) * fields, candidates.shape[1]), dtype=kind)
    lifted[:len(candidates)] = candidates + bias
    packed, lift = 0, 0
    for k in range(fields):
        packed = packed + (lifted[k::fields] << (k * width))
        lift += most << (k * width)
    sums = anchors.astype(kind) @ packed.T + lift
    scores = np.empty((len(anchors), len(lifted)), dtype=kind)
    for k in range(fields):
        scores[:, k::fields] = (sums >> (k * width)) & ((1 << width) - 1)
    return scores[:, :len(candidates)] - most - bias * anchors.astype(kind).sum(axis=1)[:, None]


def _matrix(vectors: pd.Series) -> np.ndarray:
    sizes = vectors.map(len).to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate(vectors.to_list())
    return out


def _ranked(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
    """Each anchor with the rows' scores from the highest down, and the places of these rows in ``rows``."""
    rows.sort_values("id", inplace=True)
    left, right = _matrix(anchors["vector"]), _matrix(rows["vector"])
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    for at in range(0, len(left), 128):
        scores = packed_products(left[at:at + 128], right)
        orders = np.argsort(-scores, axis=1, kind="stable")
        for anchor, row, order in zip(anchors[at:at + 128].itertuples(), scores, orders):
            yield anchor, row[order], order


def quantised(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector with a component that is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN sorts above infinity
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _met_in_blocks(anchors: DataFrame, rows: DataFrame):
    """Both sides dealt into blocks, so that every block of anchors meets every block of rows in a task of its own."""
    sizes = anchors.agg(F.count("*")).first()[0], rows.agg(F.count("*")).first()[0]
    counts = 1 + sizes[0] // ANCHORS_AT_ONCE, 1 + sizes[1] // CANDIDATES_AT_ONCE
    blocks = [F.pmod(F.xxhash64("id"), F.lit(n)) for n in counts]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in counts]
    keys = ("anchor_block", "row_block")
    renamed = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # both sides come from one table
    left = renamed.withColumns(dict(zip(keys, (blocks[0].cast("int"), every[1]))))
    right = rows.withColumn(keys[1], blocks[1].cast("int")).withColumn(keys[0], every[0])
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _first(rows: DataFrame, count: int, by: list[str], score: str, tie: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 10,
                   lowest_percent: int = 30, highest_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score clearly lower.

    Every row for which ``is_anchor`` holds is compared with all rows. Its positives are the ``positives`` rows of its
    label with the highest scores, itself left out; the negatives of a positive score between ``lowest_percent`` and
    ``highest_percent`` of its score. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. Rows with a null id, label or vector, or with a component that is null or not finite, take no
    part; shorter vectors count as ending in zeros. Of an id that repeats, the least row counts. An anchor without
    positives, or a positive without negatives, has no rows.
    """
    usable = stored(
        vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                       quantised(F.col(vector_col), scale).alias("vector"), is_anchor.alias("asks"))
        .dropna(subset=["id", "label", "vector"])
        .groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*"), "vectors")
    rows = usable.drop("asks")
    anchors = usable.where("asks").drop("asks")
    id_type = usable.schema["id"].dataType.simpleString()

    def best_positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows):
            for anchor, scores, order in _ranked(anchors, rows):
                ids, labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
                for k in np.flatnonzero((labels == anchor.label) & (ids != anchor.id))[:positives]:
                    found.append((anchor.id, ids[k], int(scores[k])))
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def best_negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows):
            for anchor, scores, order in _ranked(anchors, rows):
                other = np.flatnonzero(rows["label"].to_numpy()[order] != anchor.label)
                ids, falling = rows["id"].to_numpy()[order[other]], -100 * scores[other]
                for positive in anchor.positives:
                    score = positive["positive_score"]
                    start = np.searchsorted(falling, -highest_percent * score)
                    stop = np.searchsorted(falling, -lowest_percent * score, side="right")
                    for k in range(start, min(stop, start + negatives)):
                        found.append((anchor.id, positive["positive_id"], ids[k], score, int(scores[other[k]])))
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    near = _met_in_blocks(anchors, rows).applyInPandas(
        best_positives, f"anchor_id {id_type}, positive_id {id_type}, positive_score long")
    near = (
        _first(near, positives, ["anchor_id"], "positive_score", "positive_id")
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    far = _met_in_blocks(anchors.join(near, "id"), rows).applyInPandas(
        best_negatives, f"anchor_id {id_type}, positive_id {id_type}, negative_id {id_type}, "
                        "positive_score long, negative_score long")
    return _first(far, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
