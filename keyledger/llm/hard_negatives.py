"""Hard negatives for contrastive training, by exact inner products.

An anchor's positives are the nearest vectors of its own label.  Its hard
negatives are the nearest vectors of other labels that are still clearly
further away than the positive.  Products are taken several at a time: the
components of some candidates are moved to non-negative numbers and packed
into separate fields of one wide integer.  One multiplication by the anchor's
component then multiplies all of them, no field reaches into the next, and the
sums over all components are unpacked into exact scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.staging import written
from keyledger.llm.topk_search import best_of
from keyledger.llm.vector_blocks import nearest, score_blocks

#: Whole numbers up to 2 ** 53 are exact in a double, so matrix products of doubles carry packed fields.
EXACT_BITS = 53
FIELDS_AT_ONCE = 64


def _packed_in_doubles(anchors: np.ndarray, candidates: np.ndarray, width: int) -> np.ndarray:
    fields = EXACT_BITS // width
    rows = -(-len(candidates) // fields)
    padded = np.zeros((fields * rows, candidates.shape[1]))
    padded[:len(candidates)] = candidates
    wide = sum(padded[f * rows:(f + 1) * rows] * 2.0 ** (f * width) for f in range(fields))
    sums = (anchors.astype(np.float64) @ wide.T).astype(np.int64)
    parts = [(sums >> (f * width)) & ((1 << width) - 1) for f in range(fields)]
    return np.concatenate(parts, axis=1)[:, :len(candidates)]


def _packed_in_integers(anchors: np.ndarray, candidates: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(anchors), len(candidates)), object)
    for at in range(0, len(candidates), FIELDS_AT_ONCE):
        part = candidates[at:at + FIELDS_AT_ONCE].astype(object)
        shifts = np.array([1 << (f * width) for f in range(len(part))], object)
        for row, total in enumerate(anchors.astype(object) @ (shifts @ part)):
            out[row, at:at + len(part)] = [(total >> (f * width)) & ((1 << width) - 1) for f in range(len(part))]
    return out


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every candidate, two arrays of 64-bit integers.

    Products beyond 64 bits are cut to the largest or smallest 64-bit integer.
    """
    low_a, low_c = int(anchors.min()), int(candidates.min())
    spread = max(int(anchors.max()) - low_a, 1) * max(int(candidates.max()) - low_c, 1)
    width = (spread * anchors.shape[1]).bit_length()
    small = 2 * width <= EXACT_BITS
    kind = np.int64 if small else object
    a, c = anchors.astype(kind) - low_a, candidates.astype(kind) - low_c
    sums = (_packed_in_doubles if small else _packed_in_integers)(a, c, width)
    # Take back what moving both sides added.
    scores = sums + low_c * a.sum(axis=1)[:, None] + low_a * candidates.astype(kind).sum(axis=1)[None, :]
    return scores if small else np.clip(scores, -2**63, 2**63 - 1).astype(np.int64)


def _weights(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["weights"].to_numpy()).astype(np.int64)


def _asking(anchors: pd.DataFrame) -> pd.DataFrame:
    """One row of each anchor; all rows of an id reach the same frame."""
    return anchors.assign(order=anchors["weights"].map(tuple)).sort_values("order").drop_duplicates("id")


def _positives(k: int):
    def score(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(others):
            anchors, ids = _asking(anchors), others["id"].to_numpy()
            for anchor, scores in zip(anchors["id"], packed_products(_weights(anchors), _weights(others))):
                rest = np.flatnonzero(ids != anchor)
                best = rest[best_of(scores[rest], ids[rest], k)]
                out.append(pd.DataFrame({"query_id": anchor, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return score


def _negatives(k: int, low: int, high: int):
    def score(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(others):
            anchors = _asking(anchors)
            ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
            products = packed_products(_weights(anchors), _weights(others))
            for anchor, label, goals, scores in zip(anchors["id"], anchors["label"], anchors["goals"], products):
                strange = np.flatnonzero(labels != label)
                found = scores[strange]
                for goal in map(int, goals):
                    # Whole-number limits: low % and high % of the positive's score.
                    fits = np.flatnonzero((found >= -(-low * goal // 100)) & (found <= high * goal // 100))
                    best = strange[fits[best_of(found[fits], ids[strange[fits]], k)]]
                    out.append(pd.DataFrame({"query_id": anchor, "goal": goal, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "goal": [], "vec_id": [], "score": []})
    return score


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", weights_col: str = "weights",
                        label_col: str = "label", positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``weights_col`` holds arrays of whole numbers and ``is_anchor`` marks the
    anchors.  An anchor's positives are the ``positives`` other rows of its
    label with the highest inner products.  For each, the result has the
    ``negatives`` rows of other labels with the highest products that lie from
    ``low`` to ``high`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Ties go to the smaller id.

    Rows with a null id, label, vector or component take no part.  Vectors of
    another length than the anchor's are not compared.  A repeated row asks once
    and is found as often as it occurs.  A positive without such negatives has
    no rows.
    """
    rows = (vectors.withColumn("_asked", F.coalesce(is_anchor, F.lit(False)))
            .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                    F.col(weights_col).cast("array<bigint>").alias("weights"), "_asked")
            .where("id is not null and label is not null and weights is not null and not exists(weights, x -> x is null)")
            .where("size(weights) > 0"))
    id_type = rows.schema["id"].dataType.simpleString()
    # Positives share the anchor's label, so only vectors of one label meet; large labels are cut into blocks.
    alike = rows.withColumn("dims", F.concat_ws(":", F.size("weights"), "label")).drop("label")
    scored = score_blocks(alike, F.col("_asked"), _positives(positives), f"query_id {id_type}, vec_id {id_type}, score long")
    found = written(nearest(scored, positives).select("query_id", F.col("vec_id").alias("positive_id"),
                                                      F.col("score").alias("positive_score")), "positives")

    goals = found.groupBy("query_id").agg(F.collect_set("positive_score").alias("goals"))
    sought = written(rows.withColumn("dims", F.size("weights"))
                     .join(goals, F.col("_asked") & (F.col("id") == F.col("query_id")), "left").drop("query_id"), "anchors")
    scored = score_blocks(sought, F.col("goals").isNotNull(), _negatives(negatives, low, high),
                          f"query_id {id_type}, goal long, vec_id {id_type}, score long")
    order = Window.partitionBy("query_id", "goal").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    hard = ranked.select(F.col("query_id").alias("anchor_id"), "goal", "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
    return (found.join(hard, (F.col("query_id") == F.col("anchor_id")) & (F.col("positive_score") == F.col("goal")))
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
