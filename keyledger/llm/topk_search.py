"""Exact top-k search by inner product, one term at a time.

A vector is a sparse row of integer weights; its non-zero components are its
terms.  Within a block of candidates, each term has a posting list of rows
and weights.  A query adds its own weight times every posting to a dense
array of scores, term after term, and a partial sort selects the block's
best.  The blocks' winners are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.vector_blocks import nearest, score_blocks


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        ties = ties[np.argsort(ids[ties], kind="stable")][:k - len(above)]
        return np.concatenate([above, ties])
    return np.arange(len(scores))


def _accumulate(k: int):
    def score(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(candidates):
            ids = candidates["id"].to_numpy()
            weights = np.stack(candidates["weights"].to_numpy())
            postings = [(rows := np.flatnonzero(column), column[rows]) for column in weights.T]
            for query, own in zip(queries["id"], queries["weights"]):
                scores = np.zeros(len(ids), np.int64)
                for term in np.flatnonzero(own):
                    rows, weight = postings[term]
                    scores[rows] += own[term] * weight
                others = np.flatnonzero(ids != query)
                best = others[best_of(scores[others], ids[others], k)]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return score


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", weights_col: str = "weights") -> DataFrame:
    """The ``k`` vectors of highest inner product for each query vector.

    ``weights_col`` holds arrays of whole numbers.  ``is_query`` marks the
    queries; every row but the query's own id is a candidate.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller id.  Rows with a null id, a null vector or a null component take
    no part.  Vectors of another length than the query's are no candidates.
    A repeated row counts as often as it occurs.
    """
    rows = (vectors.withColumn("_asked", F.coalesce(is_query, F.lit(False)))
            .select(F.col(id_col).alias("id"), F.col(weights_col).cast("array<bigint>").alias("weights"), "_asked")
            .where("id is not null and weights is not null and not exists(weights, x -> x is null)")
            .withColumn("dims", F.size("weights")).where("dims > 0"))
    id_type = rows.schema["id"].dataType.simpleString()
    scored = score_blocks(rows, F.col("_asked"), _accumulate(k), f"query_id {id_type}, vec_id {id_type}, score long")
    return nearest(scored, k)


def whole_weights(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for a vector with a
    null or non-finite component."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(x, lambda v: F.floor(v * scale)))
