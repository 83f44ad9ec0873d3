"""Approximate nearest neighbours by inner product, with one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its
components: a packed bit each, plus its length and a correction, the inner
product of the turned unit vector with its own sign vector.  A query's inner
product with the signs, divided by the correction, estimates the true inner
product without bias, and the correction also bounds the error.  Only vectors
whose estimate could reach the nearest found so far within that bound are
compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.topk_search import best_of
from keyledger.llm.vector_blocks import nearest, score_blocks

INDEX = "code binary, length double, correction double"


@lru_cache(maxsize=8)
def rotation(dims: int, seed: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    turned, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return turned * np.sign(np.diag(r))


def _codes(seed: int):
    @F.pandas_udf(INDEX)
    def code(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": b"", "length": 0.0, "correction": 0.0}, index=vectors.index)
        for _, rows in vectors.groupby(vectors.map(len)):
            x = np.stack(rows.to_numpy()).astype(np.float64)
            length = np.linalg.norm(x, axis=1)
            turned = x @ rotation(x.shape[1], seed) / length[:, None]
            out.loc[rows.index, "code"] = [bits.tobytes() for bits in np.packbits(turned > 0, axis=1)]
            out.loc[rows.index, "length"] = length
            out.loc[rows.index, "correction"] = np.abs(turned).sum(axis=1) / np.sqrt(x.shape[1])
        return out
    return code


def index_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """The index: ``id``, ``vector``, ``dims`` and ``code``, ``length``, ``correction``.

    Vectors that are null, zero, empty or hold a null or non-finite component
    are left out, as are rows with a null id.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where("id is not null").where(usable).where("exists(vector, x -> x <> 0)")
    return (rows.withColumn("dims", F.size("vector")).withColumn("index", _codes(seed)("vector"))
            .select("id", "vector", "dims", "index.*"))


def _search(k: int, seed: int, confidence: float):
    def score(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(candidates):
            ids, exact = candidates["id"].to_numpy(), np.stack(candidates["vector"].to_numpy())
            dims = exact.shape[1]
            bits = np.unpackbits(np.frombuffer(b"".join(candidates["code"]), np.uint8).reshape(len(ids), -1),
                                 axis=1, count=dims)
            signs = (bits * 2.0 - 1) / np.sqrt(dims)
            length, correction = candidates["length"].to_numpy(), candidates["correction"].to_numpy()
            spread = confidence * np.sqrt(np.maximum(0, 1 - correction**2) / correction**2 / max(1, dims - 1))
            turn = rotation(dims, seed)
            for query, vector in zip(queries["id"], queries["vector"]):
                own = np.asarray(vector)
                estimate = signs @ (own @ turn) * length / correction
                error = spread * length * np.linalg.norm(own)
                estimate[ids == query] = -np.inf
                first = np.argpartition(-estimate, k)[:k] if len(ids) > k else np.arange(len(ids))
                found = exact[first] @ own
                found[ids[first] == query] = -np.inf
                chosen = np.flatnonzero((estimate + error >= found.min()) & (ids != query))
                scores = (exact[chosen] * own).sum(axis=1)
                best = best_of(scores, ids[chosen], k)
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return score


def nearest_neighbours(index: DataFrame, is_query: Column, k: int, seed: int = 7, confidence: float = 1.9) -> DataFrame:
    """The ``k`` nearest vectors found for each query of an index.

    ``index`` comes from ``index_vectors`` with the same ``seed``; ``is_query``
    marks the queries by the index's columns.  Nearness is the inner product,
    in double precision.  ``confidence`` scales the error bound: at 1.9 about
    one vector in 20 falls outside it, and only one near the ``k``-th place
    can be missed for that.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller id.  A query's own id is
    never among its neighbours; only vectors of its length are.  A repeated
    row counts as often as it occurs.
    """
    id_type = index.schema["id"].dataType.simpleString()
    scored = score_blocks(index, F.coalesce(is_query, F.lit(False)), _search(k, seed, confidence),
                          f"query_id {id_type}, vec_id {id_type}, score double")
    return nearest(scored, k)
