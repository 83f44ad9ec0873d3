"""Meets every query vector with every candidate vector, block by block."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_AT_ONCE = 4096
CANDIDATES_AT_ONCE = 65_536
#: Smaller blocks would return more winners than the work they share out.
CANDIDATES_AT_LEAST = 1024


def score_blocks(vectors: DataFrame, is_query: Column, score, schema: str) -> DataFrame:
    """``score`` applied to each pair of a query block and a candidate block.

    ``vectors`` has ``id``, ``dims`` and what ``score(queries, candidates)``,
    two pandas frames, reads.  Only vectors of as many dimensions meet.
    Blocks hold a bounded number of rows.  A table of some size has as many
    pairs of blocks as shuffle partitions, so all tasks share the work.
    """
    spark = vectors.sparkSession
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    query_blocks = max(1, math.ceil(asked / QUERIES_AT_ONCE))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = min(math.ceil(parts / query_blocks), math.ceil(total / CANDIDATES_AT_LEAST))
    blocks = max(1, shared, math.ceil(total / CANDIDATES_AT_ONCE))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    queries = vectors.where(is_query).withColumn("q", own(query_blocks)).withColumn("c", every(blocks))
    candidates = vectors.withColumn("c", own(blocks)).withColumn("q", every(query_blocks))
    keys = ["dims", "q", "c"]
    return queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(score, schema)


def nearest(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, best first, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
