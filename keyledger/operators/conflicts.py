"""Senders that undo each other's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.ordering import BUCKET, BucketSpec, previous_in_key, same_values
from keyledger.operators.state import suppress_unchanged
from keyledger.schemas import MUTABLE_FIELDS
from keyledger.session import cut_lineage


def undone_updates(stored: DataFrame, records: DataFrame, spec: BucketSpec) -> DataFrame:
    """Updates that bring back what a route held before its previous update:
    ``id``, ``seq``, ``overwritten_key`` and ``restoring_key``.

    ``records`` has ``id``, ``seq``, ``key`` and the mutable fields; ``spec``
    cuts their ``seq`` into buckets, so that a hot route is spread over tasks.
    """
    # A stored row is the state before the first record.  Of all states only
    # those that differ from the one before remain, so each but the first is an update.
    start = stored.select("id", F.lit(spec.low - 1).cast("long").alias("seq"),
                          F.lit(None).cast("string").alias("key"), *MUTABLE_FIELDS)
    states = cut_lineage(suppress_unchanged(
        start.unionByName(records.select("id", "seq", "key", *MUTABLE_FIELDS)), spec))
    states = states.select("id", "seq", spec.column(F.col("seq")).alias(BUCKET),
                           F.struct("key", *MUTABLE_FIELDS).alias("_now"))
    states = previous_in_key(states, "id", ["seq"], "_now", "_last", spec.single)
    states = previous_in_key(states, "id", ["seq"], "_last", "_before", spec.single)
    undone = F.col("_before").isNotNull() & same_values(F.col("_now"), F.col("_before"), MUTABLE_FIELDS)
    return states.where(undone).select("id", "seq", F.col("_last.key").alias("overwritten_key"),
                                       F.col("_now.key").alias("restoring_key"))


def sender_conflicts(undone: DataFrame) -> DataFrame:
    """Per pair of different senders, the updates undone and the routes concerned.
    A null key is a sender of its own."""
    pair = ["overwritten_key", "restoring_key"]
    per_route = (undone.where(~F.col(pair[0]).eqNullSafe(F.col(pair[1])))
                 .groupBy(*pair, "id").agg(F.count("*").alias("undos")))
    return per_route.groupBy(*pair).agg(F.sum("undos").alias("undos"), F.count("*").alias("routes"))
