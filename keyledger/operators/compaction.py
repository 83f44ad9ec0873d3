"""Folding the tables that a streaming service wrote per micro-batch into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.timeline import is_delete
from keyledger.schemas import TABLE_COLUMNS


def last_states(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """What the last micro-batch of every id left: its route columns, ``batch_id``,
    ``deleted`` and ``removed_rows``, the id's older snapshot rows.

    A snapshot row says more than the history of the same micro-batch.  Copies
    of rows count once.
    """
    image = F.struct(*[c for c in TABLE_COLUMNS if c != "id"]).alias("image")
    # One row per (id, micro-batch) first, so that an id with many snapshots is spread over tasks.
    stored = snapshots.groupBy("id", "batch_id").agg(F.first(image).alias("image")).select(
        "id", "batch_id", F.lit(True).alias("stored"), F.lit(False).alias("deleted"), "image")
    logged = history.groupBy("id", "batch_id").agg(
        F.max_by(F.struct(is_delete(F.col("revtype")).alias("deleted"), image), F.col("rev")).alias("last")).select(
        "id", "batch_id", F.lit(False).alias("stored"), "last.deleted", "last.image")
    state = F.struct("batch_id", "stored", "deleted", "image")
    return (stored.unionByName(logged).groupBy("id")
            .agg(F.max_by(state, F.struct("batch_id", "stored")).alias("state"), F.count_if("stored").alias("kept"))
            .select("id", "state.image.*", "state.batch_id", "state.deleted",
                    (F.col("kept") - F.col("state.stored").cast("long")).alias("removed_rows")))


def removed_per_batch(snapshots: DataFrame, states: DataFrame) -> DataFrame:
    """Per stored snapshot, how many rows the compaction keeps and why others go:
    copies, rows of deleted ids, rows that a later micro-batch replaced."""
    rows = snapshots.groupBy("batch_id", "id").agg(F.count("*").alias("rows"))
    last = states.select("id", F.col("batch_id").alias("last_batch"), "deleted")
    newest = F.col("batch_id") == F.col("last_batch")
    return rows.join(last, "id").groupBy("batch_id").agg(
        F.sum("rows").alias("snapshot_rows"), F.sum(F.col("rows") - 1).alias("copies"),
        F.count_if("deleted").alias("deleted"), F.count_if(~F.col("deleted") & ~newest).alias("replaced"),
        F.count_if(~F.col("deleted") & newest).alias("kept"))
