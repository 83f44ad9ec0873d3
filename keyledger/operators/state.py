"""Keyed state over the changelog: last write wins, coalesced flushes,
duplicate suppression and per-key load.

Last-value-per-key is an aggregate (``max_by`` over ``seq``), so Spark combines
it map-side before the shuffle: a hot key costs one partial row per task, not
one row per record.  This is deliberately not ``dropDuplicates``, which would
keep an arbitrary (in practice the first) record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.functions.timeslot import hour_start
from keyledger.operators.ordering import BUCKET, BucketSpec, previous_in_key, same_values
from keyledger.session import cut_lineage
from keyledger.schemas import MUTABLE_FIELDS

ROUTE_VALUE_COLUMNS = ["airline", "source_airport", "destination_airport", "code_share",
                       "stops", "equipment", "departure_time"]


def latest_per_key(changes: DataFrame, key: str = "id", order: str = "seq",
                   value_columns: list[str] = ROUTE_VALUE_COLUMNS) -> DataFrame:
    """One row per key: the highest-``order`` row, all its columns."""
    latest = F.max_by(F.struct(order, *value_columns), F.col(order)).alias("_latest")
    return changes.groupBy(key).agg(latest).select(key, "_latest.*")


def latest_per_interval(changes: DataFrame, interval_start, key: str = "id", order: str = "seq",
                        value_columns: list[str] = ROUTE_VALUE_COLUMNS, name: str = "flush_hour") -> DataFrame:
    """One row per (interval, key): the key's last change within the interval,
    as a write cache flushed once per interval would emit it."""
    latest = F.max_by(F.struct(order, *value_columns), F.col(order)).alias("_latest")
    return (changes.groupBy(interval_start.alias(name), key).agg(latest)
            .select(name, key, "_latest.*"))


def latest_per_hour(changes_with_time: DataFrame, time_column: str = "ingest_ts") -> DataFrame:
    """Changelog coalesced per clock hour of arrival."""
    return latest_per_interval(changes_with_time, hour_start(F.col(time_column)))


def suppress_unchanged(changes: DataFrame, spec: BucketSpec, key: str = "id", order: str = "seq",
                       compare: list[str] = MUTABLE_FIELDS) -> DataFrame:
    """Keep a key's first change and every change whose ``compare`` fields
    differ (null equal only to null) from the key's previous change.
    A, A, B, A keeps A, B, A.  Skew-safe: runs per (key, order bucket)."""
    with_bucket = changes.withColumn(BUCKET, spec.column(F.col(order))).withColumn("_cmp", F.struct(*compare))
    prev = previous_in_key(with_bucket, key, [order], "_cmp", "_prev_cmp", spec.single)
    keep = F.col("_prev_cmp").isNull() | ~same_values(F.col("_cmp"), F.col("_prev_cmp"), compare)
    return prev.where(keep).select(*changes.columns)


def records_per_key(keyed_records: DataFrame, key: str = "id") -> DataFrame:
    """Load per key: records, first and last seq, distinct non-null senders and
    the key's share of all records.  Counting senders per key is exact; it
    groups on (key, sender) first, so a hot key is spread by sender."""
    per_sender = keyed_records.groupBy(key, "key_sender").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first"), F.max("seq").alias("_last"))
    per_key = per_sender.groupBy(key).agg(
        F.sum("_n").alias("records"), F.min("_first").alias("first_seq"), F.max("_last").alias("last_seq"),
        F.count("key_sender").alias("senders"))
    # The per-key counts are checkpointed, so the total (a scalar subquery over
    # them) and the output read one small table instead of the feed twice.
    per_key = cut_lineage(per_key)
    total = per_key.agg(F.sum("records")).scalar()
    return per_key.select(key, F.col("records").cast("long").alias("records"), "first_seq", "last_seq",
                          F.col("senders").cast("long").alias("senders"),
                          (F.col("records") / total).alias("share"))
