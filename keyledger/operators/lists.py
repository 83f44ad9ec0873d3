"""Route lists applied as transactions: submitted lists and day-at-a-time loads.

Each list is one transaction: within it, an id counts once, with the values
of its last row; the list then applies like a single change per id, and all
of its effective changes share one revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.functions.identity import hash_id, raw_key_text
from keyledger.functions.text import upper_root
from keyledger.functions.timeslot import epoch_micros
from keyledger.schemas import ROUTE_FIELDS

LIST_ORDER = ["submitted_at", "batch_id"]
DAY_ORDER = ["day"]


def epoch_micros_ntz(col: str):
    return epoch_micros(F.col(col))


def list_changes(batches: DataFrame) -> DataFrame:
    """One change per (list, id): route rows keyed by their own (not slotted)
    departure time, airports upper-cased, absent stops 0, the values of the
    id's highest position in the list.  Clock: the list's submission time."""
    rows = batches.select(
        "batch_id", "position", "submitted_at",
        hash_id(raw_key_text(F.col("airline"), F.col("source_airport"), F.col("destination_airport"),
                             F.col("departure_time"))).alias("id"),
        "airline", upper_root(F.col("source_airport")).alias("source_airport"),
        upper_root(F.col("destination_airport")).alias("destination_airport"),
        "code_share", F.coalesce(F.col("stops"), F.lit(0)).alias("stops"), "equipment", "departure_time")
    last = F.max_by(F.struct("submitted_at", *ROUTE_FIELDS), F.col("position")).alias("_r")
    return rows.groupBy("batch_id", "id").agg(last).select("batch_id", "id", "_r.*")


def daily_changes(table_rows: DataFrame) -> DataFrame:
    """One change per (arrival day, id): the day's highest-seq values of the
    id; clock: that record's ingest time."""
    last = F.max_by(F.struct("ingest_ts", *ROUTE_FIELDS), F.col("seq")).alias("_r")
    return (table_rows.groupBy(F.to_date("ingest_ts").alias("day"), "id").agg(last)
            .select("day", "id", "_r.*"))
