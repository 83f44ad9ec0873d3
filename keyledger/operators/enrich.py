"""Enrichment and keying: default time, 15-minute slot, upper-cased airports
and the content-hash id.  All narrow column work, fused into the parse stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.identity import hash_id, slot_key_text
from keyledger.functions.jsoncodec import encode_route
from keyledger.functions.text import upper_root
from keyledger.functions.timeslot import default_departure, floor_slot

SLOT_MINUTES = 15


def processing_day(day: Column | None = None) -> Column:
    """The day an undated record is given: the record's own ingest date unless a
    fixed day is passed (a backfill replaying with a chosen processing day)."""
    return F.to_date("ingest_ts") if day is None else day


def with_slot(valid: DataFrame, day: Column | None = None, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Adds ``defaulted`` and replaces ``departure_time`` by its slot: a missing
    time becomes 06:00 of the processing day, then every time is floored."""
    sent = F.col("departure_time")
    return (valid.withColumn("defaulted", sent.isNull())
            .withColumn("departure_time", floor_slot(default_departure(sent, processing_day(day)), slot_minutes)))


def keyed(valid: DataFrame, day: Column | None = None, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Valid records with ``key_text`` and ``id``: the changelog before the
    keyed state, airports still in the sender's case."""
    slotted = with_slot(valid, day, slot_minutes)
    text = slot_key_text(F.col("airline"), F.col("source_airport"), F.col("destination_airport"), F.col("departure_time"))
    return slotted.withColumn("key_text", text).withColumn("id", hash_id(F.col("key_text")))


CHANGELOG_COLUMNS = ["seq", "id", "airline", "source_airport", "destination_airport",
                     "code_share", "stops", "equipment", "departure_time"]
TABLE_ROW_COLUMNS = ["seq", "ingest_ts", "id", "airline", "source_airport", "destination_airport",
                     "code_share", "stops", "equipment", "departure_time"]


def changelog(keyed_records: DataFrame) -> DataFrame:
    """Every keyed update (emit all): the enriched route as the sender wrote it."""
    return keyed_records.select(*CHANGELOG_COLUMNS)


def table_rows(keyed_records: DataFrame) -> DataFrame:
    """The snake-case table row each valid record would write: airports
    upper-cased, time slotted, stops never null."""
    return keyed_records.select(
        "seq", "ingest_ts", "id", "airline",
        upper_root(F.col("source_airport")).alias("source_airport"),
        upper_root(F.col("destination_airport")).alias("destination_airport"),
        "code_share", "stops", "equipment", "departure_time")


def output_records(keyed_records: DataFrame) -> DataFrame:
    """The records published downstream: key = route id, value = wire JSON of
    the enriched route as sent (sender's airport case, slotted time)."""
    value = encode_route(*[F.col(c) for c in ["airline", "source_airport", "destination_airport",
                                                "code_share", "stops", "equipment", "departure_time"]])
    return keyed_records.select("seq", F.col("id").alias("key"), value.alias("value"))
