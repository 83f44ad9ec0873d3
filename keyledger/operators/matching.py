"""Finding the flight that a record without a departure time may mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.text import upper_root

FLIGHT = ["_airline", "_source", "_destination"]
#: Days per span: a busy connection is spread over one task per span.
SPAN_DAYS = 7


def _flight() -> list:
    """The columns by which flights of one connection are told apart: null is
    empty text, case counts for the airline only."""
    return [F.coalesce(column, F.lit("")).alias(name) for name, column in zip(
        FLIGHT, [F.col("airline"), upper_root(F.col("source_airport")), upper_root(F.col("destination_airport"))])]


def next_known_departures(keyed_records: DataFrame, stored: DataFrame, span_days: int = SPAN_DAYS) -> DataFrame:
    """``seq`` and ``id`` of every record whose time was filled in, with the
    earliest known departure of its connection at or after its arrival.

    Known are the stored departures and those that records were sent with.
    Records meet departures in one sort per connection and span of days; the
    earliest departure of later spans is carried back to those before.
    """
    filled = F.col("defaulted")
    sent = keyed_records.select(
        *_flight(), F.when(filled, F.col("ingest_ts")).otherwise(F.col("departure_time")).alias("_at"),
        F.when(~filled, F.col("departure_time")).alias("_known"),
        F.when(filled, F.col("seq")).alias("seq"), F.when(filled, F.col("id")).alias("id"))
    kept = stored.where("departure_time is not null").select(
        *_flight(), F.col("departure_time").alias("_at"), F.col("departure_time").alias("_known"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("id"))
    rows = sent.unionByName(kept).withColumn("_span", F.floor(F.unix_date(F.to_date("_at")) / span_days))
    later_spans = Window.partitionBy(*FLIGHT).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.groupBy(*FLIGHT, "_span").agg(F.min("_known").alias("_first"))
             .select(*FLIGHT, "_span", F.min("_first").over(later_spans).alias("_carried")))
    # From the latest time back; at equal times the departures come before the records.
    later = (Window.partitionBy(*FLIGHT, "_span").orderBy(F.desc("_at"), F.desc_nulls_last("_known"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_next", F.min("_known").over(later)).where("seq is not null")
            .join(spans, [*FLIGHT, "_span"])
            .select("seq", "id", F.coalesce("_next", "_carried").alias("departure_time")))
