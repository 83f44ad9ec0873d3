"""Ingestion: strict parsing, quarantine, intake counters and field checks.

All of it is narrow (one pass over the records, no shuffle) except the
counters, which aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.jsoncodec import (REJECT_REASONS, decided_route, field_kinds, field_values, parse_route,
                                            plain_payload, route_columns)
from keyledger.functions.text import is_blank
from keyledger.schemas import ROUTE_FIELDS, TEXT_LIMIT, WIRE_FIELDS
from keyledger.sources.feed import FEED_COLUMNS

PARSED_COLUMNS = FEED_COLUMNS + ["reject_reason"] + ROUTE_FIELDS


def parse_payloads(records: DataFrame, new_fields: bool = False) -> DataFrame:
    """Feed records plus ``reject_reason`` and the seven typed route columns.

    Both JSON parses, of plain payloads and of the others, sit behind one-element
    generators, so filters on their results cannot be pushed below them and copy
    the parse; each payload is parsed exactly once.  With ``new_fields``, unknown
    fields are left out instead of rejecting the record, unless a name is a known
    one in other case.
    """
    value, texts = F.col("value"), [f"_p_{name}" for name in WIRE_FIELDS]
    plain = records.select(*FEED_COLUMNS, F.json_tuple(plain_payload(value), *WIRE_FIELDS).alias(*texts))
    others = F.when(F.coalesce(*texts).isNull(), value)
    with_map = plain.select(*FEED_COLUMNS, *texts, F.explode(F.array(parse_route(others))).alias("_fields"))
    kinds = with_map.select(*FEED_COLUMNS, *texts, field_kinds(F.col("_fields"), new_fields).alias("_kinds"))
    values = kinds.select(*FEED_COLUMNS, *texts, field_values(F.col("_kinds"), value).alias("_values"))
    # The reason goes through one more one-element generator as well: a filter
    # on it then stays above, instead of being inlined into the scan stage.
    reasons = values.select(*FEED_COLUMNS, F.inline(F.array(decided_route(value, F.col("_values")))))
    return reasons.select(*FEED_COLUMNS, "reject_reason", *route_columns())


def valid_records(parsed: DataFrame) -> DataFrame:
    """Records that parsed; missing airline or airports do not make a record invalid."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """The quarantine: raw record columns and the reason it did not parse."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(*FEED_COLUMNS, "reject_reason")


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop null values, so no null payload ever deletes a key downstream.
    Empty or blank text is not a tombstone."""
    return records.where(F.col("value").isNotNull()).select("seq", "key", "value")


# Wire names of the fields the documented rule requires, in report order.
REQUIRED_FIELDS = [("airline", "airline"), ("source_airport", "sourceAirport"),
                   ("destination_airport", "destinationAirport")]


def missing_required(valid: DataFrame) -> DataFrame:
    """Valid records lacking an airline, source or destination airport (null or
    white space only), with the missing wire names joined by ','."""
    names = [F.when(is_blank(F.col(c)), F.lit(w)) for c, w in REQUIRED_FIELDS]
    missing = F.concat_ws(",", *names)
    return valid.select("seq", missing.alias("missing")).where(F.col("missing") != "")


MISSING_FIELDS = "missing_field"


def enforce_required(parsed: DataFrame) -> DataFrame:
    """Opt-in rule: valid records lacking an airline, source or destination
    airport (null or white space only) become rejects with reason
    ``missing_field``; their route columns are cleared."""
    lacking = F.lit(False)
    for c, _ in REQUIRED_FIELDS:
        lacking = lacking | is_blank(F.col(c))
    reject = F.col("reject_reason").isNull() & lacking
    reason = F.when(reject, F.lit(MISSING_FIELDS)).otherwise(F.col("reject_reason"))
    return parsed.select(*FEED_COLUMNS, reason.alias("reject_reason"),
                         *[F.when(~reject, F.col(c)).alias(c) for c in ROUTE_FIELDS])


def oversize_fields(rows: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """One row per (seq, field) whose table value is longer than ``limit``
    characters; ``rows`` are table rows (airports already upper-cased)."""
    fields = ["airline", "source_airport", "destination_airport", "code_share", "equipment"]
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.length(F.col(c)).alias("length")) for c in fields])
    return (rows.select("seq", F.inline(pairs))
            .where(F.col("length") > limit)
            .select("seq", "field", F.col("length").cast("int").alias("length")))


def outcome(reject_reason: Column) -> Column:
    return F.coalesce(reject_reason, F.lit("valid"))


def feed_counters(raw: DataFrame, parsed_distinct: DataFrame) -> DataFrame:
    """Intake counters per source partition: rows read (replays included),
    distinct records, records per parse outcome and records with a null key."""
    rows = raw.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("records"))
    per = parsed_distinct.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS],
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )
    return rows.join(per, "topic_partition", "left").select(
        "topic_partition", "records",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["distinct_records", "valid", *REJECT_REASONS, "null_keys"]])


def observe_counters(records: DataFrame, name: str = "intake") -> DataFrame:
    """Tap counters onto a DataFrame without changing it (``Observation`` or a
    streaming query's progress reports them)."""
    return records.observe(
        name, F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("key").isNull()).alias("null_keys"))


def quality_by_day(parsed_distinct: DataFrame) -> DataFrame:
    """Records per (ingest date, outcome) and their share of that date's records."""
    day = F.to_date("ingest_ts").alias("ingest_date")
    counts = parsed_distinct.groupBy(day, outcome(F.col("reject_reason")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("ingest_date"))
    return counts.select("ingest_date", "outcome", "records", (F.col("records") / total).alias("share"))

