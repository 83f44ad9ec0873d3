"""The route load: feed records onto the audited route table.

One run reads the feed once, stages every record as valid (keyed, slotted) or
rejected, then applies the valid ones in arrival order to the stored table and
writes five outputs below ``out_dir``:

``quarantine``  rejected records with their reason
``history``     one after-image per effective insert or update, with its revision
``revisions``   one row per revision: time and author
``routes``      the whole table afterwards
``topic``       one keyed JSON record per valid record, in seq order per key

Every output is written with overwrite to its own folder, so running a load
again with the same inputs and folder changes nothing.  Intermediate results
(``staged``, ``events``) are written tables in the same folder: they cut the
lineage, so a lost executor recomputes from them rather than from the feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.timeslot import epoch_millis
from keyledger.operators.enrich import CHANGELOG_COLUMNS, keyed, output_records
from keyledger.operators.ingest import enforce_required, parse_payloads
from keyledger.operators.ordering import BUCKET, ROWS_PER_BUCKET, BucketSpec, plan_buckets
from keyledger.operators.upsert import (DEFAULT_USER, classify_by_id, final_table, first_rev_after,
                                        history_rows, number_transactions)
from keyledger.sources.feed import FEED_COLUMNS, distinct_records, spread_records
from keyledger.functions.text import upper_root

STAGED_VALID = ["seq", "ingest_ts", "key", "id", "airline", "source_airport", "destination_airport",
                "code_share", "stops", "equipment", "departure_time", "defaulted"]

OVER_LONG = "over_long"


@dataclass(frozen=True)
class LoadPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


def over_long(limit: int) -> Column:
    """Reason why the table can't take a keyed record: the fields whose table
    value exceeds ``limit`` characters; null if there is none."""
    fields = {"airline": F.col("airline"), "source_airport": upper_root(F.col("source_airport")),
              "destination_airport": upper_root(F.col("destination_airport")), "code_share": F.col("code_share"),
              "equipment": F.col("equipment")}
    named = F.concat_ws(",", *[F.when(F.length(value) > limit, F.lit(name)) for name, value in fields.items()])
    return F.when(named != "", F.concat(F.lit(f"{OVER_LONG}:"), named))


def stage_records(records: DataFrame, day: Column | None = None, require_fields: bool = False,
                  text_limit: int | None = None) -> DataFrame:
    """Parse and key every distinct record in one pass (one projection, so the
    payload is parsed once).  Valid rows carry the keyed route (airports as
    sent) and no payload; rejected rows carry the raw record and the reason.
    With ``require_fields``, records lacking an airline or airport are rejected;
    with ``text_limit``, so are those with a longer text."""
    parsed = parse_payloads(records)
    if require_fields:
        parsed = enforce_required(parsed)
    slotted = keyed(parsed, day)
    if text_limit is not None:
        slotted = slotted.withColumn("reject_reason", F.coalesce("reject_reason", over_long(text_limit)))
    ok = F.col("reject_reason").isNull()
    valid_only = [c for c in STAGED_VALID if c not in ("seq", "ingest_ts", "key")]
    rejected_only = ["topic_partition", "source_offset", "value"]
    return slotted.select("seq", "ingest_ts", "key", "reject_reason",
                          *[F.when(ok, F.col(c)).alias(c) for c in valid_only],
                          *[F.when(~ok, F.col(c)).alias(c) for c in rejected_only])


def staged_valid(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reject_reason").isNull()).select(*STAGED_VALID)


def staged_rejected(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reject_reason").isNotNull()).select(*FEED_COLUMNS, "reject_reason")


def changes_from(valid: DataFrame, spec: BucketSpec) -> DataFrame:
    """Table-row changes: airports upper-cased, clock = arrival time."""
    return valid.select(
        "id", "seq", "ingest_ts", "airline",
        upper_root(F.col("source_airport")).alias("source_airport"),
        upper_root(F.col("destination_airport")).alias("destination_airport"),
        "code_share", "stops", "equipment", "departure_time",
        spec.column(F.col("seq")).alias(BUCKET))


def publish_order(records: DataFrame) -> DataFrame:
    """Records laid out for publishing: range-partitioned on (key, seq) and
    sorted, so a key's records are in seq order across the files in partition
    order, and a hot key is split over several partitions instead of one.
    ``records`` are read twice, first for the bounds of the ranges."""
    return records.repartitionByRange("key", "seq").sortWithinPartitions("key", "seq")


def topic_records(valid: DataFrame) -> DataFrame:
    """Keyed output records in publishing order, the enriched route as sent encoded
    as wire JSON.  Copies of a record are dropped within the ranges, without a
    further shuffle."""
    ranged = valid.select(*CHANGELOG_COLUMNS).repartitionByRange("id", "seq")
    copy = F.row_number().over(Window.partitionBy("id", "seq").orderBy("seq"))
    return output_records(ranged.withColumn("_copy", copy).where("_copy = 1").sortWithinPartitions("id", "seq"))


def revisions_of(history: DataFrame, user: str = DEFAULT_USER) -> DataFrame:
    """Revision rows for written history: time = latest change time of the revision."""
    return (history.groupBy("rev").agg(F.max("updated_at").alias("_t"))
            .select("rev", epoch_millis(F.col("_t")).alias("revtstmp"), F.lit(user).alias("username")))


def one_change_revisions(history: DataFrame, user: str = DEFAULT_USER) -> DataFrame:
    """:func:`revisions_of` for history in which every row has a revision of its own."""
    return history.select("rev", epoch_millis(F.col("updated_at")).alias("revtstmp"), F.lit(user).alias("username"))


def run_route_load(spark: SparkSession, raw_feed: DataFrame, stored: DataFrame, revision_log: DataFrame,
                   out_dir: str, user: str = DEFAULT_USER, rows_per_bucket: int = ROWS_PER_BUCKET,
                   first_rev: Column | int | None = None, require_fields: bool = False,
                   text_limit: int | None = None) -> LoadPaths:
    """Run the whole load; see the module docstring for the outputs."""
    paths = LoadPaths(out_dir)
    # Copies that remain are dropped later without a shuffle of the whole feed: by the
    # quarantine among the few rejected rows, by the classification inside its own
    # partitioning, by the topic inside its range partitions.
    stage_records(spread_records(raw_feed), require_fields=require_fields, text_limit=text_limit).write.mode("overwrite").parquet(paths.staged)
    staged = spark.read.parquet(paths.staged)
    distinct_records(staged_rejected(staged)).write.mode("overwrite").parquet(paths.quarantine)

    valid = staged_valid(staged)
    spec = plan_buckets(valid, "seq", rows_per_bucket)
    events = classify_by_id(stored, changes_from(valid, spec.split()), ["seq"], "ingest_ts", spec.single, user,
                            rows_per_bucket // 4)
    events.write.mode("overwrite").parquet(paths.events)
    events = spark.read.parquet(paths.events)

    start = first_rev if first_rev is not None else first_rev_after(revision_log)
    history_rows(number_transactions(events, ["seq"], start, one_change_per_transaction=True)) \
        .write.mode("overwrite").parquet(paths.history)
    one_change_revisions(spark.read.parquet(paths.history), user).write.mode("overwrite").parquet(paths.revisions)
    final_table(stored, events, ["seq"]).write.mode("overwrite").parquet(paths.routes)
    # Published after the table is written; one key's records stay in seq order.
    topic_records(valid).write.mode("overwrite").parquet(paths.topic)
    return paths
