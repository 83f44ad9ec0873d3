"""Jobs that find and mend what went wrong between senders, loads and services.

Each takes a SparkSession and the tables folder, as in :mod:`keyledger.plans.route_jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import enrich, ingest
from keyledger.operators.conflicts import sender_conflicts as conflicts_of
from keyledger.operators.conflicts import undone_updates
from keyledger.operators.matching import next_known_departures
from keyledger.operators.merging import move_to_slots, take_over_states
from keyledger.operators.ordering import BUCKET, ROWS_PER_BUCKET, plan_buckets
from keyledger.operators.state import latest_per_key
from keyledger.operators.upsert import (classify_changes, final_table, first_rev_after, history_rows,
                                        number_transactions)
from keyledger.plans.history_jobs import compacted, write_in_one_revision
from keyledger.plans.load import changes_from, revisions_of
from keyledger.plans.route_jobs import ROUTE_COLUMNS, bulk_load, feed_load
from keyledger.schemas import MUTABLE_FIELDS
from keyledger.session import cut_lineage, new_work_dir
from keyledger.sources import feed, tables


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return enrich.keyed(ingest.valid_records(ingest.parse_payloads(feed.read_feed(spark, root))))


def sender_conflicts(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Pairs of senders that keep undoing each other's updates, which last write
    wins turns into endless changes of the same routes."""
    spec = plan_buckets(feed.read_feed_raw(spark, root), "seq", rows_per_bucket)
    # Written, as the search for the previous state reads the records more than once.
    records = cut_lineage(_keyed(spark, root).select("id", "seq", "key", *MUTABLE_FIELDS), "records")
    return conflicts_of(undone_updates(tables.route_current(spark, root), records, spec))


def undated_route_matches(spark: SparkSession, root: str) -> DataFrame:
    """For each record sent without a departure time, the next known flight that
    it may mean: the 06:00 default can create routes that never fly."""
    # Written, as the search reads the records twice and would parse them each time.
    records = cut_lineage(_keyed(spark, root).select(
        "seq", "id", "ingest_ts", "airline", "source_airport", "destination_airport", "departure_time", "defaulted"), "records")
    return next_known_departures(records, tables.route_current(spark, root))


def replay_quarantine(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> str:
    """Loads the feed, then the quarantined records whose only fault is a new
    field, without letting old values overwrite newer ones.  Writes ``routes``,
    ``history``, ``revisions`` and what remains in ``quarantine``; returns their folder."""
    load = feed_load(spark, root, rows_per_bucket)
    out = new_work_dir(spark, "quarantine_replay")
    quarantine, stored = spark.read.parquet(load.quarantine), spark.read.parquet(load.routes)
    parsed = ingest.parse_payloads(quarantine.where(F.col("reject_reason") == "unknown_field"), new_fields=True)
    enrich.keyed(ingest.valid_records(parsed)).write.parquet(f"{out}/repaired")
    repaired = spark.read.parquet(f"{out}/repaired")
    quarantine.join(repaired.select("seq"), "seq", "left_anti").select(*quarantine.columns) \
        .write.parquet(f"{out}/quarantine")

    newest = latest_per_key(repaired, value_columns=[*ROUTE_COLUMNS, "ingest_ts"])
    loaded = spark.read.parquet(load.events).groupBy("id").agg(F.max("seq").alias("_loaded"))
    late = newest.join(loaded, "id", "left").where("_loaded is null or _loaded < seq").drop("_loaded")
    # One change per id, so windows per id are small; the buckets serve the numbering.
    changes = changes_from(late, plan_buckets(repaired, "seq", rows_per_bucket))
    classify_changes(stored, changes, ["seq"], "ingest_ts", single_bucket=True).write.parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    revisions = tables.revision_info(spark, root).select("rev").unionByName(
        spark.read.parquet(load.revisions).select("rev"))
    history_rows(number_transactions(events, ["seq"], first_rev_after(revisions), True)).write.parquet(f"{out}/history")
    revisions_of(spark.read.parquet(f"{out}/history")).write.parquet(f"{out}/revisions")
    final_table(stored, events, ["seq"]).write.parquet(f"{out}/routes")
    return out


def quarantine_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """The route table after the quarantined records of a sender that added fields came in late."""
    return spark.read.parquet(f"{replay_quarantine(spark, root)}/routes")


def service_takeover_job(spark: SparkSession, root: str) -> DataFrame:
    """The streaming service's own state, deletions included, merged into the
    main route table, so that one table remains."""
    states = spark.read.parquet(f"{compacted(spark, root)}/states")
    out = write_in_one_revision(take_over_states(tables.route_current(spark, root), states),
                                tables.revision_info(spark, root), "takeover")
    return spark.read.parquet(f"{out}/routes")


def enrich_stored_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes that lists stored outside the departure slots moved to them, and
    merged where they turn out to be one flight."""
    lists = bulk_load(spark, root)
    revisions = tables.revision_info(spark, root).select("rev").unionByName(
        spark.read.parquet(f"{lists}/revisions").select("rev"))
    out = write_in_one_revision(move_to_slots(spark.read.parquet(f"{lists}/routes")), revisions, "slot_repair")
    return spark.read.parquet(f"{out}/routes")
