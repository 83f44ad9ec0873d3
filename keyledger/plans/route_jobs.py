"""Named route jobs over a tables folder.

Each function takes a SparkSession and the folder holding the tables
(``route_feed``, ``route_current``, ``route_audit``, ``revision_info``,
``route_batches``, ``route_removals``, one Parquet file each) and returns a
DataFrame.  Jobs that must leave tables behind write them below the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.jsoncodec import encode_route
from keyledger.functions.text import upper_root
from keyledger.functions.timeslot import default_departure, epoch_millis
from keyledger.operators import enrich, history, ingest, lookup, quality, state
from keyledger.operators.lists import DAY_ORDER, LIST_ORDER, daily_changes, epoch_micros_ntz, list_changes
from keyledger.operators.ordering import BUCKET, ROWS_PER_BUCKET, BucketSpec, plan_buckets
from keyledger.operators.removal import remove_routes
from keyledger.operators.upsert import (NONE, classify_by_id, classify_changes, final_table, first_rev_after,
                                        history_rows, number_transactions, version_report)
from keyledger.plans.load import LoadPaths, changes_from, revisions_of, run_route_load, topic_records
from keyledger.schemas import HISTORY_COLUMNS
from keyledger.session import cut_lineage, new_work_dir
from keyledger.sources import feed as feed_source
from keyledger.sources import tables

ROUTE_COLUMNS = ["airline", "source_airport", "destination_airport", "code_share", "stops",
                 "equipment", "departure_time"]


# ---------------------------------------------------------------- feed stages

def _records(spark: SparkSession, root: str) -> DataFrame:
    return feed_source.read_feed(spark, root)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_payloads(_records(spark, root))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return ingest.valid_records(_parsed(spark, root))


def _keyed(spark: SparkSession, root: str, day: Column | None = None) -> DataFrame:
    return enrich.keyed(_valid(spark, root), day)


def _keyed_with_copies(spark: SparkSession, root: str) -> DataFrame:
    """Keyed records in which copies may remain, for work that drops them in a
    shuffle of its own: the payloads are then not shuffled."""
    records = feed_source.spread_records(feed_source.read_feed_raw(spark, root))
    return enrich.keyed(ingest.valid_records(ingest.parse_payloads(records)))


def read_route_feed(spark: SparkSession, root: str) -> DataFrame:
    """The topic's records once each (replayed copies dropped), fixed schema."""
    return _records(spark, root).select(*feed_source.FEED_COLUMNS)


def parse_route_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each record as a typed route or a rejection reason."""
    return _parsed(spark, root).select("seq", "reject_reason", *ROUTE_COLUMNS)


def valid_route_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that parsed, with arrival time and sender key."""
    return _valid(spark, root).select("seq", "ingest_ts", "key", *ROUTE_COLUMNS)


def rejected_route_records(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: written, then read back."""
    path = new_work_dir(spark, "quarantine")
    ingest.rejected_records(_parsed(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_counters(spark: SparkSession, root: str) -> DataFrame:
    """Intake counters per source partition."""
    raw = feed_source.read_feed_raw(spark, root)
    return ingest.feed_counters(raw, ingest.parse_payloads(feed_source.distinct_records(raw)))


def drop_tombstones(spark: SparkSession, root: str) -> DataFrame:
    return ingest.drop_tombstones(_records(spark, root))


def require_route_fields(spark: SparkSession, root: str) -> DataFrame:
    return ingest.missing_required(_valid(spark, root))


def oversize_field_check(spark: SparkSession, root: str) -> DataFrame:
    return ingest.oversize_fields(enrich.table_rows(_keyed(spark, root)))


def feed_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quality_by_day(_parsed(spark, root))


def default_departure_time(spark: SparkSession, root: str) -> DataFrame:
    """Undated records take 06:00 of their own ingest date."""
    valid = _valid(spark, root)
    t = default_departure(F.col("departure_time"), F.to_date("ingest_ts"))
    return valid.select("seq", t.alias("departure_time"), F.col("departure_time").isNull().alias("defaulted"))


def floor_departure_slot(spark: SparkSession, root: str) -> DataFrame:
    return enrich.with_slot(_valid(spark, root)).select("seq", "departure_time")


def normalize_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root).select(
        "seq", upper_root(F.col("source_airport")).alias("source_airport"),
        upper_root(F.col("destination_airport")).alias("destination_airport"))


def route_identity_key(spark: SparkSession, root: str) -> DataFrame:
    return _keyed(spark, root).select("seq", "key_text", "id")


def rekey_undated_for_day(spark: SparkSession, root: str, day: _dt.date = _dt.date(2025, 6, 1)) -> DataFrame:
    """Ids as a backfill with a fixed processing day would assign them."""
    return _keyed(spark, root, F.lit(day)).select("seq", "departure_time", "id")


def route_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return enrich.table_rows(_keyed(spark, root))


def route_changelog(spark: SparkSession, root: str) -> DataFrame:
    return enrich.changelog(_keyed(spark, root))


def route_output_topic(spark: SparkSession, root: str) -> DataFrame:
    """The keyed JSON records published downstream, written in seq order per key."""
    path = new_work_dir(spark, "topic")
    # Written first: the search for the bounds of the ranges would parse the feed once more.
    changes = cut_lineage(enrich.changelog(_keyed_with_copies(spark, root)), "changes")
    topic_records(changes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_route_per_id(spark: SparkSession, root: str) -> DataFrame:
    return state.latest_per_key(_keyed(spark, root))


def changelog_latest_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return state.latest_per_hour(_keyed(spark, root))


def suppress_duplicate_changes(spark: SparkSession, root: str,
                               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    spec = plan_buckets(feed_source.read_feed_raw(spark, root), "seq", rows_per_bucket)
    # A copy follows its record in seq order with equal fields, so it is dropped as unchanged.
    return state.suppress_unchanged(_read_often(enrich.changelog(_keyed_with_copies(spark, root)), spec), spec)


def records_per_route(spark: SparkSession, root: str) -> DataFrame:
    return state.records_per_key(_keyed(spark, root).withColumn("key_sender", F.col("key")))


def late_route_updates(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_updates(_keyed(spark, root))


# ------------------------------------------------------------------ the load

def _read_often(changes: DataFrame, spec: BucketSpec) -> DataFrame:
    """``changes``, written first if there are several buckets: work per bucket
    reads them more than once, and would parse the feed each time."""
    return changes if spec.single else cut_lineage(changes, "changes")


def _events(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    spec = plan_buckets(feed_source.read_feed_raw(spark, root), "seq", rows_per_bucket)
    changes = _read_often(changes_from(_keyed_with_copies(spark, root), spec.split()), spec)
    return classify_by_id(tables.route_current(spark, root), changes, ["seq"], "ingest_ts", spec.single,
                          rows_per_task=rows_per_bucket // 4)


def detect_effective_changes(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each valid record as insert, update or none against the state before it."""
    return _events(spark, root, rows_per_bucket).select("seq", "id", "change")


def route_versions(spark: SparkSession, root: str) -> DataFrame:
    return version_report(_events(spark, root))


def feed_load(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> LoadPaths:
    """Runs the load of the whole feed; returns where its outputs are."""
    out = new_work_dir(spark, "route_load")
    return run_route_load(spark, feed_source.read_feed_raw(spark, root), tables.route_current(spark, root),
                          tables.revision_info(spark, root), out, rows_per_bucket=rows_per_bucket)


def route_batch_load(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The whole feed applied to the stored table; returns the written table."""
    return spark.read.parquet(feed_load(spark, root, rows_per_bucket).routes)


def route_history_append(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    return spark.read.parquet(feed_load(spark, root, rows_per_bucket).history).select(*HISTORY_COLUMNS)


def route_revisions_append(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    return spark.read.parquet(feed_load(spark, root, rows_per_bucket).revisions)


def audit_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Creation and modification stamps of every id the feed touched."""
    stamps = ["created_at", "created_by", "updated_at", "updated_by"]
    # Used twice below: written so the feed is parsed once.
    events = cut_lineage(_events(spark, root).select("id", "seq", "change", *stamps))
    table = final_table(tables.route_current(spark, root), events, ["seq"], stamps)
    touched = events.select("id").distinct()
    return table.join(touched, "id", "left_semi")


def upsert_routes(spark: SparkSession, root: str) -> DataFrame:
    """The compacted feed (latest value per id) merged in one pass."""
    latest = state.latest_per_key(_keyed(spark, root), value_columns=ROUTE_COLUMNS + ["ingest_ts"])
    # One change per id: no id is hot, so every change sits in bucket 0.
    changes = changes_from(latest, BucketSpec(0, 1)).withColumn(BUCKET, F.lit(0).cast("long"))
    stored = tables.route_current(spark, root)
    events = classify_changes(stored, changes, ["seq"], "ingest_ts", single_bucket=True)
    return final_table(stored, events, ["seq"])


def table_sink_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The per-record transactions a relational sink runs: for each valid
    record its statement (insert, update or none), the version it expects to
    find (optimistic lock) and the version it leaves, and its revision."""
    events = cut_lineage(_events(spark, root).select("seq", "id", BUCKET, "change", "version"))
    numbered = number_transactions(events, ["seq"], first_rev_after(tables.revision_info(spark, root)), True)
    # Changes without effect have no revision; they are added, not joined.
    unchanged = events.where(F.col("change") == NONE).withColumn("rev", F.lit(None).cast("long"))
    expected = F.when(F.col("change") == "insert", F.lit(None).cast("long")).when(
        F.col("change") == "update", F.col("version") - 1).otherwise(F.col("version"))
    return (numbered.unionByName(unchanged)
            .select("seq", "id", F.col("change").alias("statement"), expected.alias("expected_version"),
                    "version", "rev"))


# -------------------------------------------------------------- list loads

def _bulk(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
    changes = list_changes(tables.route_batches(spark, root)).withColumn("_order_value", epoch_micros_ntz("submitted_at"))
    spec = plan_buckets(changes, "_order_value", rows_per_bucket)
    changes = changes.withColumn(BUCKET, spec.column(F.col("_order_value")))
    stored = tables.route_current(spark, root)
    events = classify_changes(stored, changes, LIST_ORDER, "submitted_at", single_bucket=spec.single)
    return stored, events


def bulk_load(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> str:
    """Applies the submitted lists, one transaction each.  Writes ``routes``,
    ``history`` and ``revisions``; returns their folder."""
    stored, events = _bulk(spark, root, rows_per_bucket)
    out = new_work_dir(spark, "bulk_upsert")
    events.write.mode("overwrite").parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    first = first_rev_after(tables.revision_info(spark, root))
    hist = history_rows(number_transactions(events, LIST_ORDER, first, False))
    hist.write.mode("overwrite").parquet(f"{out}/history")
    revisions_of(spark.read.parquet(f"{out}/history")).write.mode("overwrite").parquet(f"{out}/revisions")
    final_table(stored, events, LIST_ORDER).write.mode("overwrite").parquet(f"{out}/routes")
    return out


def bulk_upsert_job(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The route table after all submitted lists."""
    return spark.read.parquet(f"{bulk_load(spark, root, rows_per_bucket)}/routes")


def bulk_upsert_history(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    _, events = _bulk(spark, root, rows_per_bucket)
    first = first_rev_after(tables.revision_info(spark, root))
    hist = history_rows(number_transactions(events, LIST_ORDER, first, False))
    return hist.select(*HISTORY_COLUMNS, epoch_millis(F.col("updated_at")).alias("revtstmp"),
                       F.lit("system").alias("username"))


def _daily(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
    # Copies of a record have equal values, so any of them may stand for its day.
    rows = enrich.table_rows(_keyed_with_copies(spark, root))
    # Per (day, id) changes, written once: bucket planning and the load both read them.
    changes = cut_lineage(daily_changes(rows).withColumn("_order_value", F.unix_date("day").cast("long")))
    spec = plan_buckets(changes, "_order_value", rows_per_bucket)
    changes = changes.withColumn(BUCKET, spec.column(F.col("_order_value")))
    stored = tables.route_current(spark, root)
    # An id has one change a day at most, so its changes fit one window however large the feed is.
    return stored, classify_changes(stored, changes, DAY_ORDER, "ingest_ts", single_bucket=True)


def daily_batch_load(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The feed loaded one arrival day at a time; writes history and revisions."""
    stored, events = _daily(spark, root, rows_per_bucket)
    out = new_work_dir(spark, "daily_load")
    events.write.mode("overwrite").parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    first = first_rev_after(tables.revision_info(spark, root))
    history_rows(number_transactions(events, DAY_ORDER, first, False)).write.mode("overwrite").parquet(f"{out}/history")
    revisions_of(spark.read.parquet(f"{out}/history")).write.mode("overwrite").parquet(f"{out}/revisions")
    final_table(stored, events, DAY_ORDER).write.mode("overwrite").parquet(f"{out}/routes")
    return spark.read.parquet(f"{out}/routes")


def daily_batch_history(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    _, events = _daily(spark, root, rows_per_bucket)
    first = first_rev_after(tables.revision_info(spark, root))
    return history_rows(number_transactions(events, DAY_ORDER, first, False))


# ----------------------------------------------------------------- removals

def _removal(spark: SparkSession, root: str):
    requests = tables.route_removals(spark, root)
    spec = plan_buckets(requests, "request_id")
    return remove_routes(tables.route_current(spark, root), requests,
                         first_rev_after(tables.revision_info(spark, root)), spec)


def route_removal_job(spark: SparkSession, root: str) -> DataFrame:
    """Requested deletions; writes the table, delete history, revisions and a
    report of requests that matched nothing."""
    r = _removal(spark, root)
    out = new_work_dir(spark, "route_removal")
    r.history.write.mode("overwrite").parquet(f"{out}/history")
    spark.read.parquet(f"{out}/history").select("rev", "revtstmp", "username") \
        .write.mode("overwrite").parquet(f"{out}/revisions")
    r.unmatched.write.mode("overwrite").parquet(f"{out}/unmatched")
    r.table.write.mode("overwrite").parquet(f"{out}/routes")
    return spark.read.parquet(f"{out}/routes")


def route_removal_history(spark: SparkSession, root: str) -> DataFrame:
    return _removal(spark, root).history


# ------------------------------------------------------------ stored tables

def encode_route_json(spark: SparkSession, root: str) -> DataFrame:
    t = tables.route_current(spark, root)
    return t.select("id", encode_route(*[F.col(c) for c in ROUTE_COLUMNS]).alias("value"))


def decode_strict(encoded: DataFrame) -> DataFrame:
    """Decode ``(id, value)`` rows; a null value gives null fields, and any
    payload the strict reader rejects fails the whole job."""
    rows = encoded.select(F.lit(0).cast("long").alias("seq"), F.lit(0).alias("topic_partition"),
                          F.lit(0).cast("long").alias("source_offset"),
                          F.lit(None).cast("timestamp_ntz").alias("ingest_ts"), F.col("id").alias("key"), "value")
    parsed = ingest.parse_payloads(rows)
    check = F.when(F.col("value").isNotNull() & F.col("reject_reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("undecodable route payload for id "), F.col("key"),
                                          F.lit(": "), F.col("reject_reason"))))
    null_value = F.col("value").isNull()
    return parsed.select(
        F.col("key").alias("id"),
        *[F.when(~null_value, F.coalesce(check.cast(parsed.schema[c].dataType), F.col(c))).alias(c)
          for c in ROUTE_COLUMNS])


def json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return decode_strict(encode_route_json(spark, root))


def lookup_routes_by_airport(spark: SparkSession, root: str, airport: str | None = None) -> DataFrame:
    """Routes at one airport; by default the busiest departure airport."""
    t = tables.route_current(spark, root)
    code = F.lit(airport) if airport is not None else (
        t.where(F.col("source_airport").isNotNull()).groupBy("source_airport").count()
        .orderBy(F.col("count").desc(), F.col("source_airport")).limit(1).select("source_airport").scalar())
    return lookup.by_airport(t, code)


def lookup_routes_by_airline(spark: SparkSession, root: str, airline: str | None = None) -> DataFrame:
    """Routes of one airline; by default the airline with the most routes."""
    t = tables.route_current(spark, root)
    code = F.lit(airline) if airline is not None else (
        t.where(F.col("airline").isNotNull()).groupBy("airline").count()
        .orderBy(F.col("count").desc(), F.col("airline")).limit(1).select("airline").scalar())
    return lookup.by_airline(t, code)


def lookup_routes_by_ids(spark: SparkSession, root: str) -> DataFrame:
    return lookup.by_ids(tables.route_current(spark, root), tables.route_removals(spark, root), "route_id")


def route_history_of_id(spark: SparkSession, root: str, route_id: str | None = None) -> DataFrame:
    """One route's history; by default the route with the most history rows."""
    h = tables.route_audit(spark, root)
    rid = F.lit(route_id) if route_id is not None else (
        h.groupBy("id").count().orderBy(F.col("count").desc(), F.col("id")).limit(1).select("id").scalar())
    return history.history_of(h, tables.revision_info(spark, root), rid)


def history_with_revisions(spark: SparkSession, root: str) -> DataFrame:
    return history.with_revisions(tables.route_audit(spark, root), tables.revision_info(spark, root))


def routes_as_of_time(spark: SparkSession, root: str, millis: int | None = None) -> DataFrame:
    """The table rebuilt from history as of a time; by default the median
    revision time."""
    revs = tables.revision_info(spark, root)
    at = F.lit(millis) if millis is not None else revs.agg(
        F.percentile_approx("revtstmp", 0.5, 100000)).scalar()
    return history.as_of(tables.route_audit(spark, root), revs, at)


def most_changed_routes(spark: SparkSession, root: str) -> DataFrame:
    return history.most_updated(tables.route_audit(spark, root))


def changes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return history.changes_per_day(tables.route_audit(spark, root), tables.revision_info(spark, root))


def changes_by_user(spark: SparkSession, root: str) -> DataFrame:
    return history.changes_by_user(tables.route_audit(spark, root), tables.revision_info(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(tables.route_current(spark, root), tables.route_audit(spark, root),
                                         tables.revision_info(spark, root))


def history_current_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.history_mismatches(tables.route_current(spark, root), tables.route_audit(spark, root))


def partition_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.partition_offset_gaps(feed_source.read_feed_raw(spark, root))


def replayed_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.replayed_records(feed_source.read_feed_raw(spark, root))


def producer_retries(spark: SparkSession, root: str) -> DataFrame:
    return quality.producer_retries(_records(spark, root))


# ------------------------------------------------------------ approximations

def approx_distinct_routes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct route ids per arrival day, estimated with HyperLogLog++ (1% rsd)."""
    k = _keyed(spark, root)
    return (k.groupBy(F.to_date("ingest_ts").alias("ingest_date"))
            .agg(F.approx_count_distinct("id", 0.01).cast("long").alias("routes")))


def approx_top_routes(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Ids carrying at least ``share`` of valid records.  Counts combine
    map-side, so only per-task partial counts are shuffled."""
    counts = cut_lineage(_keyed(spark, root).groupBy("id").agg(F.count(F.lit(1)).alias("records")))
    total = counts.agg(F.sum("records")).scalar()
    return counts.where(F.col("records") >= total * F.lit(share)).select(
        "id", F.col("records").cast("long").alias("records"))


def approx_records_per_route_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of records per id (rank error 1e-4)."""
    per_id = _keyed(spark, root).groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    qs = [0.5, 0.9, 0.99, 0.999]
    est = per_id.agg(F.percentile_approx("records", qs, 10000).alias("v"))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("value")))).select(
        F.col("q").cast("double"), F.col("value").cast("long"))


# ----------------------------------------------------------- load summary

def route_load_summary(spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per arrival day of the feed load: distinct records, valid and rejected
    records (by reason), and the inserts, updates and no-ops the valid ones
    make.  The feed is staged once (written) and both halves read it."""
    from keyledger.functions.jsoncodec import REJECT_REASONS
    from keyledger.plans.load import stage_records, staged_valid
    staged = cut_lineage(stage_records(_records(spark, root)))
    day = F.to_date("ingest_ts").alias("ingest_date")
    intake = staged.groupBy(day).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS])
    valid = staged_valid(staged)
    spec = plan_buckets(valid, "seq", rows_per_bucket)
    events = classify_changes(tables.route_current(spark, root), changes_from(valid, spec), ["seq"], "ingest_ts",
                              single_bucket=spec.single)
    changes = events.groupBy(F.to_date("clock").alias("ingest_date")).agg(
        F.count_if(F.col("change") == "insert").alias("inserts"),
        F.count_if(F.col("change") == "update").alias("updates"),
        F.count_if(F.col("change") == "none").alias("noops"))
    counts = ["records", "valid", *REJECT_REASONS, "inserts", "updates", "noops"]
    return intake.join(changes, "ingest_date", "left").select(
        "ingest_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
