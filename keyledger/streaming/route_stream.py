"""The route pipeline as Structured Streaming queries.

The topic is read from its earliest record (a Parquet folder here, Kafka on a
cluster), parsed and keyed with the same operators as the batch jobs, and fed
to one of these queries:

* running last-value-per-id state (state store, never expires);
* the quarantine, an exactly-once file sink deduplicated by ``seq``;
* intake counters per source partition;
* duplicate suppression, remembering the last values per id;
* hourly coalescing of the changelog;
* the service itself: per-id rows in the state store, seeded once from the
  stored table; each micro-batch classifies its records against them and
  writes history, revisions and topic records under its batch id, so a
  re-run micro-batch overwrites its own output, and records already applied
  (replays) are skipped by the offset of their topic partition.

Every query keeps its progress in a checkpoint folder below the session's
checkpoint root, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.jsoncodec import REJECT_REASONS, encode_route
from keyledger.functions.text import upper_root
from keyledger.functions.timeslot import hour_start
from keyledger.operators import enrich, ingest
from keyledger.operators.ordering import BUCKET, number_in_order, plan_buckets
from keyledger.operators.state import ROUTE_VALUE_COLUMNS
from keyledger.operators.upsert import apply_history, revtype_of
from keyledger.plans.load import publish_order, revisions_of, run_route_load
from keyledger.schemas import HISTORY_COLUMNS, TABLE_COLUMNS
from keyledger.session import new_work_dir
from keyledger.sources import tables
from keyledger.sources.feed import FEED_COLUMNS, stream_feed
from keyledger.streaming.forwarding import ChangeForwarder
from keyledger.streaming.progress import committed, highest_offsets, not_applied
from keyledger.streaming.upsert_state import EVENT_SCHEMA, SENT_FIELDS, RouteUpsert

FEED_FILE = "route_feed.parquet"


def feed_stream(spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """The route topic as a stream of Parquet files in ``folder``, oldest first."""
    return stream_feed(spark, folder, file_glob, max_files_per_trigger)


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """The route topic of a tables folder as a stream: ``route_feed.parquet``
    is either one file in the folder or a folder of part files."""
    path = f"{root.rstrip('/')}/{FEED_FILE}"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return feed_stream(spark, path, "*.parquet")
    return feed_stream(spark, root, FEED_FILE)


def keyed_stream(raw: DataFrame) -> DataFrame:
    """Valid, slotted and keyed records of a raw record stream."""
    return enrich.keyed(ingest.valid_records(ingest.parse_payloads(raw)))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(path: str):
    """foreachBatch sink writing each micro-batch to its own batch_id folder
    (overwrite), so a micro-batch that runs again replaces its own output."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _latest_by(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Per key, the row with the highest ``order``: reads a keyed upsert log."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(*keys, "_r.*"))


# ------------------------------------------------------------ keyed state

def latest_per_id_updates(raw: DataFrame) -> DataFrame:
    """Running last-write-wins state per id; in update mode each micro-batch
    emits the ids it changed.  State never expires and nothing is late."""
    k = keyed_stream(raw)
    latest = F.max_by(F.struct("seq", *ROUTE_VALUE_COLUMNS), F.col("seq")).alias("_latest")
    return k.groupBy("id").agg(latest).select("id", "_latest.*")


def run_latest_per_id(source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    q = (latest_per_id_updates(source).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(out))
         .trigger(availableNow=True).start())
    _run(q)
    spark = source.sparkSession
    return _latest_by(spark.read.parquet(out), ["id"])


def stream_latest_per_id_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream_latest")
    return run_latest_per_id(topic_stream(spark, root), f"{work}/updates", f"{work}/checkpoint")


# ------------------------------------------------------------- quarantine

def dedupe_seq(records: DataFrame) -> DataFrame:
    """Each seq once across the stream.  Every seen seq stays in state: a
    watermark would bound it, but would also drop late first deliveries."""
    return records.dropDuplicates(["seq"])


def quarantine_stream(raw: DataFrame) -> DataFrame:
    """Rejected records, each seq once even when replayed (deduplicated in state)."""
    return dedupe_seq(ingest.rejected_records(ingest.parse_payloads(raw)))


def run_quarantine(source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append the quarantine with the exactly-once file sink."""
    q = (quarantine_stream(source).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    _run(q)
    return source.sparkSession.read.parquet(out)


def stream_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream_quarantine")
    return run_quarantine(topic_stream(spark, root), f"{work}/quarantine", f"{work}/checkpoint")


# --------------------------------------------------------------- counters

COUNTER_COLUMNS = ["distinct_records", "valid", *REJECT_REASONS, "null_keys"]


def run_feed_counters(source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Cumulative intake counters per source partition.  Rows read (replays
    included) and per-outcome counts of distinct records are two update-mode
    aggregations; the reader takes each partition's latest totals."""
    rows = source.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("records"))
    parsed = ingest.parse_payloads(dedupe_seq(source))
    per = parsed.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS],
        F.count_if(F.col("key").isNull()).alias("null_keys"))
    for name, df in (("rows", rows), ("outcomes", per)):
        q = (df.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/{name}")
             .foreachBatch(_batch_writer(f"{out}/{name}")).trigger(availableNow=True).start())
        _run(q)
    spark = source.sparkSession
    last = lambda name: (spark.read.parquet(f"{out}/{name}").groupBy("topic_partition")
                         .agg(F.max_by(F.struct(*[c for c in spark.read.parquet(f"{out}/{name}").columns
                                                  if c not in ("topic_partition", "batch_id")]),
                                       F.col("batch_id")).alias("_r")).select("topic_partition", "_r.*"))
    return last("rows").join(last("outcomes"), "topic_partition", "left").select(
        "topic_partition", F.col("records").cast("long").alias("records"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTER_COLUMNS])


def stream_feed_counters_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream_counters")
    return run_feed_counters(topic_stream(spark, root), f"{work}/out", f"{work}/checkpoint")


# ---------------------------------------------------- duplicate suppression

def run_suppress_duplicates(source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    q = (source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ChangeForwarder(out).process)
         .trigger(availableNow=True).start())
    _run(q)
    return source.sparkSession.read.parquet(f"{out}/forwarded").drop("batch_id")


def stream_suppress_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream_suppress")
    return run_suppress_duplicates(topic_stream(spark, root), f"{work}/out", f"{work}/checkpoint")


# ------------------------------------------------------------ hourly flush

def hourly_updates(raw: DataFrame) -> DataFrame:
    k = keyed_stream(raw)
    latest = F.max_by(F.struct("seq", *ROUTE_VALUE_COLUMNS), F.col("seq")).alias("_latest")
    return (k.groupBy(hour_start(F.col("ingest_ts")).alias("flush_hour"), "id").agg(latest)
            .select("flush_hour", "id", "_latest.*"))


def run_hourly_flush(source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    q = (hourly_updates(source).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(out))
         .trigger(availableNow=True).start())
    _run(q)
    return _latest_by(source.sparkSession.read.parquet(out), ["flush_hour", "id"])


def stream_hourly_flush_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream_hourly")
    return run_hourly_flush(topic_stream(spark, root), f"{work}/out", f"{work}/checkpoint")


# ------------------------------------------------------------- the service

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RouteService:
    """The route service as a stateful stream.

    Each id's current row lives in Spark's state store (RocksDB), seeded once
    from the stored table, so a micro-batch touches only the ids it carries.
    Per micro-batch N, below ``out``:

    ``batches/batch_id=N/events``     every applied record with its change kind
    ``batches/batch_id=N/history``    after-images of effective changes, with revisions
    ``batches/batch_id=N/revisions``  one row per revision
    ``batches/batch_id=N/topic``      keyed JSON records, in seq order per key
    ``progress/batch_id=N``           commit marker: the next free revision

    The quarantine is a second query with an exactly-once file sink
    (``quarantine``).  Each folder is overwritten by its own batch id, so a
    micro-batch that runs again after a failure rewrites the same output.
    The route table is the stored table with the latest history image per id
    (:meth:`table`).
    """

    def __init__(self, spark: SparkSession, stored: DataFrame, revision_log: DataFrame, out: str,
                 user: str = "system"):
        self.spark, self.stored, self.revision_log, self.out, self.user = spark, stored, revision_log, out, user

    def events(self, raw: DataFrame) -> DataFrame:
        """The stateful part: per id, classify new records against its row."""
        k = keyed_stream(raw)
        rows = k.select(
            "seq", "topic_partition", "source_offset", "id", "ingest_ts", "airline",
            upper_root(F.col("source_airport")).alias("source_airport"),
            upper_root(F.col("destination_airport")).alias("destination_airport"),
            "code_share", "stops", "equipment", "departure_time",
            *[F.col(c).alias(f"sent_{c}") for c in SENT_FIELDS])
        return rows.groupBy("id").transformWithStateInPandas(
            statefulProcessor=RouteUpsert(self.user), outputStructType=EVENT_SCHEMA, outputMode="Append",
            timeMode="None", initialState=self.stored.groupBy("id"))

    def _committed(self, before: int) -> list[int]:
        return committed(self.spark, self.out, before)

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Number this batch's effective changes and write its outputs."""
        done = self._committed(batch_id)
        if done:
            first_rev = self.spark.read.parquet(f"{self.out}/progress/batch_id={done[-1]}").first()["next_rev"]
        else:
            first_rev = self.revision_log.agg(F.coalesce(F.max("rev"), F.lit(0)) + 1).first()[0]
        target = f"{self.out}/batches/batch_id={batch_id}"
        events.write.mode("overwrite").parquet(f"{target}/events")
        written = self.spark.read.parquet(f"{target}/events")
        spec = plan_buckets(written, "seq")
        eff = written.where(F.col("change") != "none").withColumn(BUCKET, spec.column(F.col("seq")))
        numbered = number_in_order(eff, ["seq"], F.lit(first_rev), "rev")
        history = numbered.select("id", "rev", revtype_of(F.col("change")).alias("revtype"),
                                  *[c for c in HISTORY_COLUMNS if c not in ("id", "rev", "revtype")])
        history.write.mode("overwrite").parquet(f"{target}/history")
        revisions_of(self.spark.read.parquet(f"{target}/history"), self.user) \
            .write.mode("overwrite").parquet(f"{target}/revisions")
        topic = written.select("seq", F.col("id").alias("key"),
                               encode_route(*[F.col(f"sent_{c}") for c in SENT_FIELDS]).alias("value"))
        publish_order(topic).write.mode("overwrite").parquet(f"{target}/topic")
        last = self.spark.read.parquet(f"{target}/revisions").agg(F.max("rev")).first()[0]
        marker = self.spark.createDataFrame([(batch_id, last + 1 if last is not None else first_rev)],
                                            "batch_id long, next_rev long")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.out}/progress/batch_id={batch_id}")

    def table(self) -> DataFrame:
        """The route table: stored rows with each changed id's latest image."""
        if not self._committed(1 << 62):
            return self.stored.select(*TABLE_COLUMNS)
        return apply_history(self.stored, self.output("history"))

    def output(self, name: str) -> DataFrame:
        """One output (events, history, revisions, topic) over committed
        batches, or the quarantine."""
        if name == "quarantine":
            return self.spark.read.parquet(f"{self.out}/quarantine")
        paths = [f"{self.out}/batches/batch_id={n}/{name}" for n in self._committed(1 << 62)]
        return self.spark.read.parquet(*paths)


class SnapshotRouteService:
    """Applies each micro-batch of the topic to the audited route table with
    the batch load (copy-on-write).

    Output layout below ``out``: ``batches/batch_id=N/{quarantine, history,
    revisions, routes, topic, ...}`` written by the batch load, and
    ``progress/batch_id=N`` written last as the commit marker with the highest
    offset applied of each topic partition.  Batch N reads the table and the
    revision counter left by the latest committed batch before N, and skips
    records at or below their own partition's offset (replays after a restart).
    A partition that lags behind the others loses nothing.  Each micro-batch rewrites
    the whole table, which suits large triggers; :class:`RouteService` keeps
    per-id state instead, so a micro-batch costs only the ids it carries.
    """

    def __init__(self, spark: SparkSession, stored: DataFrame, revision_log: DataFrame, out: str,
                 user: str = "system"):
        self.spark, self.stored, self.revision_log, self.out, self.user = spark, stored, revision_log, out, user

    def _committed(self, before: int) -> list[int]:
        return committed(self.spark, self.out, before)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        done = self._committed(batch_id)
        stored, first_rev, offsets = self.stored, None, None
        if done:
            last = f"{self.out}/batches/batch_id={done[-1]}"
            stored = self.spark.read.parquet(f"{last}/routes")
            offsets = self.spark.read.parquet(f"{self.out}/progress/batch_id={done[-1]}")
            first_rev = offsets.first()["next_rev"]
        records = batch.select(*FEED_COLUMNS)
        seen = highest_offsets(records, offsets)
        if offsets is not None:
            records = not_applied(records, offsets)
        if first_rev is None:
            first_rev = self.revision_log.agg(F.coalesce(F.max("rev"), F.lit(0)) + 1).first()[0]
        target = f"{self.out}/batches/batch_id={batch_id}"
        paths = run_route_load(self.spark, records, stored, self.revision_log, target, self.user,
                               first_rev=F.lit(first_rev))
        revs = self.spark.read.parquet(paths.revisions).agg(F.max("rev")).first()[0]
        next_rev = revs + 1 if revs is not None else first_rev
        # One row per topic partition, and one without that keeps the revision counter of an empty batch.
        counter = self.spark.createDataFrame([(None, None, next_rev)],
                                             "topic_partition int, high_offset long, next_rev long")
        marker = seen.withColumn("next_rev", F.lit(next_rev).cast("long")).unionByName(counter)
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.out}/progress/batch_id={batch_id}")

    def table(self) -> DataFrame:
        done = self._committed(1 << 62)
        if not done:
            return self.stored
        return self.spark.read.parquet(f"{self.out}/batches/batch_id={done[-1]}/routes")

    def output(self, name: str) -> DataFrame:
        """Union of one output (history, revisions, quarantine, topic) over
        committed batches."""
        done = self._committed(1 << 62)
        paths = [f"{self.out}/batches/batch_id={n}/{name}" for n in done]
        return self.spark.read.parquet(*paths)


def start_snapshot_service(service: SnapshotRouteService, source: DataFrame, checkpoint: str,
                           available_now: bool = True):
    """Start the copy-on-write service; intake counters are observed on the source."""
    source = ingest.observe_counters(source, "route_intake")
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(service.process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def run_snapshot_service(spark: SparkSession, source: DataFrame, stored: DataFrame, revision_log: DataFrame,
                         work: str) -> SnapshotRouteService:
    service = SnapshotRouteService(spark, stored, revision_log, f"{work}/out")
    _run(start_snapshot_service(service, source, f"{work}/checkpoint"))
    return service


def start_route_service(service: RouteService, source: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the service's two queries (changes, quarantine); intake counters
    (records, null values, null keys) are observed on the source and reported
    in each progress update.  Per-id state needs the RocksDB state store."""
    spark = source.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    source = ingest.observe_counters(source, "route_intake")
    changes = (service.events(source).writeStream.option("checkpointLocation", f"{checkpoint}/changes")
               .foreachBatch(service.process))
    quarantine = (quarantine_stream(source).writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/quarantine"))
    if available_now:
        changes, quarantine = changes.trigger(availableNow=True), quarantine.trigger(availableNow=True)
    else:
        changes, quarantine = (changes.trigger(processingTime="1 second"),
                               quarantine.trigger(processingTime="1 second"))
    return [changes.start(), quarantine.start(f"{service.out}/quarantine")]


def run_route_service(spark: SparkSession, source: DataFrame, stored: DataFrame, revision_log: DataFrame,
                      work: str) -> RouteService:
    service = RouteService(spark, stored, revision_log, f"{work}/out")
    for q in start_route_service(service, source, f"{work}/checkpoint"):
        _run(q)
    return service


def route_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The service over the whole topic from its earliest record (each
    micro-batch applied by the batch load); returns the final route table."""
    work = new_work_dir(spark, "route_stream")
    service = run_snapshot_service(spark, topic_stream(spark, root), tables.route_current(spark, root),
                                   tables.revision_info(spark, root), work)
    return service.table()
