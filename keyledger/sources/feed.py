"""The route topic: raw ``(key, value)`` records with arrival order.

A topic delivers at least once, so consumer replays can repeat a record under
the same ``seq``; those copies are identical and are read once.  For tests and
backfills the topic is a Parquet folder with the same columns; on a cluster it
is Kafka, read with :func:`kafka_options`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.timeslot import from_epoch_millis
from keyledger.operators.ordering import BUCKET, ROWS_PER_BUCKET, number_in_order, plan_buckets
from keyledger.schemas import FEED
from keyledger.sources.tables import table_path

FEED_COLUMNS = [f.name for f in FEED.fields]


def read_feed_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered record, replayed copies included."""
    return spark.read.schema(FEED).parquet(table_path(root, "route_feed"))


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per ``seq``.  Records that share a ``seq`` are whole copies of
    one delivery, so a plain ``distinct`` keeps exactly one; unlike
    ``dropDuplicates(["seq"])`` (a sort-based ``first`` over the payload) it
    runs as a hash aggregate whose map-side step drops local copies before
    the shuffle."""
    return raw.distinct()


def spread_records(raw: DataFrame) -> DataFrame:
    """Records in enough splits to be parsed on every core.  Copies remain, unless
    the feed has fewer splits: then it is shuffled once, which drops them."""
    few = raw.rdd.getNumPartitions() < raw.sparkSession.sparkContext.defaultParallelism
    return distinct_records(raw) if few else raw


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The route topic once per record, with the fixed schema."""
    return distinct_records(read_feed_raw(spark, root))


def stream_feed(spark: SparkSession, folder: str, file_glob: str = "*",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The route topic as a stream of Parquet files in ``folder`` (those
    matching ``file_glob``), oldest first, with the fixed schema."""
    reader = spark.readStream.schema(FEED).option("pathGlobFilter", file_glob).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_options(bootstrap_servers: str, topic: str = "routes") -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading the route topic
    from its earliest record.  Map the Kafka columns onto the feed schema with
    :func:`from_kafka`.  Needs the Kafka connector on the classpath."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": "earliest", "failOnDataLoss": "true"}


def from_kafka(records: DataFrame, first_seq: int = 0, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Kafka rows, of a batch read or one micro-batch, in the feed schema.

    ``seq`` numbers the rows from ``first_seq`` in order of arrival.  Within a
    topic partition that is the order of the offsets, even if append times are
    equal or fall: a record counts as appended no earlier than those before it.
    Between partitions the append time decides, then partition and offset.
    Copies of one offset would get numbers of their own, so remove them first.
    ``ingest_ts`` is the append time in UTC, whatever the session's time zone.

    For a stream, see :func:`keyledger.streaming.landing.land_topic`.
    """
    rows = records.select(
        F.unix_millis("timestamp").alias("_millis"), F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("source_offset"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.floor(F.col("offset") / rows_per_bucket).cast("long").alias("_span"))
    # The highest append time so far, per span of offsets and then carried from span to span.
    spans = rows.groupBy("topic_partition", "_span").agg(F.max("_millis").alias("_high"))
    earlier = Window.partitionBy("topic_partition").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("topic_partition", "_span", F.max("_high").over(earlier).alias("_carried"))
    so_far = (Window.partitionBy("topic_partition", "_span").orderBy("source_offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    clocked = (rows.withColumn("_high", F.max("_millis").over(so_far)).join(spans, ["topic_partition", "_span"])
               .withColumn("_clock", F.greatest("_high", "_carried")))
    buckets = plan_buckets(rows, "_millis", rows_per_bucket)
    numbered = number_in_order(clocked.withColumn(BUCKET, buckets.column(F.col("_clock"))),
                               ["_clock", "topic_partition", "source_offset"], first_seq, "seq")
    return numbered.withColumn("ingest_ts", from_epoch_millis(F.col("_millis"))).select(*FEED_COLUMNS)


def kafka_sink_options(bootstrap_servers: str, topic: str = "routes-ag") -> dict[str, str]:
    """Options for ``write.format("kafka")`` publishing changes: every replica
    acknowledges, batches are lz4-compressed.  Needs the Kafka connector."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
            "kafka.acks": "all", "kafka.compression.type": "lz4"}


def to_kafka(records: DataFrame) -> DataFrame:
    """Keyed output records (``key``, ``value``, ``seq``) as Kafka rows, laid out
    so one key's records leave in seq order: the key decides the Kafka
    partition, and each Spark partition holds a key's records sorted by seq."""
    return (records.repartition("key").sortWithinPartitions("key", "seq")
            .select(F.col("key").cast("string"), F.col("value").cast("string")))
