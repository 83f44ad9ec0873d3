"""The order of records read from Kafka, on made-up rows."""

import datetime as dt

from keyledger.sources.feed import FEED_COLUMNS, from_kafka
from keyledger.streaming.landing import SEQS_PER_BATCH, land_topic

KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def rows(*records):
    """Kafka rows of (partition, offset, milliseconds after a fixed time)."""
    start = dt.datetime(2024, 6, 1, 8, 0, tzinfo=dt.timezone.utc)
    return [(b"k", f"{p}:{o}".encode(), "routes", p, o, start + dt.timedelta(milliseconds=ms), 0) for p, o, ms in records]


def arrival(feed):
    return [r.value for r in sorted(feed.collect(), key=lambda r: r.seq)]


def test_offsets_decide_within_a_partition(spark):
    same_millisecond = [(0, 4096, 5), (0, 4095, 5)]
    falling = [(1, 2, 1), (1, 1, 9), (1, 3, 2), (2, 0, 7), (2, 1, 12)]
    read = spark.createDataFrame(rows(*same_millisecond, *falling), KAFKA)
    for bucket in (1, 2, 1000):
        got = from_kafka(read, 100, bucket)
        assert got.columns == FEED_COLUMNS
        assert arrival(got) == ["0:4095", "0:4096", "2:0", "1:1", "1:2", "1:3", "2:1"]
        assert sorted(r.seq for r in got.collect()) == list(range(100, 107))
    assert from_kafka(read.limit(0)).count() == 0


def test_landed_micro_batches_keep_their_order(spark, tmp_path):
    """The second micro-batch was appended earlier by its clock, but arrived later."""
    source, folder, progress = (str(tmp_path / name) for name in ("kafka", "feed", "progress"))
    for records in ([(0, 0, 50), (0, 1, 50)], [(0, 2, 10), (1, 0, 20)]):
        spark.createDataFrame(rows(*records), KAFKA).coalesce(1).write.mode("append").parquet(source)
        query = land_topic(spark.readStream.schema(KAFKA).parquet(source), folder, progress)
        query.awaitTermination()
    feed = spark.read.parquet(f"{folder}/*")
    assert arrival(feed) == ["0:0", "0:1", "0:2", "1:0"]
    assert {r.seq // SEQS_PER_BATCH for r in feed.collect()} == {0, 1}
