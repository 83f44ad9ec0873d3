"""What a stream that writes tables per micro-batch has done so far: one folder
``progress/batch_id=N`` per micro-batch, written last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.sources.feed import FEED_COLUMNS


def committed(spark: SparkSession, out: str, before: int) -> list[int]:
    """Numbers of the finished micro-batches below ``before``, ascending."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/progress")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    done = [int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")
            and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{out}/progress/{n}/_SUCCESS"))]
    return sorted(n for n in done if n < before)


def not_applied(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records above the highest offset applied of their own topic partition."""
    high = offsets.select(F.col("topic_partition").alias("_partition"), "high_offset")
    return (records.join(F.broadcast(high), F.col("topic_partition") == F.col("_partition"), "left")
            .where(F.col("high_offset").isNull() | (F.col("source_offset") > F.col("high_offset")))
            .select(*FEED_COLUMNS))


def highest_offsets(records: DataFrame, offsets: DataFrame | None) -> DataFrame:
    """The highest offset of each topic partition after ``records``."""
    seen = records.select("topic_partition", F.col("source_offset").alias("high_offset"))
    if offsets is not None:
        seen = seen.unionByName(offsets.select("topic_partition", "high_offset"))
    return (seen.where("topic_partition is not null").groupBy("topic_partition")
            .agg(F.max("high_offset").alias("high_offset")))
