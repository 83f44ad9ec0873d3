"""Landing a Kafka topic as a feed that every job can read.

Kafka gives records no common order.  This query numbers each micro-batch in
order of arrival and writes it to a folder of its own.  Batch jobs read the
folders as one feed, and the streaming services as a stream of files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from keyledger.sources.feed import from_kafka

#: Numbers set aside for each micro-batch: more than it can hold records.
SEQS_PER_BATCH = 1 << 36


def land_topic(source: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Start landing ``source``, a stream of Kafka rows, below ``folder``.

    Micro-batch N numbers its records from N * 2**36 and writes ``slice-N``.  A
    micro-batch that runs again reads the same offsets, so it gives the same
    records the same numbers, and readers take them for copies.  A new
    ``checkpoint`` starts at 0 again and needs a new ``folder``.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            from_kafka(batch, batch_id * SEQS_PER_BATCH).write.mode("overwrite").parquet(f"{folder}/slice-{batch_id}")
        finally:
            batch.unpersist()

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
