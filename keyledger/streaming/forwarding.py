"""Duplicate suppression for a streaming changelog.

Each micro-batch goes through the same suppression as a whole feed, which spreads
a busy route over many tasks.  What the routes had last comes in as changes that
precede the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators import enrich, ingest
from keyledger.operators.ordering import ROWS_PER_BUCKET, plan_buckets
from keyledger.operators.state import latest_per_key, suppress_unchanged
from keyledger.schemas import MUTABLE_FIELDS
from keyledger.sources.feed import spread_records
from keyledger.streaming.progress import committed, highest_offsets, not_applied


class ChangeForwarder:
    """Forwards a change only when its mutable fields differ from those of the
    route's previous change, whichever micro-batch that came in.

    Micro-batch N writes ``forwarded/batch_id=N``, ``last/batch_id=N`` (every
    route's last mutable fields) and, when done, ``progress/batch_id=N`` (the
    highest offset of each topic partition).  Run again, it replaces its own
    output.  Records at or below the offset of their partition are replays and
    are skipped.
    """

    def __init__(self, out: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.out, self.rows_per_bucket = out, rows_per_bucket

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, offsets, last = batch.sparkSession, None, None
        at = lambda name, n=batch_id: f"{self.out}/{name}/batch_id={n}"
        if done := committed(spark, self.out, batch_id):
            offsets, last = (spark.read.parquet(at(name, done[-1])) for name in ("progress", "last"))
        records = batch if offsets is None else not_applied(batch, offsets)
        keyed = enrich.keyed(ingest.valid_records(ingest.parse_payloads(spread_records(records))))
        enrich.changelog(keyed).write.mode("overwrite").parquet(at("changes"))
        changes = spark.read.parquet(at("changes"))
        spec = plan_buckets(changes, "seq", self.rows_per_bucket)
        if last is not None:
            before = last.select(F.lit(spec.low - 1).cast("long").alias("seq"), "id", *MUTABLE_FIELDS)
            changes = changes.unionByName(before, allowMissingColumns=True)
        # A copy of a record follows it in seq order with equal fields, so it is never forwarded.
        (suppress_unchanged(changes, spec).where(F.col("seq") >= spec.low)
         .write.mode("overwrite").parquet(at("forwarded")))
        (latest_per_key(changes, value_columns=MUTABLE_FIELDS).drop("seq")
         .write.mode("overwrite").parquet(at("last")))
        highest_offsets(batch, offsets).coalesce(1).write.mode("overwrite").parquet(at("progress"))
