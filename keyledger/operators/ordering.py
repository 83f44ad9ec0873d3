"""Order-range buckets: skew-safe ordered processing per key and globally.

Per-key ordered work (previous value, running counts) normally runs as a
window partitioned by the key, which sends every row of a hot key to one task.
Here rows are also split by ranges of their order value ("buckets"): windows
run per (key, bucket), and a per-(key, bucket) summary -- one row per bucket,
so small -- carries the state from one bucket to the next.  A key holding a
third of all rows is then spread over as many tasks as it has buckets.

Global numbering in order (revision numbers) uses the same buckets: count rows
per bucket, take prefix sums over the bucket counts (one row per bucket) and
number rows within their bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket: large enough that a bucket sorts comfortably in one task,
# small enough that a hot key is split over many tasks at scale.
ROWS_PER_BUCKET = 4_000_000
# Upper bound on the number of buckets, so the per-bucket offset table that is
# broadcast stays below a few megabytes at any input size.
MAX_BUCKETS = 200_000

BUCKET = "_bucket"


@dataclass(frozen=True)
class BucketSpec:
    """``bucket = floor((order_value - low) / width)``; monotone in the order value.
    ``single`` marks an input small enough to fit one bucket."""
    low: int
    width: int
    single: bool = False

    def column(self, order_value: Column) -> Column:
        return F.floor((order_value - F.lit(self.low)) / F.lit(self.width)).cast("long")

    def split(self, parts: int = 16) -> BucketSpec:
        """Each range cut into ``parts``, for work that does without ``single``:
        a bucket is numbered in one task."""
        return BucketSpec(self.low, max(1, self.width // parts))


def plan_buckets(order_values: DataFrame, column: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                 max_buckets: int = MAX_BUCKETS) -> BucketSpec:
    """Choose equal-width ranges of ``column`` holding about ``rows_per_bucket``
    rows each.  Reads one column once (min, max, count) and returns three numbers."""
    row = order_values.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n")).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if lo is None:
        return BucketSpec(0, 1, single=True)
    buckets = max(1, min(max_buckets, -(-n // max(1, rows_per_bucket))))
    width = max(1, -(-(hi - lo + 1) // buckets))
    return BucketSpec(int(lo), int(width), single=buckets == 1)


def same_values(a: Column, b: Column, fields: list[str]) -> Column:
    """Null-safe equality of the named fields of two structs (null equals only null)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & a[f].eqNullSafe(b[f])
    return cond


def number_in_order(rows: DataFrame, order: list[str], start: Column | int, name: str = "number") -> DataFrame:
    """Number ``rows`` 0, 1, 2, ... in ``order`` (plus ``start``), globally and
    without a single-task window.  ``rows`` must carry the ``_bucket`` column,
    monotone in ``order``; a bucket's rows are numbered in one task."""
    counts = rows.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket (at most MAX_BUCKETS), so this window and the broadcast
    # of its result are bounded whatever the input size.
    offsets = counts.select(
        BUCKET, (F.sum("_n").over(Window.orderBy(BUCKET)) - F.col("_n")).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order)) - 1
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (rows.withColumn("_within", within)
            .join(F.broadcast(offsets), BUCKET)
            .withColumn(name, (start_col + F.col("_offset") + F.col("_within")).cast("long"))
            .drop("_within", "_offset"))


def previous_in_key(rows: DataFrame, key: str, order: list[str], value: str, prev: str = "prev",
                    single_bucket: bool = False) -> DataFrame:
    """Adds ``prev``: the ``value`` of the previous row of the same key in
    ``order`` (null for the key's first row), computed per (key, bucket) with
    the last value of the key's previous bucket carried over.  With
    ``single_bucket`` it is one window per key."""
    if single_bucket:
        return rows.withColumn(prev, F.lag(value).over(Window.partitionBy(key).orderBy(*order)))
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    order_key = F.struct(*order)
    local = rows.withColumn("_prev_in", F.lag(value).over(w)).withColumn("_first_in", F.row_number().over(w) == 1)
    summary = (local.groupBy(key, BUCKET).agg(F.max_by(value, order_key).alias("_last"))
               .withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy(BUCKET)))
               .select(key, BUCKET, "_carry"))
    return (local.join(summary, [key, BUCKET])
            .withColumn(prev, F.when(F.col("_first_in"), F.col("_carry")).otherwise(F.col("_prev_in")))
            .drop("_prev_in", "_first_in", "_carry"))
