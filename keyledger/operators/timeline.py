"""What each revision changed, how long it held, and where the history has gaps.

Neighbouring and running values of an id are found per (id, range of
revisions) and carried from one range to the next, so an id with much of the
history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.timeslot import from_epoch_millis
from keyledger.operators.ordering import BUCKET, plan_buckets, previous_in_key
from keyledger.schemas import IDENTITY_FIELDS, MUTABLE_FIELDS, REVTYPE_DELETE, TABLE_COLUMNS

_EARLIER = (Window.unboundedPreceding, -1)


def is_delete(revtype: Column) -> Column:
    """Whether a history row deletes its route; an unknown (null) type does not."""
    return revtype.eqNullSafe(F.lit(REVTYPE_DELETE))


def _bucketed(history: DataFrame, order: str = "rev") -> DataFrame:
    return history.withColumn(BUCKET, plan_buckets(history, order).column(F.col(order)))


def with_earlier_totals(rows: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Adds each named total of a number over the id's rows of lower ``rev``.
    ``rows`` carries ``_bucket``, monotone in ``rev``."""
    within = Window.partitionBy("id", BUCKET).orderBy("rev").rowsBetween(*_EARLIER)
    across = Window.partitionBy("id").orderBy(BUCKET).rowsBetween(*_EARLIER)
    carried = rows.groupBy("id", BUCKET).agg(*[F.sum(c).alias(f"_all_{n}") for n, c in totals.items()])
    carried = carried.select("id", BUCKET, *[F.sum(f"_all_{n}").over(across).alias(f"_before_{n}") for n in totals])
    return (rows.withColumns({n: F.sum(c).over(within) for n, c in totals.items()}).join(carried, ["id", BUCKET])
            .withColumns({n: F.coalesce(n, F.lit(0)) + F.coalesce(f"_before_{n}", F.lit(0)) for n in totals})
            .drop(*[f"_before_{n}" for n in totals]))


def _revision_times(revisions: DataFrame, rev: str, time: str) -> DataFrame:
    return (revisions.dropDuplicates(["rev"])
            .select(F.col("rev").alias(rev), from_epoch_millis(F.col("revtstmp")).alias(time), "username"))


def revision_changes(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every history row with the id's values before and after it, the names of
    the fields that changed, and the revision's time and author."""
    values = F.struct(*IDENTITY_FIELDS, *MUTABLE_FIELDS)
    rows = previous_in_key(_bucketed(history).withColumn("_values", values), "id", ["rev"], "_values", "_old")
    old, gone = F.col("_old"), is_delete(F.col("revtype"))
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(old[c]), F.lit(c)) for c in MUTABLE_FIELDS]),
                       lambda name: name.isNotNull())
    before_after = [c for f in MUTABLE_FIELDS for c in (old[f].alias(f"old_{f}"), F.col(f).alias(f"new_{f}"))]
    return rows.join(_revision_times(revisions, "rev", "changed_at"), "rev", "left").select(
        "rev", "id", "revtype", *[F.when(gone, old[c]).otherwise(F.col(c)).alias(c) for c in
                                  ("airline", "source_airport", "destination_airport", "departure_time")],
        *before_after, changed.alias("changed"), "changed_at", "username")


def validity_periods(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every state of every route with the revisions and times between which it
    held; the end is null for a state that still holds.

    A missing row version is counted from the id's history since its last deletion.
    """
    # A state ends when the id's next one begins, so times are looked up by starting revision only.
    # By ending revision, all states that still hold would meet in one task under null.
    times = _revision_times(revisions, "rev", "valid_from").drop("username")
    rows = _bucketed(history).join(times, "rev", "left").withColumn("_gone", is_delete(F.col("revtype")))
    rows = with_earlier_totals(rows, {"_rows": F.lit(1), "_lives": F.col("_gone").cast("int")})
    starts = (rows.where("_gone").select("id", (F.col("_lives") + 1).alias("_lives"), (F.col("_rows") + 1).alias("_start")))
    ahead, state = Window.partitionBy("id", BUCKET).orderBy("rev"), F.struct("rev", "valid_from")
    later = (rows.groupBy("id", BUCKET).agg(F.min_by(state, "rev").alias("_first"))
             .withColumn("_later", F.lead("_first").over(Window.partitionBy("id").orderBy(BUCKET))).drop("_first"))
    rows = (rows.withColumn("_next", F.lead(state).over(ahead)).join(later, ["id", BUCKET]).where("not _gone")
            .join(starts, ["id", "_lives"], "left")
            .withColumn("version", F.coalesce("version", F.col("_rows") - F.coalesce("_start", F.lit(0))).cast("long"))
            .withColumn("_end", F.coalesce("_next", "_later")))
    return rows.select(*TABLE_COLUMNS, F.col("rev").alias("valid_from_rev"), F.col("_end.rev").alias("valid_to_rev"),
                       "valid_from", F.col("_end.valid_from").alias("valid_to"))


def version_gaps(history: DataFrame) -> DataFrame:
    """Ids whose history skips versions or whose revisions fall as versions rise.

    A deletion ends a life of its id, and the next one starts again at version
    0.  Rows without a version may stand for missing ones that lie where they
    do.  Rows equal in id and revision count once.
    """
    rows = _bucketed(history.select("id", "rev", "revtype", "version").dropDuplicates(["id", "rev"]))
    gone = is_delete(F.col("revtype"))
    rows = with_earlier_totals(rows, {"_life": gone.cast("int"), "_unknown": (~gone & F.col("version").isNull()).cast("int")})
    starts = rows.groupBy("id", "_life").agg(F.min("_unknown").alias("_start"))
    known = rows.where(~gone & F.col("version").isNotNull()).withColumn("_key", F.struct("id", "_life")).drop(BUCKET)
    known = _bucketed(known, "version").withColumn("_here", F.struct("version", "rev", "_unknown"))
    pairs = previous_in_key(known, "_key", ["version", "rev"], "_here", "_last").join(starts, ["id", "_life"])
    last = F.col("_last")
    skipped = F.when(last.isNull(), F.col("version") - F.col("_unknown") + F.col("_start")).otherwise(
        F.col("version") - last["version"] - 1 - F.abs(F.col("_unknown") - last["_unknown"]))
    return (pairs.groupBy("id").agg(F.sum(F.greatest(skipped, F.lit(0))).cast("long").alias("missing_versions"),
                                    F.count_if(F.col("rev") < last["rev"]).cast("long").alias("backward_steps"))
            .where("missing_versions > 0 or backward_steps > 0"))
