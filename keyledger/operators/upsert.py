"""Change-aware upsert with versioning and audit history, as set operations.

A stream of changes (one per record, or one per id and transaction) is applied
to a stored table in order.  A change to an id not yet stored inserts it with
version 0.  A later change updates the row -- version + 1, new modification
stamps, the three mutable fields overwritten, a null replacing a value -- only
when its mutable fields differ from the row's current ones; otherwise it does
nothing.  Identity columns and creation stamps never change.

Because every change leaves the row's mutable fields equal to its own, "the
row's current values" before a change are simply the previous change's values
(or the stored row's, for the id's first change).  Whether a change is
effective is therefore a comparison with its predecessor -- a window
computation, with no sequential state -- and versions are running counts.
Windows run per (id, order bucket), see :mod:`keyledger.operators.ordering`,
so a hot id never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.timeslot import epoch_millis
from keyledger.operators.ordering import BUCKET, ROWS_PER_BUCKET, number_in_order, same_values
from keyledger.schemas import (HISTORY_COLUMNS, IDENTITY_FIELDS, MUTABLE_FIELDS, REVTYPE_INSERT,
                               REVTYPE_UPDATE, TABLE_COLUMNS)

INSERT, UPDATE, NONE = "insert", "update", "none"
DEFAULT_USER = "system"

STORED_FIELDS = [c for c in TABLE_COLUMNS if c != "id"]
ROUTE_COLUMNS = ["airline", "source_airport", "destination_airport", "code_share", "stops",
                 "equipment", "departure_time"]
_UNBOUNDED = Window.unboundedPreceding


def stored_state(stored: DataFrame) -> DataFrame:
    """The stored table as ``id, _stored`` (a struct of every other column)."""
    return stored.select("id", F.struct(*STORED_FIELDS).alias("_stored"))


def first_rev_after(revision_log: DataFrame) -> Column:
    """The first free revision number: the highest stored one plus 1 (a scalar
    subquery, evaluated once)."""
    return revision_log.agg(F.coalesce(F.max("rev"), F.lit(0)) + F.lit(1)).scalar()


def drop_copies(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one of each group of rows equal in ``keys`` and ``order`` (replayed
    copies): a row goes when the previous row of its key has the same order
    value.  Same partitioning and sort as the windows that follow, so it adds
    no shuffle."""
    okey = F.struct(*order)
    prev = F.lag(okey).over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.withColumn("_prev_order", prev)
            .where(F.col("_prev_order").isNull() | (F.col("_prev_order") != okey)).drop("_prev_order"))


def classify_changes(stored: DataFrame, changes: DataFrame, order: list[str], clock: str,
                     user: str = DEFAULT_USER, single_bucket: bool = False,
                     with_copies: bool = False) -> DataFrame:
    """Classify each change as insert, update or none and give it the row it
    leaves behind.

    ``changes`` holds ``id``, the identity and mutable route columns, the
    ``order`` columns (unique per id), the ``clock`` column and ``_bucket``
    (monotone in ``order``).  The result has one row per change with
    ``change``, ``version`` (after the change), ``stored_version`` and, for
    effective changes, the full after-image in the table columns.

    With ``single_bucket`` (all changes in one bucket, so the input is small)
    the stored rows are joined to the changes and one window per id does the
    rest: a single shuffle.  Otherwise windows run per (id, bucket) and a
    per-bucket summary carries each id's state across its buckets.

    ``with_copies`` allows repeated identical changes (same id and order, as
    replays produce); one of each is kept, inside the same partitioning.
    """
    if with_copies:
        changes = drop_copies(changes, ["id"] if single_bucket else ["id", BUCKET], order)
    if single_bucket:
        return _classify_single_pass(stored, changes, order, clock, user)
    okey = F.struct(*order)
    w = Window.partitionBy("id", BUCKET).orderBy(*order)
    local = (changes.withColumn("_m", F.struct(*MUTABLE_FIELDS))
             .withColumn("_prev_in", F.lag("_m").over(w))
             .withColumn("_first_in", F.row_number().over(w) == 1))
    local = (local.withColumn("_diff_in", ~F.col("_first_in") & ~same_values(F.col("_m"), F.col("_prev_in"), MUTABLE_FIELDS))
             .withColumn("_run_in", F.sum(F.col("_diff_in").cast("long")).over(w.rowsBetween(_UNBOUNDED, 0))))

    # One row per (id, bucket): what the next bucket needs to know.
    origin = F.struct(*IDENTITY_FIELDS, F.col(clock).alias("clock"))
    summary = local.groupBy("id", BUCKET).agg(
        F.min_by("_m", okey).alias("_first_m"),
        F.max_by("_m", okey).alias("_last_m"),
        F.sum(F.col("_diff_in").cast("long")).alias("_internal"),
        F.min_by(origin, okey).alias("_origin_b"))
    ws = Window.partitionBy("id").orderBy(BUCKET)
    summary = (summary.withColumn("_carry", F.lag("_last_m").over(ws))
               .withColumn("_origin", F.first("_origin_b").over(ws.rowsBetween(_UNBOUNDED, 0)))
               .join(stored_state(stored), "id", "left"))
    st = F.col("_stored")
    stored_m = F.struct(*[st[f].alias(f) for f in MUTABLE_FIELDS])
    seed = F.when(F.col("_carry").isNotNull(), F.col("_carry")).when(st.isNotNull(), stored_m)
    first_kind = (F.when(seed.isNull(), F.lit(INSERT))
                  .when(~same_values(F.col("_first_m"), seed, MUTABLE_FIELDS), F.lit(UPDATE))
                  .otherwise(F.lit(NONE)))
    summary = summary.withColumn("_first_kind", first_kind)
    bucket_updates = F.col("_internal") + (F.col("_first_kind") == UPDATE).cast("long")
    summary = summary.withColumn(
        "_before", F.coalesce(F.sum(bucket_updates).over(ws.rowsBetween(_UNBOUNDED, -1)), F.lit(0)))
    origin_c = F.col("_origin")
    fixed = F.struct(
        *[F.when(st.isNotNull(), st[f]).otherwise(origin_c[f]).alias(f) for f in IDENTITY_FIELDS],
        F.when(st.isNotNull(), st["created_at"]).otherwise(origin_c["clock"]).alias("created_at"),
        F.when(st.isNotNull(), st["created_by"]).otherwise(F.lit(user)).alias("created_by"))
    summary = summary.select(
        "id", BUCKET, "_first_kind", "_before", fixed.alias("_fixed"),
        st["version"].alias("stored_version"))

    ev = local.join(summary, ["id", BUCKET])
    change = (F.when(F.col("_first_in"), F.col("_first_kind"))
              .when(F.col("_diff_in"), F.lit(UPDATE)).otherwise(F.lit(NONE)))
    version = (F.coalesce(F.col("stored_version"), F.lit(0)) + F.col("_before")
               + (F.col("_first_kind") == UPDATE).cast("long") + F.col("_run_in"))
    ev = ev.withColumn("change", change).withColumn("version", version.cast("long"))
    return ev.select("id", *order, F.col(clock).alias("clock"), BUCKET, "change", "stored_version",
                     *_after_image(clock, user), "version")


# Ids are counted in groups of equal hash, so the counts stay small whatever the number of ids.
ID_GROUPS = 1 << 16


def classify_by_id(stored: DataFrame, changes: DataFrame, order: list[str], clock: str, few: bool,
                   user: str = DEFAULT_USER, rows_per_task: int = ROWS_PER_BUCKET // 4) -> DataFrame:
    """:func:`classify_changes`, copies allowed, with one window per id, which shuffles
    the changes once.  Unless they are ``few``, ids in groups of more than
    ``rows_per_task`` changes are worked on per bucket; to find these, the changes are
    read once more, so write them first."""
    group = F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS))
    counts = changes.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    hot = [] if few else [r["_group"] for r in counts.where(F.col("_n") > rows_per_task).collect()]
    if not hot:
        return classify_changes(stored, changes, order, clock, user, single_bucket=True, with_copies=True)
    others = classify_changes(stored, changes.where(~group.isin(hot)), order, clock, user, single_bucket=True, with_copies=True)
    return others.unionByName(classify_changes(stored, changes.where(group.isin(hot)), order, clock, user, with_copies=True))


def _after_image(clock: str, user: str) -> list[Column]:
    eff = F.col("change") != NONE
    fx = F.col("_fixed")
    return [
        F.when(eff, fx["airline"]).alias("airline"),
        F.when(eff, fx["source_airport"]).alias("source_airport"),
        F.when(eff, fx["destination_airport"]).alias("destination_airport"),
        F.when(eff, F.col("code_share")).alias("code_share"),
        F.when(eff, F.col("stops")).alias("stops"),
        F.when(eff, F.col("equipment")).alias("equipment"),
        F.when(eff, fx["departure_time"]).alias("departure_time"),
        F.when(eff, fx["created_at"]).alias("created_at"),
        F.when(eff, F.col(clock)).alias("updated_at"),
        F.when(eff, fx["created_by"]).alias("created_by"),
        F.when(eff, F.lit(user)).alias("updated_by"),
    ]


def _classify_single_pass(stored: DataFrame, changes: DataFrame, order: list[str], clock: str,
                          user: str) -> DataFrame:
    """:func:`classify_changes` for inputs that fit one bucket: join, then one
    window per id; the join and the window share one partitioning by id."""
    w = Window.partitionBy("id").orderBy(*order)
    rows = (changes.join(stored_state(stored), "id", "left")
            .withColumn("_m", F.struct(*MUTABLE_FIELDS))
            .withColumn("_prev", F.lag("_m").over(w))
            .withColumn("_origin", F.first(F.struct(*IDENTITY_FIELDS, F.col(clock).alias("clock"))).over(
                w.rowsBetween(_UNBOUNDED, 0))))
    st = F.col("_stored")
    stored_m = F.struct(*[st[f].alias(f) for f in MUTABLE_FIELDS])
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev")).when(st.isNotNull(), stored_m)
    change = (F.when(prev.isNull(), F.lit(INSERT))
              .when(~same_values(F.col("_m"), prev, MUTABLE_FIELDS), F.lit(UPDATE))
              .otherwise(F.lit(NONE)))
    rows = rows.withColumn("change", change)
    updates = F.sum((F.col("change") == UPDATE).cast("long")).over(w.rowsBetween(_UNBOUNDED, 0))
    origin_c = F.col("_origin")
    fixed = F.struct(
        *[F.when(st.isNotNull(), st[f]).otherwise(origin_c[f]).alias(f) for f in IDENTITY_FIELDS],
        F.when(st.isNotNull(), st["created_at"]).otherwise(origin_c["clock"]).alias("created_at"),
        F.when(st.isNotNull(), st["created_by"]).otherwise(F.lit(user)).alias("created_by"))
    rows = (rows.withColumn("stored_version", st["version"])
            .withColumn("version", (F.coalesce(F.col("stored_version"), F.lit(0)) + updates).cast("long"))
            .withColumn("_fixed", fixed))
    return rows.select("id", *order, F.col(clock).alias("clock"), BUCKET, "change", "stored_version",
                       *_after_image(clock, user), "version")


def effective(events: DataFrame) -> DataFrame:
    return events.where(F.col("change") != NONE)


def revtype_of(change: Column) -> Column:
    return F.when(change == INSERT, F.lit(REVTYPE_INSERT)).otherwise(F.lit(REVTYPE_UPDATE)).cast("short")


def number_transactions(events: DataFrame, order: list[str], first_rev: Column | int,
                        one_change_per_transaction: bool) -> DataFrame:
    """Effective changes with ``rev``: transactions (distinct ``order`` values)
    that changed something are numbered from ``first_rev`` in order; all
    changes of one transaction share its number."""
    eff = effective(events)
    if one_change_per_transaction:
        return number_in_order(eff, order, first_rev, "rev")
    txns = eff.groupBy(*order).agg(F.min(BUCKET).alias(BUCKET))
    revs = number_in_order(txns, order, first_rev, "rev").select(*order, "rev")
    return eff.join(revs, order)


def history_rows(numbered: DataFrame) -> DataFrame:
    """Audit rows: one full after-image per effective change, with its revision."""
    return numbered.select("id", "rev", revtype_of(F.col("change")).alias("revtype"),
                           *[c for c in HISTORY_COLUMNS if c not in ("id", "rev", "revtype")])


def revision_rows(numbered: DataFrame, user: str = DEFAULT_USER) -> DataFrame:
    """Revision log rows: one per revision, timed by the latest clock of its
    changes (read as UTC, epoch milliseconds)."""
    return (numbered.groupBy("rev").agg(F.max("clock").alias("_t"))
            .select("rev", epoch_millis(F.col("_t")).alias("revtstmp"), F.lit(user).alias("username")))


def final_table(stored: DataFrame, events: DataFrame, order: list[str],
                fields: list[str] = STORED_FIELDS) -> DataFrame:
    """The table after all changes: each changed id takes the after-image of
    its last effective change; every other stored row stays as it was.
    ``events`` may lack columns that are not among ``fields``."""
    image = F.struct(*fields)
    latest = (effective(events).groupBy("id")
              .agg(F.max_by(image, F.struct(*order)).alias("_img")))
    joined = stored_state(stored).join(latest, "id", "full_outer")
    img, st = F.col("_img"), F.col("_stored")
    return joined.select("id", *[F.when(img.isNotNull(), img[c]).otherwise(st[c]).alias(c) for c in fields])


def apply_history(stored: DataFrame, history: DataFrame) -> DataFrame:
    """The table after appended history rows (inserts and updates): each id
    takes the after-image of its highest revision; other rows stay."""
    image = F.struct(*STORED_FIELDS)
    latest = history.groupBy("id").agg(F.max_by(image, F.col("rev")).alias("_img"))
    joined = stored_state(stored).join(latest, "id", "full_outer")
    img, st = F.col("_img"), F.col("_stored")
    return joined.select("id", *[F.when(img.isNotNull(), img[c]).otherwise(st[c]).alias(c) for c in STORED_FIELDS])


def version_report(events: DataFrame) -> DataFrame:
    """Per touched id: stored version, effective updates, no-ops, final version."""
    return events.groupBy("id").agg(
        F.first("stored_version", ignorenulls=True).alias("stored_version"),
        F.count_if(F.col("change") == UPDATE).cast("long").alias("updates"),
        F.count_if(F.col("change") == NONE).cast("long").alias("noops"),
        F.max("version").alias("version"))
