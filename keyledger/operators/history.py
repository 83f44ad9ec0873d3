"""Reading the audit history: by id, by revision, as of a time, and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.timeslot import from_epoch_millis
from keyledger.schemas import HISTORY_COLUMNS, REVTYPE_DELETE, REVTYPE_UPDATE, TABLE_COLUMNS


def with_revisions(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every history row with its revision's time and author (null when the
    revision is missing) and ``changed_at``, the time as a UTC timestamp."""
    rev = revisions.select("rev", "revtstmp", "username").dropDuplicates(["rev"])
    return (history.join(rev, "rev", "left")
            .select(*HISTORY_COLUMNS, "revtstmp", "username",
                    from_epoch_millis(F.col("revtstmp")).alias("changed_at")))


def history_of(history: DataFrame, revisions: DataFrame, route_id: Column) -> DataFrame:
    """One route's history rows with revision time and author; ``rev``
    ascending is the change order."""
    rows = history.where(F.col("id") == route_id)
    rev = revisions.select("rev", "revtstmp", "username").dropDuplicates(["rev"])
    return rows.join(rev, "rev", "left").select(*HISTORY_COLUMNS, "revtstmp", "username")


def as_of(history: DataFrame, revisions: DataFrame, millis: Column) -> DataFrame:
    """The table as it stood at ``millis`` (epoch ms, UTC), from history alone:
    per id the highest revision committed by then, unless it is a delete.  A row
    of unknown (null) type is no delete."""
    committed = revisions.where(F.col("revtstmp") <= millis).select("rev").dropDuplicates(["rev"])
    return _last_images(history.join(committed, "rev", "left_semi"))


def as_of_revision(history: DataFrame, rev: Column) -> DataFrame:
    """The table as revision ``rev`` left it; otherwise like :func:`as_of`."""
    return _last_images(history.where(F.col("rev") <= rev))


def _last_images(history: DataFrame) -> DataFrame:
    image = F.struct(*[c for c in HISTORY_COLUMNS if c != "id"])
    latest = history.groupBy("id").agg(F.max_by(image, F.col("rev")).alias("_h")).select("id", "_h.*")
    return (latest.where(~F.col("revtype").eqNullSafe(F.lit(REVTYPE_DELETE)))
            .select(*TABLE_COLUMNS, F.col("rev").alias("as_of_rev")))


def most_updated(history: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` ids with the most update rows, most first, ties by id.
    The per-id counts aggregate map-side; only their top rows reach one task."""
    counts = (history.where(F.col("revtype") == REVTYPE_UPDATE)
              .groupBy("id").agg(F.count(F.lit(1)).alias("updates")))
    ranked = counts.orderBy(F.col("updates").desc(), F.col("id").asc()).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("updates").desc(), F.col("id").asc())).cast("int").alias("rank"),
        "id", F.col("updates").cast("long").alias("updates"))


def changes_per_day(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per UTC day of the revision and change type: rows, distinct ids and
    distinct revisions.  History rows without a revision are left out."""
    rev = revisions.select("rev", "revtstmp").dropDuplicates(["rev"])
    rows = history.join(rev, "rev").withColumn(
        "change_date", F.to_date(from_epoch_millis(F.col("revtstmp"))))
    return rows.groupBy("change_date", "revtype").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("id").alias("routes"),
        F.countDistinct("rev").alias("revisions"))


def changes_by_user(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per revision author (null is its own group): revisions, history rows
    under them, and the first and last revision time."""
    per_user = revisions.groupBy("username").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("revtstmp").alias("first_change"), F.max("revtstmp").alias("last_change"))
    rows_per_rev = history.groupBy("rev").agg(F.count(F.lit(1)).alias("_rows"))
    changes = (revisions.select("rev", "username").join(rows_per_rev, "rev")
               .groupBy("username").agg(F.sum("_rows").alias("changes")))
    return (per_user.join(changes, per_user["username"].eqNullSafe(changes["username"]), "left")
            .select(per_user["username"], F.col("revisions").cast("long").alias("revisions"),
                    F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes"),
                    "first_change", "last_change"))
