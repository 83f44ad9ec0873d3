"""Bringing the route table back to an earlier state through audited changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.operators.ordering import same_values
from keyledger.schemas import HISTORY_COLUMNS, IDENTITY_FIELDS, MUTABLE_FIELDS, REVTYPE_DELETE, TABLE_COLUMNS


def restore_changes(stored: DataFrame, target: DataFrame, audited: DataFrame, clock: Column, user: str) -> DataFrame:
    """Every id of ``stored`` or ``target`` with its row after the restore and
    ``revtype``, the kind of change that leads there; null if there is none.

    Mutable fields follow the target, identity and creation stamps stay.  Ids
    that the target lacks are deleted, unless ``audited``, the ids with a
    history, lacks them too: nothing is known of their past.
    """
    values = [c for c in TABLE_COLUMNS if c != "id"]
    wanted = target.withColumn("stops", F.coalesce("stops", F.lit(0))).select("id", F.struct(*values).alias("_to"))
    rows = (stored.select("id", F.struct(*values).alias("_now")).join(wanted, "id", "full_outer")
            .join(audited.select("id").distinct().withColumn("_audited", F.lit(True)), "id", "left"))
    now, to = F.col("_now"), F.col("_to")
    revtype = (F.when(now.isNull(), 0).when(to.isNotNull() & ~same_values(now, to, MUTABLE_FIELDS), 1)
               .when(to.isNull() & F.col("_audited"), REVTYPE_DELETE).cast("short"))
    rows = rows.withColumn("revtype", revtype)
    added, changed = F.col("revtype") == 0, F.col("revtype").isin(0, 1)
    after = {c: F.when(added, to[c]).otherwise(now[c]) for c in IDENTITY_FIELDS}
    after |= {c: F.when(changed, to[c]).otherwise(now[c]) for c in MUTABLE_FIELDS}
    after |= {"created_at": F.when(added, clock).otherwise(now["created_at"]),
              "created_by": F.when(added, F.lit(user)).otherwise(now["created_by"]),
              "updated_at": F.when(changed, clock).otherwise(now["updated_at"]),
              "updated_by": F.when(changed, F.lit(user)).otherwise(now["updated_by"]),
              "version": F.when(added, 0).when(changed, now["version"] + 1).otherwise(now["version"]).cast("long")}
    return rows.select("id", "revtype", *[after[c].alias(c) for c in values])


def restored_table(changes: DataFrame) -> DataFrame:
    return changes.where(~F.col("revtype").eqNullSafe(F.lit(REVTYPE_DELETE))).select(*TABLE_COLUMNS)


def restore_history(changes: DataFrame, rev: int) -> DataFrame:
    """History rows of the restore, all under one revision; deletions hold no values."""
    rows = changes.where("revtype is not null").withColumn("rev", F.lit(rev).cast("long"))
    return rows.select(*[F.col(c) if c in ("id", "rev", "revtype") else F.when(F.col("revtype") != REVTYPE_DELETE, F.col(c)).alias(c)
                         for c in HISTORY_COLUMNS])
