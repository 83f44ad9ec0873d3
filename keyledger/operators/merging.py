"""Merging rows into the route table under one revision.

Both merges give every id that is or was in the table, with its row afterwards
and ``revtype``, the kind of change that leads there; null if there is none.
:func:`keyledger.operators.restore.restored_table` and ``restore_history`` turn
that into the new table and its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.identity import hash_id, slot_key_text
from keyledger.functions.timeslot import default_departure, epoch_micros, floor_slot
from keyledger.operators.ordering import same_values
from keyledger.schemas import MUTABLE_FIELDS, REVTYPE_DELETE, REVTYPE_INSERT, REVTYPE_UPDATE, TABLE_COLUMNS

VALUES = [c for c in TABLE_COLUMNS if c != "id"]


def _merged(rows: DataFrame, revtype: Column) -> DataFrame:
    """``rows`` holds ``id``, the present row ``_now`` and the one to merge, ``_to``."""
    rows = rows.withColumn("revtype", revtype.cast("short"))
    now, to = F.col("_now"), F.col("_to")
    inserted, updated = F.col("revtype") == REVTYPE_INSERT, F.col("revtype") == REVTYPE_UPDATE
    taken = [*MUTABLE_FIELDS, "updated_at", "updated_by"]
    after = {c: F.when(inserted | updated if c in taken else inserted, to[c]).otherwise(now[c]) for c in VALUES}
    after["version"] = F.when(inserted, 0).when(updated, now["version"] + 1).otherwise(now["version"]).cast("long")
    return rows.select("id", "revtype", *[after[c].alias(c) for c in VALUES])


def take_over_states(stored: DataFrame, states: DataFrame) -> DataFrame:
    """The last states of a service (``deleted`` or live) merged into the table.

    The service is right about which routes exist and about their mutable
    fields; identity columns and creation stamps stay as stored.  Routes that
    the service never had stay.
    """
    states = states.withColumn("stops", F.coalesce("stops", F.lit(0)))
    rows = (stored.select("id", F.struct(*VALUES).alias("_now"))
            .join(states.select("id", "deleted", F.struct(*VALUES).alias("_to")), "id", "full_outer")
            .where("_now is not null or not deleted"))
    now, to = F.col("_now"), F.col("_to")
    return _merged(rows, F.when(F.col("deleted"), REVTYPE_DELETE).when(now.isNull(), REVTYPE_INSERT)
                   .when(to.isNotNull() & ~same_values(now, to, MUTABLE_FIELDS), REVTYPE_UPDATE))


def move_to_slots(stored: DataFrame) -> DataFrame:
    """Routes outside their quarter-hour slot moved to it, under the id that
    belongs to it; a missing time becomes 06:00 of the day of creation.

    Of rows that move to one id the last updated counts (ties: the lowest old
    id).  Where a row has that id already, the newer of the two decides the
    mutable fields.  An id that a row leaves and another takes is an insert.
    """
    due = floor_slot(default_departure(F.col("departure_time"), F.to_date("created_at")))
    rows = stored.withColumn("_due", due).withColumn("_stays", F.col("departure_time").eqNullSafe(F.col("_due")))
    new_id = hash_id(slot_key_text(F.col("airline"), F.col("source_airport"), F.col("destination_airport"), F.col("_due")))
    image = F.struct(*[F.col("_due").alias(c) if c == "departure_time" else F.col(c) for c in VALUES])
    moved = (rows.where("not _stays").groupBy(new_id.alias("_new_id"))
             .agg(F.min_by(image, F.struct(-epoch_micros(F.col("updated_at")), "id")).alias("_to"))
             .withColumnRenamed("_new_id", "id"))
    rows = rows.select("id", "_stays", F.struct(*VALUES).alias("_now")).join(moved, "id", "full_outer")
    now, to, stays = F.col("_now"), F.col("_to"), F.coalesce("_stays", F.lit(False))
    newer = (to["updated_at"] > now["updated_at"]) & ~same_values(now, to, MUTABLE_FIELDS)
    return _merged(rows, F.when(~stays & to.isNull(), REVTYPE_DELETE).when(~stays, REVTYPE_INSERT)
                   .when(to.isNotNull() & newer, REVTYPE_UPDATE))
