"""Deleting routes on request, with delete records in the history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.timeslot import epoch_millis
from keyledger.operators.ordering import BUCKET, BucketSpec, number_in_order
from keyledger.schemas import HISTORY, REVTYPE_DELETE, TABLE_COLUMNS

DEFAULT_USER = "system"


@dataclass
class Removal:
    table: DataFrame       # the table afterwards
    history: DataFrame     # one delete row per removed id, with revtstmp and username
    revisions: DataFrame   # one revision per effective request
    unmatched: DataFrame   # requests that deleted nothing, with the reason


def remove_routes(stored: DataFrame, requests: DataFrame, first_rev: Column | int, spec: BucketSpec,
                  user: str = DEFAULT_USER) -> Removal:
    """Apply delete requests in ``request_id`` order.  A request deletes the row
    whose id equals its ``route_id`` exactly; a null, unknown or already deleted
    id does nothing.  Each request that deleted a row gets the next revision."""
    ids = stored.select("id")
    matched = requests.join(ids, requests["route_id"] == ids["id"]).select(
        "id", "request_id", "requested_at")
    # The first matching request deletes the row; later ones find it gone.
    first = (matched.groupBy("id")
             .agg(F.min_by(F.struct("request_id", "requested_at"), F.col("request_id")).alias("_r"))
             .select("id", "_r.request_id", "_r.requested_at"))
    numbered = number_in_order(first.withColumn(BUCKET, spec.column(F.col("request_id"))),
                               ["request_id"], first_rev, "rev")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY.fields
             if f.name not in ("id", "rev", "revtype")]
    history = numbered.select(
        "id", "rev", F.lit(REVTYPE_DELETE).cast("short").alias("revtype"), *nulls,
        epoch_millis(F.col("requested_at")).alias("revtstmp"), F.lit(user).alias("username"))
    revisions = history.select("rev", "revtstmp", "username")
    table = stored.join(first.select("id"), "id", "left_anti").select(*TABLE_COLUMNS)
    effective = first.select("request_id")
    reason = (F.when(F.col("route_id").isNull(), F.lit("null_id"))
              .when(F.col("_known").isNull(), F.lit("unknown_id"))
              .otherwise(F.lit("already_deleted")))
    known = ids.select(F.col("id").alias("_known"))
    unmatched = (requests.join(effective, "request_id", "left_anti")
                 .join(known, F.col("route_id") == F.col("_known"), "left")
                 .select("request_id", "route_id", "requested_at", "requested_by", reason.alias("reason")))
    return Removal(table, history, revisions, unmatched)
