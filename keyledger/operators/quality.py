"""Data-quality checks on the feed and on the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.schemas import (ID_LENGTH, REVTYPE_DELETE, TABLE_COLUMNS, TEXT_LIMIT, USER_LIMIT)

TEXT_COLUMNS = ["airline", "source_airport", "destination_airport", "code_share", "equipment"]
USER_COLUMNS = ["created_by", "updated_by"]


def _violations(df: DataFrame, table: str, row_key: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row_key, rule) broken by some row of ``df``."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (df.select(row_key.alias("row_key"), F.explode(flags).alias("rule"))
            .where(F.col("rule").isNotNull())
            .select(F.lit(table).alias("table_name"), "row_key", "rule"))


def _too_long(columns: list[str], limit: int) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | (F.length(F.col(c)) > limit)
    return cond


def _any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def _duplicates(df: DataFrame, table: str, keys: list[str], row_key: Column) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(F.lit(table).alias("table_name"), row_key.alias("row_key"), F.lit("duplicate_key").alias("rule")))


def constraint_violations(current: DataFrame, history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Rows breaking the table rules: id length, text limits, required columns,
    unique keys and history rows whose revision is missing."""
    audit_key = F.concat_ws("|", F.coalesce(F.col("id"), F.lit("")), F.coalesce(F.col("rev").cast("string"), F.lit("")))
    rev_key = F.col("rev").cast("string")
    text_rules = lambda: [("too_long", _too_long(TEXT_COLUMNS, TEXT_LIMIT) | _too_long(USER_COLUMNS, USER_LIMIT))]
    parts = [
        _violations(current, "route_current", F.col("id"),
                    [("id_length", F.length("id") != ID_LENGTH), *text_rules(),
                     ("required_null", _any_null(["id", "stops", "created_at", "updated_at", "version"]))]),
        _violations(history, "route_audit", audit_key,
                    [("id_length", F.length("id") != ID_LENGTH), *text_rules(),
                     ("required_null", _any_null(["id", "rev"]))]),
        _violations(revisions, "revision_info", rev_key,
                    [("too_long", F.length("username") > USER_LIMIT), ("required_null", F.col("rev").isNull())]),
        _duplicates(current.where(F.col("id").isNotNull()), "route_current", ["id"], F.col("id")),
        _duplicates(history.where(F.col("id").isNotNull() & F.col("rev").isNotNull()), "route_audit", ["id", "rev"], audit_key),
        _duplicates(revisions.where(F.col("rev").isNotNull()), "revision_info", ["rev"], rev_key),
        (history.where(F.col("rev").isNotNull())
         .join(revisions.select("rev"), "rev", "left_anti")
         .select(F.lit("route_audit").alias("table_name"), audit_key.alias("row_key"),
                 F.lit("missing_revision").alias("rule"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def history_mismatches(current: DataFrame, history: DataFrame) -> DataFrame:
    """Ids where the table and the latest history row disagree: missing on
    either side, deleted but present, or different route values."""
    compared = [c for c in TABLE_COLUMNS if c not in ("id", "version")]
    latest = (history.groupBy("id")
              .agg(F.max_by(F.struct("revtype", *compared), F.col("rev")).alias("_h")))
    cur = current.select("id", F.struct(*compared).alias("_c"))
    j = cur.join(latest, "id", "full_outer")
    h, c = F.col("_h"), F.col("_c")
    same = F.lit(True)
    for col in compared:
        same = same & h[col].eqNullSafe(c[col])
    issue = (F.when(c.isNotNull() & h.isNull(), F.lit("missing_in_history"))
             .when(c.isNotNull() & (h["revtype"] == REVTYPE_DELETE), F.lit("deleted_but_present"))
             .when(c.isNull() & h.isNotNull() & (h["revtype"] != REVTYPE_DELETE), F.lit("missing_in_table"))
             .when(c.isNotNull() & h.isNotNull() & ~same, F.lit("values_differ")))
    return j.select("id", issue.alias("issue")).where(F.col("issue").isNotNull())


def partition_offset_gaps(raw: DataFrame) -> DataFrame:
    """Per source partition: offset range, distinct offsets, offsets missing
    from the range and rows delivered more than once."""
    offsets = (raw.groupBy("topic_partition", "source_offset").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("topic_partition").agg(
                   F.min("source_offset").alias("min_offset"), F.max("source_offset").alias("max_offset"),
                   F.count("source_offset").alias("distinct_offsets"), F.sum("_n").alias("_rows")))
    seqs = (raw.groupBy("topic_partition", "seq").agg(F.lit(1).alias("_one"))
            .groupBy("topic_partition").agg(F.count(F.lit(1)).alias("_seqs")))
    return offsets.join(seqs, "topic_partition").select(
        "topic_partition", "min_offset", "max_offset", F.col("distinct_offsets").cast("long").alias("distinct_offsets"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).cast("long").alias("missing_offsets"),
        (F.col("_rows") - F.col("_seqs")).cast("long").alias("replayed_rows"))


def replayed_records(raw: DataFrame) -> DataFrame:
    """Seqs delivered in more than one row, with the number of copies."""
    return (raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("seq", F.col("copies").cast("long").alias("copies")))


def producer_retries(records: DataFrame) -> DataFrame:
    """Records repeating the (key, value) of an earlier seq, with the first seq
    of that (key, value).  A null key equals only a null key.

    The first seq per (key, value) is an aggregate (combined map-side); the
    join back is skew-handled by adaptive execution when one payload repeats
    very often."""
    rows = records.where(F.col("value").isNotNull()).select("seq", "key", "value")
    first = rows.groupBy("key", "value").agg(F.min("seq").alias("first_seq"))
    f = first.select(F.col("key").alias("_k"), F.col("value").alias("_v"), "first_seq")
    j = rows.join(f, rows["key"].eqNullSafe(f["_k"]) & (rows["value"] == f["_v"]))
    return j.where(F.col("seq") > F.col("first_seq")).select("seq", "first_seq")


def late_updates(rows_with_slot: DataFrame) -> DataFrame:
    """Records with a sent (not defaulted) time whose slot had already passed
    on arrival, with whole minutes late (rounded down)."""
    late = rows_with_slot.where(~F.col("defaulted") & (F.col("departure_time") < F.col("ingest_ts")))
    minutes = F.timestamp_diff("MINUTE", F.col("departure_time"), F.col("ingest_ts")).cast("long")
    return late.select("seq", "id", "departure_time", "ingest_ts", minutes.alias("minutes_late"))
