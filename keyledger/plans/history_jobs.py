"""Jobs over the stored history: reports, restoring and compaction.

Each takes a SparkSession and the tables folder, as in :mod:`keyledger.plans.route_jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import compaction, restore, timeline
from keyledger.operators.history import as_of
from keyledger.operators.upsert import DEFAULT_USER
from keyledger.plans.standing import StandingHistory, load_feed, load_lists, load_removals
from keyledger.schemas import HISTORY_COLUMNS, TABLE_COLUMNS
from keyledger.session import new_work_dir
from keyledger.sources import tables
from keyledger.sources.feed import read_feed_raw

#: 15 November 2024, midnight UTC, in epoch milliseconds.
RESTORE_TO = 1_731_628_800_000


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """What every revision changed: each route's values before and after it."""
    return timeline.revision_changes(tables.route_audit(spark, root), tables.revision_info(spark, root))


def route_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every state of every route with the period in which it held."""
    return timeline.validity_periods(tables.route_audit(spark, root), tables.revision_info(spark, root))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Routes whose stored history skips a version or runs backwards, for both histories."""
    found = [timeline.version_gaps(tables.read_table(spark, root, name))
             .select(F.lit(name).alias("history"), "id", "missing_versions", "backward_steps")
             for name in ("route_audit", "snapshot_history")]
    return found[0].unionByName(found[1])


def compacted(spark: SparkSession, root: str) -> str:
    """Writes ``states``, ``routes``, ``history`` and ``report`` of the compaction; returns their folder."""
    snapshots, history = (tables.read_table(spark, root, t) for t in ("route_snapshots", "snapshot_history"))
    out = new_work_dir(spark, "compaction")
    compaction.last_states(snapshots, history).write.parquet(f"{out}/states")
    states = spark.read.parquet(f"{out}/states")
    states.where("not deleted").select(*TABLE_COLUMNS, "batch_id", "removed_rows").write.parquet(f"{out}/routes")
    history.dropDuplicates(["id", "rev"]).write.parquet(f"{out}/history")
    compaction.removed_per_batch(snapshots, states).write.parquet(f"{out}/report")
    return out


def route_state_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The streaming service's snapshots and history folded into one route table."""
    return spark.read.parquet(f"{compacted(spark, root)}/routes")


def state_compaction_report(spark: SparkSession, root: str) -> DataFrame:
    """What the compaction removes from each snapshot, and why."""
    return spark.read.parquet(f"{compacted(spark, root)}/report")


def write_in_one_revision(changes: DataFrame, revisions: DataFrame, name: str, user: str = DEFAULT_USER,
                          now: dt.datetime | None = None) -> str:
    """Writes ``routes``, ``history`` and ``revisions`` for rows with a ``revtype``,
    all under the revision after the last of ``revisions``; returns their folder."""
    spark, now = changes.sparkSession, now or dt.datetime.now(dt.timezone.utc)
    rev = revisions.agg(F.coalesce(F.max("rev"), F.lit(0)) + 1).first()[0]
    out = new_work_dir(spark, name)
    changes.write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    restore.restored_table(changes).write.parquet(f"{out}/routes")
    restore.restore_history(changes, rev).write.parquet(f"{out}/history")
    (spark.read.parquet(f"{out}/history").select("rev").distinct()
     .select("rev", F.lit(int(now.timestamp() * 1000)).alias("revtstmp"), F.lit(user).alias("username"))
     .write.parquet(f"{out}/revisions"))
    return out


def restore_table_to_time(spark: SparkSession, root: str, millis: int = RESTORE_TO, user: str = DEFAULT_USER) -> DataFrame:
    """The route table brought back to a past moment by one audited revision.
    Writes the table, the appended history and its revision; returns the table."""
    stored, history, revisions = (read(spark, root) for read in (tables.route_current, tables.route_audit, tables.revision_info))
    now = dt.datetime.now(dt.timezone.utc)
    changes = restore.restore_changes(stored, as_of(history, revisions, F.lit(millis)), history,
                                      F.lit(now.replace(tzinfo=None)).cast("timestamp_ntz"), user)
    out = write_in_one_revision(changes, revisions, "restore", user, now)
    return spark.read.parquet(f"{out}/routes")


def run_standing_loads(standing: StandingHistory, root: str) -> StandingHistory:
    """The feed, the submitted lists and the removals of a tables folder, one
    after another; what ``standing`` already holds is not applied again."""
    spark = standing.spark
    standing.begin(*[tables.table_path(root, name) for name in ("route_current", "route_audit", "revision_info")])
    standing.apply("feed", load_feed(read_feed_raw(spark, root)))
    standing.apply("lists", load_lists(tables.route_batches(spark, root)))
    standing.apply("removals", load_removals(tables.route_removals(spark, root)))
    return standing


def standing_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole history after all loads onto one table: the stored rows and those that each load added."""
    standing = StandingHistory(spark, new_work_dir(spark, "standing"))
    return run_standing_loads(standing, root).state().history.select(*HISTORY_COLUMNS)
