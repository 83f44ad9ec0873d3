"""A standing history: loads of several kinds, each starting from what the last one left.

Every load writes its outputs to a folder of its own.  Written last, one row in
the ledger names the table, the history and the revisions that hold from then
on, and the loads they contain.  A load that stops half-way leaves no row, so
the next one starts from the last whole state, and a load whose name the ledger
holds is not applied again.  The stored history is never rewritten: each load
adds its folder to the list.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.text import upper_root
from keyledger.operators.lists import LIST_ORDER, epoch_micros_ntz, list_changes
from keyledger.operators.ordering import BUCKET, ROWS_PER_BUCKET, plan_buckets
from keyledger.operators.removal import remove_routes
from keyledger.operators.upsert import (classify_changes, final_table, first_rev_after, history_rows,
                                        number_transactions)
from keyledger.plans.load import revisions_of, run_route_load
from keyledger.schemas import HISTORY_COLUMNS, TABLES, TEXT_LIMIT

LEDGER = "number long, loads array<string>, routes string, history array<string>, revisions array<string>"
LIMITED = ["airline", "source_airport", "destination_airport", "code_share", "equipment"]


@dataclass(frozen=True)
class State:
    """What the loads so far have left."""
    number: int
    loads: list[str]
    paths: dict[str, list[str]]
    routes: DataFrame
    history: DataFrame
    revisions: DataFrame


class StandingHistory:
    """The ledger in folder ``root`` and the loads that it lists."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commit(self, number: int, loads: list[str], routes: str, history: list[str], revisions: list[str]) -> None:
        row = self.spark.createDataFrame([(number, loads, routes, history, revisions)], LEDGER)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def begin(self, routes: str, history: str, revisions: str) -> None:
        """Starts from stored tables, unless the ledger already has a state."""
        self.spark.createDataFrame([], LEDGER).write.mode("append").parquet(f"{self.root}/ledger")
        if self._last() is None:
            self._commit(0, [], routes, [history], [revisions])

    def _last(self):
        return self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger").orderBy(F.desc("number")).first()

    def state(self) -> State:
        last = self._last()

        def read(table: str, paths: list[str]) -> DataFrame:
            return self.spark.read.schema(TABLES[table]).parquet(*paths)

        return State(last["number"], last["loads"], {"history": last["history"], "revisions": last["revisions"]},
                     read("route_current", [last["routes"]]), read("route_audit", last["history"]),
                     read("revision_info", last["revisions"]))

    def apply(self, name: str, load: Callable[[State, str], None]) -> bool:
        """Runs ``load(state, folder)``, which writes ``routes``, ``history`` and
        ``revisions`` below ``folder``; does nothing if ``name`` was applied before."""
        before = self.state()
        if name in before.loads:
            return False
        # Half-written outputs of a load that stopped are replaced.
        out = f"{self.root}/loads/{before.number + 1}-{name}"
        load(before, out)
        self._commit(before.number + 1, [*before.loads, name], f"{out}/routes",
                     [*before.paths["history"], f"{out}/history"], [*before.paths["revisions"], f"{out}/revisions"])
        return True


def load_feed(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> Callable[[State, str], None]:
    """Feed records in arrival order; rejected and over-long ones go to ``quarantine`` with the reason."""
    def load(state: State, out: str) -> None:
        run_route_load(feed.sparkSession, feed, state.routes, state.revisions, out, rows_per_bucket=rows_per_bucket,
                       text_limit=TEXT_LIMIT)
    return load


def over_long_lists(batches: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """One row per list that the table can't take: ``batch_id`` and the ``fields`` at fault."""
    values = {c: upper_root(F.col(c)) if c.endswith("airport") else F.col(c) for c in LIMITED}
    fault = F.array(*[F.when(F.length(v) > limit, F.lit(c)) for c, v in values.items()])
    return (batches.select("batch_id", F.explode(fault).alias("field")).where("field is not null")
            .groupBy("batch_id").agg(F.array_sort(F.collect_set("field")).alias("fields")))


def load_lists(batches: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> Callable[[State, str], None]:
    """Submitted lists, one transaction each.  A list with an over-long value
    fails whole: all its rows go to ``quarantine`` with the fields at fault."""
    def load(state: State, out: str) -> None:
        spark = batches.sparkSession
        over_long_lists(batches).write.mode("overwrite").parquet(f"{out}/failed")
        failed = spark.read.parquet(f"{out}/failed")
        batches.join(failed, "batch_id").write.mode("overwrite").parquet(f"{out}/quarantine")
        changes = list_changes(batches.join(failed, "batch_id", "left_anti")).withColumn(
            "_order_value", epoch_micros_ntz("submitted_at"))
        changes.write.mode("overwrite").parquet(f"{out}/changes")
        changes = spark.read.parquet(f"{out}/changes")
        spec = plan_buckets(changes, "_order_value", rows_per_bucket)
        changes = changes.withColumn(BUCKET, spec.column(F.col("_order_value")))
        classify_changes(state.routes, changes, LIST_ORDER, "submitted_at", single_bucket=spec.single) \
            .write.mode("overwrite").parquet(f"{out}/events")
        events = spark.read.parquet(f"{out}/events")
        history_rows(number_transactions(events, LIST_ORDER, first_rev_after(state.revisions), False)) \
            .write.mode("overwrite").parquet(f"{out}/history")
        revisions_of(spark.read.parquet(f"{out}/history")).write.mode("overwrite").parquet(f"{out}/revisions")
        final_table(state.routes, events, LIST_ORDER).write.mode("overwrite").parquet(f"{out}/routes")
    return load


def load_removals(requests: DataFrame) -> Callable[[State, str], None]:
    """Removal requests; those that matched nothing go to ``unmatched`` with the reason."""
    def load(state: State, out: str) -> None:
        removed = remove_routes(state.routes, requests, first_rev_after(state.revisions), plan_buckets(requests, "request_id"))
        removed.history.write.mode("overwrite").parquet(f"{out}/deletions")
        deletions = requests.sparkSession.read.parquet(f"{out}/deletions")
        deletions.select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{out}/history")
        deletions.select("rev", "revtstmp", "username").write.mode("overwrite").parquet(f"{out}/revisions")
        removed.unmatched.write.mode("overwrite").parquet(f"{out}/unmatched")
        removed.table.write.mode("overwrite").parquet(f"{out}/routes")
    return load
