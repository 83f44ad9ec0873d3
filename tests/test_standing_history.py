"""Loads onto one standing history: its laws on whole tables, and quarantined
rows on small ones made up for the test."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import feed, write_tables
from keyledger.plans.history_jobs import run_standing_loads
from keyledger.plans.standing import StandingHistory
from keyledger.schemas import TABLE_COLUMNS
from keyledger.sources import tables


def loaded(spark, root):
    return run_standing_loads(StandingHistory(spark, tempfile.mkdtemp(prefix="keyledger-standing-")), root)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_laws_of_the_standing_history(spark, scale):
    root = data_dir(scale)
    standing = loaded(spark, root)
    state = standing.state()
    history = state.history.cache()
    stored, first = tables.route_audit(spark, root), tables.revision_info(spark, root).agg(F.max("rev")).first()[0]
    assert history.select("id", "rev").distinct().count() == history.count()
    assert stored.exceptAll(history).isEmpty()
    added = history.where(F.col("rev") > first)
    assert added.count() == history.count() - stored.count() > 0
    revisions = sorted(r.rev for r in added.select("rev").distinct().collect())
    assert revisions == list(range(first + 1, first + 1 + len(revisions)))
    assert sorted(r.rev for r in state.revisions.where(F.col("rev") > first).collect()) == revisions
    last = added.groupBy("id").agg(F.max_by(F.struct("revtype", *TABLE_COLUMNS[1:]), "rev").alias("l")).select("id", "l.*")
    alive = last.where("revtype <> 2").select(*TABLE_COLUMNS)
    assert alive.exceptAll(state.routes.select(*TABLE_COLUMNS)).isEmpty()
    assert state.routes.join(last.where("revtype = 2"), "id", "left_semi").isEmpty()

    again = run_standing_loads(standing, root).state()
    assert (again.number, again.loads, again.history.count()) == (3, ["feed", "lists", "removals"], history.count())


def test_over_long_records_and_lists_change_nothing(spark):
    flight = {"airline": "BA", "sourceAirport": "LHR", "destinationAirport": "JFK", "departureTime": "2024-06-01 10:00"}
    payloads = [json.dumps(flight | {"equipment": e}) for e in ("738", "x" * 256, "x" * 255)]
    payloads.append(json.dumps(flight | {"sourceAirport": "ß" * 128, "codeShare": "y" * 300}))
    sent = dt.datetime(2025, 4, 1)
    item = lambda batch, position, equipment: (batch, position, sent, "ann", "BA", "LHR", "CDG", None, 1, equipment, sent)
    root = write_tables(spark, feed(payloads), batch_rows=[item(1, 0, "320"), item(1, 1, "z" * 256), item(2, 0, "321")],
                        removal_rows=[(1, "unknown", sent, "ann", None)])
    standing = loaded(spark, root)
    rows = standing.state().history.orderBy("rev").select("rev", "revtype", F.length("equipment"), "version").collect()
    assert [tuple(r) for r in rows] == [(1, 0, 3, 0), (2, 1, 255, 1), (3, 0, 3, 0)]
    kept = spark.read.parquet(f"{standing.root}/loads/1-feed/quarantine").orderBy("seq").collect()
    assert [(r.seq, r.reject_reason) for r in kept] == [(2, "over_long:equipment"), (4, "over_long:source_airport,code_share")]
    kept = spark.read.parquet(f"{standing.root}/loads/2-lists/quarantine").orderBy("position").collect()
    assert [(r.batch_id, r.position, r.fields) for r in kept] == [(1, 0, ["equipment"]), (1, 1, ["equipment"])]


def test_a_load_that_stopped_half_way_is_done_again(spark):
    root = write_tables(spark, feed(['{"airline":"BA"}']))
    standing = StandingHistory(spark, tempfile.mkdtemp(prefix="keyledger-standing-"))
    standing.begin(*[tables.table_path(root, name) for name in ("route_current", "route_audit", "revision_info")])

    def stops(state, out):
        state.routes.write.parquet(f"{out}/routes")
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError, match="lost"):
        standing.apply("feed", stops)
    assert standing.state().number == 0
    assert run_standing_loads(standing, root).state().history.count() == 1
