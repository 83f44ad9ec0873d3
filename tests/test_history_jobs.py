"""Laws of the jobs over the stored history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keyledger.operators import restore
from keyledger.operators.history import as_of
from keyledger.plans import history_jobs as H
from keyledger.sources import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_compaction_report_accounts_for_every_row(spark, scale):
    root = data_dir(scale)
    report = H.state_compaction_report(spark, root)
    assert report.where("snapshot_rows <> copies + deleted + kept + replaced").isEmpty()
    totals = report.agg(F.sum("snapshot_rows"), F.sum("replaced")).first()
    removed = H.route_state_compaction(spark, root).agg(F.sum("removed_rows")).first()[0]
    assert tuple(totals) == (tables.read_table(spark, root, "route_snapshots").count(), removed)


def test_restored_table_equals_the_past_one(spark):
    root = data_dir("sf0.001")
    history = tables.route_audit(spark, root)
    then = as_of(history, tables.revision_info(spark, root), F.lit(H.RESTORE_TO))
    got = H.restore_table_to_time(spark, root)
    assert got.count() == got.select("id").distinct().count() > 0
    values = lambda rows: {(r.id, r.code_share, r.stops or 0, r.equipment) for r in rows.collect()}
    assert values(got.join(history, "id", "left_semi")) == values(then)
    again = restore.restore_changes(got, then, history, F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"), "ann")
    assert again.where("revtype is not null").isEmpty()
