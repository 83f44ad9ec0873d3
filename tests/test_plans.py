"""Physical-plan properties that matter at scale."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keyledger.operators.ordering import plan_buckets
from keyledger.operators.upsert import (classify_by_id, classify_changes, first_rev_after, number_transactions,
                                        version_report)
from keyledger.plans import route_jobs as J
from keyledger.plans.load import changes_from, one_change_revisions, topic_records
from keyledger.plans.history_jobs import route_timeline
from keyledger.plans.repair_jobs import sender_conflicts, undated_route_matches
from keyledger.sources import tables
from keyledger.sources.feed import read_feed_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_push_filters_to_the_scan(spark):
    root = data_dir("sf0.001")
    p = plan(J.lookup_routes_by_airline(spark, root, "J5"))
    assert "PushedFilters: [IsNotNull(airline), EqualTo(airline,J5)]" in p
    p = plan(J.route_history_of_id(spark, root, "abc"))
    assert "EqualTo(id,abc)" in p


def test_history_scan_reads_only_needed_columns(spark):
    p = plan(J.most_changed_routes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,revtype:smallint>" in p


def _bucketed_events(spark, root):
    valid = J._keyed(spark, root)
    spec = plan_buckets(read_feed_raw(spark, root), "seq", rows_per_bucket=64)
    assert not spec.single
    return classify_changes(tables.route_current(spark, root), changes_from(valid, spec), ["seq"], "ingest_ts")


def test_bucketed_classification_has_no_single_partition_stage(spark):
    p = plan(_bucketed_events(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in p
    assert "hashpartitioning(id#" in p and "_bucket" in p


def test_revision_numbering_gathers_only_bucket_counts(spark):
    root = data_dir("sf0.001")
    events = _bucketed_events(spark, root)
    numbered = number_transactions(events, ["seq"], first_rev_after(tables.revision_info(spark, root)), True)
    lines = plan(numbered).split("\n")
    gathered = [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # Only aggregates are gathered into one task: the per-bucket counts (one row
    # per bucket, then broadcast) and the highest stored revision (one row).
    assert len(gathered) == 2
    assert all("HashAggregate" in line for line in gathered)
    assert any("keys=[_bucket" in line for line in gathered)


def test_suppression_runs_per_id_and_bucket(spark):
    root = data_dir("sf0.001")
    p = plan(J.suppress_duplicate_changes(spark, root, rows_per_bucket=64))
    assert "SinglePartition" not in p


@pytest.mark.parametrize("job", [
    J.detect_effective_changes, J.daily_batch_history, J.suppress_duplicate_changes, sender_conflicts,
    lambda spark, root, rows_per_bucket: version_report(J._events(spark, root, rows_per_bucket))])
def test_bucketed_work_reads_written_changes(spark, job):
    """Behind the parser the planner takes a large feed for a small one, and broadcasts it."""
    p = plan(job(spark, data_dir("sf0.001"), rows_per_bucket=64))
    assert "from_json" not in p and "Scan ExistingRDD" not in p


def test_undated_matches_parse_the_feed_once(spark):
    assert "from_json" not in plan(undated_route_matches(spark, data_dir("sf0.001")))


def test_output_topic_is_ordered_from_written_changes(spark, monkeypatch):
    """Laying records out in ranges reads them twice."""
    read, topic_records = [], J.topic_records
    monkeypatch.setattr(J, "topic_records", lambda changes: read.append(plan(changes)) or topic_records(changes))
    J.route_output_topic(spark, data_dir("sf0.001"))
    assert len(read) == 1 and "from_json" not in read[0]


def test_payloads_in_enough_splits_are_not_shuffled(spark, tmp_path):
    splits = 4 * spark.sparkContext.defaultParallelism
    read_feed_raw(spark, data_dir("sf0.001")).repartition(splits).write.parquet(f"{tmp_path}/route_feed.parquet")
    assert "Exchange" not in plan(J._keyed_with_copies(spark, str(tmp_path)))


def test_timeline_joins_no_missing_revision(spark):
    """By the revision that ends a state, all states that still hold would meet in one task."""
    joins = [line for line in plan(route_timeline(spark, data_dir("sf0.001"))).split("\n") if "Join" in line]
    assert joins and not any("valid_to_rev" in line for line in joins)


def test_transactions_are_not_joined_back_to_their_changes(spark):
    joins = [line for line in plan(J.table_sink_transactions(spark, data_dir("sf0.001"))).split("\n") if "Join" in line]
    assert joins and not any("[seq#" in line for line in joins)


def test_audit_stamps_write_no_routes(spark, monkeypatch):
    written, cut_lineage = [], J.cut_lineage
    monkeypatch.setattr(J, "cut_lineage", lambda df, *name: written.append(df.columns) or cut_lineage(df, *name))
    J.audit_stamps(spark, data_dir("sf0.001"))
    assert written == [["id", "seq", "change", "created_at", "created_by", "updated_at", "updated_by"]]


def test_a_small_load_is_numbered_by_several_tasks(spark):
    """All rows of a bucket are numbered in one task."""
    events = spark.read.parquet(J.feed_load(spark, data_dir("sf0.001")).events)
    assert events.select("_bucket").distinct().count() > 8


def _changes(spark):
    """50 changes of route a, which alternates between two values, and 5 each of b, c and d."""
    rows = spark.range(65).selectExpr(
        "if(id < 50, 'a', substr('bcd', cast(id % 3 as int) + 1, 1)) as id", "id as seq", "timestamp_ntz'2025-01-01' as ingest_ts",
        "'XX' as airline", "'AAA' as source_airport", "'BBB' as destination_airport", "timestamp_ntz'2025-01-02' as departure_time",
        "cast(null as string) as code_share", "cast(id div 3 % 2 as int) as stops", "'737' as equipment", "id div 7 as _bucket")
    return rows.unionByName(rows.where("seq % 10 = 0"))


@pytest.mark.parametrize("rows_per_task, split", [(1000, False), (20, True)])
def test_only_routes_with_many_changes_are_split_by_range(spark, rows_per_task, split):
    changes, stored = _changes(spark), tables.route_current(spark, data_dir("sf0.001"))
    events = classify_by_id(stored, changes, ["seq"], "ingest_ts", False, rows_per_task=rows_per_task)
    assert any("hashpartitioning(id#" in line and "_bucket#" in line.split("hashpartitioning")[1].split(")")[0]
               for line in plan(events).split("\n") if "Exchange" in line) == split
    expected = classify_changes(stored, changes, ["seq"], "ingest_ts", single_bucket=True, with_copies=True)
    assert sorted(map(str, events.collect())) == sorted(map(str, expected.collect())) and events.count() == 65


def test_revisions_of_single_changes_are_not_grouped(spark):
    history = spark.sql("select 7L as rev, timestamp_ntz'1970-01-01 00:00:01.5' as updated_at")
    revisions = one_change_revisions(history)
    assert "Exchange" not in plan(revisions)
    assert [tuple(r) for r in revisions.collect()] == [(7, 1500, "system")]


def test_topic_drops_copies_without_aggregating_routes(spark):
    topic = topic_records(_changes(spark))
    assert "SortAggregate" not in plan(topic)
    assert sorted(r["seq"] for r in topic.collect()) == list(range(65))


def test_daily_load_shuffles_no_payloads(spark, tmp_path, monkeypatch):
    splits = 4 * spark.sparkContext.defaultParallelism
    read_feed_raw(spark, data_dir("sf0.001")).repartition(splits).write.parquet(f"{tmp_path}/route_feed.parquet")
    tables.route_current(spark, data_dir("sf0.001")).write.parquet(f"{tmp_path}/route_current.parquet")
    written, cut_lineage = [], J.cut_lineage
    monkeypatch.setattr(J, "cut_lineage", lambda df, *name: written.append(plan(df)) or cut_lineage(df, *name))
    J._daily(spark, str(tmp_path))
    assert len(written) == 1 and written[0].count("Exchange") == 1
