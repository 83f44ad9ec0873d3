"""Streaming jobs over the feed cut into micro-batches equal the batch jobs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keyledger.plans import route_jobs as J
from keyledger.schemas import FEED, TABLES
from keyledger.session import new_work_dir
from keyledger.sources import tables
from keyledger.sources.feed import read_feed_raw
from keyledger.streaming import route_stream as S
from keyledger.streaming.forwarding import ChangeForwarder

SLICES = 5


@pytest.fixture(scope="module")
def sliced(spark):
    """The smallest feed as five files in seq order (replayed copies kept)."""
    root = data_dir("sf0.001")
    raw = read_feed_raw(spark, root)
    cuts = raw.approxQuantile("seq", [i / SLICES for i in range(1, SLICES)], 0.0)
    folder = tempfile.mkdtemp(prefix="keyledger-slices-")
    bounds = [None, *cuts, None]
    for i in range(SLICES):
        part = raw
        if bounds[i] is not None:
            part = part.where(F.col("seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("seq") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/slice{i}")
    return root, folder


def source(spark, folder):
    return S.feed_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_latest_per_id(spark, sliced):
    root, folder = sliced
    work = new_work_dir(spark, "t_latest")
    got = S.run_latest_per_id(source(spark, folder), f"{work}/o", f"{work}/c")
    same(got.select(*J.latest_route_per_id(spark, root).columns), J.latest_route_per_id(spark, root))


def test_quarantine_once_per_seq(spark, sliced):
    root, folder = sliced
    work = new_work_dir(spark, "t_quarantine")
    got = S.run_quarantine(source(spark, folder), f"{work}/o", f"{work}/c")
    same(got, J.rejected_route_records(spark, root))


def test_counters(spark, sliced):
    root, folder = sliced
    work = new_work_dir(spark, "t_counters")
    same(S.run_feed_counters(source(spark, folder), f"{work}/o", f"{work}/c"), J.feed_counters(spark, root))


def test_suppress_duplicates(spark, sliced):
    root, folder = sliced
    work = new_work_dir(spark, "t_suppress")
    got = S.run_suppress_duplicates(source(spark, folder), f"{work}/o", f"{work}/c")
    same(got, J.suppress_duplicate_changes(spark, root))


def test_suppression_of_a_micro_batch_in_several_buckets(spark, sliced):
    root, folder = sliced
    out = new_work_dir(spark, "t_buckets")
    for number in range(SLICES):
        ChangeForwarder(out, rows_per_bucket=16).process(spark.read.schema(FEED).parquet(f"{folder}/slice{number}"), number)
    same(spark.read.parquet(f"{out}/forwarded").drop("batch_id"), J.suppress_duplicate_changes(spark, root))


def test_hourly_flush(spark, sliced):
    root, folder = sliced
    work = new_work_dir(spark, "t_hourly")
    got = S.run_hourly_flush(source(spark, folder), f"{work}/o", f"{work}/c")
    same(got, J.changelog_latest_per_hour(spark, root))


@pytest.mark.parametrize("run", [S.run_snapshot_service, S.run_route_service], ids=["snapshot", "state"])
def test_service_equals_batch_load(spark, sliced, run):
    root, folder = sliced
    work = new_work_dir(spark, "t_service")
    service = run(spark, source(spark, folder), tables.route_current(spark, root),
                  tables.revision_info(spark, root), work)
    same(service.table(), J.route_batch_load(spark, root))
    same(service.output("history"), J.route_history_append(spark, root))
    same(service.output("revisions"), J.route_revisions_append(spark, root))
    same(service.output("quarantine"), J.rejected_route_records(spark, root))
    assert service.output("topic").select("seq").distinct().count() == J.route_output_topic(spark, root).count()


def test_topic_as_a_folder_of_parts(spark, tmp_path):
    """A tables folder may hold the feed as a folder of part files."""
    import shutil
    src = data_dir("sf0.001")
    root = str(tmp_path)
    for t in ["route_current", "revision_info"]:
        shutil.copy(f"{src}/{t}.parquet", f"{root}/{t}.parquet")
    read_feed_raw(spark, src).repartition(3).write.parquet(f"{root}/route_feed.parquet")
    same(S.stream_latest_per_id_job(spark, root), J.latest_route_per_id(spark, src))


def test_state_service_resumes_and_skips_replays(spark, tmp_path):
    """Stop after half the feed, deliver that half again plus the rest, resume
    from the checkpoint: the state-store service ends equal to one load."""
    root = data_dir("sf0.001")
    raw = read_feed_raw(spark, root)
    mid = raw.approxQuantile("seq", [0.5], 0.0)[0]
    landing = str(tmp_path / "landing")
    work = new_work_dir(spark, "t_state_resume")
    stored, revs = tables.route_current(spark, root), tables.revision_info(spark, root)
    raw.where(F.col("seq") <= mid).write.parquet(f"{landing}/slice1")
    S.run_route_service(spark, S.feed_stream(spark, f"{landing}/*"), stored, revs, work)
    raw.where(F.col("seq") <= mid).write.parquet(f"{landing}/slice2")
    raw.where(F.col("seq") > mid).write.parquet(f"{landing}/slice3")
    service = S.run_route_service(spark, S.feed_stream(spark, f"{landing}/*"), stored, revs, work)
    same(service.table(), J.route_batch_load(spark, root))
    same(service.output("history"), J.route_history_append(spark, root))
    same(service.output("quarantine"), J.rejected_route_records(spark, root))


def test_a_lagging_partition_loses_nothing(spark, tmp_path):
    """One partition's records arrive only after later ones of the others were
    applied, and are delivered again after a restart."""
    root = data_dir("sf0.001")
    raw = read_feed_raw(spark, root)
    late = F.col("topic_partition") == raw.agg(F.min("topic_partition")).first()[0]
    landing, work = str(tmp_path / "landing"), new_work_dir(spark, "t_lagging")
    stored, revs = tables.route_current(spark, root), tables.revision_info(spark, root)
    raw.where(~late).write.parquet(f"{landing}/slice1")
    S.run_snapshot_service(spark, S.feed_stream(spark, f"{landing}/*"), stored, revs, work)
    raw.where(late).write.parquet(f"{landing}/slice2")
    S.run_snapshot_service(spark, S.feed_stream(spark, f"{landing}/*"), stored, revs, work)
    raw.where(late).write.parquet(f"{landing}/slice3")
    service = S.run_snapshot_service(spark, S.feed_stream(spark, f"{landing}/*"), stored, revs, work)
    ended = service.output("topic").select("seq").unionByName(service.output("quarantine").select("seq"))
    assert sorted(r.seq for r in ended.collect()) == sorted(r.seq for r in raw.select("seq").distinct().collect())


def test_state_per_route_keeps_late_changes(spark, tmp_path):
    """A route's change from a lagging partition is applied and forwarded on arrival, once."""
    at = dt.datetime(2024, 6, 1, 8, 0)
    route = '{"airline":"QX","sourceAirport":"AAB","destinationAirport":"CCD","departureTime":"2024-06-02 10:00","stops":%d}'
    landing, work, state = str(tmp_path / "landing"), new_work_dir(spark, "t_late"), new_work_dir(spark, "t_late_state")
    stored, revs = spark.createDataFrame([], TABLES["route_current"]), spark.createDataFrame([], TABLES["revision_info"])
    first, late = (5, 0, 3, at, "k", route % 1), (2, 1, 0, at, "k", route % 2)
    for i, rows in enumerate([[first], [late], [first, late]]):
        spark.createDataFrame(rows, FEED).write.parquet(f"{landing}/slice{i}")
        got = S.run_suppress_duplicates(S.feed_stream(spark, f"{landing}/*"), f"{work}/o", f"{work}/c")
        service = S.run_route_service(spark, S.feed_stream(spark, f"{landing}/*"), stored, revs, state)
    assert sorted((r.seq, r.stops) for r in got.collect()) == [(2, 2), (5, 1)]
    assert sorted((r.rev, r.stops, r.version) for r in service.output("history").collect()) == [(1, 1, 0), (2, 2, 1)]
