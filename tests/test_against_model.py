"""Spark jobs against the sequential Python model, on the smallest tables and
on the odd tables (nulls, repeated rows, repeated keys)."""

import datetime as dt

import pytest

from conftest import data_dir
import model
from keyledger.plans import route_jobs as J
from keyledger.sources import tables
from keyledger.sources.feed import read_feed_raw

SCALES = ["sf0.001", "odd"]
# The default bucket size keeps these inputs in one bucket (single-pass plan);
# 64 rows per bucket forces the bucketed plan, with hot ids split over buckets.
BUCKET_SIZES = [4_000_000, 64]


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=SCALES)
def setup(request, spark):
    root = data_dir(request.param)
    feed = rows(read_feed_raw(spark, root))
    stored = rows(tables.route_current(spark, root))
    revs = rows(tables.revision_info(spark, root))
    valid = model.valid_rows(feed)
    return root, feed, stored, revs, valid


def test_parse_matches_model(spark, setup):
    root, feed, *_ = setup
    got = {r["seq"]: r for r in rows(J.parse_route_payloads(spark, root))}
    seqs = {r["seq"]: r for r in feed}
    assert set(got) == set(seqs)
    for seq, r in seqs.items():
        reason, f = model.parse(r["value"])
        g = got[seq]
        assert g["reject_reason"] == reason, (r["value"], g)
        if reason is None:
            assert (g["airline"], g["source_airport"], g["destination_airport"], g["code_share"], g["stops"],
                    g["equipment"], g["departure_time"]) == (
                f["airline"], f["sourceAirport"], f["destinationAirport"], f["codeShare"], f["stops"],
                f["equipment"], f["departureTime"]), r["value"]


def test_identity_matches_model(spark, setup):
    root, _, _, _, valid = setup
    got = {r["seq"]: (r["key_text"], r["id"]) for r in rows(J.route_identity_key(spark, root))}
    assert got == {v["seq"]: (v["key_text"], v["id"]) for v in valid}


def test_latest_per_id_matches_model(spark, setup):
    root, _, _, _, valid = setup
    latest = {}
    for v in valid:
        latest[v["id"]] = v["seq"]
    got = {r["id"]: r["seq"] for r in rows(J.latest_route_per_id(spark, root))}
    assert got == latest


@pytest.mark.parametrize("rpb", BUCKET_SIZES)
def test_batch_load_matches_model(spark, setup, rpb):
    root, _, stored, revs, valid = setup
    table, events = model.apply_changes(stored, model.feed_changes(valid))
    got = {r["id"]: r for r in rows(J.route_batch_load(spark, root, rpb))}
    assert got == table
    kinds = {c["seq"]: k for k, c, _ in events}
    assert {r["seq"]: r["change"] for r in rows(J.detect_effective_changes(spark, root, rpb))} == kinds
    first = max(r["rev"] for r in revs) + 1
    expected_hist = []
    for k, c, row in events:
        if k != "none":
            expected_hist.append(dict(row, rev=first + len(expected_hist), revtype=0 if k == "insert" else 1))
    got_hist = sorted(rows(J.route_history_append(spark, root, rpb)), key=lambda r: r["rev"])
    assert got_hist == expected_hist
    got_revs = sorted(rows(J.route_revisions_append(spark, root, rpb)), key=lambda r: r["rev"])
    assert got_revs == [dict(rev=h["rev"], revtstmp=model.epoch_ms(h["updated_at"]), username="system")
                        for h in expected_hist]


def test_suppress_duplicates_matches_model(spark, setup):
    root, _, _, _, valid = setup
    prev, keep = {}, set()
    for v in valid:
        m = (v["code_share"], v["stops"], v["equipment"])
        if v["id"] not in prev or prev[v["id"]] != m:
            keep.add(v["seq"])
        prev[v["id"]] = m
    got = {r["seq"] for r in rows(J.suppress_duplicate_changes(spark, root, rows_per_bucket=50))}
    assert got == keep
    assert {r["seq"] for r in rows(J.suppress_duplicate_changes(spark, root))} == keep


@pytest.mark.parametrize("rpb", BUCKET_SIZES)
def test_daily_load_matches_model(spark, setup, rpb):
    root, _, stored, revs, valid = setup
    by_day = {}
    for v in model.feed_changes(valid):
        by_day.setdefault(v["ingest_ts"].date(), {})[v["id"]] = v
    changes, day_of = [], []
    for d in sorted(by_day):
        for c in by_day[d].values():
            changes.append(c)
            day_of.append(d)
    table, events = model.apply_changes(stored, changes)
    assert {r["id"]: r for r in rows(J.daily_batch_load(spark, root, rpb))} == table
    first = max(r["rev"] for r in revs) + 1
    days = sorted({d for (k, _, _), d in zip(events, day_of) if k != "none"})
    rev_of = {d: first + i for i, d in enumerate(days)}
    expected = {(row["id"], rev_of[d]): dict(row, rev=rev_of[d], revtype=0 if k == "insert" else 1)
                for (k, c, row), d in zip(events, day_of) if k != "none"}
    got = {(r["id"], r["rev"]): r for r in rows(J.daily_batch_history(spark, root, rpb))}
    assert got == expected


@pytest.mark.parametrize("rpb", BUCKET_SIZES)
def test_bulk_upsert_matches_model(spark, setup, rpb):
    root, _, stored, revs, _ = setup
    batches = rows(tables.route_batches(spark, root))
    lists = {}
    for b in sorted(batches, key=lambda b: b["position"]):
        text = model.key_text(b["airline"], b["source_airport"], b["destination_airport"],
                              model.iso_local(b["departure_time"]))
        rid = model.route_id(text)
        lists.setdefault((b["submitted_at"], b["batch_id"]), {})[rid] = dict(
            id=rid, airline=b["airline"],
            source_airport=None if b["source_airport"] is None else b["source_airport"].upper(),
            destination_airport=None if b["destination_airport"] is None else b["destination_airport"].upper(),
            code_share=b["code_share"], stops=b["stops"] if b["stops"] is not None else 0,
            equipment=b["equipment"], departure_time=b["departure_time"], clock=b["submitted_at"])
    changes, txn = [], []
    for key in sorted(lists):
        for c in lists[key].values():
            changes.append(c)
            txn.append(key)
    table, events = model.apply_changes(stored, changes)
    assert {r["id"]: r for r in rows(J.bulk_upsert_job(spark, root, rpb))} == table
    first = max(r["rev"] for r in revs) + 1
    keys = sorted({t for (k, _, _), t in zip(events, txn) if k != "none"})
    rev_of = {t: first + i for i, t in enumerate(keys)}
    expected = {(row["id"], rev_of[t]): dict(row, rev=rev_of[t], revtype=0 if k == "insert" else 1,
                                              revtstmp=model.epoch_ms(t[0]), username="system")
                for (k, c, row), t in zip(events, txn) if k != "none"}
    assert {(r["id"], r["rev"]): r for r in rows(J.bulk_upsert_history(spark, root, rpb))} == expected


def test_removal_matches_model(spark, setup):
    root, _, stored, revs, _ = setup
    requests = sorted(rows(tables.route_removals(spark, root)), key=lambda r: r["request_id"])
    table = {r["id"]: r for r in stored}
    first = max(r["rev"] for r in revs) + 1
    hist = {}
    for q in requests:
        if q["route_id"] is not None and q["route_id"] in table:
            del table[q["route_id"]]
            hist[q["route_id"]] = (first + len(hist), model.epoch_ms(q["requested_at"]))
    assert {r["id"]: r for r in rows(J.route_removal_job(spark, root))} == table
    got = {r["id"]: (r["rev"], r["revtstmp"]) for r in rows(J.route_removal_history(spark, root))}
    assert got == hist


def test_load_summary_matches_model(spark, setup):
    root, feed, stored, _, valid = setup
    _, events = model.apply_changes(stored, model.feed_changes(valid))
    expect = {}
    seen = set()
    for r in sorted(feed, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        d = expect.setdefault(r["ingest_ts"].date(), dict(records=0, valid=0, blank=0, malformed=0, unknown_field=0,
                                                         bad_field=0, inserts=0, updates=0, noops=0))
        d["records"] += 1
        reason, _ = model.parse(r["value"])
        d[reason or "valid"] += 1
    for kind, c, _ in events:
        expect[c["ingest_ts"].date()][{"insert": "inserts", "update": "updates", "none": "noops"}[kind]] += 1
    got = {r["ingest_date"]: {k: v for k, v in r.asDict().items() if k != "ingest_date"}
           for r in J.route_load_summary(spark, root).collect()}
    assert got == expect


@pytest.mark.parametrize("rpb", BUCKET_SIZES)
def test_load_of_a_split_feed_drops_copies_in_place(spark, setup, rpb):
    """A feed in many splits is staged without an up-front shuffle; replayed
    copies are then dropped inside the classification and topic partitioning."""
    from keyledger.plans.load import run_route_load
    from keyledger.session import new_work_dir
    root, _, stored, revs, valid = setup
    raw = read_feed_raw(spark, root)
    split = raw.unionByName(raw.where("seq % 3 = 0")).repartition(spark.sparkContext.defaultParallelism * 2)
    paths = run_route_load(spark, split, tables.route_current(spark, root), tables.revision_info(spark, root),
                           new_work_dir(spark, "split"), rows_per_bucket=rpb)
    table, events = model.apply_changes(stored, model.feed_changes(valid))
    assert {r["id"]: r for r in rows(spark.read.parquet(paths.routes))} == table
    effective = sum(1 for k, _, _ in events if k != "none")
    assert spark.read.parquet(paths.history).count() == effective
    assert spark.read.parquet(paths.topic).count() == len(valid)
    assert spark.read.parquet(paths.quarantine).select("seq").distinct().count() == \
        spark.read.parquet(paths.quarantine).count()


def _distinct(feed):
    seen, out = set(), []
    for r in sorted(feed, key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def test_feed_counters_match_model(spark, setup):
    root, feed, *_ = setup
    expect = {}
    for r in feed:
        expect.setdefault(r["topic_partition"], dict(records=0, distinct_records=0, valid=0, blank=0, malformed=0,
                                                     unknown_field=0, bad_field=0, null_keys=0))["records"] += 1
    for r in _distinct(feed):
        e = expect[r["topic_partition"]]
        e["distinct_records"] += 1
        e[model.parse(r["value"])[0] or "valid"] += 1
        e["null_keys"] += r["key"] is None
    got = {r["topic_partition"]: {k: v for k, v in r.asDict().items() if k != "topic_partition"}
           for r in J.feed_counters(spark, root).collect()}
    assert got == expect


def test_field_reports_match_model(spark, setup):
    root, _, _, _, valid = setup
    names = [("airline", "airline"), ("source_airport", "sourceAirport"), ("destination_airport", "destinationAirport")]
    blank = lambda v: v is None or model.WS_JAVA.match(v) is not None
    expect = {}
    for v in valid:
        miss = [w for c, w in names if blank(v[c])]
        if miss:
            expect[v["seq"]] = ",".join(miss)
    assert {r["seq"]: r["missing"] for r in J.require_route_fields(spark, root).collect()} == expect
    over = set()
    for v in valid:
        for c in ["airline", "source_airport", "destination_airport", "code_share", "equipment"]:
            val = v[c]
            if val is not None and c in ("source_airport", "destination_airport"):
                val = val.upper()
            if val is not None and len(val) > 255:
                over.add((v["seq"], c, len(val)))
    assert {(r["seq"], r["field"], r["length"]) for r in J.oversize_field_check(spark, root).collect()} == over


def test_per_id_reports_match_model(spark, setup):
    root, _, _, _, valid = setup
    per = {}
    for v in valid:
        p = per.setdefault(v["id"], dict(records=0, first_seq=v["seq"], last_seq=v["seq"], senders=set()))
        p["records"] += 1
        p["last_seq"] = v["seq"]
        if v["key"] is not None:
            p["senders"].add(v["key"])
    got = {r["id"]: r for r in J.records_per_route(spark, root).collect()}
    assert set(got) == set(per)
    for i, p in per.items():
        g = got[i]
        assert (g["records"], g["first_seq"], g["last_seq"], g["senders"]) == (
            p["records"], p["first_seq"], p["last_seq"], len(p["senders"]))
        assert abs(g["share"] - p["records"] / len(valid)) < 1e-12
    hourly = {}
    for v in valid:
        hourly[(v["ingest_ts"].replace(minute=0, second=0, microsecond=0), v["id"])] = v["seq"]
    assert {(r["flush_hour"], r["id"]): r["seq"] for r in J.changelog_latest_per_hour(spark, root).collect()} == hourly
    late = {v["seq"]: (v["ingest_ts"] - v["departure_time"]) // dt.timedelta(minutes=1)
            for v in valid if not v["defaulted"] and v["departure_time"] < v["ingest_ts"]}
    assert {r["seq"]: r["minutes_late"] for r in J.late_route_updates(spark, root).collect()} == late
