"""Jobs that find and mend conflicts, against sequential Python, on the tables
and on rows made up for the tests."""

import datetime as dt

import pytest

import model
from conftest import data_dir
from helpers import write_tables
from keyledger.operators.merging import move_to_slots, take_over_states
from keyledger.operators.restore import restored_table
from keyledger.plans import history_jobs as H
from keyledger.plans import repair_jobs as R
from keyledger.plans import route_jobs as J
from keyledger.schemas import TABLES, TABLE_COLUMNS
from keyledger.sources import tables
from keyledger.sources.feed import read_feed_raw

DAY = dt.datetime(2024, 6, 1, 8, 0)
MUTABLE = ("code_share", "stops", "equipment")


def rows(df):
    return [r.asDict() for r in df.collect()]


def by_id(df):
    found = rows(df)
    assert len({r["id"] for r in found}) == len(found)
    return {r["id"]: r for r in found}


def values(r):
    return tuple(r[c] for c in MUTABLE)


def payload(stops, time="2024-06-02 10:00", more=""):
    return '{"airline":"QX","sourceAirport":"aab","destinationAirport":"CCD","departureTime":"%s","stops":%d%s}' % (time, stops, more)


@pytest.fixture(scope="module")
def quarrel(spark):
    """x and y undo each other, a null sender joins in, and new fields appear in between."""
    sent = [(0, "x"), (1, "y"), (0, "x"), (0, "x"), (1, "y"), (0, None), (1, "y"), (0, "y"), (7, "x")]
    records = [(i, 0, i, DAY + dt.timedelta(minutes=i), key, payload(stops)) for i, (stops, key) in enumerate(sent)]
    late = [(20, payload(3, more=',"gate":{"equipment":5}')), (21, payload(4, more=',"Stops":5')), (22, payload(5, more=',"gate":1')),
            (23, payload(9, "2024-06-03 10:07", ',"gate":1')), (24, payload(9, "x", ',"gate":1'))]
    records += [(seq, 0, seq, DAY, "z", text) for seq, text in late]
    records += [(30, 0, 30, DAY, "z", payload(6)), records[1]]
    return write_tables(spark, records)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "quarrel"])
def root(request, quarrel):
    return quarrel if request.param == "quarrel" else data_dir(request.param)


@pytest.mark.parametrize("bucket", [4_000_000, 3])
def test_sender_conflicts(spark, root, bucket):
    valid = model.valid_rows(rows(read_feed_raw(spark, root)))
    states = {r["id"]: [(None, values(r))] for r in rows(tables.route_current(spark, root))}
    expected = {}
    for v in valid:
        seen = states.setdefault(v["id"], [])
        if seen and seen[-1][1] == values(v):
            continue
        if len(seen) > 1 and seen[-2][1] == values(v) and seen[-1][0] != v["key"]:
            expected.setdefault((seen[-1][0], v["key"]), []).append(v["id"])
        seen.append((v["key"], values(v)))
    got = {(r["overwritten_key"], r["restoring_key"]): (r["undos"], r["routes"]) for r in rows(R.sender_conflicts(spark, root, bucket))}
    assert got == {pair: (len(ids), len(set(ids))) for pair, ids in expected.items()}


def test_undated_route_matches(spark, root):
    valid, stored = model.valid_rows(rows(read_feed_raw(spark, root))), rows(tables.route_current(spark, root))
    flight = lambda r: (r["airline"] or "", (r["source_airport"] or "").upper(), (r["destination_airport"] or "").upper())
    known = {}
    for r in [*stored, *(v for v in valid if not v["defaulted"])]:
        if r["departure_time"] is not None:
            known.setdefault(flight(r), []).append(r["departure_time"])
    expected = {v["seq"]: (v["id"], min((t for t in known.get(flight(v), []) if t >= v["ingest_ts"]), default=None))
                for v in valid if v["defaulted"]}
    assert {r["seq"]: (r["id"], r["departure_time"]) for r in rows(R.undated_route_matches(spark, root))} == expected


def test_a_match_at_the_very_time_and_in_a_later_span(spark):
    flights = [payload(0, "2024-06-01 08:00"), payload(0, "2024-09-01 08:00")]
    undated = ['{"airline":"QX","sourceAirport":"AAB","destinationAirport":"ccd"}'] * 2
    root = write_tables(spark, [(0, 0, 0, DAY, None, undated[0]), (1, 0, 1, DAY + dt.timedelta(seconds=1), None, undated[1]),
                                (2, 0, 2, DAY, None, flights[0]), (3, 0, 3, DAY, None, flights[1])])
    got = {r["seq"]: r["departure_time"] for r in rows(R.undated_route_matches(spark, root))}
    assert got == {0: DAY, 1: dt.datetime(2024, 9, 1, 8, 0)}


def test_quarantine_replay(spark, root):
    raw, stored = rows(read_feed_raw(spark, root)), rows(tables.route_current(spark, root))
    valid = model.feed_changes(model.valid_rows(raw))
    known = {v["seq"] for v in valid}
    repaired = [v for v in model.feed_changes(model.valid_rows(raw, new_fields=True)) if v["seq"] not in known]
    last = {v["id"]: v["seq"] for v in valid}
    late = {v["id"]: v for v in repaired}
    table, _ = model.apply_changes(stored, valid)
    expected, events = model.apply_changes(table.values(), [v for v in late.values() if last.get(v["id"], -1) < v["seq"]])
    out = R.replay_quarantine(spark, root)
    assert by_id(spark.read.parquet(f"{out}/routes")) == expected
    changed = [kind for kind, _, _ in events if kind != "none"]
    history = rows(spark.read.parquet(f"{out}/history"))
    assert len(history) == len({r["rev"] for r in history}) == len(changed)
    rejected = {r["seq"] for r in rows(J.rejected_route_records(spark, root))} - {v["seq"] for v in repaired}
    assert {r["seq"] for r in rows(spark.read.parquet(f"{out}/quarantine"))} == rejected


def test_service_takeover(spark, root):
    stored = by_id(tables.route_current(spark, root))
    states = spark.read.parquet(f"{H.compacted(spark, root)}/states")
    expected = dict(stored)
    for s in rows(states):
        now, service = stored.get(s["id"]), {c: s[c] for c in TABLE_COLUMNS} | {"stops": s["stops"] or 0}
        if s["deleted"]:
            expected.pop(s["id"], None)
        elif now is None:
            expected[s["id"]] = service | {"version": 0}
        elif values(now) != values(service):
            expected[s["id"]] = now | {c: service[c] for c in (*MUTABLE, "updated_at", "updated_by")} | {"version": now["version"] + 1}
    got = R.service_takeover_job(spark, root)
    assert by_id(got) == expected
    assert take_over_states(got, states).where("revtype is not null").isEmpty()


def repaired_table(stored):
    """The rule for stored routes outside their slot, one row after another."""
    moved, table = {}, {}
    for r in sorted(stored, key=lambda r: r["id"]):
        due = model.slot_of(r["departure_time"], r["created_at"])
        if r["departure_time"] == due:
            table[r["id"]] = r
            continue
        text = model.key_text(r["airline"], r["source_airport"], r["destination_airport"], model.iso_local(due))
        best = moved.get(model.route_id(text))
        if best is None or r["updated_at"] > best["updated_at"]:
            moved[model.route_id(text)] = r | {"id": model.route_id(text), "departure_time": due, "version": 0}
    for i, r in moved.items():
        now = table.get(i)
        if now is None:
            table[i] = r
        elif r["updated_at"] > now["updated_at"] and values(r) != values(now):
            table[i] = now | {c: r[c] for c in (*MUTABLE, "updated_at", "updated_by")} | {"version": now["version"] + 1}
    return table


def test_stored_routes_move_to_their_slots(spark, root):
    got = R.enrich_stored_routes(spark, root)
    assert by_id(got) == repaired_table(rows(J.bulk_upsert_job(spark, root)))
    assert move_to_slots(got).where("revtype is not null").isEmpty()


def test_moved_routes_meet_the_one_in_the_slot(spark):
    slot = dt.datetime(2024, 6, 2, 10, 0)
    route_id = model.route_id(model.key_text("QX", "AAB", "CCD", model.iso_local(slot)))

    def stored(i, minutes, stops, updated):
        return (i, "QX", "AAB", "CCD", None, stops, None, slot + dt.timedelta(minutes=minutes), DAY,
                DAY + dt.timedelta(hours=updated), "ann", "ben", 4)
    for own in ([], [stored(route_id, 0, 1, 2)], [stored(route_id, 0, 1, 9)], [stored(route_id, 3, 1, 9)]):
        table = [*own, stored("a", 1, 2, 5), stored("b", 2, 3, 5), stored("c", 14, 4, 4)]
        frame = spark.createDataFrame(table, TABLES["route_current"])
        got = by_id(restored_table(move_to_slots(frame)))
        assert got == repaired_table(rows(frame)) and list(got) == [route_id]
