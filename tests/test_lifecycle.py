"""The service's basic topology cases (valid, duplicate, default time, floor,
boundary, malformed, blank, tombstone) and the upsert and audit lifecycle, on
hand-built feeds (all payloads made up for the test)."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from helpers import feed, write_tables
from keyledger.plans import route_jobs as J
from keyledger.plans.load import run_route_load
from keyledger.session import new_work_dir
from keyledger.sources import tables
from keyledger.sources.feed import read_feed_raw


def route(airline, src, dst, time=None, code_share="Y", stops=0, equipment="738"):
    parts = [f'"airline":"{airline}"', f'"sourceAirport":"{src}"', f'"destinationAirport":"{dst}"',
             f'"codeShare":"{code_share}"', f'"stops":{stops}', f'"equipment":"{equipment}"']
    if time:
        parts.append(f'"departureTime":"{time}"')
    return "{" + ",".join(parts) + "}"


def test_mixed_feed_reaches_topic_and_quarantine(spark):
    """Dated, undated and repeated routes go on; broken and empty payloads don't."""
    payloads = [None, route("ZX", "OSL", "GVA", "2024-06-01 17:59"), '{"airline":"ZX",', route("ZX", "OSL", "GVA"),
                "   ", route("QQ", "VIE", "ARN", "2024-06-01 20:45"), route("ZX", "OSL", "GVA", "2024-06-01 17:46")]
    root = write_tables(spark, feed(payloads, keys={6: "K7"}))
    parts = {2: "ZX|OSL|GVA|2024-06-01T17:45", 4: "ZX|OSL|GVA|2024-06-01T06:00",
             6: "QQ|VIE|ARN|2024-06-01T20:45", 7: "ZX|OSL|GVA|2024-06-01T17:45"}
    out = {r["seq"]: r for r in J.route_output_topic(spark, root).collect()}
    assert {seq: r["key"] for seq, r in out.items()} == \
        {seq: hashlib.sha256(text.encode()).hexdigest()[:32] for seq, text in parts.items()}
    assert '"departureTime":"2024-06-01 17:45"' in out[2]["value"]
    slots = {r["seq"]: r["departure_time"] for r in J.floor_departure_slot(spark, root).collect()}
    assert slots == {seq: dt.datetime.fromisoformat(text.rsplit("|", 1)[1]) for seq, text in parts.items()}
    rejected = {r["seq"]: r["reject_reason"] for r in J.rejected_route_records(spark, root).collect()}
    assert rejected == {1: "blank", 3: "malformed", 5: "blank"}
    assert {r["seq"] for r in J.drop_tombstones(spark, root).collect()} == set(range(2, 8))


LIFECYCLE = [
    route("BA", "LHR", "JFK", "2025-06-01 14:37", stops=0, equipment="77W"),
    route("BA", "lhr", "jfk", "2025-06-01 14:31", stops=0, equipment="77W"),
    route("BA", "LHR", "JFK", "2025-06-01 14:44", stops=1, equipment="77W"),
    '{"airline":"BA","sourceAirport":"LHR","destinationAirport":"JFK","equipment":"77W","departureTime":"2025-06-01 14:30"}',
    route("ba", "LHR", "JFK", "2025-06-01 14:37", stops=0, equipment="77W"),
    "{}",
    route("BA", "LHR", "JFK", "2025-06-01 14:37", stops=0, equipment="77W"),
]


def test_upsert_and_audit_lifecycle(spark):
    root = write_tables(spark, feed(LIFECYCLE, day=dt.datetime(2025, 6, 1, 8, 0)))
    paths = run_route_load(spark, read_feed_raw(spark, root), tables.route_current(spark, root),
                           tables.revision_info(spark, root), new_work_dir(spark, "lifecycle"))
    routes = {r["id"][:8]: r for r in spark.read.parquet(paths.routes).collect()}
    # "{}" arrives on 2025-06-01, so it takes that day's 06:00: id of "|||2025-06-01T06:00".
    assert sorted(routes) == sorted(["9bbb3794", "ae00c42e", "d589662f"])
    assert routes["d589662f"]["version"] == 3 and routes["d589662f"]["stops"] == 0
    assert routes["d589662f"]["code_share"] == "Y"
    assert routes["d589662f"]["created_at"] == dt.datetime(2025, 6, 1, 8, 0)
    assert routes["d589662f"]["updated_at"] == dt.datetime(2025, 6, 1, 8, 6)
    hist = sorted(spark.read.parquet(paths.history).collect(), key=lambda r: r["rev"])
    assert [(h["id"][:8], h["rev"], h["revtype"], h["version"]) for h in hist] == [
        ("d589662f", 1, 0, 0), ("d589662f", 2, 1, 1), ("d589662f", 3, 1, 2), ("ae00c42e", 4, 0, 0),
        ("9bbb3794", 5, 0, 0), ("d589662f", 6, 1, 3)]
    assert hist[2]["code_share"] is None and hist[2]["stops"] == 0
    assert spark.read.parquet(paths.revisions).count() == 6
    topic = spark.read.parquet(paths.topic).collect()
    assert len(topic) == 7
    second = [r["value"] for r in topic if r["seq"] == 2][0]
    assert '"sourceAirport":"lhr"' in second
    # Running the load again into the same folder rewrites the same outputs.
    before = {n: sorted(spark.read.parquet(getattr(paths, n)).collect()) for n in ("routes", "history", "revisions")}
    run_route_load(spark, read_feed_raw(spark, root), tables.route_current(spark, root),
                   tables.revision_info(spark, root), paths.root)
    for n, rows in before.items():
        assert sorted(spark.read.parquet(getattr(paths, n)).collect()) == rows


def test_one_list_is_one_revision(spark):
    at = dt.datetime(2025, 6, 1, 9, 0)
    slot = lambda m: dt.datetime(2025, 6, 1, 14, m)
    rows = [(1, 0, at, "u", "BA", "LHR", "JFK", "Y", 0, "77W", slot(30)),
            (1, 1, at, "u", "BA", "lhr", "jfk", "Y", 0, "77W", slot(30)),
            (1, 2, at, "u", "BA", "LHR", "JFK", "Y", 1, "77W", slot(30)),
            (1, 3, at, "u", "ba", "LHR", "JFK", "Y", 0, "77W", slot(30)),
            (1, 4, at, "u", None, None, None, None, None, None, dt.datetime(2024, 6, 1, 6, 0))]
    root = write_tables(spark, [], batch_rows=rows)
    table = {r["id"][:8]: r for r in J.bulk_upsert_job(spark, root).collect()}
    assert sorted(table) == ["1fb962b9", "ae00c42e", "d589662f"]
    assert table["d589662f"]["stops"] == 1 and table["d589662f"]["version"] == 0
    hist = J.bulk_upsert_history(spark, root).collect()
    assert len(hist) == 3 and {h["rev"] for h in hist} == {1} and {h["revtype"] for h in hist} == {0}


def test_compacted_merge_version_rises_by_one(spark):
    root = write_tables(spark, feed(LIFECYCLE, day=dt.datetime(2025, 6, 1, 8, 0)))
    stored = {r["id"]: r for r in J.route_batch_load(spark, root).collect()}
    root2 = write_tables(spark, feed(LIFECYCLE[:4], day=dt.datetime(2025, 6, 2, 8, 0)),
                         current_rows=[tuple(r) for r in stored.values()])
    merged = {r["id"][:8]: r for r in J.upsert_routes(spark, root2).collect()}
    assert merged["d589662f"]["version"] == 4 and merged["d589662f"]["code_share"] is None
    assert merged["ae00c42e"]["version"] == 0
