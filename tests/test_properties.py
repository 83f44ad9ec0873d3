"""Properties of slotting and the codec over generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyledger.functions.jsoncodec import encode_route
from keyledger.functions.timeslot import floor_slot
from keyledger.operators.ingest import parse_payloads

times = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2200, 1, 1))
text = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(times, min_size=1, max_size=40))
def test_floor_is_idempotent_and_bounded(spark, ts):
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    out = df.select("t", floor_slot(F.col("t")).alias("s")).select(
        "t", "s", floor_slot(F.col("s")).alias("s2")).collect()
    for r in out:
        assert r["s2"] == r["s"]
        assert r["s"] <= r["t"] < r["s"] + dt.timedelta(minutes=15)
        assert r["s"].minute % 15 == 0 and r["s"].second == 0 and r["s"].microsecond == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(text, text, text, text, st.integers(-5, 5), text,
                          st.one_of(st.none(), times)), min_size=1, max_size=30))
def test_encode_then_decode_is_identity_to_the_minute(spark, rows):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "seq long, a string, s string, d string, c string, n int, e string, t timestamp_ntz")
    enc = df.select("seq", F.lit(0).alias("topic_partition"), F.col("seq").alias("source_offset"),
                    F.lit(None).cast("timestamp_ntz").alias("ingest_ts"), F.lit("k").alias("key"),
                    encode_route(*[F.col(c) for c in ["a", "s", "d", "c", "n", "e", "t"]]).alias("value"))
    back = {r["seq"]: r for r in parse_payloads(enc).collect()}
    for i, (a, s, d, c, n, e, t) in enumerate(rows):
        r = back[i]
        assert r["reject_reason"] is None
        cut = None if t is None else t.replace(second=0, microsecond=0)
        assert (r["airline"], r["source_airport"], r["destination_airport"], r["code_share"], r["stops"],
                r["equipment"], r["departure_time"]) == (a, s, d, c, n, e, cut)
