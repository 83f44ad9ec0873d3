"""Identity hash vectors and zone-free time handling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyledger.functions.identity import hash_id, key_text, raw_key_text
from keyledger.functions.timeslot import epoch_millis, floor_slot, from_epoch_millis, iso_local_text

VECTORS = [
    ("BA|LHR|JFK|2024-06-01T06:00", "0ef0efb1643b1a4e50cd786939e59c26"),
    ("LH|FRA|LAX|2024-06-01T06:00", "1bdbd71469b50026740a969d031b1361"),
    ("AF|CDG|ORD|2024-06-01T06:00", "804d5585d4699ea87102ee7ccf7185e3"),
    ("EK|DXB|SYD|2024-06-01T14:15", "abd40feb9de056d9ca38a373f416949f"),
    ("QF|SYD|MEL|2024-06-01T09:00", "0fbfe97f2476c7e157183af2623d10fe"),
    ("BA|LHR|JFK|2025-06-01T14:30", "d589662f882d94b981f53005c2362117"),
    ("ba|LHR|JFK|2025-06-01T14:30", "ae00c42eeed5950c0ce3401b6cf84114"),
    ("|||2024-06-01T06:00", "1fb962b93b7f30813a18114c78bf27b7"),
    ("|||", "be5be69f55e91af25e54ecc2154d4da3"),
    ("BA|LHR|JFK|2025-06-01T14:37:05", "25024d52f38b228b8a2171272f00f462"),
]


def test_hash_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in VECTORS], "t string")
    got = [r[0] for r in df.select(hash_id(F.col("t"))).collect()]
    assert got == [h for _, h in VECTORS]


def test_key_text_nulls_and_case(spark):
    df = spark.createDataFrame([("ba", "lhr", None, "2025-06-01T14:30"), (None, "", None, "")],
                               "a string, s string, d string, t string")
    got = [r[0] for r in df.select(key_text(*[F.col(c) for c in df.columns])).collect()]
    assert got == ["ba|LHR||2025-06-01T14:30", "|||"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_times_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 37), ), (dt.datetime(2025, 6, 1, 14, 44, 59, 999000),),
             (dt.datetime(2025, 6, 1, 14, 37, 5),), (dt.datetime(2025, 6, 1, 14, 37, 0, 123456),)],
            "t timestamp_ntz")
        got = df.select(floor_slot(F.col("t")).alias("s"), iso_local_text(F.col("t")).alias("i"),
                        epoch_millis(F.col("t")).alias("m")).collect()
        assert [r["s"] for r in got] == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2025, 6, 1, 14, 30),
                                         dt.datetime(2025, 6, 1, 14, 30), dt.datetime(2025, 6, 1, 14, 30)]
        assert [r["i"] for r in got] == ["2024-03-10T02:37", "2025-06-01T14:44:59.999", "2025-06-01T14:37:05",
                                         "2025-06-01T14:37:00.123456"]
        assert got[0]["m"] == 1710038220000
        assert [r["m"] for r in got][1] == 1748789099999
        back = df.select(from_epoch_millis(epoch_millis(F.col("t"))).alias("b")).collect()
        assert back[0]["b"] == dt.datetime(2024, 3, 10, 2, 37) and back[1]["b"] == dt.datetime(2025, 6, 1, 14, 44, 59, 999000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_raw_key_text_keeps_seconds(spark):
    df = spark.createDataFrame([("BA", "lhr", "jfk", dt.datetime(2025, 6, 1, 14, 37, 5))],
                               "a string, s string, d string, t timestamp_ntz")
    text = df.select(raw_key_text(*[F.col(c) for c in df.columns])).first()[0]
    assert text == "BA|LHR|JFK|2025-06-01T14:37:05"
