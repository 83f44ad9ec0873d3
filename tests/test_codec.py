"""Strict payload parsing, encoding and the round trip, on hand-built rows.
All payloads below are made up for the test."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keyledger.functions.jsoncodec import encode_route, plain_payload
from keyledger.operators.enrich import keyed
from keyledger.operators.ingest import parse_payloads, valid_records
from keyledger.plans.route_jobs import decode_strict
from keyledger.sources.feed import read_feed_raw

CASES = [
    (None, "blank", None),
    ("", "blank", None),
    ("   ", "blank", None),
    ("route: none", "malformed", None),
    ('{"departureTime":" 2024-06-01 14:23 "}', "bad_field", None),
    ("null", "malformed", None),
    ("[1,2]", "malformed", None),
    ('[{"airline":"BA"}]', "malformed", None),
    ("5", "malformed", None),
    ("{'airline':'BA'}", "malformed", None),
    ('{"airline":"BA",}', "malformed", None),
    ('{"stops":NaN}', "malformed", None),
    ('{"airline":"BA"', "malformed", None),
    ('{"airline":"BA"} trailing', None, dict(airline="BA", stops=0)),
    ("{}", None, dict(stops=0)),
    ('{"gate":"A1"}', "unknown_field", None),
    ('{"Airline":"BA"}', "unknown_field", None),
    ('{"airline":{"x":1}}', "bad_field", None),
    ('{"equipment":["738"]}', "bad_field", None),
    ('{"equipment":738}', None, dict(equipment="738", stops=0)),
    ('{"equipment":1.50}', None, dict(equipment="1.50", stops=0)),
    ('{"equipment" :\t1e5 , "codeShare":-0.0}', None, dict(equipment="1e5", code_share="-0.0", stops=0)),
    ('{"airline":"\\"equipment\\":7","equipment":' + "12345" * 9 + "}", None,
     dict(airline='"equipment":7', equipment="12345" * 9, stops=0)),
    ('{"equi\\u0070ment":1.50}', None, dict(equipment="1.5", stops=0)),
    ('{"equipment":1.50} {"equipment":7}', None, dict(equipment="1.5", stops=0)),
    ('{"equipment":"738","stops":1,"equipment":2.0,"stops":2}', None, dict(equipment="2.0", stops=2)),
    ('{"codeShare":true}', None, dict(code_share="true", stops=0)),
    ('{"stops":null}', None, dict(stops=0)),
    ('{"stops":""}', None, dict(stops=0)),
    ('{"stops":"2"}', None, dict(stops=2)),
    ('{"stops":1.9}', None, dict(stops=1)),
    ('{"stops":-1.9}', None, dict(stops=-1)),
    ('{"stops":"1.9"}', "bad_field", None),
    ('{"stops":true}', "bad_field", None),
    ('{"stops":99999999999}', "bad_field", None),
    ('{"stops":"99999999999"}', "bad_field", None),
    ('{"departureTime":"2024-06-01 14:23"}', None, dict(departure_time=dt.datetime(2024, 6, 1, 14, 23), stops=0)),
    ('{"departureTime":""}', None, dict(stops=0)),
    ('{"departureTime":null}', None, dict(stops=0)),
    ('{"departureTime":"2024-06-01T14:23"}', "bad_field", None),
    ('{"departureTime":"2024-06-01 14:23:05"}', "bad_field", None),
    ('{"departureTime":"2024-02-30 10:00"}', "bad_field", None),
    ('{"departureTime":"2024-06-01 24:00"}', "bad_field", None),
    ('{"departureTime":"tomorrow"}', "bad_field", None),
    ('{"departureTime":"2024-06-01 14:23\\n"}', "bad_field", None),
    ('{"departureTime":1717251780}', "bad_field", None),
    ('{"departureTime":[2024,6,1,14,23]}', "bad_field", None),
    ('{"sourceAirport":" lhr ","airline":"ba"}', None, dict(airline="ba", source_airport=" lhr ", stops=0)),
]


def parsed_rows(spark, values):
    df = spark.createDataFrame(
        [(i, 0, i, dt.datetime(2024, 6, 1), "K1", v) for i, v in enumerate(values)],
        "seq long, topic_partition int, source_offset long, ingest_ts timestamp_ntz, key string, value string")
    return {r["seq"]: r.asDict() for r in parse_payloads(df).collect()}


def test_reject_rules(spark):
    got = parsed_rows(spark, [c[0] for c in CASES])
    for i, (value, reason, fields) in enumerate(CASES):
        r = got[i]
        assert r["reject_reason"] == reason, value
        if reason is None:
            expect = dict(airline=None, source_airport=None, destination_airport=None, code_share=None,
                          stops=0, equipment=None, departure_time=None)
            expect.update(fields)
            assert {k: r[k] for k in expect} == expect, value
        else:
            assert r["airline"] is None and r["stops"] is None


def test_encode_omits_nulls_and_cuts_seconds(spark):
    df = spark.createDataFrame(
        [("BA", "LHR", "JFK", None, 0, "77W", dt.datetime(2025, 6, 1, 14, 37, 5)),
         ("ü\"x", None, None, "", 2, None, None)],
        "a string, s string, d string, c string, n int, e string, t timestamp_ntz")
    out = [r[0] for r in df.select(encode_route(*[F.col(c) for c in df.columns])).collect()]
    assert out[0] == '{"airline":"BA","sourceAirport":"LHR","destinationAirport":"JFK","stops":0,"equipment":"77W","departureTime":"2025-06-01 14:37"}'
    assert out[1] == '{"airline":"ü\\"x","codeShare":"","stops":2}'


def test_decode_strict_passes_nulls_and_fails_on_bad(spark):
    good = spark.createDataFrame([("a", '{"airline":"BA","stops":1}'), ("b", None)], "id string, value string")
    got = {r["id"]: r.asDict() for r in decode_strict(good).collect()}
    assert got["a"]["airline"] == "BA" and got["a"]["stops"] == 1
    assert all(v is None for k, v in got["b"].items() if k != "id")
    bad = spark.createDataFrame([("a", '{"airline":"BA"}'), ("c", '{"gate":1}')], "id string, value string")
    with pytest.raises(Exception, match="undecodable"):
        decode_strict(bad).collect()


def test_parse_runs_json_once(spark):
    df = spark.createDataFrame([(1, 0, 1, dt.datetime(2024, 6, 1), "k", "{}")],
                               "seq long, topic_partition int, source_offset long, ingest_ts timestamp_ntz, key string, value string")
    valid = parse_payloads(df).where(F.col("reject_reason").isNull())
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_plain_payloads_skip_the_general_parser(spark):
    plain = ['{"airline":"BA","sourceAirport":"lhr","stops":2,"equipment":"738","departureTime":"2024-06-01 14:23"}',
             ' { "codeShare" : "" , "stops":0 , "stops":7 }\n', '{"airline":"Zürich, \'x\' {}"}']
    others = ["{}", '{"airline":null}', '{"airline":"a\\nb"}', '{"stops":-1}', '{"stops":1.0}', '{"stops":"1"}', '{"gate":"A"}',
              '{"equipment":738}', '{"airline":"BA"} x', '{"airline":"BA",}', '{"departureTime":""}', "", None]
    df = spark.createDataFrame([(v,) for v in plain + others], "value string")
    assert [r[0] for r in df.select(plain_payload(F.col("value"))).collect()] == plain + [None] * len(others)
    got = parsed_rows(spark, [*plain, '{"departureTime":"2023-02-29 10:00"}'])
    assert [got[i]["reject_reason"] for i in range(4)] == [None, None, None, "bad_field"]
    assert (got[0]["stops"], got[0]["departure_time"]) == (2, dt.datetime(2024, 6, 1, 14, 23))
    assert (got[1]["stops"], got[1]["code_share"]) == (7, "")
    assert (got[2]["stops"], got[2]["airline"]) == (0, "Zürich, 'x' {}")


def test_required_fields_are_opt_in(spark):
    from keyledger.operators.ingest import enforce_required
    values = ['{"airline":"BA","sourceAirport":"LHR","destinationAirport":"JFK"}',
              '{"sourceAirport":"LHR","destinationAirport":"JFK"}', '{"airline":" ","sourceAirport":"LHR"}', "{}", "x"]
    df = spark.createDataFrame(
        [(i, 0, i, dt.datetime(2024, 6, 1), "K1", v) for i, v in enumerate(values)],
        "seq long, topic_partition int, source_offset long, ingest_ts timestamp_ntz, key string, value string")
    got = {r["seq"]: r["reject_reason"] for r in enforce_required(parse_payloads(df)).collect()}
    assert got == {0: None, 1: "missing_field", 2: "missing_field", 3: "missing_field", 4: "malformed"}


def test_kafka_rows_keep_seq_order_per_key(spark):
    from keyledger.sources.feed import to_kafka
    recs = spark.createDataFrame([(3, "b", "x"), (1, "a", "y"), (2, "a", "z"), (0, "b", "w")],
                                 "seq long, key string, value string")
    out = to_kafka(recs)
    assert out.columns == ["key", "value"]
    per_key = {}
    for p in out.rdd.glom().collect():
        for r in p:
            per_key.setdefault(r["key"], []).append(r["value"])
    assert per_key == {"a": ["y", "z"], "b": ["w", "x"]}


def test_generated_code_is_small_enough_to_be_compiled(spark):
    """The JVM only interprets a method of more than 8000 bytes."""
    parsed = keyed(valid_records(parse_payloads(read_feed_raw(spark, data_dir("sf0.001")))))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", parsed._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) <= 8000
