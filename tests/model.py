"""A small sequential Python model of the route pipeline, used by the tests
as the brute-force answer for the Spark jobs.  It processes records one at a
time, in seq order, with plain dictionaries -- deliberately the opposite of
the Spark design -- so agreement between the two is meaningful."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import Decimal

ALLOWED = ["airline", "sourceAirport", "destinationAirport", "codeShare", "stops", "equipment", "departureTime"]
TEXT = ["airline", "sourceAirport", "destinationAirport", "codeShare", "equipment"]
WS_JAVA = re.compile("^[\t\n\x0b\x0c\r\x1c-\x1f \u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000]*$")
TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})$")
INT_RE = re.compile(r"^[+-]?[0-9]+$")


class _Reject(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


def _java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def parse(value, new_fields=False):
    """(reject_reason, fields) for one payload; with ``new_fields``, unknown
    fields are left out unless they are known ones in other case."""
    if value is None or WS_JAVA.match(value):
        return "blank", None
    text = value.lstrip(" \t\n\r")
    try:
        obj, _ = json.JSONDecoder(parse_float=Decimal, parse_constant=_no_constants).raw_decode(text)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    lower = {k.lower() for k in ALLOWED}
    if any(k not in ALLOWED and not (new_fields and k.lower() not in lower) for k in obj):
        return "unknown_field", None
    out = {}
    try:
        for k in TEXT:
            v = obj.get(k)
            if isinstance(v, (dict, list)):
                raise _Reject
            if isinstance(v, bool):
                v = "true" if v else "false"
            elif isinstance(v, (int, Decimal)):
                v = str(v)
            out[k] = v
        s = obj.get("stops")
        if s is None:
            stops = 0
        elif isinstance(s, bool) or isinstance(s, (dict, list)):
            raise _Reject
        elif isinstance(s, int):
            stops = s
        elif isinstance(s, Decimal):
            stops = int(s)
        else:
            t = _java_trim(s)
            if t == "":
                stops = 0
            elif INT_RE.match(t):
                stops = int(t)
            else:
                raise _Reject
        if not -(2 ** 31) <= stops <= 2 ** 31 - 1:
            raise _Reject
        out["stops"] = stops
        d = obj.get("departureTime")
        when = None
        if d is not None:
            if not isinstance(d, str):
                raise _Reject
            t = _java_trim(d)
            if t != "":
                m = TIME_RE.match(t)
                if not m:
                    raise _Reject
                y, mo, da, h, mi = map(int, m.groups())
                try:
                    when = dt.datetime(y, mo, da, h, mi)
                except ValueError:
                    raise _Reject
        out["departureTime"] = when
    except _Reject:
        return "bad_field", None
    return None, out


def slot_of(when: dt.datetime | None, ingest: dt.datetime, day: dt.date | None = None) -> dt.datetime:
    if when is None:
        d = day or ingest.date()
        when = dt.datetime(d.year, d.month, d.day, 6, 0)
    return when.replace(minute=when.minute - when.minute % 15, second=0, microsecond=0)


def iso_local(t: dt.datetime | None) -> str:
    if t is None:
        return ""
    s = t.strftime("%Y-%m-%dT%H:%M")
    if t.second or t.microsecond:
        s += f":{t.second:02d}"
    if t.microsecond:
        s += f".{t.microsecond // 1000:03d}" if t.microsecond % 1000 == 0 else f".{t.microsecond:06d}"
    return s


def key_text(airline, src, dst, t_text):
    up = lambda x: "" if x is None else x.upper()
    return "|".join(["" if airline is None else airline, up(src), up(dst), t_text])


def route_id(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


def valid_rows(feed_rows, day=None, new_fields=False):
    """Distinct-seq valid records, keyed, in seq order (dicts)."""
    seen, out = set(), []
    for r in sorted(feed_rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        reason, f = parse(r["value"], new_fields)
        if reason:
            continue
        slot = slot_of(f["departureTime"], r["ingest_ts"], day)
        text = key_text(f["airline"], f["sourceAirport"], f["destinationAirport"], slot.strftime("%Y-%m-%dT%H:%M"))
        out.append(dict(seq=r["seq"], ingest_ts=r["ingest_ts"], key=r["key"], id=route_id(text), key_text=text,
                        airline=f["airline"], source_airport=f["sourceAirport"],
                        destination_airport=f["destinationAirport"], code_share=f["codeShare"],
                        stops=f["stops"], equipment=f["equipment"], departure_time=slot,
                        defaulted=f["departureTime"] is None))
    return out


def apply_changes(stored_rows, changes, user="system"):
    """Sequential upsert.  ``changes``: dicts in apply order with id, route
    fields (airports already upper) and clock.  Returns (table dict, events)."""
    table = {r["id"]: dict(r) for r in stored_rows}
    events = []
    for c in changes:
        cur = table.get(c["id"])
        if cur is None:
            row = dict(id=c["id"], airline=c["airline"], source_airport=c["source_airport"],
                       destination_airport=c["destination_airport"], code_share=c["code_share"],
                       stops=c["stops"], equipment=c["equipment"], departure_time=c["departure_time"],
                       created_at=c["clock"], updated_at=c["clock"], created_by=user, updated_by=user, version=0)
            table[c["id"]] = row
            events.append(("insert", c, dict(row)))
        elif (cur["code_share"], cur["stops"], cur["equipment"]) != (c["code_share"], c["stops"], c["equipment"]):
            cur.update(code_share=c["code_share"], stops=c["stops"], equipment=c["equipment"],
                       version=cur["version"] + 1, updated_at=c["clock"], updated_by=user)
            events.append(("update", c, dict(cur)))
        else:
            events.append(("none", c, None))
    return table, events


def feed_changes(valid):
    return [dict(v, source_airport=None if v["source_airport"] is None else v["source_airport"].upper(),
                 destination_airport=None if v["destination_airport"] is None else v["destination_airport"].upper(),
                 clock=v["ingest_ts"]) for v in valid]


def epoch_ms(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
