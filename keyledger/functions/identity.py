"""Content-derived route identity.

The id of a route is the first 32 lower-case hex characters of SHA-256 over
``airline|SOURCE|DESTINATION|time`` in UTF-8.  Airports are upper-cased, the
airline keeps its case, a null part is the empty string and nothing is trimmed
or escaped.  Redelivering the same flight therefore always lands on the same
row, and changing any identity field makes a new route.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyledger.functions.text import upper_root
from keyledger.functions.timeslot import iso_local_text, minute_text

SEPARATOR = "|"
ID_HEX_CHARS = 32


def key_text(airline: Column, source: Column, destination: Column, time_text: Column) -> Column:
    """The hash input: the four parts joined by '|', a null part as ''."""
    parts = [airline, upper_root(source), upper_root(destination), time_text]
    return F.concat_ws(SEPARATOR, *[F.coalesce(p, F.lit("")) for p in parts])


def hash_id(text: Column) -> Column:
    """First 32 hex characters of SHA-256 over the UTF-8 text."""
    return F.substring(F.sha2(text, 256), 1, ID_HEX_CHARS)


def slot_key_text(airline: Column, source: Column, destination: Column, slot: Column) -> Column:
    """Hash input for an enriched record, whose time is a whole-minute slot."""
    return key_text(airline, source, destination, minute_text(slot))


def raw_key_text(airline: Column, source: Column, destination: Column, t: Column) -> Column:
    """Hash input for a route given directly, whose time may carry seconds or a
    fraction: those then appear in the text as ``:ss`` and ``.SSS``/``.SSSSSS``."""
    return key_text(airline, source, destination, iso_local_text(t))
