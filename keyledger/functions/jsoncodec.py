"""Strict JSON codec for route payloads, as column expressions.

Decoding follows a strict object mapper: a payload is one JSON object (text
after its closing brace is ignored), only the seven known field names are
allowed (case-sensitive), text fields take strings or scalar JSON text, and a
bad field rejects the whole record.  Of a repeated field name the last value
counts.  A number in a text field keeps its digits as sent (``1.50``, ``1e5``),
which are cut from the payload.

Each payload is parsed once.  A plain one, which :func:`plain_payload` tells by its
form, has nothing left to check but its date, so its fields are read as text.  Any
other is parsed into a map of field name to VARIANT, so the JSON type of every field
is known; that takes several times as long.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyledger.functions.text import is_blank, java_trim
from keyledger.functions.timeslot import parse_wire_time
from keyledger.schemas import WIRE_FIELDS

# Reasons a payload is rejected, in the order they are checked.
BLANK, MALFORMED, UNKNOWN_FIELD, BAD_FIELD = "blank", "malformed", "unknown_field", "bad_field"
REJECT_REASONS = [BLANK, MALFORMED, UNKNOWN_FIELD, BAD_FIELD]

# Strict reader options: no single quotes, no NaN/Infinity, no comments.
READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Writer options: minute-precision times, null fields left out.
WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm", "ignoreNullFields": "true"}

TEXT_WIRE_FIELDS = ["airline", "sourceAirport", "destinationAirport", "codeShare", "equipment"]

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTIONAL = ("DECIMAL", "DOUBLE", "FLOAT")
NOTHING = "VOID"


# A plain payload: an object of known fields only, with strings free of escapes and
# control characters, a short natural number of stops and a time of the right form.
_S = r"[ \t\r\n]*"
_PLAIN_FIELD = (rf'(?:"(?:{"|".join(TEXT_WIRE_FIELDS)})"{_S}:{_S}"[^"\\\x00-\x1F]*"'
                rf'|"departureTime"{_S}:{_S}"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}"'
                rf'|"stops"{_S}:{_S}(?:0|[1-9][0-9]{{0,8}})){_S}')
PLAIN_PAYLOAD = rf"^{_S}\{{{_S}{_PLAIN_FIELD}(?:,{_S}{_PLAIN_FIELD})*+\}}{_S}\z"


def plain_payload(value: Column) -> Column:
    """The payload if it is plain, else null."""
    return F.when(value.rlike(PLAIN_PAYLOAD), value)


def _kind(v: Column) -> Column:
    """JSON kind of a variant value: the leading word of its schema; ``VOID`` for
    JSON null and for an absent field."""
    schema = F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1)
    return F.coalesce(schema, F.lit(NOTHING))


def _number_text(payload: Column, name: str, v: Column) -> Column:
    """The digits of the number in field ``name``, as sent.  A name written with
    escapes, or one repeated after the closing brace, gives the number as Spark
    prints it: what is cut out must equal the parsed number."""
    sent = F.regexp_extract(payload, rf'(?s)^.*"{name}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(sent.try_cast("double") == F.try_variant_get(v, "$", "double"), sent).otherwise(v.cast("string"))


def _text_field(v: Column, kind: Column, payload: Column, name: str) -> Column:
    """Value of a text field: strings as they are, numbers and booleans as their
    JSON text, null for objects and arrays, which are bad."""
    return (F.when(kind.isin("STRING", "BOOLEAN"), F.variant_get(v, "$", "string"))
            .when(kind.isin(*_INTEGRAL, *_FRACTIONAL), _number_text(payload, name, v)))


def _stops_field(v: Column, kind: Column):
    """(value, bad) of stops: absent, null or '' give 0; integers within 32
    bits; fractions truncate toward zero; integer strings give their number;
    booleans, containers, other strings and out-of-range numbers are bad."""
    text = java_trim(F.variant_get(v, "$", "string"))
    fraction = F.variant_get(v, "$", "double")
    value = (F.when(kind.isin(*_INTEGRAL), F.try_variant_get(v, "$", "int"))
             .when(kind == NOTHING, F.lit(0))
             .when(kind == "STRING", F.when(text == "", F.lit(0)).when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int")))
             .when(kind.isin(*_FRACTIONAL), F.when(fraction.between(INT_MIN, INT_MAX), fraction.cast("int"))))
    return value, value.isNull()


def _time_field(v: Column, kind: Column):
    """(value, bad) of departureTime: absent, null or blank give null; a string
    of exactly ``yyyy-MM-dd HH:mm`` with a real date and time gives that time;
    anything else is bad."""
    text = F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    value = parse_wire_time(text)
    return value, (kind != NOTHING) & value.isNull() & F.coalesce(java_trim(text) != "", F.lit(True))


def parse_route(value: Column) -> Column:
    """The payload's top-level fields as a map of name to VARIANT; null when the
    payload is not one JSON object."""
    return F.from_json(value, "map<string,variant>", READ_OPTIONS)


FIELD_COLUMNS = {"airline": "airline", "sourceAirport": "source_airport",
                 "destinationAirport": "destination_airport", "codeShare": "code_share",
                 "stops": "stops", "equipment": "equipment", "departureTime": "departure_time"}


def field_kinds(m: Column, new_fields: bool = False) -> Column:
    """Stage 1 of decoding, a struct: each field's last VARIANT (``v_<name>``) and its
    JSON kind (``k_<name>``), plus ``unknown`` for field names outside the seven.
    With ``new_fields``, only those that differ from one of the seven in case count.
    Null, without any work, where ``m`` is."""
    cols = []
    names, values = F.map_keys(m), F.map_values(m)
    for name in WIRE_FIELDS:
        # Counted from the end; an absent name points behind the last value, which gives null.
        v = F.get(values, (F.size(names) - F.array_position(F.reverse(names), name)).cast("int"))
        cols += [v.alias(f"v_{name}"), _kind(v).alias(f"k_{name}")]
    # ``filter`` keeps this stage out of whole-stage code generation, see field_values.
    others = F.filter(names, lambda n: ~n.isin(*WIRE_FIELDS))
    unknown = F.size(others) > 0
    if new_fields:
        lower = F.transform(others, lambda n: F.translate(n, ascii_uppercase, ascii_lowercase))
        unknown = F.arrays_overlap(lower, F.array(*[F.lit(n.lower()) for n in WIRE_FIELDS]))
    return F.when(m.isNotNull(), F.struct(*cols, unknown.alias("unknown")))


def field_values(kinds: Column, value: Column) -> Column:
    """Stage 2, a struct: typed value (``<name>``) per field and ``bad``, whether any
    field is bad, from the struct of stage 1; null where that is.

    ``exists`` keeps this stage out of whole-stage code generation.  There it would be
    one method of more than 8000 bytes, which the JVM leaves uncompiled; outside, Spark
    splits it into small ones."""
    cols = []
    any_bad = F.exists(F.array(*[kinds[f"k_{name}"] for name in TEXT_WIRE_FIELDS]), lambda kind: kind.isin("OBJECT", "ARRAY"))
    for name in WIRE_FIELDS:
        v, k = kinds[f"v_{name}"], kinds[f"k_{name}"]
        if name in TEXT_WIRE_FIELDS:
            typed = _text_field(v, k, value, name)
        else:
            typed, bad = _stops_field(v, k) if name == "stops" else _time_field(v, k)
            any_bad = any_bad | bad
        cols.append(typed.alias(name))
    return F.when(kinds.isNotNull(), F.struct(*cols, any_bad.alias("bad"), kinds["unknown"].alias("unknown")))


def decided_route(value: Column, values: Column) -> Column:
    """Stage 3, a struct: ``reject_reason``, the first failed check or null for a valid
    payload, and the typed fields, from the texts of a plain payload (``_p_<name>``)
    or the struct of stage 2."""
    texts = {name: F.col(f"_p_{name}") for name in WIRE_FIELDS}
    # A plain payload has at least one field; without one, all texts are null.
    plain = F.coalesce(*texts.values()).isNotNull()
    typed = texts | {"stops": F.coalesce(texts["stops"].cast("int"), F.lit(0)),
                     "departureTime": texts["departureTime"].try_cast("timestamp_ntz")}
    reason = (F.when(plain, F.when(texts["departureTime"].isNotNull() & typed["departureTime"].isNull(), F.lit(BAD_FIELD)))
              .when(is_blank(value), F.lit(BLANK))
              .when(values.isNull(), F.lit(MALFORMED))
              .when(values["unknown"], F.lit(UNKNOWN_FIELD))
              .when(values["bad"], F.lit(BAD_FIELD)))
    return F.struct(reason.alias("reject_reason"),
                    *[F.when(plain, typed[name]).otherwise(values[name]).alias(f"_t_{name}") for name in WIRE_FIELDS])


def route_columns() -> list[Column]:
    """Stage 4: the seven typed route columns, null unless the record is valid."""
    ok = F.col("reject_reason").isNull()
    return [F.when(ok, F.col(f"_t_{name}")).alias(col) for name, col in FIELD_COLUMNS.items()]


def encode_route(airline: Column, source: Column, destination: Column, code_share: Column,
                 stops: Column, equipment: Column, departure_time: Column) -> Column:
    """Wire JSON of a route: no white space, keys in wire order, null fields
    left out, stops always a number, departure time ``yyyy-MM-dd HH:mm``.
    Non-ASCII text is written as characters, control characters escaped."""
    obj = F.struct(
        airline.alias("airline"), source.alias("sourceAirport"),
        destination.alias("destinationAirport"), code_share.alias("codeShare"),
        F.coalesce(stops, F.lit(0)).alias("stops"), equipment.alias("equipment"),
        departure_time.alias("departureTime"))
    return F.to_json(obj, WRITE_OPTIONS)
