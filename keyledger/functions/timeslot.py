"""Zone-free time handling for TIMESTAMP_NTZ columns.

Departure times are local wall-clock times without a zone.  Everything here is
built from field extraction and ``make_timestamp_ntz`` or NTZ arithmetic, so no
result depends on the session time zone or daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Wire format of a departure time: exactly yyyy-MM-dd HH:mm.
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def parse_wire_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` to TIMESTAMP_NTZ; null unless the text is exactly that
    form with a real calendar date, hour 00-23 and minute 00-59."""
    return F.when(text.rlike(WIRE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def at_six(day: Column) -> Column:
    """06:00 on the given date: the default departure of an undated record."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(6), F.lit(0), F.lit(0))


def default_departure(t: Column, day: Column) -> Column:
    """The time itself when present, else 06:00 on ``day``."""
    return F.coalesce(t, at_six(day))


def floor_slot(t: Column, minutes: int = 15) -> Column:
    """Floor to the start of its ``minutes``-long slot within the hour (never
    rounds): 14:44 gives 14:30; seconds and fractions become zero."""
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
        F.minute(t) - F.minute(t) % minutes, F.lit(0))


def hour_start(t: Column) -> Column:
    """The clock hour that contains ``t``."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def minute_text(t: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` (ISO local date-time cut to the minute)."""
    return F.replace(F.substring(t.cast("string"), 1, 16), F.lit(" "), F.lit("T"))


def iso_local_text(t: Column) -> Column:
    """ISO-8601 local date-time text with the shortest exact precision:
    ``yyyy-MM-ddTHH:mm``, then ``:ss`` when seconds or a fraction are non-zero,
    then 3 digits for whole milliseconds or 6 for microseconds."""
    micros = (F.extract(F.lit("SECOND"), t) * 1000000).cast("long")  # seconds of the minute, in µs
    sec = F.floor(micros / 1000000)
    frac = micros % 1000000
    sec_part = F.when(micros != 0, F.concat(F.lit(":"), F.lpad(sec.cast("string"), 2, "0"))).otherwise(F.lit(""))
    frac_part = (F.when(frac == 0, F.lit(""))
                 .when(frac % 1000 == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
                 .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
    return F.concat(minute_text(t), sec_part, frac_part)


def _micros_of_day(t: Column) -> Column:
    seconds = (F.extract(F.lit("SECOND"), t) * 1000000).cast("long")  # seconds of the minute, in µs
    return (F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60) * 1000000 + seconds


def epoch_micros(t: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of an NTZ time, read as UTC; built
    from the date and the time of day, so the session zone plays no part."""
    return F.unix_date(F.to_date(t)).cast("long") * 86400000000 + _micros_of_day(t)


def epoch_millis(t: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00, reading the NTZ time as UTC
    (fraction of a millisecond dropped)."""
    return F.floor(epoch_micros(t) / 1000).cast("long")


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to the UTC wall-clock time as TIMESTAMP_NTZ."""
    day = F.floor(ms / 86400000)
    in_day = ms - day * 86400000
    date = F.date_from_unix_date(day.cast("int"))
    secs = ((in_day % 60000) / F.lit(1000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                F.floor(in_day / 3600000).cast("int"),
                                F.floor((in_day % 3600000) / 60000).cast("int"), secs)
