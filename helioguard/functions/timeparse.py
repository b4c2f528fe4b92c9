"""Timestamp parsing for telemetry files and exclusion forms.

Parsing is done with regular expressions and ``try_make_timestamp_ntz`` so
it never depends on the session time zone and invalid dates (31 February)
give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidate sample formats, in tie-break order.
ISO = "iso"
MONTH_FIRST = "month_first"
DAY_FIRST = "day_first"
SAMPLE_FORMATS = (ISO, MONTH_FIRST, DAY_FIRST)

_ISO_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?$"
_SLASH_RE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?$"
_DATE_SLASH_RE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
_TIME_RE = r"^([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?$"


def _group(text: Column, regex: str, idx: int) -> Column:
    return F.regexp_extract(text, regex, idx)


def _seconds(sec: Column, fraction: Column | None = None) -> Column:
    """Seconds text plus optional fraction text as decimal(8,6), 0 when absent."""
    whole = F.when(sec == "", F.lit("00")).otherwise(sec)
    if fraction is None:
        frac = F.lit("000000")
    else:
        frac = F.rpad(F.substring(fraction, 1, 6), 6, "0")
    return F.concat(whole, F.lit("."), frac).cast(T.DecimalType(8, 6))


def _make(y: Column, mo: Column, d: Column, h: Column, mi: Column, sec: Column, raw_sec: Column) -> Column:
    # make_timestamp treats 60 seconds as the next minute; a parser would not.
    ok = raw_sec.cast("int") < 60
    return F.when(
        ok,
        F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), sec),
    )


def parse_sample_time(text: Column, fmt: str) -> Column:
    """Parse trimmed text with one candidate format; NULL when it does not fit."""
    t = F.trim(text)
    if fmt == ISO:
        rx = _ISO_RE
        y, mo, d = (_group(t, rx, i) for i in (1, 2, 3))
        sec_raw = _group(t, rx, 6)
        sec = _seconds(sec_raw, _group(t, rx, 7))
    else:
        rx = _SLASH_RE
        a, b, y = (_group(t, rx, i) for i in (1, 2, 3))
        mo, d = (a, b) if fmt == MONTH_FIRST else (b, a)
        sec_raw = _group(t, rx, 6)
        sec = _seconds(sec_raw)
    h, mi = _group(t, rx, 4), _group(t, rx, 5)
    raw = F.when(sec_raw == "", F.lit("0")).otherwise(sec_raw)
    return F.when(t.rlike(rx), _make(y, mo, d, h, mi, sec, raw))


def parse_day_first_datetime(date_text: Column, time_text: Column) -> Column:
    """``dd/mm/yyyy`` plus ``HH:MM`` or ``HH:MM:SS`` (both trimmed) to a timestamp."""
    dt, tt = F.trim(date_text), F.trim(time_text)
    d, mo, y = (_group(dt, _DATE_SLASH_RE, i) for i in (1, 2, 3))
    h, mi, s = (_group(tt, _TIME_RE, i) for i in (1, 2, 3))
    raw = F.when(s == "", F.lit("0")).otherwise(s)
    return F.when(
        dt.rlike(_DATE_SLASH_RE) & tt.rlike(_TIME_RE),
        _make(y, mo, d, h, mi, _seconds(s), raw),
    )


def parse_day_first_stamp(text: Column) -> Column:
    """``dd/mm/yyyy HH:MM:SS`` (trimmed) to a timestamp."""
    t = F.trim(text)
    rx = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    d, mo, y, h, mi, s = (_group(t, rx, i) for i in range(1, 7))
    return F.when(t.rlike(rx), _make(y, mo, d, h, mi, _seconds(s), s))


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a timestamp_ntz."""
    return F.timestamp_diff("MICROSECOND", F.to_date(ts).cast(T.TimestampNTZType()), ts)


def yyyymmdd(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd").cast(T.LongType())
