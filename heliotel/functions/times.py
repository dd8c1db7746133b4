"""Wall-clock time parsing and conversion.

Landed times are zoneless local wall clock.  They are parsed by matching the
expected layout and building a ``TIMESTAMP_NTZ`` from the parts with
``try_make_timestamp_ntz``; this never depends on the session time zone (no
daylight-saving shift of a skipped hour) and yields null for impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliotel.functions.text import strip_ws

# Month names as the weather stations write them, January first.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]

# d/M/yyyy H:mm:ss with an optional fraction of up to six digits (engine exports).
DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
# 'Weekday, Month d, yyyy h:mm AM/PM ZONE' (raw weather exports).
SPELLED = r"^(?:[A-Za-z]+, )?([A-Za-z]+) (\d{1,2}), (\d{4}) (\d{1,2}):(\d{2}) ([AaPp][Mm])(?: [A-Za-z]+)?$"
# yyyy-MM-dd HH:mm:ss[.fraction] (staged weather, loggers).
ISO_SPACED = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
# M/d/yyyy h:mm:ss AM/PM (loggers).
US_12H = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"
# MM/dd/yyyy HH:mm:ss or yyyy-MM-dd HH:mm:ss (pyranometer Date and Time joined).
US_OR_ISO_DATE = r"^(?:(\d{2})/(\d{2})/(\d{4})|(\d{4})-(\d{2})-(\d{2})) (\d{2}):(\d{2}):(\d{2})$"
# yyyy-MM-dd-HH-mm-ss (tracker logs).
LOG_STAMP = r"^(\d{4})-(\d{2})-(\d{2})-(\d{2})-(\d{2})-(\d{2})$"

# Hours by which the zones that weather stations name are behind UTC.
ZONE_HOURS = {"EDT": 4, "EST": 5, "CDT": 5, "CST": 6, "MDT": 6, "MST": 7, "PDT": 7, "PST": 8, "HST": 10}

EPOCH_NTZ = "1970-01-01 00:00:00"


def _g(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i)


def _make(year, month, day, hour, minute, second) -> Column:
    return F.try_make_timestamp_ntz(
        year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
        hour.try_cast("int"), minute.try_cast("int"), second.try_cast("decimal(16,6)"),
    )


def _hour_24(hour12: Column, meridiem: Column) -> Column:
    h = hour12.try_cast("int")
    pm = F.upper(meridiem) == F.lit("PM")
    return F.when(h.between(1, 12), (h % 12) + F.when(pm, 12).otherwise(0))


def parse_day_first(text: Column) -> Column:
    """``d/M/yyyy H:mm:ss[.ffffff]``: 03/04/2024 is 3 April.  Anything else is null."""
    p = DAY_FIRST
    return F.when(text.rlike(p), _make(_g(text, p, 3), _g(text, p, 2), _g(text, p, 1),
                                       _g(text, p, 4), _g(text, p, 5), _g(text, p, 6)))


def parse_mixed(text: Column) -> Column:
    """Month-first time whose layout varies per value; weekday and zone name are ignored.

    Accepts 'Weekday, Month d, yyyy h:mm AM/PM ZONE', 'yyyy-MM-dd HH:mm:ss[.f]' and
    'M/d/yyyy h:mm:ss AM/PM', after trimming white space and surrounding quotes.
    The wall clock is kept, so EDT and EST values with equal clock text are equal.
    """
    return parse_trimmed(trimmed_time(text))


def trimmed_time(text: Column) -> Column:
    """Time text without surrounding white space and quotes."""
    return strip_ws(F.regexp_replace(strip_ws(text), r'^"|"$', ""))


def parse_trimmed(t: Column) -> Column:
    """:func:`parse_mixed` of a column that :func:`trimmed_time` made, which large loads trim once per line."""
    a, b, c = SPELLED, ISO_SPACED, US_12H
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(_g(t, a, 1)))
    spelled = _make(_g(t, a, 3), F.when(month_no > 0, month_no).cast("string"), _g(t, a, 2),
                    _hour_24(_g(t, a, 4), _g(t, a, 6)).cast("string"), _g(t, a, 5), F.lit("0"))
    iso = _make(_g(t, b, 1), _g(t, b, 2), _g(t, b, 3), _g(t, b, 4), _g(t, b, 5), _g(t, b, 6))
    us = _make(_g(t, c, 3), _g(t, c, 1), _g(t, c, 2),
               _hour_24(_g(t, c, 4), _g(t, c, 7)).cast("string"), _g(t, c, 5), _g(t, c, 6))
    return (F.when(t.rlike(a), spelled).when(t.rlike(b), iso).when(t.rlike(c), us))


def combine_date_time(date_text: Column, time_text: Column) -> Column:
    """Date and time text joined by one space, parsed month first (MM/dd/yyyy or yyyy-MM-dd)."""
    t = F.concat_ws(" ", date_text, time_text)
    p = US_OR_ISO_DATE
    us = _make(_g(t, p, 3), _g(t, p, 1), _g(t, p, 2), _g(t, p, 7), _g(t, p, 8), _g(t, p, 9))
    iso = _make(_g(t, p, 4), _g(t, p, 5), _g(t, p, 6), _g(t, p, 7), _g(t, p, 8), _g(t, p, 9))
    both = date_text.isNotNull() & time_text.isNotNull() & t.rlike(p)
    return F.when(both, F.when(_g(t, p, 1) != F.lit(""), us).otherwise(iso))


def parse_log_time(text: Column) -> Column:
    """Trimmed ``yyyy-MM-dd-HH-mm-ss`` of tracker logs; other text is null."""
    t = strip_ws(text)
    p = LOG_STAMP
    return F.when(t.rlike(p), _make(_g(t, p, 1), _g(t, p, 2), _g(t, p, 3),
                                    _g(t, p, 4), _g(t, p, 5), _g(t, p, 6)))


def time_key(ts: Column, precision: str = "second") -> Column:
    """Zoneless time cut down to the ``second`` or ``minute``; ``microsecond`` keeps all of it."""
    if precision == "microsecond":
        return ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                                {"second": F.second(ts), "minute": F.lit(0)}[precision])


def format_spaced(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a whole-second zoneless time."""
    return F.substring(time_key(ts).cast("string"), 1, 19)


def format_iso(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of a whole-second zoneless time."""
    return F.regexp_replace(format_spaced(ts), " ", "T")


def format_log_stamp(ts: Column) -> Column:
    """``yyyy-MM-dd-HH-mm-ss`` text, the stamp tracker logs start with."""
    return F.regexp_replace(format_spaced(ts), "[ :]", "-")


def epoch_to_utc_wall(seconds: Column) -> Column:
    """Epoch seconds as the UTC wall clock (``TIMESTAMP_NTZ``)."""
    return F.timestamp_add("SECOND", seconds, F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def epoch_to_local(seconds: Column, zone: Column) -> Column:
    """Epoch seconds as the wall clock of an IANA time zone, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), zone, epoch_to_utc_wall(seconds))


def local_to_utc_wall(wall: Column, zone: Column) -> Column:
    """Local wall clock of a zone as UTC wall clock.

    An ambiguous hour takes the earlier instant; a skipped hour is shifted forward.
    """
    return F.convert_timezone(zone, F.lit("UTC"), wall)


def zoned_to_utc_wall(wall: Column, text: Column, zone: Column) -> Column:
    """Wall clock as UTC wall clock, by the zone abbreviation that ends its text, else by an IANA zone.

    The abbreviation tells the two passes of a repeated autumn hour apart.
    """
    hours = F.create_map(*(F.lit(v) for pair in ZONE_HOURS.items() for v in pair))
    behind = hours[F.regexp_extract(text, r'([A-Z]+)"?\s*$', 1)]
    return F.coalesce(F.timestamp_add("HOUR", behind, wall), local_to_utc_wall(wall, zone))


def utc_wall_to_epoch_micros(wall: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), wall)


def utc_wall_to_instant(wall: Column) -> Column:
    """UTC wall clock as an instant (``TIMESTAMP``), independent of the session zone."""
    return F.timestamp_micros(utc_wall_to_epoch_micros(wall))


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def instant_to_utc_wall(ts: Column) -> Column:
    """An instant (``TIMESTAMP``) as its UTC wall clock, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def ntz_literal(value) -> Column:
    """A Python datetime or date as a zoneless timestamp literal (no session-zone shift)."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
