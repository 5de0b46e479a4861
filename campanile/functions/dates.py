"""Date and time parsing and arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Day/month/year text with one- or two-digit day and month and a four-digit year.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_month_year(c: Column) -> Column:
    """Date from ``d/M/yyyy`` text; NULL for other layouts and impossible dates."""
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d/M/yyyy"))


# The two layouts of a message's creation time, both read as UTC.
EVENT_TIME_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'")


def to_event_time(c: Column, layouts=EVENT_TIME_LAYOUTS) -> Column:
    """Timestamp from the first layout that parses, read as UTC whatever the session's zone;
    else NULL."""
    marked = F.concat(c, F.lit("Z"))
    return F.coalesce(*[F.try_to_timestamp(marked, F.lit(fmt + "XXX")) for fmt in layouts])


def utc_wall_clock(ts: Column) -> Column:
    """Zone-less timestamp that a UTC clock shows at ``ts``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast("timestamp_ntz"))


def at_utc(clock: Column) -> Column:
    """The moment at which a UTC clock shows a zone-less timestamp of whole seconds."""
    return to_event_time(clock.cast("string"))


def shift_hours(ts: Column, hours: int) -> Column:
    """``ts`` plus a fixed offset in hours, rolling over midnight."""
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MINUTE", m, ts)


def span_days(first: Column, last: Column) -> Column:
    """Days from ``first`` to ``last``, counting both ends."""
    return F.datediff(last, first) + F.lit(1)


def time_on_date(clock: Column, day: Column) -> Column:
    """Zone-less timestamp of an ``HH:MM`` clock text on a date."""
    text = F.concat_ws(" ", day.cast("string"), F.trim(clock))
    return utc_wall_clock(to_event_time(text, ["yyyy-MM-dd HH:mm"]))


# Italian weekday names, Monday first, as printed in listings.
ITALIAN_WEEKDAYS = ["lunedì", "martedì", "mercoledì", "giovedì", "venerdì", "sabato", "domenica"]


def italian_weekday(ts: Column) -> Column:
    """Capitalised Italian weekday name of a timestamp or date."""
    names = F.array(*[F.lit(n[0].upper() + n[1:]) for n in ITALIAN_WEEKDAYS])
    return F.get(names, (F.weekday(ts)).cast("int"))
