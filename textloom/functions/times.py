"""Lenient parsing and classic formatting of visitor-log times.

Log times look like ``M/D/YYYY H:MM`` with optional zero padding, seconds or
an AM/PM suffix.  The classic reader takes the leading five integers and
lets out-of-range parts roll over: month 13 is January of the next year and
day 45 runs into the following month.  Spark's own patterns reject such
text, so the value is built arithmetically from 1 January of the year.

Parsing is split in two steps so that each field is matched once:
``time_parts`` extracts the five integers as an array, and
``timestamp_from_parts`` builds the value from that array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading integers: month / day / year, space, hour : minute.
LENIENT_TIME_PATTERN = r"^\d+/\d+/\d+ \d+:\d+"

def time_parts(raw: Column) -> Column:
    """``[month, day, year, hour, minute]`` as BIGINTs, or NULL when ``raw``
    does not start with ``M/D/Y H:MM``."""
    head = F.regexp_extract(raw, LENIENT_TIME_PATTERN, 0)
    pieces = F.split(head, "[/ :]", -1)
    return F.when(head != "", F.transform(pieces, lambda p: p.try_cast("bigint")))


def timestamp_from_parts(parts: Column) -> Column:
    """TIMESTAMP_NTZ from ``time_parts``: 1 January of the year plus
    month-1 months, day-1 days, hours and minutes; NULL only where that lies
    outside the type's range."""
    month, day, year, hour, minute = (F.get(parts, i) for i in range(5))
    months = F.try_subtract(F.try_add(F.try_multiply(year, F.lit(12)), month), F.lit(1))
    month_in_year = F.pmod(months, F.lit(12))
    first = F.try_make_timestamp_ntz(((months - month_in_year) / 12).try_cast("int"), (month_in_year + 1).cast("int"),
                                     F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    minutes = F.try_add(F.try_multiply(F.try_subtract(day, F.lit(1)), F.lit(1440)),
                        F.try_add(F.try_multiply(hour, F.lit(60)), minute))
    return F.try_add(first, F.try_multiply(F.expr("INTERVAL '1' MINUTE"), minutes))


def lenient_timestamp(raw: Column) -> Column:
    """TIMESTAMP_NTZ for a raw log time, or NULL when it does not start with
    ``M/D/Y H:MM`` (for single expressions; bulk parsing should project
    ``time_parts`` first)."""
    return timestamp_from_parts(time_parts(raw))


def classic_date_string(ts: Column) -> Column:
    """Format a UTC timestamp as ``EEE MMM dd HH:mm:ss zzz yyyy``, for example
    ``Tue Jan 05 09:00:00 UTC 2021``."""
    return F.concat(F.date_format(ts, "EEE MMM dd HH:mm:ss"), F.lit(" UTC "),
                    F.date_format(ts, "yyyy"))
