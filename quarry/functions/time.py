"""Event-time parsing and UTC bucketing.

Every expression here is independent of the session time zone: raw times are
read as UTC instants, and days and hours are cut on the UTC clock through epoch
arithmetic, so a job gives the same buckets whatever zone its session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


from quarry.functions.text import trimmed


def event_time(raw: Column | str) -> Column:
    """Parse a raw event time to a UTC timestamp, or null.

    Outer white space is removed; the text must be ``yyyy-MM-dd HH:mm:ss``
    with an optional `` UTC`` suffix and name a real calendar time. Anything
    else (ISO ``T``/``Z`` forms, a bare date, junk, impossible dates or hours)
    gives null instead of failing the job.

    The check uses no regular expression: the text is 19 characters, or 23
    ending in `` UTC``, and its first 19 characters must parse strictly with
    two-digit fields, which only the exact shape can do at that length.
    """
    text = trimmed(raw)
    n = F.length(text)
    shaped = (n == 19) | ((n == 23) & text.endswith(F.lit(" UTC")))
    stamp = F.concat(F.substring(text, 1, 19), F.lit(" +00:00"))
    return F.when(shaped, F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss XXX")))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23, as an int."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int")


def raw_time_prefilter(raw: str, start: dt.date, end: dt.date) -> Column:
    """A Parquet-pushable superset filter for raw times in ``[start, end)``.

    A raw text whose parsed date falls in the range either starts with the
    date itself, so it sorts between the two date strings, or starts with
    white space, which sorts below ``'0'``. Both comparisons reach the Parquet
    reader, so row groups outside the range are skipped on min/max statistics
    before any parsing. The exact filter still runs after parsing.
    """
    col = F.col(raw)
    in_range = (col >= F.lit(start.isoformat())) & (col < F.lit(end.isoformat()))
    return in_range | (col < F.lit("0"))
