"""Parsing of time text into UTC timestamps.

Payment and creation times arrive as ``yyyy-MM-dd HH:mm:ss`` in UTC or as ISO
text with an offset such as ``2026-11-23T18:25:33+09:00``.  Anything else --
empty text, other layouts, impossible dates -- parses to NULL.  The plain form
gets an explicit ``+00:00`` so the result does not depend on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_OFFSET_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
PLAIN_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(value: dt.datetime) -> dt.datetime:
    """``value`` in UTC; one without a zone is UTC already, whatever the machine's own zone."""
    return value.replace(tzinfo=dt.UTC) if value.tzinfo is None else value.astimezone(dt.UTC)


def parse_utc(text) -> Column:
    """Timestamp of a plain UTC time or an ISO time with offset; NULL otherwise."""
    t = _col(text)
    return (
        F.when(
            t.rlike(PLAIN_TIME),
            F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
        )
        .when(t.rlike(ISO_OFFSET_TIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    )


def parse_quote_time(text) -> Column:
    """Quote time: a plain UTC time, or a bare date meaning its UTC midnight."""
    t = _col(text)
    return F.when(
        t.rlike(PLAIN_TIME),
        F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    ).when(
        t.rlike(PLAIN_DATE),
        F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def utc_date(ts) -> Column:
    """Calendar date of a timestamp; the session zone must be UTC."""
    return F.to_date(_col(ts))


def whole_seconds(start, end) -> Column:
    """Whole seconds elapsed from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_minutes(start, end) -> Column:
    """Whole minutes elapsed, truncated toward zero: 30 s gives 0, 6 min 59 s gives 6."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def days_between(start_ts, as_of_date) -> Column:
    """Calendar days from the date of ``start_ts`` to ``as_of_date``."""
    return F.datediff(_col(as_of_date), F.to_date(_col(start_ts))).cast("long")
