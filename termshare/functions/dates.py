"""Date expressions: strict date text, Sunday-to-Sunday weeks, UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: a four-digit year, a month of one or two digits and a
# day of one or two digits, joined by '-', with nothing before or after.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_TEXT_FORMAT = "yyyy-M-d"

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c) -> Column:
    """Parse accepted date text; NULL for NULL, malformed or impossible dates.

    ``2023-1-8`` parses, ``2023-02-30`` and `` 2023-02-28`` do not.  The
    pattern check keeps the parser from accepting extra digits or spaces.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, DATE_TEXT_FORMAT))


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def week_start(d) -> Column:
    """The Sunday on or before a date (``dayofweek`` numbers Sunday 1)."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(d) -> Column:
    """The Sunday seven days after the week start of a date."""
    return F.date_add(week_start(d), 7)


def is_sunday(d) -> Column:
    return F.dayofweek(_col(d)) == 1


def is_weekly_interval(start, end) -> Column:
    """Sunday-to-Sunday interval of exactly seven days."""
    return is_sunday(start) & (F.datediff(_col(end), _col(start)) == 7)


def format_timeframe(start, end) -> Column:
    """The timeframe text of an extract request: ``yyyy-MM-dd yyyy-MM-dd``."""
    return F.concat_ws(
        " ", F.date_format(_col(start), "yyyy-MM-dd"), F.date_format(_col(end), "yyyy-MM-dd")
    )
