"""Column expressions shared by the operators: dates, text, ordering, shares."""

from termshare.functions.dates import (
    format_timeframe,
    is_sunday,
    is_weekly_interval,
    parse_date_text,
    utc_date,
    week_end,
    week_start,
)
from termshare.functions.ordering import rank_order
from termshare.functions.shares import share_value
from termshare.functions.text import is_missing_region, normalized_query, term_of_query

__all__ = [
    "format_timeframe",
    "is_missing_region",
    "is_sunday",
    "is_weekly_interval",
    "normalized_query",
    "parse_date_text",
    "rank_order",
    "share_value",
    "term_of_query",
    "utc_date",
    "week_end",
    "week_start",
]
