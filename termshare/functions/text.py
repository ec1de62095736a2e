"""Text expressions: query normalisation and missing-region detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termshare.schemas import TERMS

# Region text that stands for a missing value: how a missing region was
# stringified by earlier extract code.
MISSING_REGION_PLACEHOLDERS = ("", "nan", "None")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_query(c) -> Column:
    """Query text with leading and trailing spaces removed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def term_of_query(c, terms=TERMS) -> Column:
    """The tracked term a query text counts for, or NULL."""
    q = normalized_query(c)
    return F.when(q.isin(list(terms)), q)


def is_missing_region(c) -> Column:
    """NULL, blank, or a stringified placeholder such as ``nan``."""
    c = _col(c)
    return c.isNull() | F.trim(c).isin(list(MISSING_REGION_PLACEHOLDERS))
