"""Sort orders shared by the window and aggregate operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termshare.schemas import DEMOTED_TERM


def rank_order(
    value: str = "search_term_interest",
    term: str = "search_term",
    demoted: str | None = DEMOTED_TERM,
) -> list[Column]:
    """Ranking order: higher value first, NULL last; on a tie the demoted
    term goes after every other term; otherwise terms ascend in binary order."""
    order = [F.col(value).desc_nulls_last()]
    if demoted is not None:
        order.append(F.coalesce(F.col(term) == F.lit(demoted), F.lit(False)).asc())
    order.append(F.col(term).asc_nulls_last())
    return order
