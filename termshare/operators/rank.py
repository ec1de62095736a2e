"""Rank the terms of each region and interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termshare.functions.ordering import rank_order
from termshare.schemas import DEMOTED_TERM, GROUP_KEY


def rank_terms(
    long: DataFrame,
    group=GROUP_KEY,
    value: str = "search_term_interest",
    term: str = "search_term",
    demoted: str | None = DEMOTED_TERM,
    rank_column: str = "rank",
    collapse_copies: bool = False,
) -> DataFrame:
    """Number each group's rows from 1: higher value first, NULL last; the
    demoted term after any term it ties with; then binary term order.

    It is a row number, so ties and identical repeated rows still take
    consecutive ranks.  Rows with a NULL group column form one group, as the
    window partitioning treats NULLs as equal.
    """
    if collapse_copies:
        return _rank_counted_copies(long, list(group), value, term, demoted, rank_column)
    w = Window.partitionBy(*group).orderBy(*rank_order(value, term, demoted))
    return long.withColumn(rank_column, F.row_number().over(w).cast("long"))


def _rank_counted_copies(long, group, value, term, demoted, rank_column) -> DataFrame:
    """Row numbers computed on counted copies.

    Identical rows are counted on the map side first, so a group stored many
    times over reaches the window as a handful of distinct rows; each count
    then expands to consecutive ranks.  The multiset of output rows equals
    that of a plain row number, since copies are indistinguishable.
    """
    cols = long.columns
    counted = long.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rest = [c for c in cols if c not in set(group) | {value, term}]
    order = rank_order(value, term, demoted) + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = (F.sum("_copies").over(w) - F.col("_copies") + 1).cast("long")
    ranked = counted.withColumn("_first", first)
    ranks = F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1))
    return ranked.select(*cols, ranks.alias(rank_column))
