"""Searches and searchers summed up over regions and longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.functions.dates import utc_date, week_start
from termshare.schemas import TERMS
from termshare.sources.search_log import counted_searches, shares_from_counts, term_counts


def share_totals_by_level(log: DataFrame, terms=TERMS) -> DataFrame:
    """Each term's whole-number percentage share by region, by month, by year and
    over the whole log.

    Shares can't be averaged from smaller groups, as these differ in size.  So the
    log is counted once by region and month, and those counts are added up for all
    levels in one pass.  Columns that a level doesn't split by are NULL.
    """
    searches = counted_searches(log, terms).select(
        F.col("geoName").alias("geo_name"), F.trunc("day", "month").alias("month"), F.year("day").alias("year"), "search_term"
    )
    counts = term_counts(searches, ["geo_name", "month", "year"], terms)
    columns = [F.col(c) for c in ("geo_name", "month", "year")]
    sums = counts.groupingSets([[c] for c in columns] + [[]], *columns).agg(*[F.sum(f"n_{t}").alias(f"n_{t}") for t in terms])
    level = F.when(F.col("geo_name").isNotNull(), "region").when(F.col("month").isNotNull(), "month").when(F.col("year").isNotNull(), "year")
    named = sums.withColumns({"level": F.coalesce(level, F.lit("all")), "searches": sum((F.col(f"n_{t}") for t in terms), F.lit(0))})
    return shares_from_counts(named, ["level", "geo_name", "month", "year", "searches"], terms)


def weekly_searcher_sketches(log: DataFrame, precision: int = 12) -> DataFrame:
    """A sketch of the signed-in users of each region and week.

    It takes a few kilobytes however many users there are.  Sketches can be stored
    and united later, so users over a longer period are counted without the log,
    each of them once.
    """
    rows = log.where(F.col("geo_name").isNotNull() & F.col("user_id").isNotNull())
    weeks = rows.select("geo_name", week_start(utc_date("searched_at")).alias("start_date"), "user_id")
    return weeks.groupBy("geo_name", "start_date").agg(F.hll_sketch_agg("user_id", F.lit(precision)).alias("searchers"))


def searchers_between(sketches: DataFrame, start=None, end=None) -> DataFrame:
    """Estimated distinct searchers of each region in the weeks that begin from
    ``start`` up to, but not on, ``end``; without a bound, from the first week or
    to the last."""
    if start is not None:
        sketches = sketches.where(F.col("start_date") >= F.lit(start).cast("date"))
    if end is not None:
        sketches = sketches.where(F.col("start_date") < F.lit(end).cast("date"))
    return sketches.groupBy("geo_name").agg(
        F.min("start_date").alias("first_week"),
        F.max("start_date").alias("last_week"),
        F.hll_sketch_estimate(F.hll_union_agg("searchers")).alias("users_estimate"),
    )
