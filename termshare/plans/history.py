"""What repeated fetches of the same interval did to its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termshare.schemas import DEMOTED_TERM, RAW_KEY, TERMS


def interest_version_history(raw: DataFrame, terms=TERMS) -> DataFrame:
    """The versions of every raw key, with the days on which each was current.

    One row speaks for a key and batch date: the first by the term values,
    each descending with NULL last.  It opens a new version unless its values
    equal those of the batch date before.  ``fetches`` counts all raw rows of
    a version's days, so over the table it adds up to the rows of raw.

    Rows are reduced to one per batch date before they are shuffled; the
    windows then see one row per fetch day of a key.
    """
    days = raw.groupBy(*RAW_KEY, "batch_date").agg(F.max(F.struct(*terms)).alias("_values"), F.count(F.lit(1)).alias("_rows"))
    by_day = Window.partitionBy(*RAW_KEY).orderBy("batch_date")
    opens = ~F.col("_values").eqNullSafe(F.lag("_values").over(by_day))
    numbered = days.withColumn("_opens", opens.cast("long")).withColumn("version", F.sum("_opens").over(by_day))
    versions = numbered.groupBy(*RAW_KEY, "version").agg(
        F.max("_values").alias("_values"), F.min("batch_date").alias("valid_from"), F.sum("_rows").alias("fetches")
    )
    by_version = Window.partitionBy(*RAW_KEY).orderBy("version")
    return versions.select(
        *RAW_KEY, "version", *[F.col("_values")[t].alias(t) for t in terms],
        "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"), "fetches",
    )


def _ranks_in_row(values: Column, terms, demoted: str) -> Column:
    """The terms of one wide row, best first."""
    entries = [
        F.struct(values[t].isNull().alias("none"), (-values[t]).alias("down"), F.lit(t == demoted).alias("last"), F.lit(t).alias("term"))
        for t in terms
    ]
    return F.transform(F.array_sort(F.array(*entries)), lambda entry: entry["term"])


def rebuild_vs_incremental_history(raw: DataFrame, terms=TERMS, demoted: str = DEMOTED_TERM) -> DataFrame:
    """Every key and term as weekly loads keep it (the earliest fetch) and as
    a rebuild would store it (the newest), with the rank on both sides.

    Both rows of a key come from one grouped aggregation, and its terms are
    ranked inside the row, so raw is read and shuffled once.
    """
    day = F.unix_date("batch_date")
    picked = raw.groupBy(*RAW_KEY).agg(
        F.max(F.struct((-day).alias("_day"), *terms)).alias("_old"), F.max(F.struct(day.alias("_day"), *terms)).alias("_new")
    )
    old, new = F.col("_old"), F.col("_new")
    ordered = picked.withColumns({"_old_order": _ranks_in_row(old, terms, demoted), "_new_order": _ranks_in_row(new, terms, demoted)})
    cells = []
    for t in terms:
        cells += [F.lit(t), old[t], F.array_position("_old_order", t), new[t], F.array_position("_new_order", t)]
    sides = ["incremental_interest", "incremental_rank", "rebuilt_interest", "rebuilt_rank"]
    long = ordered.select(
        F.col("geoName").alias("country"), "start_date", "end_date", F.stack(F.lit(len(terms)), *cells).alias("search_term", *sides)
    )
    same = F.col(sides[0]).eqNullSafe(F.col(sides[2])) & (F.col(sides[1]) == F.col(sides[3]))
    return long.select("country", "search_term", "start_date", "end_date", *sides, (~same).alias("differs"))
