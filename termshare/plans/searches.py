"""What single searches tell beyond the weekly shares: sessions, the interest
known when a search was made, and misspelled terms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termshare.functions.text import normalized_query, term_of_query
from termshare.schemas import TERMS
from termshare.sources.search_log import counted_searches


def search_sessions(log: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30), terms=TERMS) -> DataFrame:
    """The sessions of each signed-in user: a search more than ``pause`` after
    the user's last one opens a new session.

    Searches in one stretch of ``pause`` on the clock belong together, so they
    are counted first, on the map side.  Only those counts are put in order for
    each user: 48 a day at most, however much one user searches.
    """
    length = pause // dt.timedelta(microseconds=1)
    if length <= 0:
        raise ValueError("the pause must be positive")
    names = sorted(terms)
    term = term_of_query("query_text", terms)
    # Each tracked term is one bit of a sum of flags.
    flag = F.coalesce(*[F.when(term == name, F.lit(1 << k)) for k, name in enumerate(names)], F.lit(0))
    searches = log.where(F.col("user_id").isNotNull()).select("search_id", "user_id", F.unix_micros("searched_at").alias("at"), flag.cast("long").alias("found"))
    stretches = searches.distinct().groupBy("user_id", F.floor(F.col("at") / length).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("searches"), F.bit_or("found").alias("found")
    )
    by_user = Window.partitionBy("user_id").orderBy("first")
    opens = F.coalesce((F.col("first") - F.lag("last").over(by_user) > length).cast("int"), F.lit(1))
    numbered = stretches.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_user))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("searches").alias("searches"), F.bit_or("found").alias("found")
    )
    named = [F.when(F.col("found").bitwiseAND(1 << k) != 0, F.lit(name)) for k, name in enumerate(names)]
    return sessions.select(
        "user_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "searches", F.array_compact(F.array(*named)).alias("terms")
    )


def interest_known_at_search(log: DataFrame, raw: DataFrame, terms=TERMS) -> DataFrame:
    """Every search for a tracked term with its region's interest as it was known
    on that day: from the latest interval fetched by then, in its newest fetch.

    What was known changes only on days with a fetch.  Those days and the days
    with searches are put in order together, a few for each region, and each day
    takes over the last value before it.  Searches then meet one row by region
    and day, so no search is compared with a range of fetches.
    """
    searches = counted_searches(log, terms).withColumnsRenamed({"geoName": "geo_name", "day": "search_date"})
    value = F.struct("end_date", "start_date", "batch_date", *terms)
    fetched = raw.where(F.col("geoName").isNotNull() & F.col("batch_date").isNotNull())
    changes = fetched.groupBy(F.col("geoName").alias("geo_name"), F.col("batch_date").alias("day")).agg(F.max(value).alias("fetch"))
    asked = searches.select("geo_name", F.col("search_date").alias("day")).distinct()
    days = changes.unionByName(asked, allowMissingColumns=True).groupBy("geo_name", "day").agg(F.max("fetch").alias("fetch"))
    until = Window.partitionBy("geo_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("geo_name", F.col("day").alias("search_date"), F.max("fetch").over(until).alias("fetch"))
    interest = F.coalesce(*[F.when(F.col("search_term") == term, F.col(f"fetch.{term}")) for term in terms])
    return searches.join(known, ["geo_name", "search_date"], "left").select(
        "search_id", "geo_name", "search_term", "search_date", interest.alias("known_interest"), "fetch.start_date", "fetch.end_date", "fetch.batch_date"
    )


def _shortened(text: Column, most: int) -> Column:
    """The text and all that is left of it after deleting up to ``most`` characters."""

    def one_less(x: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.char_length(x)), lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.char_length(x))))
        return F.when(F.char_length(x) > 0, cut).otherwise(F.array().cast("array<string>"))

    found = last = F.array(text)
    for _ in range(most):
        last = F.flatten(F.transform(last, one_less))
        found = F.concat(found, last)
    return F.array_distinct(found)


def edit_distance(left: Column, right: Column) -> Column:
    """Fewest insertions, deletions, replacements and swaps of neighbours that
    turn one text into the other, no character being edited again after a swap.

    One row of the usual table follows from the two rows before it."""
    columns = F.sequence(F.lit(1), F.char_length(right))

    def letter(text: Column, k: Column) -> Column:
        return F.substring(text, k, F.lit(1))

    def next_row(rows: Column, i: Column) -> Column:
        before, above = rows["before"], rows["above"]

        def cell(row: Column, j: Column) -> Column:
            replaced = F.get(above, j - 1) + (letter(left, i) != letter(right, j)).cast("int")
            swap = (i > 1) & (j > 1) & (letter(left, i) == letter(right, j - 1)) & (letter(left, i - 1) == letter(right, j))
            swapped = F.when(swap, F.get(before, j - 2) + 1)
            return F.concat(row, F.array(F.least(F.get(row, j - 1) + 1, F.get(above, j) + 1, replaced, swapped)))

        row = F.when(F.char_length(right) > 0, F.aggregate(columns, F.array(i), cell)).otherwise(F.array(i))
        return F.struct(above.alias("before"), row.alias("above"))

    first = F.sequence(F.lit(0), F.char_length(right))
    start = F.struct(first.alias("before"), first.alias("above"))
    last = F.aggregate(F.sequence(F.lit(1), F.char_length(left)), start, next_row, lambda rows: F.element_at(rows["above"], -1))
    return F.when(F.char_length(left) > 0, last).otherwise(F.char_length(right))


def misspelled_terms(log: DataFrame, terms=TERMS) -> DataFrame:
    """Queries that differ from a tracked term in at most a third of its letters,
    not counting inner spaces, with their searches.

    Two texts within ``k`` edits become equal by deleting at most ``k``
    characters from each.  Queries and terms meet on what such deletions leave,
    so a query is only compared with terms that may be close to it.
    """
    spark, most = log.sparkSession, max(len(t) for t in terms) // 3
    longest = max(len(t) + len(t) // 3 for t in terms)
    searches = log.select("search_id", normalized_query("query_text").alias("query")).where((F.col("query") != "") & ~F.col("query").isin(list(terms)))
    counts = searches.distinct().groupBy("query").agg(F.count("*").alias("searches"))
    compact = counts.withColumn("letters", F.replace("query", F.lit(" "))).where(F.char_length("letters") <= longest)
    left = compact.withColumn("key", F.explode(_shortened(F.col("letters"), most)))
    allowed = spark.createDataFrame([(t, len(t) // 3) for t in terms], "term string, allowed int")
    right = allowed.withColumn("key", F.explode(_shortened(F.col("term"), most)))
    close = left.join(right, "key").select("term", "allowed", "query", "letters", "searches").distinct()
    return close.withColumn("edits", edit_distance(F.col("letters"), F.col("term"))).where("edits <= allowed").select("term", "query", "edits", "searches")
