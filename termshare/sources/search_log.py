"""The search log: shares and volumes computed from individual searches.

A search counts for a term when its region is known and its query, trimmed
and lower-cased, equals the term.  A search delivered twice (same
``search_id``, identical row) counts once.  Weeks run from the Sunday on or
before the search's UTC date.

Copies of a search are identical rows, so deduplication is a ``distinct``
over the few columns a report needs (``search_id`` among them).  That plans
as a hash aggregate that drops copies on the map side and shuffles on a key
led by the high-cardinality id, so a region holding a large share of the log
is spread over all tasks; the per-region counts that follow combine
partially before their own small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.functions.dates import utc_date, week_start
from termshare.functions.shares import share_value
from termshare.functions.text import normalized_query, term_of_query
from termshare.schemas import TERMS
from termshare.session import reliable_checkpoint


def counted_searches(log: DataFrame, terms=TERMS) -> DataFrame:
    """One row per distinct search that counts for a term:
    (search_id, geoName, search_term, day)."""
    rows = log.select(
        "search_id",
        F.col("geo_name").alias("geoName"),
        term_of_query("query_text", terms).alias("search_term"),
        utc_date("searched_at").alias("day"),
    ).where(F.col("geoName").isNotNull() & F.col("search_term").isNotNull())
    return rows.distinct()


def shares_from_counts(counts: DataFrame, group, terms=TERMS) -> DataFrame:
    """Wide share rows from per-group term counts ``n_<term>``."""
    total = sum((F.col(f"n_{t}") for t in terms), F.lit(0))
    with_total = counts.withColumn("_total", total).where(F.col("_total") > 0)
    return with_total.select(*group, *[share_value(F.col(f"n_{t}"), F.col("_total")).alias(t) for t in terms])


def term_counts(counted: DataFrame, group, terms=TERMS) -> DataFrame:
    return counted.groupBy(*group).agg(
        *[F.count_if(F.col("search_term") == t).alias(f"n_{t}") for t in terms]
    )


def term_share_by_region(log: DataFrame, terms=TERMS) -> DataFrame:
    """Each term's whole-number percentage share per region and week."""
    c = counted_searches(log, terms).withColumn("start_date", week_start("day"))
    shares = shares_from_counts(term_counts(c, ["geoName", "start_date"], terms), ["geoName", "start_date"], terms)
    return shares.select(
        "geoName", *terms, "start_date", F.date_add("start_date", 7).alias("end_date")
    )


def events_to_raw(log: DataFrame, start, end, batch_date, terms=TERMS) -> DataFrame:
    """One raw fetch computed from the log: shares per region over the days
    ``start <= day < end``, stamped with the interval and ``batch_date``."""
    s, e, b = (F.lit(v).cast("date") for v in (start, end, batch_date))
    first, last = (F.timestamp_seconds(F.unix_date(d).cast("long") * 86400) for d in (s, e))
    c = counted_searches(log.where((F.col("searched_at") >= first) & (F.col("searched_at") < last)), terms)
    shares = shares_from_counts(term_counts(c, ["geoName"], terms), ["geoName"], terms)
    return shares.select(
        "geoName", *terms, s.alias("start_date"), e.alias("end_date"), b.alias("batch_date")
    )


def search_volume_by_region_week(log: DataFrame, terms=TERMS) -> DataFrame:
    rows = log.where(F.col("geo_name").isNotNull()).select(
        "search_id",
        "geo_name",
        "user_id",
        week_start(utc_date("searched_at")).alias("start_date"),
        term_of_query("query_text", terms).isNotNull().alias("_match"),
    ).distinct()
    g = rows.groupBy("geo_name", "start_date").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("_match").alias("matching"),
        F.count_distinct("user_id").alias("users"),
    )
    return g.select("geo_name", "start_date", F.date_add("start_date", 7).alias("end_date"), "searches", "matching", "users")


def approx_distinct_searchers(log: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct signed-in users per region and week.

    Its standard error is 0.8 % by default.  The sketch of a week with few users
    takes a few bytes and grows with them up to 16 kilobytes, so many small regions
    need no more memory than their users.
    """
    rows = log.where(F.col("geo_name").isNotNull() & F.col("user_id").isNotNull()).select(
        "geo_name", "user_id", week_start(utc_date("searched_at")).alias("start_date")
    )
    g = rows.groupBy("geo_name", "start_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(precision))).alias("users_estimate")
    )
    return g.select("geo_name", "start_date", F.date_add("start_date", 7).alias("end_date"), "users_estimate")


def query_variants(log: DataFrame, terms=TERMS) -> DataFrame:
    rows = log.select("search_id", "query_text", term_of_query("query_text", terms).alias("term"))
    rows = rows.where(F.col("term").isNotNull()).distinct()
    return rows.groupBy("term", "query_text").agg(F.count(F.lit(1)).alias("searches"))


def related_queries(log: DataFrame, terms=TERMS) -> DataFrame:
    """The other queries that each term's searchers make, by distinct users.

    ``lift`` compares how often the term's searchers make a query with how
    often all users do; above 1 the query is distinctive for them.

    The log is reduced to distinct users and queries once.  Each of those rows
    then meets at most one row per term, however many queries a user makes.
    """
    searches = log.select("user_id", normalized_query("query_text").alias("query"))
    made = reliable_checkpoint(searches.where(F.col("user_id").isNotNull() & (F.col("query") != "")).distinct())
    users = made.groupBy("query").agg(F.count(F.lit(1)).alias("query_users"))
    searchers = made.where(F.col("query").isin(list(terms))).withColumnRenamed("query", "term")
    both = made.join(searchers, "user_id").where(F.col("term") != F.col("query"))
    common = both.groupBy("term", "query").agg(F.count(F.lit(1)).alias("common_users"))
    term_users = users.where(F.col("query").isin(list(terms))).select(F.col("query").alias("term"), F.col("query_users").alias("term_users"))
    all_users = made.agg(F.count_distinct("user_id")).first()[0]
    lift = F.col("common_users") * F.lit(all_users) / (F.col("term_users") * F.col("query_users"))
    return common.join(users, "query").join(term_users, "term").select(
        "term", "query", "term_users", "query_users", "common_users", lift.alias("lift")
    )


def late_search_arrivals(log: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Searches per week and how many reached the log after the week closed
    plus ``grace_hours``."""
    per_search = log.groupBy("search_id").agg(
        F.min("searched_at").alias("searched_at"), F.min("received_at").alias("received_at")
    )
    start = week_start(utc_date("searched_at"))
    rows = per_search.select(
        start.alias("start_date"),
        "received_at",
        F.floor((F.unix_micros("received_at") - F.unix_micros("searched_at")) / 1_000_000).cast("long").alias("_delay"),
    )
    close_seconds = (F.unix_date(F.date_add("start_date", 7)).cast("long") * 86400) + int(grace_hours) * 3600
    rows = rows.withColumn("_late", F.unix_micros("received_at") > close_seconds * 1_000_000)
    g = rows.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("_late").alias("late"),
        F.max("_delay").alias("max_delay_seconds"),
    )
    return g.select("start_date", F.date_add("start_date", 7).alias("end_date"), "searches", "late", "max_delay_seconds")


def computed_vs_fetched_shares(raw: DataFrame, log: DataFrame, terms=TERMS) -> DataFrame:
    """Fetched shares (newest raw fetch) beside shares computed from the log."""
    from termshare.operators.latest import latest_per_key

    fetched = latest_per_key(raw).select(
        "geoName", "start_date", "end_date", *[F.col(t).alias(f"f_{t}") for t in terms]
    )
    computed = term_share_by_region(log, terms).select(
        "geoName", "start_date", "end_date", *[F.col(t).alias(f"c_{t}") for t in terms]
    )
    both = fetched.join(computed, ["geoName", "start_date", "end_date"])
    pairs = []
    for t in terms:
        pairs += [F.lit(t), F.col(f"f_{t}"), F.col(f"c_{t}")]
    long = both.select(
        "geoName", "start_date", "end_date",
        F.stack(F.lit(len(terms)), *pairs).alias("search_term", "fetched", "computed"),
    )
    return long.withColumn("difference", F.col("computed") - F.col("fetched"))
