"""Reports over the layers: snapshots, drift, coverage, rank analytics.

Most reports over final first reduce it to one row per key (a stored key can
repeat, even with two ranks): the row with the smallest rank, then the
greatest interest.  That reduction is a grouped ``min`` over a struct, which
combines partially before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termshare.functions.dates import is_sunday, is_weekly_interval
from termshare.functions.text import is_missing_region
from termshare.operators.keys import null_safe_key_join
from termshare.operators.latest import first_per_key_by_version, latest_per_key
from termshare.operators.rank import rank_terms
from termshare.operators.reshape import to_staging_rows
from termshare.plans.loads import rebuild_final, staging_candidates
from termshare.schemas import DEMOTED_TERM, GROUP_KEY, RAW_KEY, STAGING_KEY, TERMS
from termshare.session import reliable_checkpoint

INTEREST = "search_term_interest"


# ---------------------------------------------------------------- final views


def final_view(final: DataFrame, weekly_only: bool = False) -> DataFrame:
    """One row per final key with a non-NULL country: the smallest rank, then
    the greatest interest (NULL last).  ``weekly_only`` keeps intervals of
    exactly seven days."""
    rows = final.where(F.col("country").isNotNull())
    if weekly_only:
        rows = rows.where(F.datediff("end_date", "start_date") == 7)
    best = F.struct(
        F.col("rank"),
        F.col(INTEREST).isNull().alias("_null"),
        (-F.col(INTEREST)).alias("_neg"),
        F.col(INTEREST).alias("_v"),
    )
    g = rows.groupBy(*STAGING_KEY).agg(F.min(best).alias("_b"))
    return g.select(*STAGING_KEY, F.col("_b._v").alias(INTEREST), F.col("_b.rank").alias("rank"))


def rank_counts_by_term(final: DataFrame) -> DataFrame:
    v = final_view(final)
    return v.groupBy("start_date", "end_date", "search_term", "rank").agg(
        F.count(F.lit(1)).alias("regions")
    )


def top_term_by_region_week(final: DataFrame) -> DataFrame:
    rows = final.where(F.col("country").isNotNull())
    best = F.struct(
        F.col("rank"),
        F.col(INTEREST).isNull().alias("_null"),
        (-F.col(INTEREST)).alias("_neg"),
        F.col("search_term"),
        F.col(INTEREST).alias("_v"),
    )
    g = rows.groupBy(*GROUP_KEY).agg(F.min(best).alias("_b"))
    return g.select(
        *GROUP_KEY,
        F.col("_b.search_term").alias("top_term"),
        F.col("_b._v").alias("top_interest"),
        F.col("_b.rank").alias("top_rank"),
    )


def vpn_first_share_by_week(final: DataFrame, term: str = DEMOTED_TERM) -> DataFrame:
    rows = final.where(F.col("country").isNotNull())
    per_region = rows.groupBy(*GROUP_KEY).agg(
        F.max((F.col("search_term") == term) & (F.col("rank") == 1)).alias("_first")
    )
    g = per_region.groupBy("start_date", "end_date").agg(
        F.count(F.lit(1)).alias("regions"), F.count_if(F.col("_first")).alias("vpn_first")
    )
    return g.select(
        "start_date",
        "end_date",
        "regions",
        "vpn_first",
        (F.col("vpn_first") / F.col("regions")).alias("vpn_first_share"),
    )


def vpn_share_gap(final: DataFrame, term: str = DEMOTED_TERM) -> DataFrame:
    v = final_view(final)
    is_term = F.col("search_term") == term
    g = v.groupBy(*GROUP_KEY).agg(
        F.max(F.when(is_term, F.col(INTEREST))).alias("vpn_interest"),
        F.max(F.when(~is_term, F.col(INTEREST))).alias("best_other"),
    )
    g = g.where(F.col("vpn_interest").isNotNull() & F.col("best_other").isNotNull())
    return g.select(*GROUP_KEY, "vpn_interest", "best_other", (F.col("vpn_interest") - F.col("best_other")).alias("gap"))


def vpn_tie_groups(final: DataFrame, term: str = DEMOTED_TERM) -> DataFrame:
    v = final_view(final)
    is_term = F.col("search_term") == term
    w = Window.partitionBy(*GROUP_KEY)
    v = v.withColumn("_vpn", F.max(F.when(is_term, F.col(INTEREST))).over(w))
    g = v.groupBy(*GROUP_KEY).agg(
        F.first("_vpn").alias("vpn_interest"),
        F.count_if(~is_term & (F.col(INTEREST) == F.col("_vpn"))).alias("tied_terms"),
        F.max(F.when(is_term, F.col("rank"))).alias("vpn_rank"),
    )
    return g.where(F.col("vpn_interest").isNotNull() & (F.col("tied_terms") > 0)).select(
        *GROUP_KEY, "vpn_interest", "tied_terms", "vpn_rank"
    )


def global_weekly_share(final: DataFrame) -> DataFrame:
    v = final_view(final)
    return v.groupBy("start_date", "end_date", "search_term").agg(
        F.count(INTEREST).alias("regions"), F.avg(INTEREST).alias("mean_interest")
    )


def _days(c: str) -> F.Column:
    return F.unix_date(F.col(c)).cast("long")


def moving_average_share(final: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing mean over the current and previous ``weeks - 1`` weeks; absent
    weeks are skipped, not counted as zero."""
    v = final_view(final, weekly_only=True)
    w = (
        Window.partitionBy("country", "search_term")
        .orderBy(_days("start_date"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return v.select(
        "country",
        "search_term",
        "start_date",
        F.avg(INTEREST).over(w).alias("avg_4w"),
        F.count(INTEREST).over(w).alias("weeks_used"),
    )


def _previous_week(v: DataFrame) -> DataFrame:
    """Add the rank held in the interval that starts seven days earlier,
    whatever other intervals start in between."""
    w = Window.partitionBy("country", "search_term").orderBy(_days("start_date")).rangeBetween(-7, -7)
    return v.withColumn("previous_rank", F.max("rank").over(w))


def weekly_rank_changes(final: DataFrame) -> DataFrame:
    v = _previous_week(final_view(final, weekly_only=True))
    return v.select(
        "country",
        "search_term",
        "start_date",
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
    )


def region_rank_volatility(final: DataFrame) -> DataFrame:
    v = _previous_week(final_view(final, weekly_only=True))
    return v.groupBy("country", "search_term").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col("previous_rank").isNotNull() & (F.col("previous_rank") != F.col("rank"))).alias(
            "rank_changes"
        ),
    )


def rank_transition_counts(final: DataFrame) -> DataFrame:
    """How often a term moves from one rank to another between consecutive
    weeks, counted over all regions and weeks: the week-to-week transition
    counts of each term's rank."""
    v = _previous_week(final_view(final, weekly_only=True)).where(F.col("previous_rank").isNotNull())
    return v.groupBy("search_term", "previous_rank", "rank").agg(F.count(F.lit(1)).alias("transitions"))


def term_share_trend(final: DataFrame) -> DataFrame:
    """Per region and term, the least-squares slope of interest against the
    week number (interest points per week) over its weekly rows, with the
    number of weeks and the first and last week; NULL slope with fewer than
    two distinct weeks of non-NULL interest."""
    v = final_view(final, weekly_only=True)
    week = (_days("start_date") / 7).cast("double")
    g = v.groupBy("country", "search_term").agg(
        F.count(INTEREST).alias("weeks"),
        F.min("start_date").alias("first_week"),
        F.max("start_date").alias("last_week"),
        F.regr_slope(F.col(INTEREST).cast("double"), week).alias("_slope"),
    )
    return g.select(
        "country", "search_term", "weeks", "first_week", "last_week",
        F.round("_slope", 6).alias("slope_per_week"),
    )


def top_rank_streaks(final: DataFrame) -> DataFrame:
    """Longest run of consecutive rank-1 weeks per region and term (gaps and
    islands: week number minus row number is constant along a run)."""
    firsts = (
        final.where(
            F.col("country").isNotNull()
            & (F.datediff("end_date", "start_date") == 7)
            & (F.col("rank") == 1)
        )
        .select("country", "search_term", "start_date")
        .distinct()
    )
    # Weeks of one run start on the same weekday, so number the weeks within
    # each weekday; along a run, week number minus row number is constant.
    firsts = firsts.withColumn("_dow", F.dayofweek("start_date"))
    w = Window.partitionBy("country", "search_term", "_dow").orderBy("start_date")
    islands = firsts.withColumn(
        "_island", F.floor(_days("start_date") / 7) - F.row_number().over(w)
    )
    runs = islands.groupBy("country", "search_term", "_dow", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("start_date").alias("_start")
    )
    best = runs.groupBy("country", "search_term").agg(
        F.max(F.struct(F.col("_len"), (-_days("_start")).alias("_neg"), F.col("_start"))).alias("_b")
    )
    return best.select(
        "country",
        "search_term",
        F.col("_b._len").alias("longest_streak"),
        F.col("_b._start").alias("streak_start"),
    )


def _percentile_positions(v: DataFrame, group) -> DataFrame:
    """Exact order statistics at ceil(n/2) and ceil(9n/10) from value counts.

    Counting each distinct value first keeps every group as small as its
    number of distinct values, however many regions it covers.
    """
    counts = v.where(F.col(INTEREST).isNotNull()).groupBy(*group, INTEREST).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w_all = Window.partitionBy(*group)
    w_run = w_all.orderBy(INTEREST).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumns({"_n": F.sum("_c").over(w_all), "_cum": F.sum("_c").over(w_run)})
    med_pos = F.floor((F.col("_n") + 1) / 2)
    p90_pos = F.floor((F.col("_n") * 9 + 9) / 10)
    return cum.groupBy(*group).agg(
        F.first("_n").cast("long").alias("regions"),
        F.min(F.when(F.col("_cum") >= med_pos, F.col(INTEREST))).alias("median"),
        F.min(F.when(F.col("_cum") >= p90_pos, F.col(INTEREST))).alias("p90"),
    )


def term_share_percentiles(final: DataFrame) -> DataFrame:
    return _percentile_positions(final_view(final), ["start_date", "end_date", "search_term"])


def approx_share_percentiles(final: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Mergeable-sketch percentiles; relative rank error about 1/accuracy."""
    v = final_view(final).where(F.col(INTEREST).isNotNull())
    g = v.groupBy("start_date", "end_date", "search_term").agg(
        F.count(F.lit(1)).alias("regions"),
        F.percentile_approx(INTEREST, [0.5, 0.9], accuracy).alias("_p"),
    )
    return g.select(
        "start_date",
        "end_date",
        "search_term",
        "regions",
        F.col("_p")[0].cast("long").alias("median"),
        F.col("_p")[1].cast("long").alias("p90"),
    )


def rank_consistency(final: DataFrame, demoted: str = DEMOTED_TERM) -> DataFrame:
    """Stored ranks that disagree with the ranking rule applied to the
    distinct (term, interest) pairs of the same group."""
    pairs = final.select(*GROUP_KEY, "search_term", INTEREST).distinct()
    expected = rank_terms(pairs, GROUP_KEY, demoted=demoted, rank_column="expected_rank")
    # Repeated rows are kept in the output; count them before the join and
    # expand after, so many copies of one row never meet in one join task.
    counted = final.groupBy(*final.columns).agg(F.count(F.lit(1)).alias("_copies"))
    joined = null_safe_key_join(counted, expected, list(GROUP_KEY) + ["search_term", INTEREST])
    wrong = joined.where(F.col("rank") != F.col("expected_rank"))
    return wrong.select(
        "country", "search_term", INTEREST, "start_date", "end_date", "rank", "expected_rank",
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
    ).drop("_copy")


def multi_rank_keys(final: DataFrame) -> DataFrame:
    g = final.groupBy(*STAGING_KEY).agg(
        F.count_distinct("rank").alias("ranks"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return g.where(F.col("ranks") > 1)


# ---------------------------------------------------------------- raw views


def refetch_summary(raw: DataFrame, terms=TERMS) -> DataFrame:
    values = F.struct(*[F.col(t) for t in terms])
    g = raw.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("batch_date").alias("batch_dates"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    return g.select(
        *RAW_KEY,
        "fetches",
        "batch_dates",
        "first_batch",
        "last_batch",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_changed"),
    )


def same_day_conflicts(raw: DataFrame, terms=TERMS) -> DataFrame:
    values = F.struct(*[F.col(t) for t in terms])
    per_day = raw.groupBy(*RAW_KEY, "batch_date").agg(F.count_distinct(values).alias("_v"))
    newest = per_day.groupBy(*RAW_KEY).agg(F.max(F.struct("batch_date", "_v")).alias("_n"))
    return newest.where(F.col("_n._v") > 1).select(
        *RAW_KEY, F.col("_n.batch_date").alias("batch_date"), F.col("_n._v").cast("long").alias("variants")
    )


def interval_anomalies(raw: DataFrame) -> DataFrame:
    g = raw.groupBy("start_date", "end_date").agg(F.count(F.lit(1)).alias("rows"))
    g = g.where(~is_weekly_interval("start_date", "end_date"))
    return g.select(
        "start_date",
        "end_date",
        F.datediff("end_date", "start_date").alias("length_days"),
        is_sunday("start_date").alias("starts_on_sunday"),
        "rows",
    )


def missing_weeks_by_region(raw: DataFrame) -> DataFrame:
    """Weeks absent for a region between its first and last loaded week."""
    weekly = raw.where(is_weekly_interval("start_date", "end_date")).select("geoName", "start_date")
    have = weekly.distinct()
    span = have.groupBy("geoName").agg(F.min("start_date").alias("_lo"), F.max("start_date").alias("_hi"))
    expected = span.where(F.col("_hi") > F.col("_lo")).select(
        "geoName",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("start_date"),
    )
    gaps = expected.join(have, ["geoName", "start_date"], "left_anti")
    return gaps.select("geoName", "start_date", F.date_add("start_date", 7).alias("end_date"))


def share_total_histogram(raw: DataFrame, terms=TERMS) -> DataFrame:
    latest = latest_per_key(raw, RAW_KEY, "batch_date", terms)
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(t), F.lit(0)) for t in terms])
    any_value = reduce(lambda a, b: a | b, [F.col(t).isNotNull() for t in terms])
    any_null = reduce(lambda a, b: a | b, [F.col(t).isNull() for t in terms])
    rows = latest.select(F.when(any_value, total).alias("total"), any_null.alias("_has_null"))
    return rows.groupBy("total").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if("_has_null").alias("keys_with_null")
    )


def replay_by_batch_date(raw: DataFrame, as_of=None, terms=TERMS) -> DataFrame:
    """Staging as weekly runs would have left it by ``as_of``: each key keeps
    the row of its earliest fetch (later refetches never show)."""
    rows = raw if as_of is None else raw.where(F.col("batch_date") <= F.lit(as_of).cast("date"))
    return to_staging_rows(first_per_key_by_version(rows, RAW_KEY, "batch_date", terms), terms)


# ---------------------------------------------------------------- layer comparisons


def ignored_corrections(raw: DataFrame, staging: DataFrame, terms=TERMS) -> DataFrame:
    latest = staging_candidates(raw, terms).withColumnRenamed(INTEREST, "latest_interest")
    # The output is distinct, so copies collapse before the join.
    st = staging.select(*STAGING_KEY, F.col(INTEREST).alias("staging_interest")).distinct()
    joined = st.join(latest, list(STAGING_KEY))
    diff = joined.where(~F.col("staging_interest").eqNullSafe(F.col("latest_interest")))
    return diff.select(
        "country", "search_term", "start_date", "end_date", "staging_interest", "latest_interest"
    ).distinct()


def rebuild_drift(raw: DataFrame, final: DataFrame, terms=TERMS) -> DataFrame:
    rebuilt = rebuild_final(raw, terms).select(
        *STAGING_KEY, F.col(INTEREST).alias("rebuilt_interest"), F.col("rank").alias("rebuilt_rank")
    )
    stored = final.select(
        *STAGING_KEY, F.col(INTEREST).alias("final_interest"), F.col("rank").alias("final_rank")
    ).distinct()
    joined = stored.join(rebuilt, list(STAGING_KEY))
    drift = ~F.col("final_interest").eqNullSafe(F.col("rebuilt_interest")) | (
        F.col("final_rank") != F.col("rebuilt_rank")
    )
    return (
        joined.where(drift)
        .select(
            "country", "search_term", "start_date", "end_date",
            "final_interest", "final_rank", "rebuilt_interest", "rebuilt_rank",
        )
        .distinct()
    )


def staging_final_gaps(staging: DataFrame, final: DataFrame) -> DataFrame:
    """Keys that only one of the two layers holds; a key with a NULL part equals none.

    Both layers are counted in one pass, which holds each key once.
    """
    keys = list(STAGING_KEY)
    rows = staging.select(*keys, F.lit(True).alias("_staged"), F.lit(False).alias("_ranked")).unionByName(
        final.select(*keys, F.lit(False).alias("_staged"), F.lit(True).alias("_ranked"))
    )
    held = rows.groupBy(*keys).agg(F.max("_staged").alias("_staged"), F.max("_ranked").alias("_ranked"))
    partial = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys])
    sides = F.array(
        F.when(F.col("_staged") & (partial | ~F.col("_ranked")), "staging_only"),
        F.when(F.col("_ranked") & (partial | ~F.col("_staged")), "final_only"),
    )
    return held.select(F.explode(F.array_compact(sides)).alias("side"), *keys)


def layer_coverage_by_week(raw: DataFrame, staging: DataFrame, final: DataFrame) -> DataFrame:
    parts = [
        raw.select("start_date", "end_date", F.lit("raw").alias("_layer"), F.col("geoName").alias("_region")),
        staging.select("start_date", "end_date", F.lit("staging").alias("_layer"), F.col("country").alias("_region")),
        final.select("start_date", "end_date", F.lit("final").alias("_layer"), F.col("country").alias("_region")),
    ]
    distinct = reduce(DataFrame.unionByName, parts).distinct()
    present = F.col("_region").isNotNull()
    return distinct.groupBy("start_date", "end_date").agg(
        *[
            F.count_if(present & (F.col("_layer") == layer)).alias(f"{layer}_regions")
            for layer in ("raw", "staging", "final")
        ]
    )


def missing_region_rows(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows whose region is missing or a placeholder, per table and value.

    ``tables`` maps a table name to (rows, region column).
    """
    parts = [
        rows.where(is_missing_region(col)).select(F.lit(name).alias("table_name"), F.col(col).alias("region"))
        for name, (rows, col) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "region").agg(
        F.count(F.lit(1)).alias("rows")
    )


def corrected_groups(raw: DataFrame, staging: DataFrame, terms=TERMS) -> DataFrame:
    """Rebuilt rows of the groups whose staged (term, interest) multiset
    differs from the newest raw fetch.  Exact: the two multisets are compared
    by counting each (term, interest) pair on both sides."""
    rebuilt = reliable_checkpoint(rebuild_final(raw, terms))  # used four times below
    g = list(GROUP_KEY)
    pair = g + ["search_term", INTEREST]
    s_counts = staging.where(F.col("country").isNotNull()).groupBy(*pair).agg(F.count(F.lit(1)).alias("_s"))
    r_counts = rebuilt.groupBy(*pair).agg(F.count(F.lit(1)).alias("_r"))
    cond = [s_counts[c].eqNullSafe(r_counts[c]) for c in pair]
    both = s_counts.join(r_counts, cond, "full_outer").select(
        *[F.coalesce(s_counts[c], r_counts[c]).alias(c) for c in g],
        F.coalesce("_s", F.lit(0)).alias("_s"),
        F.coalesce("_r", F.lit(0)).alias("_r"),
    )
    differing = both.where(F.col("_s") != F.col("_r")).select(*g).distinct()
    in_staging = staging.where(F.col("country").isNotNull()).select(*g).distinct()
    in_rebuild = rebuilt.select(*g).distinct()
    targets = differing.join(in_staging, g, "left_semi").join(in_rebuild, g, "left_semi")
    return rebuilt.join(targets, g, "left_semi").select(*rebuilt.columns)
