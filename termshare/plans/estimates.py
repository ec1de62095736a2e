"""Estimates that need more than counts: how firm a weekly rank is, and where a
term's interest moved to a new level.

Both work on one short list at a time (the searches of a region's week by term, or
a term's weeks in a region), which Spark deals out; numpy does the arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.functions.dates import week_start
from termshare.plans.reports import INTEREST, final_view
from termshare.schemas import DEMOTED_TERM, TERMS
from termshare.sources.search_log import counted_searches

#: Weeks with up to so many searches share their repetitions with others of the same number.
MOST_SHARED = 255


def order_of_ties(terms, demoted: str | None = DEMOTED_TERM) -> list[str]:
    """Terms as they rank at equal numbers."""
    return sorted(terms, key=lambda t: (t == demoted, t))


def ranks(counts: np.ndarray) -> np.ndarray:
    """Rank from 1 of each column within its row: higher first, then by column."""
    return np.argsort(np.argsort(-counts, axis=-1, kind="stable"), axis=-1, kind="stable") + 1


def same_rank_share(counts: np.ndarray, seed: int, draws: int) -> np.ndarray:
    """How often each column keeps its rank when as many searches as there are
    are drawn from them anew."""
    rng = np.random.Generator(np.random.PCG64(seed))
    drawn = rng.multinomial(int(counts.sum()), counts / counts.sum(), draws)
    return (ranks(drawn) == ranks(counts)).mean(axis=0)


@lru_cache(maxsize=None)
def redrawn(searches: int, draws: int) -> np.ndarray:
    """As many searches as there are, drawn anew ``draws`` times: row k tells how many
    of each repetition are among the first k."""
    rng = np.random.Generator(np.random.PCG64(searches))
    drawn = rng.integers(0, searches, (draws, searches)) + searches * np.arange(draws)[:, None]
    times = np.bincount(drawn.ravel(), minlength=draws * searches).reshape(draws, searches)
    return np.concatenate((np.zeros((1, draws)), np.cumsum(times, axis=1).T)).astype(np.uint8)


def same_rank_shares(counts: np.ndarray, draws: int) -> np.ndarray:
    """``same_rank_share`` of many rows whose sums are equal and at most ``MOST_SHARED``."""
    shares = np.zeros(counts.shape)
    for k in range(0, len(counts), 256):
        some = counts[k : k + 256]
        ends = np.concatenate((np.zeros((len(some), 1), int), np.cumsum(some, axis=1)), axis=1)
        drawn = np.diff(redrawn(int(ends[0, -1]), draws)[ends], axis=1)
        place = np.ones_like(drawn)
        for a in range(some.shape[1]):
            for b in range(a + 1, some.shape[1]):
                ahead = drawn[:, a] >= drawn[:, b]
                place[:, b] += ahead
                place[:, a] += ~ahead
        shares[k : k + 256] = (place == ranks(some)[:, :, None]).mean(axis=2)
    return shares


def rank_confidence(log: DataFrame, terms=TERMS, draws: int = 2000) -> DataFrame:
    """Each term's weekly rank in a region, with the probability that other
    searches of the same number and kind would have ranked it alike.

    The probability comes from ``draws`` repetitions, so its standard error is at
    most 0.012 by default.  Their random numbers depend on the number of searches,
    above ``MOST_SHARED`` on the region and week, so a rerun gives the same values.
    Drawing anew for one week alone is slow, but there are few weeks with so many
    searches for the size of the log.
    """
    names = order_of_ties(terms)
    searches = counted_searches(log, terms).select(F.col("geoName").alias("geo_name"), week_start("day").alias("start_date"), "search_term")
    counts = searches.groupBy("geo_name", "start_date").agg(*[F.count_if(F.col("search_term") == name).alias(f"n{k}") for k, name in enumerate(names)])
    seeded = counts.select("geo_name", "start_date", F.xxhash64("geo_name", "start_date").alias("seed"), F.array(*[f"n{k}" for k in range(len(names))]).alias("counts"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = np.array(batch["counts"].tolist()).reshape(-1, len(names))
            total, seeds = numbers.sum(axis=1), batch["seed"].tolist()
            sure = np.zeros(numbers.shape)
            for n in np.unique(total[total <= MOST_SHARED]):
                kinds, kind = np.unique(numbers[total == n], axis=0, return_inverse=True)
                sure[total == n] = same_rank_shares(kinds, draws)[kind]
            for k in np.flatnonzero(total > MOST_SHARED):
                sure[k] = same_rank_share(numbers[k], seeds[k] & (1 << 63) - 1, draws)
            yield pd.DataFrame({
                "geo_name": batch["geo_name"].repeat(len(names)),
                "start_date": batch["start_date"].repeat(len(names)),
                "search_term": names * len(batch),
                "searches": numbers.ravel(),
                "rank": ranks(numbers).ravel(),
                "confidence": sure.ravel(),
            })

    return seeded.mapInPandas(judge, "geo_name string, start_date date, search_term string, searches long, rank long, confidence double")


def best_split(values: np.ndarray, least: int = 8) -> list[int]:
    """Where the runs of a series begin in the cheapest split.

    A split costs the squared distances of all values from their run's mean, and
    for every run three times the logarithm of the series' length, in units of
    the noise between neighbours.  Runs have at least ``least`` values.  The
    cheapest split up to each value follows from those up to earlier ones.
    """
    n = values.size
    if n < 2 * least:
        return [0]
    price = 3 * max(1.0, float(np.mean(np.diff(values) ** 2)) / 2) * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + spread + price
        begin[end] = np.argmin(total)
        cost[end] = total[begin[end]]
    found, end = [], n
    while end:
        end = int(begin[end])
        found.append(end)
    return found[::-1]


def interest_level_shifts(final: DataFrame, least: int = 8) -> DataFrame:
    """The lasting levels of each term's weekly interest in a region, and how far
    each lies from the one before.

    A series has one value a week at most, so it stays short however much data
    there is.  Weeks without a value are skipped.
    """
    weeks = final_view(final, weekly_only=True).where(F.col(INTEREST).isNotNull())
    series = weeks.groupBy("country", "search_term").agg(F.array_sort(F.collect_list(F.struct("start_date", INTEREST))).alias("weeks"))
    series = series.select("country", "search_term", F.col("weeks.start_date").alias("dates"), F.col(f"weeks.{INTEREST}").alias("values"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["country", "search_term", "start_date", "last_start", "weeks", "level", "shift"]
        for batch in batches:
            rows = []
            for country, term, dates, values in batch.itertuples(index=False):
                begins, numbers, before = best_split(np.asarray(values, float), least), np.asarray(values, float), None
                for a, b in zip(begins, [*begins[1:], len(numbers)]):
                    level = float(numbers[a:b].mean())
                    rows.append((country, term, dates[a], dates[b - 1], b - a, level, None if before is None else level - before))
                    before = level
            yield pd.DataFrame(rows, columns=columns).astype({"shift": float})

    found = series.mapInPandas(split, "country string, search_term string, start_date date, last_start date, weeks long, level double, shift double")
    return found.withColumn("shift", F.when(~F.isnan("shift"), F.col("shift")))
