"""Signals in the weekly history of final: spikes, and the week to come."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termshare.functions.ordering import rank_order
from termshare.plans.reports import INTEREST, final_view

SERIES = ("country", "search_term")
#: Numbers of trailing weeks whose mean may serve as a forecast.
SPANS = (1, 2, 4, 8, 13, 26, 52)
#: Earlier values that one task sorts at once.
MOST_SORTED = 1 << 20


def _earlier(first_day: int | None) -> Window:
    """The rows of a series that start at least 7 and at most ``first_day``
    days before the current one."""
    start = Window.unboundedPreceding if first_day is None else -first_day
    return Window.partitionBy(*SERIES).orderBy(F.unix_date("start_date").cast("long")).rangeBetween(start, -7)


def _medians(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Median of the first values of each row, infinite ones standing for none; the
    mean of the middle two if even."""
    ordered, row = np.sort(rows, axis=1), np.arange(sizes.size)
    return (ordered[row, (sizes - 1) // 2] + ordered[row, sizes // 2]) / 2


def levels_before(series: np.ndarray, day: np.ndarray, values: np.ndarray, days: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the values with at least ``least`` others of their series that lie
    7 to ``days`` days before, with the median of those and their median distance
    from it.  The values are in order of series and day."""
    if not values.size:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
    at = series * (np.ptp(day) + days + 1) + day
    first, end = np.searchsorted(at, at - days), np.searchsorted(at, at - 7, "right")
    judged = np.flatnonzero(end - first >= least)
    levels, spreads = np.zeros(judged.size), np.zeros(judged.size)
    width = int((end - first).max())
    step = max(1, MOST_SORTED // max(width, 1))
    for k in range(0, judged.size, step):
        begin, sizes = first[judged[k : k + step]], (end - first)[judged[k : k + step]]
        place = np.arange(width)
        before = np.where(place < sizes[:, None], values[np.minimum(begin[:, None] + place, values.size - 1)], np.inf)
        levels[k : k + step] = _medians(before, sizes)
        spreads[k : k + step] = _medians(np.abs(before - levels[k : k + step, None]), sizes)
    return judged, levels, spreads


def interest_spikes(final: DataFrame, k: float = 5, days: int = 182, least: int = 13) -> DataFrame:
    """Weeks whose interest lies more than ``k`` spreads from the level of the
    ``days`` days before.

    The level is the median of the earlier weeks and the spread the median
    distance from it (at least 1 point), so one earlier spike moves neither.
    Weeks with fewer than ``least`` earlier values are not judged.  A series has one
    value a day at most, so it stays short however much data there is.
    """
    v = final_view(final, weekly_only=True).where(F.col(INTEREST).isNotNull())
    weeks = v.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct(F.unix_date("start_date").alias("day"), INTEREST))).alias("weeks"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = np.repeat(np.arange(len(batch)), batch.column("days").value_lengths().to_numpy())
            day, values = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("days", "values"))
            at, level, spread = levels_before(series, day, values.astype(float), days, least)
            far = np.abs(values[at] - level) > k * np.maximum(spread, 1)
            at = at[far]
            names = [batch.column(c).take(pa.array(series[at])) for c in SERIES]
            found = [*names, *(pa.array(x) for x in (day[at].astype(np.int32), values[at], level[far], spread[far]))]
            yield pa.record_batch(found, names=[*SERIES, "day", INTEREST, "level", "spread"])

    listed = weeks.select(*SERIES, F.col("weeks.day").alias("days"), F.col(f"weeks.{INTEREST}").alias("values"))
    spikes = listed.mapInArrow(judge, f"country string, search_term string, day int, {INTEREST} long, level double, spread double")
    direction = F.when(F.col(INTEREST) > F.col("level"), "up").otherwise("down").alias("direction")
    return spikes.select(*SERIES, F.date_from_unix_date("day").alias("start_date"), INTEREST, "level", "spread", direction)


def forecast_next_week(final: DataFrame, test_weeks: int = 8) -> DataFrame:
    """Every term's interest and rank per region for the week after the last
    one, and for the last ``test_weeks`` weeks as a test beside the true values.

    A forecast is the mean of the weeks before it.  How many weeks is learned
    per region and term: the span whose means came closest to the weeks before
    the test.  A series without a value in those weeks gets no forecast.
    """
    v = final_view(final, weekly_only=True).select(*SERIES, "start_date", INTEREST)
    last = v.agg(F.max("start_date")).first()[0]
    test_start = F.date_sub(F.lit(last).cast("date"), 7 * (test_weeks - 1))
    learned_from = F.col("start_date") < test_start
    series = v.where(learned_from & F.col(INTEREST).isNotNull()).select(*SERIES).distinct()
    weeks = F.explode(F.transform(F.sequence(F.lit(0), F.lit(test_weeks)), lambda i: F.date_add(test_start, (7 * i).cast("int"))))
    asked = series.select(*SERIES, weeks.alias("start_date"), F.lit(None).cast("long").alias(INTEREST), F.lit(True).alias("_asked"))
    rows = v.withColumn("_asked", F.lit(False)).unionByName(asked).groupBy(*SERIES, "start_date").agg(
        F.max(INTEREST).alias(INTEREST), F.max("_asked").alias("_asked")
    )

    means = rows.withColumns({f"_mean_{n}": F.avg(INTEREST).over(_earlier(7 * n)) for n in SPANS} | {"_mean_all": F.avg(INTEREST).over(_earlier(None))})
    # A span without a value (after missing weeks) falls back to all earlier weeks.
    means = means.withColumns({f"_mean_{n}": F.coalesce(f"_mean_{n}", "_mean_all") for n in SPANS})
    names = [f"_mean_{n}" for n in SPANS] + ["_mean_all"]
    whole = Window.partitionBy(*SERIES)
    errors = means.withColumns({
        f"_error{name}": F.coalesce(F.sum(F.when(learned_from, F.abs(F.col(name) - F.col(INTEREST)))).over(whole), F.lit(0.0)) for name in names
    })
    best = F.least(*[f"_error{name}" for name in names])
    # Of equally good spans the longest wins: it varies least.
    forecast = reduce(lambda rest, name: F.when(F.col(f"_error{name}") == best, F.col(name)).otherwise(rest), names, F.lit(None).cast("double"))
    found = errors.where("_asked").select(*SERIES, "start_date", forecast.alias("forecast"), F.col(INTEREST).alias("actual"))
    in_week = Window.partitionBy("country", "start_date").orderBy(*rank_order("forecast", "search_term"))
    return found.select(*SERIES, "start_date", "forecast", F.row_number().over(in_week).cast("long").alias("forecast_rank"), "actual")
