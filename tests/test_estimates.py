"""Rank confidence against exact probabilities, and level shifts against all splits."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from termshare import jobs
from termshare.plans.estimates import best_split, ranks, same_rank_share, same_rank_shares
from termshare.plans.reports import final_view
from tests.conftest import data_root


def exact_share(counts: list[int]) -> np.ndarray:
    n, found, own = sum(counts), np.zeros(len(counts)), ranks(np.array(counts))
    for drawn in product(range(n + 1), repeat=len(counts)):
        if sum(drawn) == n:
            chance = math.factorial(n) * math.prod((c / n) ** d / math.factorial(d) for c, d in zip(counts, drawn))
            found += chance * (ranks(np.array(drawn)) == own)
    return found


@pytest.mark.parametrize("counts", [[1, 0, 0, 0], [1, 1, 0, 0], [3, 2, 2, 1], [0, 5, 4, 0], [2, 2, 2, 2]])
def test_repetitions_come_near_the_exact_probability(counts):
    assert np.abs(same_rank_share(np.array(counts), 5, 2000) - exact_share(counts)).max() < 0.05


def test_shared_repetitions_come_near_the_exact_probability():
    counts = np.array([[3, 2, 2, 1], [8, 0, 0, 0], [0, 5, 3, 0], [2, 2, 2, 2], [0, 1, 1, 6]])
    shares = same_rank_shares(counts, 2000)
    assert np.abs(shares - [exact_share(row.tolist()) for row in counts]).max() < 0.05
    assert shares[1].tolist() == [1.0] * 4
    large = np.array([[90, 80, 50, 35], [64, 64, 64, 63]])
    assert np.abs(same_rank_shares(large, 2000) - [same_rank_share(row, 1, 20_000) for row in large]).max() < 0.05


def test_rank_confidence_on_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    found = {tuple(r)[:3]: r for r in jobs.rank_confidence(spark, data_dir).collect()}
    shares = {(r.geoName, r.start_date) for r in jobs.term_share_by_region(spark, data_dir).collect()}
    assert {k[:2] for k in found} == shares and len(found) == 5 * len(shares)
    groups = defaultdict(list)
    for r in found.values():
        groups[r.geo_name, r.start_date].append(r)
    for rows in groups.values():
        assert [r.search_term for r in sorted(rows, key=lambda r: r["rank"])] == [r.search_term for r in sorted(rows, key=lambda r: (-r.searches, r.search_term == "vpn", r.search_term))]
        if sum(r.searches > 0 for r in rows) == 1:
            assert {r.confidence for r in rows} == {1.0}
    again = jobs.read_log(spark, data_dir).repartition(5)
    assert {tuple(r) for r in jobs.estimates.rank_confidence(again).collect()} == {tuple(r) for r in found.values()}


def cost(values: np.ndarray, begins: list[int]) -> float:
    noise = max(1.0, float(np.mean(np.diff(values) ** 2)) / 2) if values.size > 1 else 1.0
    parts = np.split(values, begins[1:])
    return sum(float(((p - p.mean()) ** 2).sum()) for p in parts) + 3 * noise * math.log(values.size) * len(parts)


def all_splits(n: int, least: int, start: int = 0):
    yield [start]
    for cut in range(start + least, n - least + 1):
        for rest in all_splits(n, least, cut):
            yield [start, *rest]


def test_the_cheapest_split_is_found():
    rng = np.random.default_rng(1)
    for n in (1, 5, 6, 14, 18):
        for _ in range(5):
            values = np.round(rng.normal(0, 2, n) + 9 * (np.arange(n) > rng.integers(0, n)) - 6 * (np.arange(n) > 12))
            found = best_split(values, 3)
            assert min(np.diff([*found, n])) >= min(3, n)
            assert cost(values, found) <= min(cost(values, x) for x in all_splits(n, 3)) * (1 + 1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_level_shifts_on_tables(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    series, runs = defaultdict(list), defaultdict(list)
    for r in final_view(jobs.read_final(spark, data_dir), weekly_only=True).orderBy("start_date").collect():
        if r.search_term_interest is not None:
            series[r.country, r.search_term].append((r.start_date, r.search_term_interest))
    for r in jobs.interest_level_shifts(spark, data_dir).orderBy("start_date").collect():
        runs[r.country, r.search_term].append(r)
    assert series.keys() == runs.keys()
    for key, weeks in series.items():
        at, before = 0, None
        for run in runs[key]:
            part = weeks[at : at + run.weeks]
            assert (run.start_date, run.last_start) == (part[0][0], part[-1][0])
            assert run.level == pytest.approx(sum(v for _, v in part) / len(part))
            assert run.shift == (None if before is None else pytest.approx(run.level - before))
            at, before = at + run.weeks, run.level
        assert at == len(weeks)
    assert any(len(x) > 1 for x in runs.values())
