"""Regions alike in several blocks, and users counted once over several weeks; the
tables and users are made up here."""

from __future__ import annotations

import datetime as dt
import os
import tracemalloc
from collections import defaultdict

import numpy as np

from termshare import jobs
from termshare.plans.alike import most_alike, regions_alike
from termshare.plans.audience import searchers_between, weekly_searcher_sketches
from termshare.schemas import FINAL_SCHEMA, SEARCH_LOG_SCHEMA
from tests.conftest import data_root


def test_blocks_do_not_change_who_is_alike(spark):
    final = jobs.read_final(spark, os.path.join(data_root(), "sf0.01"))
    one = {(r.country, r.place): r for r in regions_alike(final).collect()}
    many = {(r.country, r.place): r for r in regions_alike(final, block=4).collect()}
    assert one.keys() == many.keys() and len(one) == 5 * len({c for c, _ in one})
    assert all(abs(one[k].likeness - many[k].likeness) < 1e-12 for k in one)


def test_products_of_all_pairs_are_never_held_together():
    table = np.random.default_rng(2).normal(size=(3000, 8))
    rows = np.arange(3000)
    tracemalloc.start()
    places, products = most_alike(table, rows[:2000], rows[1000:], 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2000 * 2000 * 8 / 2
    pairs = table[:2000] @ table[1000:].T
    pairs[rows[:2000, None] == rows[1000:]] = -np.inf
    assert np.allclose(products, -np.sort(-pairs, axis=1)[:, :5])
    assert np.allclose(products, (table[:2000, None] * table[places]).sum(axis=2))


def test_few_regions_and_none(spark):
    empty = spark.createDataFrame([], FINAL_SCHEMA)
    assert regions_alike(empty).isEmpty()
    final = jobs.read_final(spark, os.path.join(data_root(), "sf0.001"))
    first = final.where("country is not null").agg({"country": "min"}).first()[0]
    assert regions_alike(final.where(final.country == first)).isEmpty()


def test_united_sketches_count_each_user_once(spark):
    start = dt.datetime(2023, 1, 1, 12)
    rows, users = [], defaultdict(set)
    for week in range(6):
        for user in range(500 * week, 500 * week + 1500):
            rows.append((len(rows), user, "Norland", "vpn", start + dt.timedelta(weeks=week), start))
            users[week].add(user)
    rows += [(-1, None, "Norland", "vpn", start, start), (-2, 5, None, "vpn", start, start)]
    by_name = {"search_id": 0, "user_id": 1, "geo_name": 2, "query_text": 3, "searched_at": 4, "received_at": 5}
    log = spark.createDataFrame([tuple(r[by_name[f.name]] for f in SEARCH_LOG_SCHEMA) for r in rows], SEARCH_LOG_SCHEMA)
    sketches = weekly_searcher_sketches(log)
    for first, last in [(0, 6), (1, 3), (5, 6)]:
        row = searchers_between(sketches, start.date() + dt.timedelta(weeks=first), start.date() + dt.timedelta(weeks=last)).first()
        exact = len(set().union(*(users[k] for k in range(first, last))))
        assert abs(row.users_estimate - exact) < 0.06 * exact
        assert row.first_week == start.date() + dt.timedelta(weeks=first)
    assert searchers_between(sketches, end="2020-01-01").isEmpty()
