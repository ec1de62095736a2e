"""Layers of landed term lists over several runs; the extracts are made up here."""

from __future__ import annotations

import datetime as dt

from termshare.plans.term_lists import TERM_LANDING, load_term_lists
from termshare.sources.tables import read_table

DAY = dt.datetime(2023, 1, 9)


def landed(spark, rows):
    full = [(f, name, geo, term, n, start, "2023-01-08", DAY + dt.timedelta(hours=f)) for f, name, geo, term, n, start in rows]
    return spark.createDataFrame(full, TERM_LANDING)


def test_later_runs_keep_what_is_loaded(spark, workdir):
    first = landed(spark, [
        (1, "a", "X", "vpn", 5, "2023-1-1"), (1, "a", "X", "old", 90, "2023-1-1"),
        (2, "a", "X", "vpn", 5, "2023-01-01"), (2, "a", "X", "new", 5, "2023-01-01"), (2, "a", "X", "new", None, "2023-01-01"),
        (2, "b", "X", "vpn", None, "2023-01-01"), (2, None, "X", "vpn", 1, "2023-01-01"), (2, "a", None, "vpn", 1, "2023-01-01"),
        (2, "a", "X", None, 1, "2023-01-01"), (2, "a", "X", "vpn", 1, "2023-02-30"), (2, "a", "X", "vpn", 1, "2023-01-09"),
    ])
    want = {("a", "new", 5, 1), ("a", "vpn", 5, 2), ("b", "vpn", None, 1)}

    def final(batch):
        return {(r.term_list, r.search_term, r.search_term_interest, r.rank) for r in load_term_lists(spark, workdir, batch).collect()}

    assert final(first) == want
    assert final(first) == want
    later = landed(spark, [(3, "a", "X", "vpn", 50, "2023-01-01"), (3, "c", "X", "vpn", 7, "2023-01-01")])
    assert final(later) == want | {("c", "vpn", 7, 1)}
    assert spark.read.parquet(f"{workdir}/staging").count() == 4
    assert spark.read.parquet(f"{workdir}/raw").count() == 14
    reasons = {r.reason for r in read_table(spark, f"{workdir}/quarantine", spark.read.parquet(f"{workdir}/quarantine").schema).collect()}
    assert reasons == {"null_list", "null_region", "null_term", "bad_date", "reversed"}
