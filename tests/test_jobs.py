"""Job parameters, the command line, and reports on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from termshare import jobs
from termshare.plans import reports
from termshare.schemas import FINAL_SCHEMA
from tests.conftest import data_root

D = dt.date


def final_rows(spark, rows):
    return spark.createDataFrame([("A", term, share, start, end, rank) for term, share, start, end, rank in rows], FINAL_SCHEMA)


def test_previous_week_skips_intervals_that_start_in_between(spark):
    final = final_rows(spark, [
        ("vpn", 10, D(2023, 1, 1), D(2023, 1, 8), 4),
        ("vpn", 50, D(2023, 1, 2), D(2023, 1, 9), 1),
        ("vpn", 20, D(2023, 1, 8), D(2023, 1, 15), 2),
        ("vpn", 20, D(2023, 1, 22), D(2023, 1, 29), 3),
    ])
    changes = {r.start_date: r.previous_rank for r in reports.weekly_rank_changes(final).collect()}
    assert changes[D(2023, 1, 8)] == 4 and changes[D(2023, 1, 1)] is None and changes[D(2023, 1, 22)] is None
    assert [r.rank_changes for r in reports.region_rank_volatility(final).collect()] == [1]
    assert [tuple(r) for r in reports.rank_transition_counts(final).collect()] == [("vpn", 4, 2, 1)]


def test_moving_average_counts_only_weeks_that_exist(spark):
    final = final_rows(spark, [
        ("vpn", 10, D(2023, 1, 1), D(2023, 1, 8), 1),
        ("vpn", None, D(2023, 1, 8), D(2023, 1, 15), 1),
        ("vpn", 40, D(2023, 1, 22), D(2023, 1, 29), 1),
        ("vpn", 70, D(2023, 1, 29), D(2023, 2, 5), 1),
    ])
    got = {r.start_date.day: (r.avg_4w, r.weeks_used) for r in reports.moving_average_share(final).collect()}
    assert got == {1: (10.0, 1), 8: (10.0, 1), 22: (25.0, 2), 29: (55.0, 2)}


@pytest.mark.parametrize("job", [jobs.ingest_raw, jobs.events_to_raw, jobs.scan_interest_extract, jobs.weekly_run])
def test_one_bound_alone_is_an_error(spark, job):
    with pytest.raises(ValueError):
        job(spark, os.path.join(data_root(), "sf0.001"), start="2023-02-26")


def test_weekly_run_with_a_bad_date_writes_nothing(spark):
    root = jobs.new_work_dir(spark, "warehouse").rpartition("/")[0].removeprefix("file:")
    before = set(glob.glob(f"{root}/*"))
    with pytest.raises(ValueError):
        jobs.weekly_run(spark, os.path.join(data_root(), "sf0.001"), start="2023-02-30", end="2023-03-05")
    assert set(glob.glob(f"{root}/*")) == before


def test_command_line_reports_failed_checks(spark, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    folder = os.path.join(data_root(), "sf0.001")
    assert jobs.main(["termshare", "check_staging_duplicates", folder]) == 1
    assert jobs.main(["termshare", "ingest_raw", folder, "--start", "2023-02-26", "--end", "2023-03-05"]) == 0
    for wrong in (["no_such_job", folder], ["rank_terms", folder, "--start", "2023-02-26"]):
        with pytest.raises(SystemExit):
            jobs.main(["termshare", *wrong])
