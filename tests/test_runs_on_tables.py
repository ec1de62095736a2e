"""The one-pass multi-run jobs against plain run-by-run loads on the sample
tables: each run appends its rows to raw, then loads staging and final by
reading the whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termshare import jobs
from termshare.plans import loads, runs
from termshare.sources import landing as landing_src
from termshare.sources import requests as requests_src
from tests.conftest import data_root

FOLDERS = ["odd"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _run(spark, tables, rows):
    """One plain run: append to raw, then load staging, then load final."""
    tables.append(spark, "raw", rows)
    staged = loads.load_staging(tables.read(spark, "raw"), tables.read(spark, "staging")).collect()
    tables.append(spark, "staging", spark.createDataFrame(staged, tables.schema("staging")))
    ranked = loads.load_final(tables.read(spark, "staging"), tables.read(spark, "final")).collect()
    tables.append(spark, "final", spark.createDataFrame(ranked, tables.schema("final")))
    return [tuple(r) for r in ranked]


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_load_equals_file_by_file(spark, folder):
    data_dir = _folder(folder)
    as_of = jobs.landing_as_of(spark, data_dir)
    streamed = Counter(tuple(r) for r in jobs.incremental_landing_load(spark, data_dir, as_of).collect())

    tables = jobs.seed_warehouse(spark, data_dir)
    landed = jobs.read_landing(spark, data_dir)
    files = sorted({(r["landed_at"], r["file_id"]) for r in landed.select("landed_at", "file_id").collect()})
    inserted = []
    for landed_at, file_id in files:
        one = landed.where((F.col("file_id") == file_id) & (F.col("landed_at") == F.lit(landed_at)))
        inserted += _run(spark, tables, landing_src.ingest_extracts_to_raw(one, as_of))
    assert streamed == Counter(inserted)


def test_requested_intervals_equal_run_by_run(spark):
    data_dir = _folder("sf0.001")
    as_of = jobs.landing_as_of(spark, data_dir)
    tables = jobs.seed_warehouse(spark, data_dir)
    intervals = requests_src.requested_intervals(jobs.read_requests(spark, data_dir)).collect()
    intervals.sort(key=lambda r: (r["first_requested_at"], r["first_request_id"]))
    landed = jobs.read_landing(spark, data_dir)
    for r in intervals:
        rows = landing_src.stamp_raw(landing_src.landed_rows_for_interval(landed, r["start_date"], r["end_date"]), as_of)
        _run(spark, tables, rows)

    check = jobs.seed_warehouse(spark, data_dir)
    valid = landing_src.valid_landed_rows(landed)
    iv = requests_src.requested_intervals(jobs.read_requests(spark, data_dir))
    order = F.struct(F.col("first_requested_at").alias("_req_at"), F.col("first_request_id"))
    run_rows = valid.join(iv, ["start_date", "end_date"]).withColumns(
        {"batch_date": F.lit(as_of).cast("date"), loads.ORDER: order}
    )
    first = min((r["first_requested_at"], r["first_request_id"]) for r in intervals)
    first_col = F.struct(F.lit(first[0]).alias("_req_at"), F.lit(first[1]).alias("first_request_id"))
    runs.run_loads(spark, check, run_rows, first_col, len(intervals))
    for layer in ("raw", "staging", "final"):
        want = Counter(tuple(r) for r in tables.read(spark, layer).collect())
        got = Counter(tuple(r) for r in check.read(spark, layer).collect())
        assert got == want, layer


def test_as_of_default_is_a_date(spark):
    assert isinstance(jobs.landing_as_of(spark, _folder("sf0.001")), dt.date)
