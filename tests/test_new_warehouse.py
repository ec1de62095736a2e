"""Jobs on layers that don't exist yet, and a warehouse that lasts between runs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termshare import jobs
from termshare.plans import loads
from termshare.schemas import LAYERS
from termshare.sources.tables import LayerTables
from tests.conftest import data_root


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def folder(workdir):
    """Returns a folder of the sample tables without those named."""

    def without(*absent: str) -> str:
        source = os.path.join(data_root(), "sf0.001")
        for name in os.listdir(source):
            if name.removesuffix(".parquet") not in absent:
                os.symlink(f"{source}/{name}", f"{workdir}/{name}")
        return workdir

    return without


def test_ensure_and_drop_without_a_table(spark, folder):
    data_dir = folder("interest_staging", "interest_final")
    created = {r.layer: (r.created, r.row_count) for r in jobs.ensure_table(spark, data_dir).collect()}
    assert created == {"raw": (False, jobs.read_raw(spark, data_dir).count()), "staging": (True, 0), "final": (True, 0)}
    existed = {layer: jobs.drop_table(spark, data_dir, layer).first().existed for layer in LAYERS}
    assert existed == {"raw": True, "staging": False, "final": False}


def test_loads_create_the_layers(spark, folder):
    data_dir = folder("interest_staging", "interest_final")
    staged = jobs.load_staging(spark, data_dir)
    assert rows(staged) == rows(loads.staging_candidates(jobs.read_raw(spark, data_dir)))
    assert jobs.load_final(spark, data_dir).count() == 0


def test_runs_without_staging_and_final(spark, folder):
    data_dir = folder("interest_staging", "interest_final")
    report = {r.check: r.passed for r in jobs.weekly_run(spark, data_dir).collect()}
    assert report["staging"] and report["final"]
    assert jobs.backfill_missing_weeks(spark, data_dir).count() > 0
    assert jobs.run_requested_intervals(spark, data_dir).where("raw_rows > 0").count() > 0
    assert jobs.incremental_landing_load(spark, data_dir).count() > 0


def test_a_first_run_without_any_layer(spark, folder):
    data_dir = folder("interest_raw", "interest_staging", "interest_final")
    assert {r.check: r.duplicate_groups for r in jobs.weekly_run(spark, data_dir).collect()}["final"] == 0


def test_runs_from_the_command_line_add_to_one_warehouse(spark, folder, workdir, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    data_dir, root = folder(*(f"interest_{x}" for x in LAYERS)), f"{workdir}/warehouse"
    tables = LayerTables(root)

    def run(start: str, end: str) -> list[int]:
        jobs.main(["termshare", "weekly_run", data_dir, "--warehouse", root, "--start", start, "--end", end])
        return [tables.read(spark, layer).count() for layer in LAYERS]

    first = run("2023-03-19", "2023-03-26")
    assert first[0] > 0 and first[1] == first[2] > 0
    second = run("2023-03-26", "2023-04-02")
    assert second[1] == second[2] > first[1]
    assert run("2023-03-26", "2023-04-02")[1:] == second[1:]
    assert os.path.isdir(f"{root}/final/start_date=2023-03-19")
    with pytest.raises(SystemExit):
        jobs.main(["termshare", "rank_terms", data_dir, "--warehouse", root])


def test_a_new_warehouse_day_by_day_equals_one_pass(spark, folder, workdir):
    data_dir, root = folder(), f"{workdir}/days"
    landed = jobs.read_landing(spark, data_dir)
    days = sorted(r[0] for r in landed.select(jobs.utc_date("landed_at")).distinct().collect())
    # A few days stand for all of them: the first, and the last ones.
    days = [days[0], *days[-3:]]
    for day in [*days, days[-1]]:
        found = jobs.start_new_warehouse(spark, data_dir, day=day, warehouse_root=root)
    whole = LayerTables(f"{workdir}/whole")
    jobs.land_by_day(spark, whole, landed.where(jobs.utc_date("landed_at").isin(days)))
    assert rows(found) == rows(whole.read(spark, "final"))
    assert rows(LayerTables(root).read(spark, "staging")) == rows(whole.read(spark, "staging"))
    assert rows(LayerTables(root).read(spark, "raw").where(F.col("batch_date") < days[-1])) == rows(whole.read(spark, "raw").where(F.col("batch_date") < days[-1]))
