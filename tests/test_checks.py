"""Checks, table management, the calendar, date text and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from termshare import jobs
from termshare.functions.dates import parse_date_text, week_start
from termshare.operators import quality
from termshare.operators.calendar import weekly_intervals
from termshare.plans import loads, reports, runs
from termshare.schemas import FINAL_SCHEMA, STAGING_SCHEMA, raw_schema
from termshare.sources import search_log
from termshare.sources.tables import LayerTables
from tests.conftest import data_root
from tests.test_loads import G1, W1

D = dt.date


def test_duplicate_checks_on_golden_rows(spark):
    raw = spark.createDataFrame(G1, raw_schema())
    final = loads.rebuild_final(raw)
    staging = final.drop("rank")
    report = {r["check"]: (r["passed"], r["duplicate_groups"]) for r in quality.duplicate_check_report(raw, staging, final).collect()}
    assert report == {"raw": (False, 2), "staging": (True, 0), "final": (True, 0)}


def test_checks_pass_on_empty_tables(spark):
    empty = [spark.createDataFrame([], s) for s in (raw_schema(), STAGING_SCHEMA, FINAL_SCHEMA)]
    report = quality.duplicate_check_report(*empty).collect()
    assert all(r["passed"] and r["duplicate_groups"] == 0 for r in report)
    assert quality.count_is_zero(empty[0]).first()["passed"] is True


def test_final_check_misses_two_ranks_of_one_key(spark):
    final = spark.createDataFrame(
        [("A", "vpn", 10, *W1, 1), ("A", "vpn", 10, *W1, 2)], FINAL_SCHEMA
    )
    assert quality.check_final_duplicates(final).first()["passed"] is True
    assert quality.duplicate_groups(final, ("country", "search_term", "start_date", "end_date")).count() == 1
    assert reports.multi_rank_keys(final).count() == 1


def test_shares_and_zero_checks(spark):
    staging = loads.rebuild_final(spark.createDataFrame(G1, raw_schema())).drop("rank")
    flagged = {r["country"] for r in quality.check_shares_total(staging, 0).collect()}
    assert flagged == {"Antarctica", "Curaçao"}
    flagged2 = {r["country"] for r in quality.check_shares_total(staging, 2).collect()}
    assert flagged2 == {"Antarctica"}
    assert quality.check_zero_interest_rows(staging).count() == 5
    groups = quality.check_zero_interest_groups(staging).collect()
    assert [(g["country"], g["term_rows"], g["zero_rows"]) for g in groups] == [("Antarctica", 5, 5)]


def test_ensure_and_drop_tables(spark, workdir):
    tables = LayerTables(workdir)
    assert [tables.ensure(spark, layer) for layer in ("raw", "staging", "final")] == [True, True, True]
    assert [tables.ensure(spark, layer) for layer in ("raw", "staging", "final")] == [False, False, False]
    assert tables.read(spark, "final").columns == FINAL_SCHEMA.fieldNames()
    tables.append(spark, "staging", spark.createDataFrame([("A", "vpn", 1, *W1)], STAGING_SCHEMA))
    assert tables.ensure(spark, "staging") is False
    assert tables.read(spark, "staging").count() == 1
    assert tables.drop(spark, "staging") is True
    assert tables.drop(spark, "staging") is False
    assert tables.read(spark, "staging").count() == 0
    assert tables.exists(spark, "raw")




def test_weekly_calendar(spark):
    cal = weekly_intervals(spark, "2020-01-01", "2023-02-26").orderBy("start_date").collect()
    assert len(cal) == 164
    assert (cal[0]["start_date"], cal[0]["end_date"]) == (D(2020, 1, 5), D(2020, 1, 12))
    assert cal[-1]["end_date"] == D(2023, 2, 26)
    assert weekly_intervals(spark, "2023-02-26", "2023-03-01").count() == 0
    latest = weekly_intervals(spark, "2020-01-01", "2023-03-01", latest_only=True).collect()
    assert [(r["start_date"], r["end_date"]) for r in latest] == [(D(2023, 2, 19), D(2023, 2, 26))]


def test_date_text(spark):
    texts = ["2023-1-8", "2023-02-30", " 2023-02-28", "2023-02-28", "2024-02-29", "23-02-01", "2023/02/01", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date_text("t")).collect()]
    assert got == [D(2023, 1, 8), None, None, D(2023, 2, 28), D(2024, 2, 29), None, None, None]
    assert runs.validate_interval_text("2023-1-8", "2023-1-15") == (D(2023, 1, 8), D(2023, 1, 15))
    for bad in [("2023-02-30", "2023-03-05"), ("2023-03-05", "2023-02-26"), (" 2023-02-26", "2023-03-05")]:
        with pytest.raises(ValueError):
            runs.validate_interval_text(*bad)


def test_week_start_is_sunday(spark):
    days = [D(2023, 3, 5) + dt.timedelta(days=i) for i in range(8)]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d date").select(week_start("d")).collect()]
    assert got == [D(2023, 3, 5)] * 7 + [D(2023, 3, 12)]


def test_weekly_run_rejects_bad_interval_before_writing(spark, workdir):
    tables = LayerTables(workdir)
    landed = jobs.read_landing(spark, os.path.join(data_root(), "sf0.001"))
    with pytest.raises(ValueError):
        runs.run_interval(spark, tables, landed, "2023-02-30", "2023-03-05", D(2023, 3, 6))
    assert not any(tables.exists(spark, layer) for layer in ("raw", "staging", "final"))


def test_memory_for_searchers_grows_with_their_number(spark):
    """A count of fixed size for every region and week would fill the memory with empty places."""
    users = spark.range(40_000).select(
        F.col("id").alias("search_id"), F.col("id").alias("user_id"), F.when(F.col("id") < 30_000, "Norland").otherwise(F.concat(F.lit("R"), F.col("id"))).alias("geo_name"),
        F.lit("vpn").alias("query_text"), F.lit(dt.datetime(2023, 1, 3)).alias("searched_at"), F.lit(dt.datetime(2023, 1, 3)).alias("received_at"),
    )
    found = search_log.approx_distinct_searchers(users)
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
    counts = {r.geo_name: r.users_estimate for r in found.collect()}
    assert abs(counts.pop("Norland") - 30_000) <= 1500 and set(counts.values()) == {1} and len(counts) == 10_000


def test_layer_gaps_take_one_pass(spark):
    day = D(2023, 1, 1), D(2023, 1, 8)
    staged = [("A", "vpn", 1, *day), ("A", "vpn", 2, *day), ("B", "vpn", 1, *day), (None, "vpn", 1, *day), (None, "vpn", 1, *day)]
    ranked = [("A", "vpn", 1, *day, 1), ("C", "vpn", 1, *day, 1), (None, "vpn", 1, *day, 1)]
    gaps = reports.staging_final_gaps(spark.createDataFrame(staged, STAGING_SCHEMA), spark.createDataFrame(ranked, FINAL_SCHEMA))
    assert sorted((r.side, r.country or "") for r in gaps.collect()) == [("final_only", ""), ("final_only", "C"), ("staging_only", ""), ("staging_only", "B")]
    assert gaps._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_approximations_stay_within_bounds(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    est = jobs.approx_distinct_searchers(spark, data_dir)
    log = jobs.read_log(spark, data_dir).where(F.col("geo_name").isNotNull() & F.col("user_id").isNotNull())
    exact = log.groupBy("geo_name", week_start(F.to_date("searched_at")).alias("start_date")).agg(
        F.count_distinct("user_id").alias("exact")
    )
    joined = est.join(exact, ["geo_name", "start_date"], "full_outer")
    bad = joined.where(
        F.col("users_estimate").isNull()
        | F.col("exact").isNull()
        | (F.abs(F.col("users_estimate") - F.col("exact")) > F.greatest(F.lit(1.0), F.col("exact") * 0.05))
    )
    assert bad.count() == 0
    approx = jobs.approx_share_percentiles(spark, data_dir)
    exact_p = jobs.term_share_percentiles(spark, data_dir)
    both = approx.alias("a").join(exact_p.alias("e"), ["start_date", "end_date", "search_term"], "full_outer")
    assert both.where(F.col("a.regions").isNull() | F.col("e.regions").isNull()).count() == 0
    view = reports.final_view(jobs.read_final(spark, data_dir)).where(F.col("search_term_interest").isNotNull())
    # Each approximate value must sit within 0.01 n positions of the exact rank.
    ranks = view.groupBy("start_date", "end_date", "search_term").agg(
        F.sort_array(F.collect_list("search_term_interest")).alias("vals")
    )
    for r in approx.join(ranks, ["start_date", "end_date", "search_term"]).collect():
        vals, n = r["vals"], r["regions"]
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r["median"]), (0.9, r["p90"])):
            target = -(-int(q * 10) * n // 10)
            window = vals[max(0, target - 1 - slack): target + slack]
            assert v in window


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_plans_stay_in_the_jvm(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan_staging = _plan(loads.load_staging(jobs.read_raw(spark, data_dir), jobs.read_staging(spark, data_dir)))
    plan_final = _plan(loads.load_final(jobs.read_staging(spark, data_dir), jobs.read_final(spark, data_dir)))
    assert "LeftAnti" in plan_staging
    # Final ranks only the groups holding a new key: a semi-join filters
    # staging before the window.
    assert "LeftSemi" in plan_final
    for text in (plan_staging, plan_final):
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_date_range_loads_prune_partitions_and_match_whole_loads(spark, workdir):
    data_dir = os.path.join(data_root(), "sf0.001")
    tables = LayerTables(workdir)
    for layer in ("raw", "staging", "final"):
        tables.append(spark, layer, jobs.read_layer(spark, data_dir, layer))
    raw, staging, final = (tables.read(spark, layer) for layer in ("raw", "staging", "final"))
    dates = (D(2023, 1, 1), D(2023, 2, 26))
    ranged = loads.load_staging(raw, staging, dates=dates)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(ranged)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    pruned = re.compile(r"PartitionFilters: \[isnotnull\(start_date#\d+\), \(start_date#\d+ >= 2023-01-01\)")
    assert all(pruned.search(line) for line in scans)
    whole = loads.load_staging(raw, staging).where(F.col("start_date").between(*dates))
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, whole.collect()))
    ranked = loads.load_final(staging, final, dates=dates)
    whole_final = loads.load_final(staging, final).where(F.col("start_date").between(*dates))
    assert sorted(map(tuple, ranked.collect()), key=str) == sorted(map(tuple, whole_final.collect()), key=str)


def test_landed_files_read_alike_in_every_format(spark, workdir):
    from termshare.sources.landing import read_landing

    data_dir = os.path.join(data_root(), "sf0.001")
    rows = jobs.read_landing(spark, data_dir)
    rows.write.option("header", "true").csv(f"{workdir}/csv")
    rows.write.json(f"{workdir}/json")
    want = sorted(map(tuple, rows.collect()), key=str)
    for fmt in ("csv", "json"):
        got = read_landing(spark, f"{workdir}/{fmt}", fmt=fmt)
        assert got.schema == rows.schema
        assert sorted(map(tuple, got.collect()), key=str) == want
