"""Forecasts, spikes, fetch history, publication and repair on made-up rows,
and the forecast's error on the sample tables."""

from __future__ import annotations

import datetime as dt
import os
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from termshare import jobs
from termshare.operators.quality import duplicate_check_report
from termshare.plans import history, signals, upkeep
from termshare.plans.runs import run_term_list
from termshare.schemas import FINAL_SCHEMA, SEARCH_LOG_SCHEMA, STAGING_SCHEMA, raw_schema
from termshare.sources.tables import LayerTables
from tests.conftest import data_root

D = dt.date
WEEK = (D(2023, 1, 1), D(2023, 1, 8))


def weekly(spark, values, term="vpn"):
    start = D(2022, 1, 2)
    days = [start + dt.timedelta(days=7 * i) for i in range(len(values))]
    return spark.createDataFrame([("A", term, v, d, d + dt.timedelta(days=7), 1) for v, d in zip(values, days)], FINAL_SCHEMA)


def test_forecasts_beat_repeating_the_week_before(spark):
    final = jobs.read_final(spark, os.path.join(data_root(), "sf0.01"))
    found = signals.forecast_next_week(final)
    before = signals.final_view(final, weekly_only=True).select(
        "country", "search_term", F.date_add("start_date", 7).alias("start_date"), F.col("search_term_interest").alias("before")
    )
    tested = found.join(before, ["country", "search_term", "start_date"]).where("actual is not null and before is not null")
    ours, repeated = tested.agg(F.avg(F.abs(F.expr("forecast - actual"))), F.avg(F.abs(F.expr("before - actual")))).first()
    assert ours <= 0.9 * repeated
    weeks = found.groupBy("country", "search_term").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(weeks) == (9, 9)
    assert found.where("forecast is null or forecast < 0 or forecast > 100").isEmpty()


def test_a_changed_week_alters_later_forecasts_only(spark):
    values = [10, 14, 9, 12, 11, 13, 10, 12, 14, 9, 11, 12, 13, 10]
    changed = values[:10] + [90] + values[11:]
    plain, other = ({r.start_date: r.forecast for r in signals.forecast_next_week(weekly(spark, v)).collect()} for v in (values, changed))
    changed_week = D(2022, 1, 2) + dt.timedelta(days=70)
    assert all(plain[d] == other[d] for d in plain if d <= changed_week)
    assert any(plain[d] != other[d] for d in plain if d > changed_week)


def test_forecast_of_an_empty_table_is_empty(spark):
    assert signals.forecast_next_week(spark.createDataFrame([], FINAL_SCHEMA)).isEmpty()


def test_spikes_need_thirteen_earlier_values(spark):
    spikes = signals.interest_spikes(weekly(spark, [20] * 12 + [90, 20, 5, None, 25, 26])).collect()
    assert [(r.search_term_interest, r.level, r.spread, r.direction) for r in spikes] == [(5, 20.0, 0.0, "down"), (26, 20.0, 0.0, "up")]


def test_levels_of_many_series_at_once(monkeypatch):
    monkeypatch.setattr(signals, "MOST_SORTED", 100)
    rng = np.random.default_rng(3)
    rows = sorted((s, int(d), int(rng.integers(0, 9))) for s in range(6) for d in rng.choice(300, 5 + 15 * s, replace=False))
    series, day, values = np.array(rows).T
    judged, levels, spreads = signals.levels_before(series, day, values.astype(float), 60, 3)
    expected = []
    for k, (s, d, _) in enumerate(rows):
        before = [v for other, e, v in rows if other == s and 7 <= d - e <= 60]
        if len(before) >= 3:
            level = median(before)
            expected.append((k, level, median(abs(v - level) for v in before)))
    assert list(zip(judged, levels, spreads)) == expected


def test_values_that_return_open_a_new_version(spark):
    fetches = [(10, 1), (10, 2), (20, 3), (15, 3), (10, 4), (None, 5), (None, 6)]
    raw = spark.createDataFrame([("A", v, 1, 1, 1, 1, *WEEK, D(2023, 2, day)) for v, day in fetches], raw_schema())
    versions = history.interest_version_history(raw).orderBy("version").collect()
    assert [(r.vpn, r.valid_from.day, r.valid_to and r.valid_to.day, r.fetches) for r in versions] == [
        (10, 1, 3, 2), (20, 3, 4, 2), (10, 4, 5, 1), (None, 5, None, 2),
    ]
    sides = {r.search_term: r for r in history.rebuild_vs_incremental_history(raw).collect()}
    assert (sides["vpn"].incremental_rank, sides["vpn"].rebuilt_rank, sides["vpn"].differs) == (1, 5, True)
    assert (sides["cyber"].incremental_rank, sides["cyber"].rebuilt_rank, sides["cyber"].differs) == (2, 1, True)


def group(country, shares, terms=("vpn", "hack", "cyber", "security", "wifi")):
    return [(country, t, v, *WEEK, i + 1) for i, (t, v) in enumerate(zip(terms, shares))]


def test_groups_are_held_back_for_the_first_reason(spark):
    rows = group("good", [60, 10, 10, 10, 12]) + group("off", [60, 10, 10, 10, 13]) + group("zero", [0, 0, None, 0, 0])
    rows += group("short", [100]) + group(None, [100, 0, 0, 0, 0]) + group("twice", [0, 0]) + group("twice", [0])
    verdicts = upkeep.judge_groups(spark.createDataFrame(rows, FINAL_SCHEMA))
    assert {r.country: r.reason for r in verdicts.collect()} == {
        "good": None, "off": "total", "zero": "zero", "short": "terms", None: None, "twice": "duplicate",
    }
    published = upkeep.rows_of_groups(spark.createDataFrame(rows, FINAL_SCHEMA), verdicts.where("published"))
    assert published.count() == 10


def test_publication_writes_every_row_to_one_table(spark, monkeypatch, workdir):
    monkeypatch.setattr(jobs, "new_work_dir", lambda *_: workdir)
    folder = os.path.join(data_root(), "sf0.001")
    for dates in ({"start": "2022-02-30", "end": "2022-03-06"}, {"start": "2022-02-27"}):
        with pytest.raises(ValueError):
            jobs.publish_checked_groups(spark, folder, **dates)
    assert not os.listdir(workdir)
    jobs.publish_checked_groups(spark, folder)
    names = FINAL_SCHEMA.fieldNames()
    written = [spark.read.parquet(f"{workdir}/{part}").select(*names) for part in ("published", "held_back")]
    final = jobs.read_final(spark, folder)
    assert all(not part.isEmpty() for part in written)
    assert written[0].unionAll(written[1]).exceptAll(final).isEmpty() and sum(p.count() for p in written) == final.count()


def test_repair_leaves_clean_layers_and_repeats_without_change(spark):
    raw = spark.createDataFrame([("A", v, 1, 1, 1, 1, *WEEK, D(2023, 2, day)) for v, day in [(10, 1), (10, 1), (20, 3), (30, 3)]], raw_schema())
    staging = spark.createDataFrame([("A", "vpn", v, *WEEK) for v in (None, 3, 5, 5)] + [(None, "vpn", None, *WEEK)] * 2, STAGING_SCHEMA)
    final = spark.createDataFrame(
        [("A", "vpn", 5, *WEEK, 1), ("A", "vpn", 7, *WEEK, 3), ("A", "hack", 5, *WEEK, 2), ("B", "vpn", 9, *WEEK, 4)], FINAL_SCHEMA
    )
    layers = upkeep.repaired_layers(raw, staging, final)
    kept = [rows for rows, _ in layers.values()]
    assert [removed.count() for _, removed in layers.values()] == [3, 4, 1]
    assert [r.vpn for r in kept[0].collect()] == [30]
    assert {r.country: r.search_term_interest for r in kept[1].collect()} == {"A": 5, None: None}
    assert {(r.country, r.search_term, r["rank"]) for r in kept[2].collect()} == {("A", "hack", 1), ("A", "vpn", 2), ("B", "vpn", 4)}
    assert duplicate_check_report(*kept).where("not passed").isEmpty()
    for rows, (again, removed) in zip(kept, upkeep.repaired_layers(*kept).values()):
        assert removed.isEmpty() and rows.exceptAll(again).isEmpty()


def test_another_term_list_loads_once(spark, workdir):
    at = dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc)
    queries = [(1, " VPN "), (1, " VPN "), (2, "wi-fi 6"), (3, "vpn"), (4, "hack"), (5, None)]
    log = spark.createDataFrame([(i, 1, "A", q, at, at) for i, q in queries], SEARCH_LOG_SCHEMA)
    tables = LayerTables(workdir, ("wi-fi 6", "vpn", "tor"))
    for _ in range(2):
        final = run_term_list(spark, tables, log, D(2023, 1, 9))
        assert {(r.search_term, r.search_term_interest, r["rank"]) for r in final.collect()} == {("vpn", 67, 1), ("wi-fi 6", 33, 2), ("tor", 0, 3)}
        assert final.count() == 3
    for terms in ((), ("vpn", "vpn"), ("node.js",), ("start_date",)):
        with pytest.raises(ValueError):
            jobs.run_term_list(spark, data_root(), terms)
