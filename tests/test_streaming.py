"""Streaming jobs: restarts neither repeat nor skip input, and the streamed
result equals the batch computation over everything read."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termshare import jobs
from termshare.schemas import FINAL_SCHEMA, LANDING_SCHEMA, SEARCH_LOG_SCHEMA
from termshare.sources import search_log as log_src
from termshare.sources import tables as tables_module
from termshare.sources.tables import LayerTables, read_table
from termshare.streaming import landing_stream, search_stream
from tests.conftest import data_root

UTC = dt.timezone.utc


def landed_file(file_id, landed, rows):
    return [(file_id, g, *vals, s, e, landed) for g, vals, s, e in rows]


def land_file(folder, name, schema, rows):
    """Land one Parquet file directly in ``folder``, as an upstream writer would."""
    os.makedirs(folder, exist_ok=True)
    fields = []
    for f in schema.fields:
        t = {"LongType": pa.int64(), "StringType": pa.string(), "TimestampType": pa.timestamp("us", tz="UTC")}[
            type(f.dataType).__name__
        ]
        fields.append(pa.field(f.name, t))
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.table([pa.array(list(c), type=fl.type) for c, fl in zip(cols, fields)], schema=pa.schema(fields))
    pq.write_table(table, f"{folder}/{name}.parquet")


def write_landing(spark, folder, name, rows):
    land_file(folder, name, LANDING_SCHEMA, rows)


def test_incremental_landing_load_restarts_cleanly(spark, workdir):
    tables = LayerTables(f"{workdir}/wh")
    for layer in ("raw", "staging", "final"):
        tables.ensure(spark, layer)
    landing = f"{workdir}/landing"
    t1 = dt.datetime(2023, 3, 6, 8, tzinfo=UTC)
    t2 = dt.datetime(2023, 3, 7, 8, tzinfo=UTC)
    t3 = dt.datetime(2023, 3, 20, 8, tzinfo=UTC)
    file1 = landed_file(1, t1, [
        ("A", (40, 10, 10, 20, 20), "2023-02-26", "2023-03-05"),
        ("B", (20, 20, 20, 20, 20), "2023-02-26", "2023-03-05"),
        (None, (1, 1, 1, 1, 1), "2023-02-26", "2023-03-05"),
    ])
    # The second file refetches A with other values: the earlier file wins.
    file2 = landed_file(2, t2, [
        ("A", (10, 40, 10, 20, 20), "2023-2-26", "2023-3-5"),
        ("C", (10, 10, 10, 10, 60), "2023-02-26", "2023-02-30"),
    ])
    write_landing(spark, landing, "part1", file1 + file2)
    ckpt = f"{workdir}/ckpt"
    inserted = f"{workdir}/inserted"
    quarantine = f"{workdir}/quarantine"

    def run():
        landing_stream.incremental_landing_load(
            spark, tables, landing, ckpt, dt.date(2023, 3, 21),
            quarantine_path=quarantine, inserted_path=inserted,
        )

    run()
    assert tables.read(spark, "raw").count() == 3
    a_vpn = tables.read(spark, "staging").where("country = 'A' AND search_term = 'vpn'").collect()
    assert [r["search_term_interest"] for r in a_vpn] == [40]
    assert spark.read.parquet(quarantine).count() == 2
    run()
    assert tables.read(spark, "raw").count() == 3
    assert tables.read(spark, "final").count() == 10

    # A file for an old week lands later and still loads.
    file3 = landed_file(3, t3, [("D", (0, 0, 0, 0, 0), "2023-01-01", "2023-01-08")])
    write_landing(spark, landing, "part2", file3)
    run()
    assert tables.read(spark, "raw").count() == 4
    assert tables.read(spark, "final").count() == 15
    got = Counter(tuple(r) for r in read_table(spark, inserted, FINAL_SCHEMA).collect())
    want = Counter(tuple(r) for r in tables.read(spark, "final").collect())
    assert got == want


def search(i, geo, q, when, received=None, user=7):
    when = dt.datetime.fromisoformat(when).replace(tzinfo=UTC)
    return (i, user, geo, q, when, received or when + dt.timedelta(minutes=5))


def write_log(spark, folder, name, rows):
    land_file(folder, name, SEARCH_LOG_SCHEMA, rows)


LOG1 = [
    search(1, "A", "vpn", "2023-03-06 10:00:00"),
    search(2, "A", " VPN ", "2023-03-06 11:00:00"),
    search(3, "A", "wifi", "2023-03-07 10:00:00", user=None),
    search(4, "B", "hack", "2023-03-08 10:00:00"),
    search(5, None, "vpn", "2023-03-08 10:00:00"),
    search(6, "B", "vpn free", "2023-03-08 10:00:00"),
]
# Copies of earlier searches arrive with the later batch, plus new searches.
LOG2 = [
    LOG1[0],
    LOG1[3],
    search(7, "A", "security", "2023-03-13 00:30:00"),
    search(8, "A", "cyber", "2023-03-20 09:00:00"),
]


def test_stream_search_dedup_writes_each_search_once(spark, workdir):
    logs = f"{workdir}/log"
    out = f"{workdir}/out"
    ckpt = f"{workdir}/ckpt"
    write_log(spark, logs, "p1", LOG1)
    search_stream.stream_search_dedup(spark, logs, out, ckpt)
    write_log(spark, logs, "p2", LOG2)
    search_stream.stream_search_dedup(spark, logs, out, ckpt)
    search_stream.stream_search_dedup(spark, logs, out, ckpt)
    rows = spark.read.schema(SEARCH_LOG_SCHEMA).parquet(out).collect()
    assert sorted(r["search_id"] for r in rows) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_stream_term_share_weekly_equals_batch(spark, workdir):
    logs = f"{workdir}/log"
    out = f"{workdir}/shares"
    ckpt = f"{workdir}/ckpt"
    write_log(spark, logs, "p1", LOG1)
    search_stream.stream_term_share_weekly(spark, logs, out, ckpt)
    write_log(spark, logs, "p2", LOG2)
    search_stream.stream_term_share_weekly(spark, logs, out, ckpt)
    got = read_table(spark, out, search_stream._share_schema())
    want = log_src.term_share_by_region(spark.createDataFrame(LOG1 + LOG2, SEARCH_LOG_SCHEMA))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    a = got.where("geoName = 'A' AND start_date = DATE'2023-03-05'").collect()[0]
    assert (a["vpn"], a["wifi"]) == (67, 33)


def test_windowed_volume_emits_closed_weeks_once(spark, workdir):
    logs = f"{workdir}/log"
    out = f"{workdir}/volume"
    ckpt = f"{workdir}/ckpt"
    write_log(spark, logs, "p1", LOG1 + LOG2)
    search_stream.windowed_volume_with_watermark(spark, logs, out, ckpt, lateness="1 day")
    search_stream.windowed_volume_with_watermark(spark, logs, out, ckpt, lateness="1 day")
    rows = {(r["geo_name"], r["start_date"]): r["searches"] for r in spark.read.parquet(out).collect()}
    # Week of 2023-03-05 closed (the newest search is 2023-03-20); its copies count once.
    assert rows[("A", dt.date(2023, 3, 5))] == 3
    assert rows[("B", dt.date(2023, 3, 5))] == 2
    assert all(k[1].weekday() == 6 for k in rows)
    assert ("A", dt.date(2023, 3, 19)) not in rows


@pytest.mark.parametrize("stop_after", range(5))
def test_batch_stopped_between_targets_appends_each_row_once(spark, workdir, monkeypatch, stop_after):
    t1 = dt.datetime(2023, 3, 6, 8, tzinfo=UTC)
    landed = spark.createDataFrame(
        landed_file(1, t1, [
            ("A", (40, 10, 10, 20, 20), "2023-02-26", "2023-03-05"),
            ("A", (10, 40, 10, 20, 20), "2023-02-26", "2023-03-05"),
            ("B", (20, 20, 20, 20, 20), "2023-02-26", "2023-03-05"),
            ("B", (20, 20, 20, 20, 20), "2023-02-26", "2023-02-30"),
        ]),
        LANDING_SCHEMA,
    )
    batch_date = dt.date(2023, 3, 7)

    def load(root):
        tables = LayerTables(f"{workdir}/{root}")
        landing_stream.load_landed_batch(
            spark, tables, landed, batch_date, f"{workdir}/{root}_batch", f"{workdir}/{root}_bad", f"{workdir}/{root}_new"
        )
        found = [tables.read(spark, layer) for layer in ("raw", "staging", "final")]
        found += [spark.read.parquet(f"{workdir}/{root}_{x}") for x in ("bad", "new")]
        return [Counter(tuple(r) for r in rows.collect()) for rows in found]

    want = load("clean")
    assert [sum(x.values()) for x in want] == [3, 10, 10, 1, 10]
    done = []

    def publish(*args):
        tables_module.publish(*args)
        done.append(args)
        if len(done) == stop_after + 1:
            raise RuntimeError("simulated stop right after rows were added")

    monkeypatch.setattr(landing_stream, "publish", publish)
    with pytest.raises(RuntimeError):
        load("stopped")
    assert load("stopped") == want


def test_stream_jobs_read_single_files_and_folders_alike(spark, workdir):
    source = os.path.join(data_root(), "sf0.001")
    for name in ("search_log", "extract_landing", "interest_raw", "interest_staging", "interest_final"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{workdir}/{name}.parquet")
    for job in (jobs.stream_search_dedup, jobs.stream_term_share_weekly, jobs.windowed_volume_with_watermark, jobs.incremental_landing_load):
        one, parts = (Counter(tuple(r) for r in job(spark, folder).collect()) for folder in (source, workdir))
        assert one and one == parts, job.__name__


def test_late_searches_of_an_open_week_count_once(spark, workdir):
    logs = f"{workdir}/log"
    write_log(spark, logs, "p1", [search(1, "A", "vpn", "2023-03-10 10:00:00"), search(2, "A", "vpn", "2023-03-11 10:00:00")])

    def run():
        search_stream.windowed_volume_with_watermark(spark, logs, f"{workdir}/out", f"{workdir}/ckpt", "1 day")

    run()
    write_log(spark, logs, "p2", [search(3, "A", "vpn", "2023-03-06 10:00:00"), search(2, "A", "vpn", "2023-03-11 10:00:00")])
    run()
    write_log(spark, logs, "p3", [search(4, "A", "vpn", "2023-03-25 10:00:00")])
    run()
    run()
    rows = spark.read.parquet(f"{workdir}/out").where("start_date = DATE'2023-03-05'").collect()
    assert [r["searches"] for r in rows] == [3]


def test_file_landed_in_the_repeated_autumn_hour_keeps_its_place(spark, workdir, monkeypatch):
    rows = []
    for file_id, hour, vpn in ((1, 5, 60), (2, 6, 11)):
        landed = dt.datetime(2023, 11, 5, hour, 30, tzinfo=UTC)
        rows += landed_file(file_id, landed, [("A", (vpn, 10, 10, 10, 10), "2023-10-29", "2023-11-05")])
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        tables = LayerTables(f"{workdir}/wh")
        write_landing(spark, f"{workdir}/landing", "p", rows)
        landing_stream.incremental_landing_load(spark, tables, f"{workdir}/landing", f"{workdir}/ckpt", dt.date(2023, 11, 6))
        staged = tables.read(spark, "staging").where("search_term = 'vpn'").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r["search_term_interest"] for r in staged] == [60]


def test_windowed_volume_matches_batch_counts_for_emitted_weeks(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    streamed = {(r["geo_name"], r["start_date"]): r["searches"] for r in jobs.windowed_volume_with_watermark(spark, data_dir).collect()}
    batch = {(r["geo_name"], r["start_date"]): r["searches"] for r in jobs.search_volume_by_region_week(spark, data_dir).collect()}
    assert streamed
    assert all(batch.get(k) == v for k, v in streamed.items())
    newest = max(k[1] for k in batch)
    assert not any(k[1] == newest for k in streamed)
