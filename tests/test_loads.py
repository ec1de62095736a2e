"""Loads between the layers: golden ranking, load sequences, and the
one-pass ordered loads against a file-by-file brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from termshare.plans.runs import run_loads, single_load
from termshare.plans import loads
from termshare.schemas import FINAL_SCHEMA, STAGING_SCHEMA, raw_schema
from termshare.sources.tables import LayerTables

D = dt.date
W1 = (D(2023, 2, 26), D(2023, 3, 5))
W2 = (D(2023, 3, 5), D(2023, 3, 12))

# Golden input: a stale and a newer batch, a five-way tie, a vpn/wifi tie with
# an exact repeat, an all-zero region, a NULL value, and a second week.
G1 = [
    ("Lithuania", 10, 20, 30, 25, 15, *W1, D(2023, 3, 5)),
    ("Lithuania", 40, 10, 5, 20, 25, *W1, D(2023, 3, 6)),
    ("Latvia", 20, 20, 20, 20, 20, *W1, D(2023, 3, 5)),
    ("Estonia", 30, 15, 10, 15, 30, *W1, D(2023, 3, 5)),
    ("Estonia", 30, 15, 10, 15, 30, *W1, D(2023, 3, 5)),
    ("Antarctica", 0, 0, 0, 0, 0, *W1, D(2023, 3, 5)),
    ("Curaçao", 50, None, 10, 10, 29, *W1, D(2023, 3, 5)),
    ("Lithuania", 25, 25, 10, 10, 30, *W2, D(2023, 3, 12)),
]

EXPECTED_ORDER = {
    ("Antarctica", W1[0]): ["cyber", "hack", "security", "wifi", "vpn"],
    ("Curaçao", W1[0]): ["vpn", "wifi", "cyber", "security", "hack"],
    ("Estonia", W1[0]): ["wifi", "vpn", "hack", "security", "cyber"],
    ("Latvia", W1[0]): ["cyber", "hack", "security", "wifi", "vpn"],
    ("Lithuania", W1[0]): ["vpn", "wifi", "security", "hack", "cyber"],
    ("Lithuania", W2[0]): ["wifi", "hack", "vpn", "cyber", "security"],
}


def raw_df(spark, rows):
    return spark.createDataFrame(rows, raw_schema())


def ranking(final_rows):
    out = {}
    for r in sorted(final_rows, key=lambda r: r["rank"]):
        out.setdefault((r["country"], r["start_date"]), []).append(r["search_term"])
    return out


def test_rebuild_ranks_golden_rows(spark):
    final = loads.rebuild_final(raw_df(spark, G1)).collect()
    assert len(final) == 30
    assert ranking(final) == EXPECTED_ORDER
    assert {r["rank"] for r in final} == {1, 2, 3, 4, 5}


def test_load_sequence_keeps_first_write(spark, workdir):
    tables = LayerTables(workdir)
    for layer in ("raw", "staging", "final"):
        tables.ensure(spark, layer)

    def step(rows):
        single_load(spark, tables, raw_df(spark, rows))
        return tuple(tables.read(spark, layer).count() for layer in ("raw", "staging", "final"))

    assert step(G1) == (8, 30, 30)
    assert step([]) == (8, 30, 30)
    correction = [("Latvia", 60, 10, 10, 10, 10, *W1, D(2023, 3, 12))]
    assert step(correction) == (9, 30, 30)
    latvia = {
        r["search_term"]: (r["search_term_interest"], r["rank"])
        for r in tables.read(spark, "final").where("country = 'Latvia'").collect()
    }
    assert latvia["vpn"] == (20, 5)
    rebuilt = {
        r["search_term"]: (r["search_term_interest"], r["rank"])
        for r in loads.rebuild_final(tables.read(spark, "raw")).where("country = 'Latvia'").collect()
    }
    assert rebuilt["vpn"] == (60, 1)
    new_key = [("Latvia", 10, 10, 10, 10, 60, *W2, D(2023, 3, 12))]
    assert step(new_key) == (10, 35, 35)
    week2 = ranking(tables.read(spark, "final").where("country = 'Latvia'").collect())[("Latvia", W2[0])]
    assert week2 == ["wifi", "cyber", "hack", "security", "vpn"]


def test_null_country_rows_are_reinserted_every_run(spark):
    staging = spark.createDataFrame([(None, "vpn", 10, *W1)], STAGING_SCHEMA)
    final = spark.createDataFrame([(None, "vpn", 10, *W1, 1)], FINAL_SCHEMA)
    assert loads.load_final(staging, final).count() == 1


# ---------------------------------------------------------------- ordered loads vs brute force

TERMS = ["vpn", "hack", "cyber", "security", "wifi"]
RUN_ORDER = StructType([StructField("landed_at", TimestampType()), StructField("file_id", LongType())])


def _random_case(seed):
    rnd = random.Random(seed)
    regions = ["A", "B", "C", "Ä", "nan", None]
    weeks = [(D(2023, 1, 1) + dt.timedelta(days=7 * i), D(2023, 1, 8) + dt.timedelta(days=7 * i)) for i in range(3)]

    def values():
        return [rnd.choice([None, 0, 10, 20, 20, 30, 40]) for _ in TERMS]

    raw0 = [
        (rnd.choice(regions[:4]), *values(), *rnd.choice(weeks), D(2023, 1, 20) + dt.timedelta(days=rnd.randint(0, 3)))
        for _ in range(rnd.randint(0, 6))
    ]
    staging0 = []
    for _ in range(rnd.randint(0, 8)):
        staging0.append((rnd.choice(regions[:4] + [None]), rnd.choice(TERMS), rnd.choice([None, 5, 20, 30]), *rnd.choice(weeks)))
    if staging0 and rnd.random() < 0.5:
        staging0.append(staging0[0])
    final0 = [(r[0], r[1], r[2], r[3], r[4], rnd.randint(1, 5)) for r in staging0 if rnd.random() < 0.4]
    files = []
    for f in range(rnd.randint(1, 4)):
        landed = dt.datetime(2023, 2, 1) + dt.timedelta(hours=rnd.choice([0, 5, 9]))
        rows = [
            (rnd.choice(regions[:4]), *values(), *rnd.choice(weeks), D(2023, 2, 1))
            for _ in range(rnd.randint(0, 5))
        ]
        files.append(((landed, 100 + f), rows))
    return raw0, staging0, final0, files


def _brute_force(spark, raw0, staging0, final0, files):
    raw, staging, final = list(raw0), list(staging0), list(final0)
    inserted = []
    for _, rows in sorted(files, key=lambda f: f[0]):
        raw += rows
        new_staging = loads.load_staging(raw_df(spark, raw), spark.createDataFrame(staging, STAGING_SCHEMA)).collect()
        staging += [tuple(r) for r in new_staging]
        new_final = loads.load_final(
            spark.createDataFrame(staging, STAGING_SCHEMA), spark.createDataFrame(final, FINAL_SCHEMA)
        ).collect()
        final += [tuple(r) for r in new_final]
        inserted += [tuple(r) for r in new_final]
    return staging, final, inserted


@pytest.mark.parametrize("seed", range(12))
def test_ordered_loads_equal_file_by_file_loads(spark, seed):
    raw0, staging0, final0, files = _random_case(seed)
    run_schema = raw_schema().add("_run_order", RUN_ORDER)
    run_rows = spark.createDataFrame(
        [(*r, {"landed_at": k[0], "file_id": k[1]}) for k, rows in files for r in rows], run_schema
    )
    first = min(k for k, _ in files)
    first_col = F.struct(F.lit(first[0]).alias("landed_at"), F.lit(first[1]).alias("file_id"))
    res = loads.ordered_loads(
        raw_df(spark, raw0),
        spark.createDataFrame(staging0, STAGING_SCHEMA),
        spark.createDataFrame(final0, FINAL_SCHEMA),
        run_rows,
        first_col,
        len(files),
    )
    staging, final, inserted = _brute_force(spark, raw0, staging0, final0, files)
    got_staging = Counter(tuple(r)[:5] for r in res.staging.collect())
    assert got_staging == Counter(staging[len(staging0):])
    assert Counter(tuple(r) for r in res.final.collect()) == Counter(inserted)


def test_runs_through_tables_match_brute_force(spark, workdir):
    raw0, staging0, final0, files = _random_case(3)
    tables = LayerTables(workdir)
    tables.append(spark, "raw", raw_df(spark, raw0))
    tables.append(spark, "staging", spark.createDataFrame(staging0, STAGING_SCHEMA))
    tables.append(spark, "final", spark.createDataFrame(final0, FINAL_SCHEMA))
    run_schema = raw_schema().add("_run_order", RUN_ORDER)
    run_rows = spark.createDataFrame(
        [(*r, {"landed_at": k[0], "file_id": k[1]}) for k, rows in files for r in rows], run_schema
    )
    first = min(k for k, _ in files)
    first_col = F.struct(F.lit(first[0]).alias("landed_at"), F.lit(first[1]).alias("file_id"))
    run_loads(spark, tables, run_rows, first_col, len(files))
    staging, final, _ = _brute_force(spark, raw0, staging0, final0, files)
    assert Counter(tuple(r) for r in tables.read(spark, "staging").collect()) == Counter(staging)
    assert Counter(tuple(r) for r in tables.read(spark, "final").collect()) == Counter(final)


def test_counted_copies_rank_like_row_numbers(spark):
    from termshare.operators.rank import rank_terms

    # One group stored hundreds of times over, a NULL-country group and ties.
    rows = [("A", t, v, *W1) for t, v in zip(TERMS, [10, 10, 30, None, 10])] * 300
    rows += [(None, "vpn", 5, *W1), (None, "vpn", 5, *W1), (None, "wifi", 5, *W1)]
    rows += [("B", t, 20, *W2) for t in TERMS]
    staging = spark.createDataFrame(rows, STAGING_SCHEMA)
    plain = Counter(tuple(r) for r in rank_terms(staging).collect())
    counted = Counter(tuple(r) for r in rank_terms(staging, collapse_copies=True).collect())
    assert counted == plain
    assert sorted(r[5] for r in plain if r[0] == "A") == list(range(1, 1501))


def test_corrections_replace_whole_groups_only(spark, workdir):
    from termshare.plans import reports
    from termshare.plans.runs import replace_groups

    tables = LayerTables(workdir)
    single_load(spark, tables, raw_df(spark, G1))
    correction = [("Latvia", 60, 10, 10, 10, 10, *W1, D(2023, 3, 12))]
    tables.append(spark, "raw", raw_df(spark, correction))
    before = {layer: Counter(tuple(r) for r in tables.read(spark, layer).collect()) for layer in ("staging", "final")}

    corrected = reports.corrected_groups(tables.read(spark, "raw"), tables.read(spark, "staging")).collect()
    assert {(r["country"], r["start_date"]) for r in corrected} == {("Latvia", W1[0])}
    fixed = spark.createDataFrame(corrected, FINAL_SCHEMA)
    replace_groups(spark, tables, "staging", fixed.drop("rank"))
    replace_groups(spark, tables, "final", fixed)

    for layer in ("staging", "final"):
        after = Counter(tuple(r) for r in tables.read(spark, layer).collect())
        untouched = Counter({k: v for k, v in before[layer].items() if k[0] != "Latvia"})
        assert Counter({k: v for k, v in after.items() if k[0] != "Latvia"}) == untouched
    latvia = {r["search_term"]: (r["search_term_interest"], r["rank"]) for r in tables.read(spark, "final").where("country = 'Latvia'").collect()}
    assert latvia["vpn"] == (60, 1)
    assert reports.corrected_groups(tables.read(spark, "raw"), tables.read(spark, "staging")).count() == 0
