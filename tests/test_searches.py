"""Sessions, and misspelled terms against a plain edit distance; the queries and
times are made up here."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termshare import jobs
from termshare.plans.searches import edit_distance, misspelled_terms, search_sessions
from termshare.schemas import SEARCH_LOG_SCHEMA, TERMS
from tests.conftest import data_root

START = dt.datetime(2023, 1, 1, 23, 50)


def distance(a: str, b: str) -> int:
    table = {(i, j): max(i, j) for i in range(len(a) + 1) for j in range(len(b) + 1) if not i * j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            found = [table[i - 1, j] + 1, table[i, j - 1] + 1, table[i - 1, j - 1] + (a[i - 1] != b[j - 1])]
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                found.append(table[i - 2, j - 2] + 1)
            table[i, j] = min(found)
    return table[len(a), len(b)]


def misspellings(queries) -> dict[tuple[str, str], int]:
    words = {q.strip(" ").lower() for q in queries if q} - {"", *TERMS}
    return {(t, q): d for q in words for t in TERMS if abs(len(q.replace(" ", "")) - len(t)) < 3 and (d := distance(q.replace(" ", ""), t)) <= len(t) // 3}


def test_edit_distance(spark):
    rng = random.Random(6)
    pairs = [("".join(rng.choices("abé", k=rng.randrange(7))), "".join(rng.choices("abé", k=rng.randrange(7)))) for _ in range(300)] + [("ca", "abc")]
    found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", edit_distance(F.col("a"), F.col("b")).alias("d")).collect()
    assert all(r.d == distance(r.a, r.b) for r in found) and len(found) == len(pairs)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_misspelled_terms_on_tables(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    log = {(r.search_id, r.query_text) for r in jobs.read_log(spark, data_dir).select("search_id", "query_text").collect()}
    counts = Counter(q for _, q in {(i, q.strip(" ").lower()) for i, q in log if q})
    want = {(t, q, d, counts[q]) for (t, q), d in misspellings(q for _, q in log).items()}
    found = [tuple(r) for r in jobs.misspelled_terms(spark, data_dir).collect()]
    assert want and len(found) == len(want) and set(found) == want


def test_misspellings_of_every_kind(spark):
    rng = random.Random(2)
    queries = ["v p n", "wi-fi", "wfii", " VPM ", "", None, "ycber", "secruity", "secrutiy", "vpn", "n", "wifi" * 50]
    for _ in range(300):
        letters = list(rng.choice(TERMS))
        for _ in range(rng.randrange(1, 4)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "é", "s", "ab"])
            letters = letters or ["a"]
        queries.append("".join(letters))
    log = spark.createDataFrame([(k, None, None, q, START, START) for k, q in enumerate(queries)], SEARCH_LOG_SCHEMA)
    assert {(r.term, r.query): r.edits for r in misspelled_terms(log).collect()} == misspellings(queries)


def test_sessions_end_after_the_pause_only(spark):
    minutes = [0, 30, 60.1, 90.2, 90.2, 150]
    queries = ["vpn", " WiFi ", None, "hack", "hack", "other"]
    rows = [(k, 7, None, q, START + dt.timedelta(minutes=m), START) for k, (m, q) in enumerate(zip(minutes, queries))]
    rows += [rows[0], (99, None, None, "vpn", START, START), (98, 8, None, "vpn", START, START)]
    found = search_sessions(spark.createDataFrame(rows, SEARCH_LOG_SCHEMA).repartition(3))
    got = {(r.user_id, round((r.started_at - START).total_seconds() / 60, 1)): (r.searches, r.terms) for r in found.collect()}
    assert got == {(7, 0): (2, ["vpn", "wifi"]), (7, 60.1): (1, []), (7, 90.2): (2, ["hack"]), (7, 150): (1, []), (8, 0): (1, ["vpn"])}
