"""Small operators: projections, counts and column functions."""

from __future__ import annotations

import datetime as dt

from termshare.functions import format_timeframe, share_value, term_of_query, utc_date
from termshare.operators.quality import count_by_key, count_is_zero
from termshare.operators.reshape import project_rename, unpivot_terms
from termshare.schemas import extract_schema

D = dt.date


def test_project_rename_and_constants(spark):
    df = spark.createDataFrame([("A", 1)], "geoName string, vpn long")
    out = project_rename(df, {"geoName": "country"}, {"search_term": "vpn"})
    assert out.columns == ["country", "vpn", "search_term"]
    assert out.first()["search_term"] == "vpn"


def test_counts(spark):
    df = spark.createDataFrame([("A", None), ("A", None), (None, None)], "k string, v long")
    counts = {r["k"]: r["row_count"] for r in count_by_key(df, ["k"]).collect()}
    assert counts == {"A": 2, None: 1}
    assert count_is_zero(df).first()["passed"] is False


def test_unpivot_keeps_zeros_and_nulls(spark):
    extract = spark.createDataFrame([("A", 0, None, 10, 20, 70)], extract_schema())
    long = {r["search_term"]: r["search_term_interest"] for r in unpivot_terms(extract, ["geoName"]).collect()}
    assert long == {"vpn": 0, "hack": None, "cyber": 10, "security": 20, "wifi": 70}


def test_text_and_share_functions(spark):
    # Made-up query texts covering case, spaces and near misses.
    df = spark.createDataFrame([(" VPN ",), ("vpn free",), ("Wifi",), (None,)], "q string")
    assert [r[0] for r in df.select(term_of_query("q")).collect()] == ["vpn", None, "wifi", None]
    shares = spark.createDataFrame([(1, 3), (2, 3), (0, 3), (1, 8), (5, 0)], "n long, t long")
    got = [r[0] for r in shares.select(share_value("n", "t")).collect()]
    assert got == [33, 67, 0, 13, None]


def test_dates_in_utc_and_timeframe(spark):
    ts = dt.datetime(2023, 3, 4, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, D(2023, 1, 8), D(2023, 1, 15))], "ts timestamp, s date, e date")
    row = df.select(utc_date("ts").alias("d"), format_timeframe("s", "e").alias("tf")).first()
    assert row["d"] == D(2023, 3, 4)
    assert row["tf"] == "2023-01-08 2023-01-15"
