"""Every query with a SQL statement of its result matches DuckDB on the
sample tables, including the small tables with nulls and repeated keys."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import termshare
from termshare import jobs
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

SQL_FILES = sorted(Path(termshare.__file__).resolve().parent.rglob("*.sql"))
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_sql(spark, sql_file, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root()), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    query = getattr(jobs, sql_file.stem)
    cols, rows = duckdb_rows(data_dir, sql_file.read_text())
    assert_same_rows(query(spark, data_dir), cols, rows)


TIME_ZONE_SENSITIVE = ["term_share_by_region", "late_search_arrivals", "late_landings", "backfill_missing_weeks"]
