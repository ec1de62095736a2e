"""Properties of the loads on generated raw tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termshare.operators.reshape import unpivot_terms
from termshare.plans import loads
from termshare.schemas import FINAL_SCHEMA, STAGING_SCHEMA, TERMS, raw_schema

WEEKS = [(dt.date(2023, 1, 1) + dt.timedelta(days=7 * i), dt.date(2023, 1, 8) + dt.timedelta(days=7 * i)) for i in range(3)]
value = st.one_of(st.none(), st.integers(min_value=0, max_value=100), st.sampled_from([0, 20, 20]))
raw_row = st.tuples(
    st.sampled_from(["A", "B", "Ä", "a ", "nan"]),
    value, value, value, value, value,
    st.sampled_from(WEEKS),
    st.integers(min_value=0, max_value=3),
).map(lambda r: (r[0], *r[1:6], r[6][0], r[6][1], r[6][1] + dt.timedelta(days=r[7])))
raw_rows = st.lists(raw_row, min_size=0, max_size=25)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(rows=raw_rows)
def test_unpivot_gives_one_row_per_term(spark, rows):
    raw = spark.createDataFrame(rows, raw_schema())
    assert unpivot_terms(raw).count() == len(TERMS) * len(rows)


@FAST
@given(rows=raw_rows)
def test_rebuild_ranks_each_group_one_to_five(spark, rows):
    final = loads.rebuild_final(spark.createDataFrame(rows, raw_schema())).collect()
    groups = {}
    for r in final:
        groups.setdefault((r["country"], r["start_date"], r["end_date"]), []).append(r["rank"])
    assert all(sorted(v) == [1, 2, 3, 4, 5] for v in groups.values())
    assert len(groups) == len({(r[0], r[6], r[7]) for r in rows})


@FAST
@given(rows=raw_rows)
def test_second_load_adds_nothing(spark, rows):
    raw = spark.createDataFrame(rows, raw_schema())
    empty_staging = spark.createDataFrame([], STAGING_SCHEMA)
    staged = [tuple(r) for r in loads.load_staging(raw, empty_staging).collect()]
    staging = spark.createDataFrame(staged, STAGING_SCHEMA)
    assert loads.load_staging(raw, staging).count() == 0
    ranked = [tuple(r) for r in loads.load_final(staging, spark.createDataFrame([], FINAL_SCHEMA)).collect()]
    final = spark.createDataFrame(ranked, FINAL_SCHEMA)
    assert loads.load_final(staging, final).count() == 0


@FAST
@given(rows=raw_rows, parts=st.integers(min_value=1, max_value=5))
def test_row_order_and_partitioning_do_not_change_results(spark, rows, parts):
    raw = spark.createDataFrame(rows, raw_schema())
    shuffled = spark.createDataFrame(list(reversed(rows)), raw_schema()).repartition(parts)
    a = Counter(tuple(r) for r in loads.rebuild_final(raw).collect())
    b = Counter(tuple(r) for r in loads.rebuild_final(shuffled).collect())
    assert a == b
