"""Loads between the layers.

``raw -> staging``: keep the latest fetch of every raw key, unpivot it to one
row per term and insert the rows whose key staging does not hold yet.
``staging -> final``: rank every staging row within its region and interval
and insert the ranked rows whose key final does not hold yet.

Both are insert-if-absent: a newer fetch of a key that is already loaded is
ignored, and rerunning a load inserts nothing (except rows with a NULL key
part, which never match and so are inserted on every run).

:func:`ordered_loads` computes, in one pass, what a sequence of runs leaves
behind, each run appending some rows to raw and then loading staging and
final.  It serves the streaming load (one run per landed file), manual
request runs (one run per interval) and the weekly run (a single run).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termshare.functions.ordering import rank_order
from termshare.operators.keys import anti_join_new_keys
from termshare.operators.latest import latest_per_key
from termshare.operators.rank import rank_terms
from termshare.operators.reshape import to_staging_rows, unpivot_terms
from termshare.schemas import (
    DEMOTED_TERM,
    FINAL_SCHEMA,
    GROUP_KEY,
    RAW_KEY,
    STAGING_KEY,
    STAGING_SCHEMA,
    TERMS,
    raw_schema,
)

ORDER = "_run_order"


def staging_candidates(raw: DataFrame, terms=TERMS) -> DataFrame:
    """Latest version of every raw key, unpivoted to staging rows."""
    return to_staging_rows(latest_per_key(raw, RAW_KEY, "batch_date", terms), terms)


def within_start_dates(rows: DataFrame, dates=None) -> DataFrame:
    """Rows whose ``start_date`` lies in ``dates = (first, last)``, inclusive.

    Every key, group and window of the loads includes ``start_date``, so
    restricting all inputs to the same range gives exactly the rows a whole
    table load would give for those dates.  On a date-partitioned table the
    filter prunes partitions, so only those weeks' files are read.
    """
    if dates is None:
        return rows
    first, last = dates
    return rows.where(F.col("start_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def load_staging(raw: DataFrame, staging: DataFrame, terms=TERMS, dates=None) -> DataFrame:
    """Staging rows to insert: candidates whose key staging lacks.
    ``dates`` optionally limits the load to a range of start dates."""
    raw, staging = within_start_dates(raw, dates), within_start_dates(staging, dates)
    new = anti_join_new_keys(staging_candidates(raw, terms), staging, STAGING_KEY)
    return new.select(*STAGING_SCHEMA.fieldNames())


def mark_new_keys(rows: DataFrame, target: DataFrame, keys=STAGING_KEY) -> DataFrame:
    """Add ``_new``: true when the row's key is absent from ``target``
    (plain equality, so a key with a NULL part is always new)."""
    keys = list(keys)
    held = target.select(*keys).distinct().withColumn("_held", F.lit(True))
    return rows.join(held, keys, "left").withColumn("_new", F.col("_held").isNull()).drop("_held")


def groups_with_new_rows(marked: DataFrame, group=GROUP_KEY) -> DataFrame:
    """Only the groups holding a new row; NULL group columns match NULL.

    A weekly load touches a few groups, so the filter set is small and
    adaptive execution can broadcast it; the groups that gain nothing are
    never shuffled or sorted for ranking.
    """
    group = list(group)
    touched = marked.where("_new").select(*[F.col(c).alias(f"_g_{c}") for c in group]).distinct()
    cond = [marked[c].eqNullSafe(touched[f"_g_{c}"]) for c in group]
    return marked.join(touched, cond, "left_semi")


def load_final(
    staging: DataFrame, final: DataFrame, demoted: str = DEMOTED_TERM, dates=None
) -> DataFrame:
    """Final rows to insert: staging rows whose key final lacks, each ranked
    among all staging rows of its group (the whole group, not just the new
    rows).  Groups with nothing new cannot produce output, so only the
    groups holding a new row are ranked.  ``dates`` optionally limits the
    load to a range of start dates."""
    staging, final = within_start_dates(staging, dates), within_start_dates(final, dates)
    marked = groups_with_new_rows(mark_new_keys(staging, final))
    ranked = rank_terms(marked, GROUP_KEY, demoted=demoted, collapse_copies=True)
    return ranked.where("_new").select(*FINAL_SCHEMA.fieldNames())


def rebuild_final(raw: DataFrame, terms=TERMS, demoted: str = DEMOTED_TERM) -> DataFrame:
    """Final as a fresh rebuild from raw would hold it: one ranked row per
    raw key and term, the newest fetch of each key winning."""
    return rank_terms(staging_candidates(raw, terms), GROUP_KEY, demoted=demoted).select(
        *FINAL_SCHEMA.fieldNames()
    )


@dataclass
class LoadResult:
    """Rows a sequence of runs appends to each layer.  ``staging`` carries
    ``_load_run``, the order of the run that inserts each row."""

    raw: DataFrame
    staging: DataFrame
    final: DataFrame | None = None


def _key_has_null(keys) -> F.Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def ordered_staging_loads(
    raw0: DataFrame,
    staging0: DataFrame,
    run_rows: DataFrame,
    first_run,
    terms=TERMS,
) -> LoadResult:
    """Raw and staging rows that a sequence of runs appends (see
    :func:`ordered_loads`); final is left to :func:`ordered_final_loads` so
    the caller can materialise the staging rows once and reuse them."""
    raw_cols = raw_schema(terms).fieldNames()
    first = F.lit(first_run) if not isinstance(first_run, F.Column) else first_run
    appended = run_rows.select(*raw_cols)

    # Per key, the row loaded: from the earliest run that holds the key,
    # the newest batch, then the higher term values in list order.  One
    # grouped minimum over an ascending encoding of that order combines on
    # the map side, so a key with very many fetches is never one task's work.
    seen = raw0.select(*raw_cols, first.alias(ORDER)).unionByName(run_rows.select(*raw_cols, ORDER))
    order_key = F.struct(
        F.col(ORDER).alias("_run"),
        F.col("batch_date").isNull().alias("_b_null"),
        (-F.unix_date("batch_date")).alias("_b"),
        *[F.struct(F.col(t).isNull(), -F.col(t)).alias(f"_k_{t}") for t in terms],
        F.struct(*[F.col(c) for c in raw_cols if c not in RAW_KEY]).alias("_row"),
    )
    picked = seen.groupBy(*RAW_KEY).agg(F.min(order_key).alias("_p"))
    latest = picked.select(*RAW_KEY, "_p._row.*", F.col("_p._run").alias("_load_run"))
    long = unpivot_terms(latest, ("geoName", "start_date", "end_date", "_load_run"), terms)
    candidates = long.withColumnRenamed("geoName", "country")
    staged = anti_join_new_keys(candidates, staging0, STAGING_KEY)
    return LoadResult(appended, staged.select(*STAGING_SCHEMA.fieldNames(), "_load_run"))


def ordered_final_loads(
    staging0: DataFrame,
    staged: DataFrame,
    final0: DataFrame,
    first_run,
    run_count: int,
    demoted: str = DEMOTED_TERM,
) -> DataFrame:
    """Final rows that the runs append, given the staging rows they insert
    (with ``_load_run``)."""
    first = F.lit(first_run) if not isinstance(first_run, F.Column) else first_run
    all_staging = staging0.select(*STAGING_SCHEMA.fieldNames(), first.alias("_load_run")).unionByName(
        staged.select(*STAGING_SCHEMA.fieldNames(), "_load_run")
    )
    all_staging = groups_with_new_rows(mark_new_keys(all_staging, final0))
    # Row numbers over counted copies (see rank_terms): identical rows are
    # counted first, each count then expands to consecutive ranks.  Rows
    # present at the first run rank among themselves; rows loaded later rank
    # among the whole group.
    cols = all_staging.columns
    counted = all_staging.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    at_first = F.col("_load_run") == first
    rest = [c for c in cols if c not in set(GROUP_KEY) | {"search_term", "search_term_interest"}]
    order = rank_order("search_term_interest", "search_term", demoted) + [F.col(c).asc_nulls_first() for c in rest]
    upto = (Window.unboundedPreceding, Window.currentRow)
    whole_group = Window.partitionBy(*GROUP_KEY).orderBy(*order).rowsBetween(*upto)
    early_part = Window.partitionBy(*GROUP_KEY, at_first).orderBy(*order).rowsBetween(*upto)
    first_rank = F.when(at_first, F.sum("_copies").over(early_part)).otherwise(
        F.sum("_copies").over(whole_group)
    ) - F.col("_copies") + 1
    with_first = counted.withColumn("_first", first_rank.cast("long"))
    ranked = with_first.select(
        *cols,
        F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)).alias("rank"),
    )
    # A new key is inserted once; a key with a NULL part never matches, so
    # every run inserts it again.  One repeat count keeps this a single plan.
    times = F.when(_key_has_null(STAGING_KEY), F.lit(int(run_count))).when(F.col("_new"), 1).otherwise(0)
    inserted = ranked.withColumn("_times", times).where(F.col("_times") > 0)
    return inserted.select(
        *FINAL_SCHEMA.fieldNames(), F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_run")
    ).select(*FINAL_SCHEMA.fieldNames())


def ordered_loads(
    raw0: DataFrame,
    staging0: DataFrame,
    final0: DataFrame,
    run_rows: DataFrame,
    first_run,
    run_count: int,
    terms=TERMS,
    demoted: str = DEMOTED_TERM,
) -> LoadResult:
    """What ``run_count`` runs in order leave behind, computed in one pass.

    Run ``i`` appends its rows to raw, then loads staging, then final, each
    reading the whole table.  ``run_rows`` holds raw rows (with
    ``batch_date``) plus ``_run_order``, an orderable value naming the run
    that appends them; ``first_run`` is the smallest order of all runs
    (runs may append nothing).

    Because a loaded key never changes, the sequence has a closed form:

    * a raw key is loaded at the first run after which raw holds it - the
      first run overall when raw already held it, else the first run that
      appends it - from the newest of its rows present at that point;
    * a staging row reaches final at the first run after which staging holds
      it, ranked among its group's rows present at that point.  A group is
      one raw key, so it gains rows at most twice: rows already staged or
      loaded by the first run, and the rows of its own key's later run;
    * rows with a NULL key part never match, so every run inserts them again.
    """
    if run_count == 0:
        empty = run_rows.sparkSession.createDataFrame
        return LoadResult(
            empty([], raw_schema(terms)),
            empty([], STAGING_SCHEMA).withColumn("_load_run", F.lit(None)),
            empty([], FINAL_SCHEMA),
        )
    result = ordered_staging_loads(raw0, staging0, run_rows, first_run, terms)
    result.final = ordered_final_loads(staging0, result.staging, final0, first_run, run_count, demoted)
    return result
