"""Runnable jobs: each takes a Spark session and a folder holding the input
tables as ``<name>.parquet`` and returns its result as a DataFrame.

Read-only reports work on the tables directly.  Jobs that add rows write
them under the shared folder (``spark.checkpoint.dir``) and read the given
layers in place; jobs that replace or remove rows first copy the layers they
change.  Both return the rows they wrote, and never modify the input folder.

Parameters a job needs and the caller does not give default to values
derived from the data: the as-of day of a landing run is the UTC day of the
newest landed file, and the scheduled interval is the last Sunday-to-Sunday
week completed by then.

Run one from the command line::

    python -m termshare rank_terms /path/to/tables
    python -m termshare weekly_run /path/to/tables --start 2023-03-19 --end 2023-03-26
    python -m termshare weekly_run /path/to/tables --warehouse /path/to/warehouse
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termshare.functions.dates import utc_date
from termshare.operators import quality
from termshare.operators.calendar import weekly_intervals as weekly_intervals_of
from termshare.operators.latest import latest_per_key as _latest_per_key
from termshare.operators.rank import rank_terms as _rank_terms
from termshare.plans import alike, audience, estimates, history, loads, reports, searches, signals, term_lists, upkeep
from termshare.plans.runs import backfill, check_report, land_by_day, replace_groups, run_interval, run_loads, validate_interval_text
from termshare.plans.runs import run_term_list as _run_term_list
from termshare.schemas import (
    FINAL_SCHEMA,
    GROUP_KEY,
    LANDING_SCHEMA,
    LAYERS,
    RUN_REQUESTS_SCHEMA,
    SEARCH_LOG_SCHEMA,
    STAGING_SCHEMA,
    layer_schema,
    raw_schema,
)
from termshare.session import new_work_dir, reliable_checkpoint
from termshare.sources import landing as landing_src
from termshare.sources import requests as requests_src
from termshare.sources import search_log as log_src
from termshare.sources.tables import LayerTables, path_exists, read_table, write_table
from termshare.streaming import landing_stream, search_stream

LAYER_TABLES = {"raw": "interest_raw", "staging": "interest_staging", "final": "interest_final"}

# ---------------------------------------------------------------- inputs


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _stream_path(data_dir: str, name: str) -> str:
    """A pattern for the table's path: a file stream takes a pattern whether it
    matches one file or a folder of part files, but no plain file path."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    schema = layer_schema(layer)
    return spark.read.schema(schema).parquet(_path(data_dir, LAYER_TABLES[layer]))


def read_raw(spark, data_dir):
    return read_layer(spark, data_dir, "raw")


def read_staging(spark, data_dir):
    return read_layer(spark, data_dir, "staging")


def read_final(spark, data_dir):
    return read_layer(spark, data_dir, "final")


def read_landing(spark, data_dir):
    return spark.read.schema(LANDING_SCHEMA).parquet(_path(data_dir, "extract_landing"))


def read_log(spark, data_dir):
    return spark.read.schema(SEARCH_LOG_SCHEMA).parquet(_path(data_dir, "search_log"))


def read_term_landing(spark, data_dir):
    return spark.read.schema(term_lists.TERM_LANDING).parquet(_path(data_dir, "term_landing"))


def read_requests(spark, data_dir):
    return spark.read.schema(RUN_REQUESTS_SCHEMA).parquet(_path(data_dir, "run_requests"))


def warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> LayerTables:
    """The warehouse that a job adds to.

    With a ``root`` it is the lasting one in that folder, which holds what
    earlier runs left there.  Otherwise it is a fresh one whose layers are the
    given tables, read in place, plus what the job appends under the shared
    folder.  A layer that doesn't exist yet is empty, and the first rows create it.
    """
    if root is not None:
        return LayerTables(root)
    given = {layer: _path(data_dir, name) for layer, name in LAYER_TABLES.items()}
    return LayerTables(new_work_dir(spark, "warehouse"), given={layer: path for layer, path in given.items() if path_exists(spark, path)})


def seed_warehouse(spark: SparkSession, data_dir: str, layers=LAYERS) -> LayerTables:
    """A fresh warehouse under the shared folder holding copies of those of
    ``layers`` that exist, for jobs that replace or remove rows."""
    tables = LayerTables(new_work_dir(spark, "warehouse"))
    for layer in layers:
        if path_exists(spark, _path(data_dir, LAYER_TABLES[layer])):
            write_table(read_layer(spark, data_dir, layer), tables.path(layer), tables.schema(layer), "overwrite")
    return tables


# ---------------------------------------------------------------- defaults


def landing_as_of(spark: SparkSession, data_dir: str) -> dt.date:
    """UTC day of the newest landed file."""
    return read_landing(spark, data_dir).agg(F.max(utc_date("landed_at"))).first()[0]


def last_completed_week(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The latest Sunday-to-Sunday interval ending on or before ``as_of``."""
    end = as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)
    return end - dt.timedelta(days=7), end


def _interval(start, end, as_of):
    """The interval asked for, or the last completed week by the day that
    ``as_of()`` returns; one bound alone is an error."""
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    return last_completed_week(as_of()) if start is None else (start, end)


def log_as_of(spark: SparkSession, data_dir: str) -> dt.date:
    return read_log(spark, data_dir).agg(F.max(utc_date("searched_at"))).first()[0]


# ---------------------------------------------------------------- raw snapshots and checks


def latest_per_key(spark, data_dir):
    """The current raw snapshot: the newest fetch of every region and interval."""
    return _latest_per_key(read_raw(spark, data_dir))


def duplicate_groups(spark, data_dir):
    """Raw keys fetched more than once, with their row counts."""
    return quality.duplicate_groups(read_raw(spark, data_dir))


def duplicate_check_report(spark, data_dir):
    """The three layer duplicate checks in one table."""
    return quality.duplicate_check_report(
        read_raw(spark, data_dir), read_staging(spark, data_dir), read_final(spark, data_dir)
    )


def check_shares_total(spark, data_dir, tolerance: int = 0):
    """Staging groups whose shares do not total 100 within ``tolerance``."""
    return quality.check_shares_total(read_staging(spark, data_dir), tolerance)


def check_zero_interest_rows(spark, data_dir):
    return quality.check_zero_interest_rows(read_staging(spark, data_dir))


def check_zero_interest_groups(spark, data_dir):
    return quality.check_zero_interest_groups(read_staging(spark, data_dir))


def partial_groups(spark, data_dir):
    """Staging and final groups without exactly one row per term."""
    return quality.partial_groups(read_staging(spark, data_dir), "staging").unionByName(
        quality.partial_groups(read_final(spark, data_dir), "final")
    )


def check_raw_duplicates(spark, data_dir):
    """The raw duplicate check alone: one row."""
    return quality.check_raw_duplicates(read_raw(spark, data_dir))


def check_staging_duplicates(spark, data_dir):
    """The staging duplicate check alone: one row."""
    return quality.check_staging_duplicates(read_staging(spark, data_dir))


def check_final_duplicates(spark, data_dir):
    """The final duplicate check alone (grouped by rank too): one row."""
    return quality.check_final_duplicates(read_final(spark, data_dir))


def unpivot_terms(spark, data_dir):
    """Every raw fetch in long form, one row per term, zeros and NULLs kept,
    for comparing fetches of one key term by term."""
    from termshare.operators.reshape import unpivot_terms as _unpivot

    long = _unpivot(read_raw(spark, data_dir), ("geoName", "start_date", "end_date", "batch_date"))
    return long.select("geoName", "search_term", "search_term_interest", "start_date", "end_date", "batch_date")


def weekly_intervals(spark, data_dir, from_date=None, as_of=None):
    """The completed Sunday-to-Sunday weeks from the earliest raw interval
    (or ``from_date``) to the newest landing (or ``as_of``)."""
    if from_date is None:
        from_date = read_raw(spark, data_dir).agg(F.min("start_date")).first()[0]
    as_of = as_of or landing_as_of(spark, data_dir)
    return weekly_intervals_of(spark, from_date, as_of)


def refetch_summary(spark, data_dir):
    return reports.refetch_summary(read_raw(spark, data_dir))


def same_day_conflicts(spark, data_dir):
    return reports.same_day_conflicts(read_raw(spark, data_dir))


def interest_version_history(spark, data_dir):
    """Each raw key's values over time, with the days on which they were current."""
    return history.interest_version_history(read_raw(spark, data_dir))


def rebuild_vs_incremental_history(spark, data_dir):
    """Every key's first fetch beside its newest, to size pending corrections."""
    return history.rebuild_vs_incremental_history(read_raw(spark, data_dir))


def missing_weeks_by_region(spark, data_dir):
    return reports.missing_weeks_by_region(read_raw(spark, data_dir))


def interval_anomalies(spark, data_dir):
    return reports.interval_anomalies(read_raw(spark, data_dir))


def share_total_histogram(spark, data_dir):
    return reports.share_total_histogram(read_raw(spark, data_dir))


def replay_by_batch_date(spark, data_dir, as_of=None):
    """Staging as the weekly runs would have left it by ``as_of`` (default: all)."""
    return reports.replay_by_batch_date(read_raw(spark, data_dir), as_of)


def layer_coverage_by_week(spark, data_dir):
    return reports.layer_coverage_by_week(
        read_raw(spark, data_dir), read_staging(spark, data_dir), read_final(spark, data_dir)
    )


def staging_final_gaps(spark, data_dir):
    return reports.staging_final_gaps(read_staging(spark, data_dir), read_final(spark, data_dir))


def ignored_corrections(spark, data_dir):
    return reports.ignored_corrections(read_raw(spark, data_dir), read_staging(spark, data_dir))


def rebuild_drift(spark, data_dir):
    return reports.rebuild_drift(read_raw(spark, data_dir), read_final(spark, data_dir))


def missing_region_rows(spark, data_dir):
    return reports.missing_region_rows(
        {
            "interest_raw": (read_raw(spark, data_dir), "geoName"),
            "extract_landing": (read_landing(spark, data_dir), "geoName"),
            "interest_staging": (read_staging(spark, data_dir), "country"),
            "interest_final": (read_final(spark, data_dir), "country"),
            "search_log": (read_log(spark, data_dir), "geo_name"),
        }
    )


# ---------------------------------------------------------------- ranking and final analytics


def rank_terms(spark, data_dir):
    """Staging rows ranked within their region and interval; nothing written."""
    ranked = _rank_terms(read_staging(spark, data_dir), GROUP_KEY, collapse_copies=True)
    return ranked.select(*FINAL_SCHEMA.fieldNames())


def rank_consistency(spark, data_dir):
    return reports.rank_consistency(read_final(spark, data_dir))


def multi_rank_keys(spark, data_dir):
    return reports.multi_rank_keys(read_final(spark, data_dir))


def weekly_rank_changes(spark, data_dir):
    return reports.weekly_rank_changes(read_final(spark, data_dir))


def rank_counts_by_term(spark, data_dir):
    return reports.rank_counts_by_term(read_final(spark, data_dir))


def top_term_by_region_week(spark, data_dir):
    return reports.top_term_by_region_week(read_final(spark, data_dir))


def vpn_first_share_by_week(spark, data_dir):
    return reports.vpn_first_share_by_week(read_final(spark, data_dir))


def vpn_share_gap(spark, data_dir):
    return reports.vpn_share_gap(read_final(spark, data_dir))


def moving_average_share(spark, data_dir):
    return reports.moving_average_share(read_final(spark, data_dir))


def global_weekly_share(spark, data_dir):
    return reports.global_weekly_share(read_final(spark, data_dir))


def rank_transition_counts(spark, data_dir):
    """Week-to-week rank transition counts per term."""
    return reports.rank_transition_counts(read_final(spark, data_dir))


def term_share_trend(spark, data_dir):
    """Least-squares weekly trend of each term's interest per region."""
    return reports.term_share_trend(read_final(spark, data_dir))


def interest_spikes(spark, data_dir, k: float = 5):
    """Weeks in which a term breaks out of its level of the past half year."""
    return signals.interest_spikes(read_final(spark, data_dir), k)


def interest_level_shifts(spark, data_dir):
    """The weeks in which a term's interest moved to a new lasting level."""
    return estimates.interest_level_shifts(read_final(spark, data_dir))


def regions_alike(spark, data_dir):
    """For every region, the five whose weekly interest moves most like its own."""
    return alike.regions_alike(read_final(spark, data_dir))


def forecast_next_week(spark, data_dir):
    """Interest and rank expected next week, with a test on the last eight."""
    return signals.forecast_next_week(read_final(spark, data_dir))


def top_rank_streaks(spark, data_dir):
    return reports.top_rank_streaks(read_final(spark, data_dir))


def vpn_tie_groups(spark, data_dir):
    return reports.vpn_tie_groups(read_final(spark, data_dir))


def region_rank_volatility(spark, data_dir):
    return reports.region_rank_volatility(read_final(spark, data_dir))


def term_share_percentiles(spark, data_dir):
    return reports.term_share_percentiles(read_final(spark, data_dir))


def approx_share_percentiles(spark, data_dir):
    return reports.approx_share_percentiles(read_final(spark, data_dir))


# ---------------------------------------------------------------- landing and requests


def extract_quarantine(spark, data_dir):
    return landing_src.extract_quarantine(read_landing(spark, data_dir))


def replayed_landing_files(spark, data_dir):
    return landing_src.replayed_landing_files(read_landing(spark, data_dir))


def late_landings(spark, data_dir, allowed_days: int = 7):
    return landing_src.late_landings(read_landing(spark, data_dir), allowed_days)


def scan_interest_extract(spark, data_dir, start=None, end=None, terms=None):
    """Landed rows of one interval (default: the last week completed as of
    the newest landing) for a term list."""
    start, end = _interval(start, end, lambda: landing_as_of(spark, data_dir))
    from termshare.schemas import TERMS

    return landing_src.scan_interest_extract(read_landing(spark, data_dir), start, end, terms or TERMS)


def validate_run_requests(spark, data_dir):
    return requests_src.validate_run_requests(read_requests(spark, data_dir)).drop("requested_at")


def format_timeframe(spark, data_dir):
    return requests_src.format_request_timeframes(read_requests(spark, data_dir))


# ---------------------------------------------------------------- search log


def term_share_by_region(spark, data_dir):
    return log_src.term_share_by_region(read_log(spark, data_dir))


def search_volume_by_region_week(spark, data_dir):
    return log_src.search_volume_by_region_week(read_log(spark, data_dir))


def approx_distinct_searchers(spark, data_dir):
    return log_src.approx_distinct_searchers(read_log(spark, data_dir))


def searcher_sketches(spark, data_dir, start=None, end=None):
    """Distinct signed-in users of each region over any run of weeks, estimated from
    weekly sketches."""
    return audience.searchers_between(audience.weekly_searcher_sketches(read_log(spark, data_dir)), start, end)


def share_totals_by_level(spark, data_dir):
    """Term shares by region, month, year and over the whole log."""
    return audience.share_totals_by_level(read_log(spark, data_dir))


def query_variants(spark, data_dir):
    return log_src.query_variants(read_log(spark, data_dir))


def related_queries(spark, data_dir):
    """What else the searchers of each term look for, to find terms worth tracking."""
    return log_src.related_queries(read_log(spark, data_dir))


def search_sessions(spark, data_dir):
    """Each signed-in user's searches in sessions, with the terms they reached."""
    return searches.search_sessions(read_log(spark, data_dir))


def interest_known_at_search(spark, data_dir):
    """Every search for a term with its region's interest as known on that day."""
    return searches.interest_known_at_search(read_log(spark, data_dir), read_raw(spark, data_dir))


def rank_confidence(spark, data_dir):
    """How firm each term's weekly rank is, given its region's searches."""
    return estimates.rank_confidence(read_log(spark, data_dir))


def misspelled_terms(spark, data_dir):
    """Queries that nearly spell a term, and the searches that shares miss by them."""
    return searches.misspelled_terms(read_log(spark, data_dir))


def late_search_arrivals(spark, data_dir, grace_hours: int = 24):
    return log_src.late_search_arrivals(read_log(spark, data_dir), grace_hours)


def computed_vs_fetched_shares(spark, data_dir):
    return log_src.computed_vs_fetched_shares(read_raw(spark, data_dir), read_log(spark, data_dir))


# ---------------------------------------------------------------- jobs that write


def _append(spark, tables: LayerTables, layer: str, rows: DataFrame, reads_target: bool = True) -> DataFrame:
    """Append rows and return them.  Rows computed from the target table are
    materialised first, so the append and the returned rows agree; rows
    computed only from other inputs need no copy."""
    if reads_target:
        rows = reliable_checkpoint(rows)
    tables.append(spark, layer, rows)
    return rows


def load_staging(spark, data_dir, warehouse_root=None):
    """Insert unseen keys of the newest raw fetches into staging."""
    tables = warehouse(spark, data_dir, warehouse_root)
    rows = loads.load_staging(tables.read(spark, "raw"), tables.read(spark, "staging"))
    return _append(spark, tables, "staging", rows)


def load_final(spark, data_dir, warehouse_root=None):
    """Rank staging and insert unseen keys into final."""
    tables = warehouse(spark, data_dir, warehouse_root)
    rows = loads.load_final(tables.read(spark, "staging"), tables.read(spark, "final"))
    return _append(spark, tables, "final", rows)


def ingest_extracts_to_raw(spark, data_dir, batch_date=None, warehouse_root=None):
    """Append every valid landed row to raw; invalid rows go to quarantine."""
    batch_date = batch_date or landing_as_of(spark, data_dir)
    tables = warehouse(spark, data_dir, warehouse_root)
    landed = read_landing(spark, data_dir)
    rejected = landing_src.extract_quarantine(landed)
    write_table(rejected, f"{tables.root}/quarantine", rejected.schema, "append", partition_column=None)
    rows = landing_src.ingest_extracts_to_raw(landed, batch_date, tables.terms)
    return _append(spark, tables, "raw", rows, reads_target=False)


def ingest_raw(spark, data_dir, start=None, end=None, batch_date=None, warehouse_root=None):
    """The scheduled extract step: append one interval's valid landed rows
    (default: the week just completed as of the newest landing) to raw."""
    as_of = landing_as_of(spark, data_dir)
    start, end = _interval(start, end, lambda: as_of)
    tables = warehouse(spark, data_dir, warehouse_root)
    landed = landing_src.landed_rows_for_interval(read_landing(spark, data_dir), start, end, tables.terms)
    rows = landing_src.stamp_raw(landed, batch_date or as_of, tables.terms)
    return _append(spark, tables, "raw", rows, reads_target=False)


def events_to_raw(spark, data_dir, start=None, end=None, batch_date=None, warehouse_root=None):
    """Append one fetch computed from the search log (default: the last
    week completed by the newest search, stamped with that day)."""
    as_of = log_as_of(spark, data_dir)
    start, end = _interval(start, end, lambda: as_of)
    tables = warehouse(spark, data_dir, warehouse_root)
    rows = log_src.events_to_raw(read_log(spark, data_dir), start, end, batch_date or as_of)
    return _append(spark, tables, "raw", rows, reads_target=False)


def weekly_run(spark, data_dir, start: str | None = None, end: str | None = None, batch_date=None, warehouse_root=None):
    """The scheduled weekly run (default: the week just completed as of the
    newest landing), returning the three duplicate checks."""
    as_of = landing_as_of(spark, data_dir)
    start, end = map(str, _interval(start, end, lambda: as_of))
    validate_interval_text(start, end)
    tables = warehouse(spark, data_dir, warehouse_root)
    return run_interval(spark, tables, read_landing(spark, data_dir), start, end, batch_date or as_of)


def backfill_missing_weeks(spark, data_dir, from_date="2020-01-01", as_of=None, batch_date=None, warehouse_root=None):
    """Load the weeks raw lacks from landed extracts; returns the appended raw rows."""
    landed_as_of = landing_as_of(spark, data_dir)
    as_of = as_of or landed_as_of
    tables = warehouse(spark, data_dir, warehouse_root)
    rows, report = backfill(spark, tables, read_landing(spark, data_dir), from_date, as_of, batch_date or landed_as_of)
    report.write.mode("append").parquet(f"{tables.root}/check_reports")
    return rows


def run_requested_intervals(spark, data_dir, batch_date=None, warehouse_root=None):
    """One run per distinct valid requested interval, in request order;
    returns the raw rows each run appended."""
    batch_date = batch_date or landing_as_of(spark, data_dir)
    tables = warehouse(spark, data_dir, warehouse_root)
    intervals = reliable_checkpoint(requests_src.requested_intervals(read_requests(spark, data_dir)))
    order = F.struct("_req_at", "first_request_id")
    requested = F.unix_micros("first_requested_at").alias("_req_at")
    runs = intervals.select("start_date", "end_date", "first_request_id", requested)
    summary = runs.agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).first()
    first, run_count = summary["first"], summary["n"]
    valid = landing_src.valid_landed_rows(read_landing(spark, data_dir), tables.terms)
    run_rows = valid.join(runs, ["start_date", "end_date"]).withColumns(
        {"batch_date": F.lit(batch_date).cast("date"), loads.ORDER: order}
    )
    first_col = None
    if first is not None:
        first_col = F.struct(
            F.lit(first["_req_at"]).cast("long").alias("_req_at"),
            F.lit(first["first_request_id"]).alias("first_request_id"),
        )
    written = run_loads(spark, tables, run_rows, first_col, run_count)
    counts = written.raw.groupBy("start_date", "end_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    return runs.join(counts, ["start_date", "end_date"], "left").select(
        "start_date", "end_date", "first_request_id", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows")
    )


def rebuild_layers_from_raw(spark, data_dir):
    """Replace staging and final by a rebuild from the whole raw table."""
    tables = LayerTables(new_work_dir(spark, "warehouse"))
    rebuilt = reliable_checkpoint(loads.rebuild_final(read_raw(spark, data_dir), tables.terms))
    tables.overwrite(spark, "staging", rebuilt.select(*STAGING_SCHEMA.fieldNames()))
    tables.overwrite(spark, "final", rebuilt)
    return rebuilt


def apply_corrections_upsert(spark, data_dir):
    """Replace the staging and final groups whose newest raw fetch differs."""
    tables = seed_warehouse(spark, data_dir, ("staging", "final"))
    corrected = reliable_checkpoint(
        reports.corrected_groups(read_raw(spark, data_dir), tables.read(spark, "staging"), tables.terms)
    )
    # Staging decides what needs correcting, so it goes last: a run that stops
    # in between finds the same groups again.
    replace_groups(spark, tables, "final", corrected)
    replace_groups(spark, tables, "staging", corrected.select(*STAGING_SCHEMA.fieldNames()))
    return corrected


def run_term_list(spark, data_dir, terms=("vpn", "wifi", "proxy", "router")):
    """Shares of another term list from the search log, loaded into raw,
    staging and final tables of their own; returns that final table."""
    taken = {name.lower() for name in raw_schema(()).fieldNames()}
    if not terms or len(set(terms)) < len(terms) or any(t in taken or set(t) & set(".`") or t != t.lower() for t in terms):
        raise ValueError(f"terms must be distinct lower-case texts that can name a column, not {terms!r}")
    tables = LayerTables(new_work_dir(spark, "warehouse"), tuple(terms))
    return _run_term_list(spark, tables, read_log(spark, data_dir), log_as_of(spark, data_dir))


def run_landed_term_lists(spark, data_dir, warehouse_root=None):
    """Landed extracts of other term lists, loaded into layers of their own (in
    ``term_lists`` of a lasting warehouse); returns their final table."""
    root = f"{warehouse_root}/term_lists" if warehouse_root else new_work_dir(spark, "term-lists")
    return term_lists.load_term_lists(spark, root, read_term_landing(spark, data_dir))


def compare_all_terms(spark, data_dir):
    """The terms of all lists on one scale per region and interval."""
    return term_lists.compare_all_terms(read_raw(spark, data_dir), read_term_landing(spark, data_dir))


def publish_checked_groups(spark, data_dir, start=None, end=None, tolerance: int = 2):
    """Write the regions and intervals of final that pass all checks to a table
    for readers and the others, with their reason, to another; returns the
    verdicts.  With dates, only groups of exactly that interval."""
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    final = read_final(spark, data_dir)
    if start is not None:
        first, last = validate_interval_text(str(start), str(end))
        final = final.where((F.col("start_date") == F.lit(first)) & (F.col("end_date") == F.lit(last)))
    root = new_work_dir(spark, "publication")
    verdicts = reliable_checkpoint(upkeep.judge_groups(final, tolerance))
    held = upkeep.rows_of_groups(final, verdicts.where("not published"))
    write_table(held, f"{root}/held_back", held.schema)
    write_table(upkeep.rows_of_groups(final, verdicts.where("published")), f"{root}/published", FINAL_SCHEMA)
    return verdicts


def repair_duplicate_keys(spark, data_dir):
    """Store every key of the three layers once, keep the removed rows in an
    archive and report the duplicate checks; returns the repaired final."""
    tables = LayerTables(new_work_dir(spark, "warehouse"))
    layers = upkeep.repaired_layers(*(read_layer(spark, data_dir, layer) for layer in LAYERS))
    for layer, (repaired, removed) in layers.items():
        write_table(removed, f"{tables.root}/removed/{layer}", tables.schema(layer))
        tables.overwrite(spark, layer, repaired)
    check_report(spark, tables).write.mode("append").parquet(f"{tables.root}/check_reports")
    return tables.read(spark, "final")


def ensure_table(spark, data_dir, warehouse_root=None):
    """Create absent layer tables; report which were created and their rows."""
    tables = warehouse(spark, data_dir, warehouse_root)
    rows = []
    for layer in LAYERS:
        created = tables.ensure(spark, layer)
        rows.append((layer, created, tables.read(spark, layer).count()))
    return spark.createDataFrame(rows, "layer string, created boolean, row_count long")


def drop_table(spark, data_dir, layer: str = "raw"):
    """Remove one layer table if present; report whether it existed.  Only
    that layer is copied into the scratch warehouse: the others are never
    touched."""
    tables = seed_warehouse(spark, data_dir, (layer,))
    existed = tables.drop(spark, layer)
    return spark.createDataFrame([(layer, existed)], "layer string, existed boolean")


def start_new_warehouse(spark, data_dir, day=None, warehouse_root=None):
    """Build the three layers from landed extracts alone; returns final.

    Every UTC day on which files landed is one run, oldest first: it appends the
    day's valid rows to raw, stamped with that day, loads staging and final, and
    puts invalid rows aside with their reason.  The runs are computed in one
    pass.  With ``day``, only that day's run is made.  Tables in
    ``warehouse_root`` are added to; without it the warehouse is new.
    """
    tables = LayerTables(warehouse_root or new_work_dir(spark, "warehouse"))
    landed = read_landing(spark, data_dir)
    if day is not None:
        landed = landed.where(utc_date("landed_at") == F.lit(str(day)).cast("date"))
    land_by_day(spark, tables, landed)
    return tables.read(spark, "final")


def incremental_landing_load(spark, data_dir, batch_date=None, warehouse_root=None):
    """Stream landed files not yet processed through raw, staging and final;
    returns the rows inserted into final, in a lasting warehouse by any such run."""
    batch_date = batch_date or landing_as_of(spark, data_dir)
    tables = warehouse(spark, data_dir, warehouse_root)
    inserted = f"{tables.root}/final_inserted"
    landing_stream.incremental_landing_load(
        spark, tables, _stream_path(data_dir, "extract_landing"), f"{tables.root}/_landing_checkpoint", batch_date,
        quarantine_path=f"{tables.root}/quarantine",
        inserted_path=inserted,
    )
    if not path_exists(spark, inserted):
        return spark.createDataFrame([], FINAL_SCHEMA)
    return read_table(spark, inserted, FINAL_SCHEMA)


def stream_search_dedup(spark, data_dir):
    """Stream the search log, writing each search once; returns the output."""
    root = new_work_dir(spark, "search-dedup")
    out = f"{root}/searches"
    search_stream.stream_search_dedup(spark, _stream_path(data_dir, "search_log"), out, f"{root}/_checkpoint")
    return spark.read.schema(SEARCH_LOG_SCHEMA).parquet(out)


def stream_term_share_weekly(spark, data_dir):
    """Stream the search log into weekly term shares; returns the result table."""
    root = new_work_dir(spark, "share-stream")
    out = f"{root}/shares"
    search_stream.stream_term_share_weekly(spark, _stream_path(data_dir, "search_log"), out, f"{root}/_checkpoint")
    return read_table(spark, out, search_stream._share_schema())


def windowed_volume_with_watermark(spark, data_dir, lateness: str = "3 days"):
    """Weekly search counts per region emitted once each week closes."""
    root = new_work_dir(spark, "volume-stream")
    out = f"{root}/volume"
    search_stream.windowed_volume_with_watermark(
        spark, _stream_path(data_dir, "search_log"), out, f"{root}/_checkpoint", lateness
    )
    return spark.read.schema("geo_name string, start_date date, end_date date, searches long").parquet(out)


def main(argv: list[str]) -> int:
    """Run one job and show its result; 1 if it returns a check that failed or
    a group that was held back."""
    parser = argparse.ArgumentParser(prog="python -m termshare")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--start", help="first day of the interval, for jobs that take one")
    parser.add_argument("--end", help="last day of the interval")
    parser.add_argument("--day", help="the day whose landed files are loaded, for jobs that take one")
    parser.add_argument("--warehouse", help="folder of a lasting warehouse that the job adds to; each run sees what earlier ones left there")
    args = parser.parse_args(argv[1:])
    job = globals().get(args.job)
    if args.job.startswith("_") or not inspect.isfunction(job) or [*inspect.signature(job).parameters][:2] != ["spark", "data_dir"]:
        parser.error(f"unknown job {args.job!r}")
    given = {"start": args.start, "end": args.end, "day": args.day, "warehouse_root": args.warehouse}
    given = {k: v for k, v in given.items() if v is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"termshare-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **given)
    result.show(50, truncate=False)
    return int(any(c in result.columns and not result.where(f"not {c}").isEmpty() for c in ("passed", "published")))


if __name__ == "__main__":
    raise SystemExit(main(sys.argv))
