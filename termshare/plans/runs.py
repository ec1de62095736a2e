"""Runs against a warehouse of layer tables.

Each function takes the warehouse (:class:`LayerTables`) and writes to it:
one interval end to end, a backfill of missing weeks, a sequence of ordered
runs computed in one pass, or a replacement of whole groups.  Inserts are
materialised in the shared checkpoint folder before they are appended, so
the rows written and the rows returned agree however often tasks retry.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.functions.dates import DATE_TEXT_PATTERN, utc_date
from termshare.operators import quality
from termshare.operators.calendar import weekly_intervals as weekly_intervals_of
from termshare.plans import loads
from termshare.schemas import GROUP_KEY, LAYERS, STAGING_SCHEMA
from termshare.session import reliable_checkpoint
from termshare.sources import landing as landing_src
from termshare.sources import search_log as log_src
from termshare.sources.tables import LayerTables, write_table


def apply_layer_result(
    spark,
    tables: LayerTables,
    staging_result: loads.LoadResult,
    staging0: DataFrame,
    final0: DataFrame,
    first_run,
    run_count: int,
) -> loads.LoadResult:
    """Materialise the raw and staging rows of a load, derive final's rows
    from the materialised staging rows, then append layer by layer."""
    raw_rows = staging_result.raw  # the run's own rows; callers fix any that read raw
    staged = reliable_checkpoint(staging_result.staging)
    final_rows = reliable_checkpoint(
        loads.ordered_final_loads(staging0, staged, final0, first_run, run_count)
    )
    staging_rows = staged.select(*STAGING_SCHEMA.fieldNames())
    tables.append(spark, "raw", raw_rows)
    tables.append(spark, "staging", staging_rows)
    tables.append(spark, "final", final_rows)
    return loads.LoadResult(raw_rows, staging_rows, final_rows)


def run_loads(
    spark, tables: LayerTables, run_rows: DataFrame, first_run, run_count: int, dates=None
) -> loads.LoadResult:
    """Append ``run_rows`` as ``run_count`` ordered runs (see
    :func:`termshare.plans.loads.ordered_loads`).  ``dates`` optionally
    limits the loads to a range of start dates (see
    :func:`termshare.plans.loads.within_start_dates`); it must cover the
    appended rows."""
    raw0, staging0, final0 = (
        loads.within_start_dates(tables.read(spark, layer), dates) for layer in LAYERS
    )
    if run_count == 0:
        return loads.ordered_loads(raw0, staging0, final0, run_rows, first_run, 0, tables.terms)
    staged = loads.ordered_staging_loads(raw0, staging0, run_rows, first_run, tables.terms)
    return apply_layer_result(spark, tables, staged, staging0, final0, first_run, run_count)


def single_load(spark, tables: LayerTables, appended: DataFrame, dates=None) -> loads.LoadResult:
    """One run: append rows to raw, load staging, load final."""
    return run_loads(spark, tables, appended.withColumn(loads.ORDER, F.lit(0)), 0, 1, dates)


def check_report(spark, tables: LayerTables) -> DataFrame:
    return quality.duplicate_check_report(
        tables.read(spark, "raw"), tables.read(spark, "staging"), tables.read(spark, "final")
    )


def validate_interval_text(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Parse run parameters; raise before any write when they are invalid."""
    out = []
    for label, text in (("start", start), ("end", end)):
        if text is None or not re.fullmatch(DATE_TEXT_PATTERN.strip("^$"), str(text)):
            raise ValueError(f"{label} date {text!r} is not year-month-day text")
        y, m, d = (int(p) for p in str(text).split("-"))
        try:
            out.append(dt.date(y, m, d))
        except ValueError as exc:
            raise ValueError(f"{label} date {text!r} is not a real date") from exc
    if out[0] > out[1]:
        raise ValueError(f"interval starts {out[0]} after it ends {out[1]}")
    return out[0], out[1]


def run_interval(
    spark,
    tables: LayerTables,
    landed: DataFrame,
    start: str,
    end: str,
    batch_date,
) -> DataFrame:
    """One run: ingest the interval's landed rows, load staging and final,
    then report the duplicate checks (which undo nothing).

    The loads read whole tables, so keys still pending from other weeks load
    too.
    """
    s, e = validate_interval_text(start, end)
    rows = landing_src.stamp_raw(landing_src.landed_rows_for_interval(landed, s, e, tables.terms), batch_date, tables.terms)
    single_load(spark, tables, rows)
    return check_report(spark, tables)


def land_by_day(spark, tables: LayerTables, landed: DataFrame) -> None:
    """One run for each UTC day on which rows landed, oldest first, all computed
    in one pass; invalid rows go to the warehouse's quarantine table.

    A day that is loaded again adds its fetch to raw once more and nothing to
    staging or final.  The layers exist afterwards, even if nothing landed.
    """
    day = utc_date("landed_at")
    rejected = landing_src.extract_quarantine(landed)
    write_table(rejected, f"{tables.root}/quarantine", rejected.schema, partition_column=None)
    for layer in LAYERS:
        tables.ensure(spark, layer)
    days = landed.agg(F.min(day).alias("first"), F.count_distinct(day).alias("n")).first()
    valid = landing_src.valid_landed_rows(landed, tables.terms, keep=[day.alias("batch_date"), F.unix_date(day).alias(loads.ORDER)])
    run_loads(spark, tables, valid, F.unix_date(F.lit(days["first"]).cast("date")), days["n"])


def run_term_list(spark, tables: LayerTables, log: DataFrame, batch_date) -> DataFrame:
    """Carry the weekly shares of the tables' own terms, computed from the
    search log, through raw, staging and final; returns the final table.

    Run again, it adds a fetch to raw and nothing to staging or final.
    """
    shares = log_src.term_share_by_region(log, tables.terms)
    single_load(spark, tables, shares.withColumn("batch_date", F.lit(batch_date).cast("date")))
    return tables.read(spark, "final")


def backfill(spark, tables: LayerTables, landed: DataFrame, from_date, as_of, batch_date):
    """Load every completed week since ``from_date`` that raw lacks, from the
    landed rows, in one pass; returns (appended raw rows, check report)."""
    calendar = weekly_intervals_of(spark, from_date, as_of)
    raw = tables.read(spark, "raw")
    missing = calendar.join(raw.select("start_date", "end_date"), ["start_date", "end_date"], "left_anti")
    valid = landing_src.valid_landed_rows(landed, tables.terms)
    # The weeks to load depend on raw itself, so fix the rows before raw grows.
    rows = reliable_checkpoint(
        landing_src.stamp_raw(valid.join(missing, ["start_date", "end_date"], "left_semi"), batch_date, tables.terms)
    )
    written = single_load(spark, tables, rows)
    return written.raw, check_report(spark, tables)


def replace_groups(spark, tables: LayerTables, layer: str, replacement: DataFrame) -> None:
    """Replace whole groups of a layer, rewriting only the date partitions
    that hold them (dynamic partition overwrite)."""
    current = tables.read(spark, layer)
    g = list(GROUP_KEY)
    touched = replacement.select("start_date").distinct()
    kept = current.join(touched, ["start_date"], "left_semi").join(replacement.select(*g).distinct(), g, "left_anti")
    new_rows = reliable_checkpoint(kept.unionByName(replacement.select(*tables.schema(layer).fieldNames())))
    out = new_rows.select(*[F.col(f.name).cast(f.dataType) for f in tables.schema(layer).fields])
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("start_date")
        .parquet(tables.path(layer))
    )
