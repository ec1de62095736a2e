"""Landed extract files: validation, quarantine, scans and stamping for raw.

A landed row carries the region, one interest column per term and the
requested interval as text.  Ingest accepts a row when the region is present
and both bounds are strict date text with the start not after the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termshare.functions.dates import parse_date_text
from termshare.schemas import LANDING_SCHEMA, TERMS, raw_schema

REASON_NULL_REGION = "null_region"
REASON_BAD_DATE = "bad_date"
REASON_REVERSED = "reversed"


def read_landing(
    spark: SparkSession, path: str, schema=LANDING_SCHEMA, fmt: str = "parquet"
) -> DataFrame:
    """Read landed extract files with an explicit schema (no inference).

    ``fmt`` is ``parquet``, ``csv`` (with a header line) or ``json`` (one
    object per line); every format yields the same columns and types.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    return reader.load(path)


def _as_date(v):
    if v is None:
        return F.current_date()
    if isinstance(v, str):
        return F.to_date(F.lit(v))
    return F.lit(v)


def rejection_reason(landing: DataFrame) -> DataFrame:
    """Add ``_start``/``_end`` (parsed bounds) and ``reason`` (NULL when valid).

    The first failing rule wins: missing region, then bad date text, then a
    start after the end.
    """
    s = parse_date_text("start_date")
    e = parse_date_text("end_date")
    with_dates = landing.withColumns({"_start": s, "_end": e})
    reason = (
        F.when(F.col("geoName").isNull(), F.lit(REASON_NULL_REGION))
        .when(F.col("_start").isNull() | F.col("_end").isNull(), F.lit(REASON_BAD_DATE))
        .when(F.col("_start") > F.col("_end"), F.lit(REASON_REVERSED))
    )
    return with_dates.withColumn("reason", reason)


def extract_quarantine(landing: DataFrame) -> DataFrame:
    """Every landed row that ingest rejects, with all its columns and the reason."""
    r = rejection_reason(landing)
    return r.where(F.col("reason").isNotNull()).select(*landing.columns, "reason")


def valid_landed_rows(landing: DataFrame, terms=TERMS, keep=()) -> DataFrame:
    """Accepted rows in raw's wide shape without ``batch_date``: the region as
    landed, the term values as landed, and the parsed interval.  ``keep``
    names extra landing columns to carry along (e.g. ``file_id``)."""
    r = rejection_reason(landing).where(F.col("reason").isNull())
    return r.select(
        "geoName",
        *[F.col(t).cast("long").alias(t) for t in terms],
        F.col("_start").alias("start_date"),
        F.col("_end").alias("end_date"),
        *keep,
    )


def stamp_raw(valid: DataFrame, batch_date, terms=TERMS) -> DataFrame:
    """Valid landed rows as raw rows of one fetch made on ``batch_date``."""
    return valid.withColumn("batch_date", _as_date(batch_date)).select(
        *raw_schema(terms).fieldNames()
    )


def ingest_extracts_to_raw(landing: DataFrame, batch_date, terms=TERMS) -> DataFrame:
    """Raw rows for every valid landed row, repeats kept (raw has no key check)."""
    return stamp_raw(valid_landed_rows(landing, terms), batch_date, terms)


def landed_rows_for_interval(landing: DataFrame, start, end, terms=TERMS) -> DataFrame:
    """Valid landed rows whose parsed interval is exactly ``[start, end]``."""
    v = valid_landed_rows(landing, terms)
    return v.where((F.col("start_date") == _as_date(start)) & (F.col("end_date") == _as_date(end)))


def scan_interest_extract(landing: DataFrame, start, end, terms=TERMS) -> DataFrame:
    """Landed rows of one interval for a term list, one column per term in the
    list's order.  Zero rows and repeats are kept; the region may be NULL."""
    s = parse_date_text("start_date")
    e = parse_date_text("end_date")
    hit = landing.where((s == _as_date(start)) & (e == _as_date(end)))
    return hit.select("geoName", *[F.col(t).cast("long").alias(t) for t in terms])


def replayed_landing_files(landing: DataFrame) -> DataFrame:
    """Files delivered more than once: more rows than distinct rows."""
    cols = landing.columns
    per_row = landing.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_row.groupBy("file_id").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_file.where(F.col("rows") > F.col("distinct_rows")).select(
        "file_id",
        "rows",
        F.col("distinct_rows").cast("long"),
        F.floor(F.col("rows") / F.col("distinct_rows")).cast("long").alias("copies"),
    )


def late_landings(landing: DataFrame, allowed_days: int = 7) -> DataFrame:
    """Files that arrived more than ``allowed_days`` after their interval ended."""
    from termshare.functions.dates import utc_date

    s = parse_date_text("start_date")
    e = parse_date_text("end_date")
    rows = landing.select(
        "file_id",
        s.alias("start_date"),
        e.alias("end_date"),
        "landed_at",
    ).where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    rows = rows.withColumn("days_late", F.datediff(utc_date("landed_at"), F.col("end_date")))
    # days_late follows from the other columns, so a plain distinct suffices.
    return rows.where(F.col("days_late") > int(allowed_days)).distinct()
