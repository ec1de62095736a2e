"""Manual run requests: date text checks and the requested intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.functions.dates import format_timeframe, parse_date_text

STATUS_OK = "ok"


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """Each request with its parsed bounds and a status: ``missing`` when a
    bound is NULL, ``bad_date`` when a bound is not strict date text,
    ``reversed`` when the start is after the end, otherwise ``ok``."""
    s = parse_date_text("start_date")
    e = parse_date_text("end_date")
    parsed = requests.select("request_id", "requested_at", "start_date", "end_date", s.alias("_s"), e.alias("_e"))
    status = (
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing"))
        .when(F.col("_s").isNull() | F.col("_e").isNull(), F.lit("bad_date"))
        .when(F.col("_s") > F.col("_e"), F.lit("reversed"))
        .otherwise(F.lit(STATUS_OK))
    )
    return parsed.select(
        "request_id",
        F.col("_s").alias("start_date"),
        F.col("_e").alias("end_date"),
        status.alias("status"),
        "requested_at",
    )


def format_request_timeframes(requests: DataFrame) -> DataFrame:
    """The timeframe text of every valid request."""
    ok = validate_run_requests(requests).where(F.col("status") == STATUS_OK)
    return ok.select("request_id", format_timeframe("start_date", "end_date").alias("timeframe"))


def requested_intervals(requests: DataFrame) -> DataFrame:
    """Distinct valid intervals with the first request that asked for each:
    earliest ``requested_at``, ties to the smaller id.  Runs follow the order
    of (``first_requested_at``, ``first_request_id``)."""
    ok = validate_run_requests(requests).where(F.col("status") == STATUS_OK)
    first = ok.groupBy("start_date", "end_date").agg(
        F.min(F.struct("requested_at", "request_id")).alias("_first")
    )
    return first.select(
        "start_date",
        "end_date",
        F.col("_first.request_id").alias("first_request_id"),
        F.col("_first.requested_at").alias("first_requested_at"),
    )
