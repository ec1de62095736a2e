"""The weekly calendar: completed Sunday-to-Sunday intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

INTERVALS_SCHEMA = StructType(
    [StructField("start_date", DateType()), StructField("end_date", DateType())]
)


def _as_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


def weekly_intervals(
    spark: SparkSession, from_date, as_of, latest_only: bool = False
) -> DataFrame:
    """Every interval ``[s, s + 7 days]`` with ``s`` a Sunday on or after
    ``from_date`` and ``s + 7 days`` on or before ``as_of``.

    Built by ``sequence`` + ``explode`` on the executors; an empty calendar
    (first Sunday after the last) gives no rows instead of an error.
    """
    start = _as_date(from_date)
    stop = _as_date(as_of)
    first = start + dt.timedelta(days=(6 - start.weekday()) % 7)  # weekday(): Monday 0, Sunday 6
    last = stop - dt.timedelta(days=7)
    last -= dt.timedelta(days=(last.weekday() + 1) % 7)
    if last < first:
        return spark.createDataFrame([], INTERVALS_SCHEMA)
    if latest_only:
        first = last
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
        ).alias("start_date")
    )
    return days.select("start_date", F.date_add("start_date", 7).alias("end_date"))
