"""Streams over the search log.

* :func:`stream_search_dedup` writes each ``search_id`` once, however far
  apart its copies arrive (keyed state on the id, no watermark).
* :func:`stream_term_share_weekly` keeps weekly term shares per region up
  to date: deduplicated searches feed a running count per region, week and
  term; each micro-batch's updated groups replace their old rows in a
  result table, one date partition at a time.
* :func:`windowed_volume_with_watermark` counts searches per region and week
  and emits each week once, after it closes plus a lateness allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termshare.functions.dates import utc_date, week_start
from termshare.functions.text import term_of_query
from termshare.schemas import SEARCH_LOG_SCHEMA, TERMS
from termshare.sources.search_log import shares_from_counts
from termshare.sources.tables import path_exists, read_table


def read_search_stream(spark: SparkSession, log_path: str) -> DataFrame:
    """Stream the log from a folder of files, or from a pattern that matches
    one file or a folder of part files."""
    return spark.readStream.schema(SEARCH_LOG_SCHEMA).parquet(log_path)


def stream_search_dedup(
    spark: SparkSession, log_path: str, output_path: str, checkpoint_dir: str
) -> None:
    """Append the first arrival of every search to ``output_path``.

    The file sink commits each micro-batch exactly once through its own log,
    and the dedup state lives in the checkpoint, so a restart writes no
    search twice.
    """
    stream = read_search_stream(spark, log_path).dropDuplicates(["search_id"])
    q = (
        stream.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


SHARE_COLUMNS = ["geoName", *TERMS, "start_date", "end_date"]


def _share_schema(terms=TERMS):
    from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

    return StructType(
        [StructField("geoName", StringType())]
        + [StructField(t, LongType()) for t in terms]
        + [StructField("start_date", DateType()), StructField("end_date", DateType())]
    )


def stream_term_share_weekly(
    spark: SparkSession,
    log_path: str,
    result_path: str,
    checkpoint_dir: str,
    terms=TERMS,
) -> None:
    """Keep ``result_path`` equal to the weekly term shares of everything read."""
    stream = read_search_stream(spark, log_path)
    counted = (
        stream.select(
            "search_id",
            F.col("geo_name").alias("geoName"),
            term_of_query("query_text", terms).alias("search_term"),
            week_start(utc_date("searched_at")).alias("start_date"),
        )
        .where(F.col("geoName").isNotNull() & F.col("search_term").isNotNull())
        .dropDuplicates(["search_id"])
    )
    counts = counted.groupBy("geoName", "start_date").agg(
        *[F.count_if(F.col("search_term") == t).alias(f"n_{t}") for t in terms]
    )
    schema = _share_schema(terms)

    def merge(updated: DataFrame, epoch_id: int) -> None:
        # The merge reads the batch several times; each read would update the state again.
        updated = updated.persist()
        try:
            replace(updated)
        finally:
            updated.unpersist()

    def replace(updated: DataFrame) -> None:
        shares = shares_from_counts(updated, ["geoName", "start_date"], terms).withColumn(
            "end_date", F.date_add("start_date", 7)
        )
        fresh = shares.select(*schema.fieldNames())
        if path_exists(spark, result_path):
            old = read_table(spark, result_path, schema)
            touched = fresh.select("start_date").distinct()
            kept = old.join(touched, ["start_date"], "left_semi").join(
                fresh.select("geoName", "start_date"), ["geoName", "start_date"], "left_anti"
            )
            # The merge reads the partitions it overwrites; materialise it first.
            merged = kept.unionByName(fresh).checkpoint(eager=True)
        else:
            merged = fresh
        (
            merged.select(*schema.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("start_date")
            .parquet(result_path)
        )

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def windowed_volume_with_watermark(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    checkpoint_dir: str,
    lateness: str = "3 days",
) -> None:
    """Searches per region and Sunday week, each week emitted once after the
    watermark (latest search time minus ``lateness``) passes its end.

    A late search counts as long as its week is open, and copies of a search
    count once.  Searches arriving after their week was emitted are not
    counted; size ``lateness`` from the late-arrival report.
    """
    stream = read_search_stream(spark, log_path).where(F.col("geo_name").isNotNull())
    # Tumbling seven-day windows start on Thursdays (the epoch's weekday);
    # shifting by three days makes them start on Sundays at 00:00 UTC.
    week = F.window("searched_at", "7 days", "7 days", "3 days").alias("w")
    searches = stream.withWatermark("searched_at", lateness).groupBy("geo_name", "search_id", week).agg(F.count(F.lit(1)).alias("copies"))
    weekly = searches.groupBy("geo_name", "w").agg(F.count(F.lit(1)).alias("searches"))
    out = weekly.select(
        "geo_name",
        utc_date(F.col("w.start")).alias("start_date"),
        utc_date(F.col("w.end")).alias("end_date"),
        "searches",
    )
    q = (
        out.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
