"""Boilerplate lines: those on too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termshare.llm.tables import stored


def without_site_lines(
    documents: DataFrame, host: Column, text_column: str = "text", max_share: float = 0.01, min_pages: int = 5
) -> DataFrame:
    """Drop every line that stands on more than ``max_share`` of its host's
    pages and on at least ``min_pages`` of them.

    Lines are split at line feeds and compared as they are; blank ones stay.
    A null host is a host of its own; a null text has no lines and stays null.
    A repeated row counts as a page each time, so a much lower ``max_share``
    also takes the text of documents that stand in many copies.

    Returns ``row`` (a struct of all columns), ``n_lines``, ``n_dropped`` and
    ``kept_text``.  A host has at most (lines per page / ``max_share``) such
    lines, so its list stays small however many pages it has.
    """
    rows = documents.select(F.struct("*").alias("row"), host.cast("string").alias("host"), F.split(F.col(text_column), "\n").alias("lines"))
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x)))
    pages = documents.select(host.cast("string").alias("host")).groupBy("host").agg(F.count("*").alias("pages"))
    counted = rows.select("host", F.explode(keys).alias("line")).groupBy("host", "line").agg(F.count("*").alias("on")).where(F.col("on") >= min_pages)
    common = counted.join(pages.withColumnRenamed("host", "site"), F.col("host").eqNullSafe(F.col("site"))).where(F.col("on") > max_share * F.col("pages"))
    common = stored(common.groupBy("site").agg(F.collect_set("line").alias("common")), "site-lines")

    judged = rows.join(common, F.col("host").eqNullSafe(F.col("site")), "left")
    common_here = F.coalesce("common", F.array().cast("array<long>"))
    judged = judged.withColumn("stay", F.filter("lines", lambda x: ~F.array_contains(common_here, F.xxhash64(x))))
    return judged.select(
        "row",
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("stay"), F.lit(0)).alias("n_dropped"),
        F.array_join("stay", "\n").alias("kept_text"),
    )
