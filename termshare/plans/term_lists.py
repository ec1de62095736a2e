"""Landed extracts of other term lists, carried through layers of their own, and
one scale for all terms.

These lists differ in their terms and their number, so every layer holds one row
per list, region, interval and term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termshare.functions.dates import parse_date_text
from termshare.functions.ordering import rank_order
from termshare.operators.latest import latest_per_key
from termshare.operators.rank import rank_terms
from termshare.operators.reshape import to_staging_rows
from termshare.schemas import DEMOTED_TERM, FINAL_SCHEMA, GROUP_KEY, STAGING_SCHEMA, TERMS
from termshare.session import reliable_checkpoint
from termshare.sources.tables import path_exists, read_table, write_table

TERM_LANDING = "file_id long, term_list string, geoName string, search_term string, interest long, start_date string, end_date string, landed_at timestamp"
LIST_GROUP = ("term_list", *GROUP_KEY)


def judged_rows(landed: DataFrame) -> DataFrame:
    """Landed rows with parsed bounds ``_start`` and ``_end`` and the ``reason``
    for which a row can't be used, null if it can."""
    dated = landed.withColumns({"_start": parse_date_text("start_date"), "_end": parse_date_text("end_date")})
    reason = (
        F.when(F.col("term_list").isNull(), "null_list")
        .when(F.col("geoName").isNull(), "null_region")
        .when(F.col("search_term").isNull(), "null_term")
        .when(F.col("_start").isNull() | F.col("_end").isNull(), "bad_date")
        .when(F.col("_start") > F.col("_end"), "reversed")
    )
    return dated.withColumn("reason", reason)


def raw_rows(landed: DataFrame) -> DataFrame:
    """The usable landed rows, with their interval as dates."""
    usable = judged_rows(landed).where("reason is null").drop("start_date", "end_date")
    return usable.withColumnsRenamed({"_start": "start_date", "_end": "end_date"}).select(
        "term_list", "geoName", "search_term", "interest", "start_date", "end_date", "file_id", "landed_at"
    )


def newest_fetches(raw: DataFrame) -> DataFrame:
    """The terms of the newest fetch of every list, region and interval.

    A term that only older fetches hold is absent.  Where a fetch repeats a term,
    its greatest interest counts.
    """
    rows = raw.withColumnRenamed("geoName", "country").withColumn("fetch", F.struct(F.unix_micros("landed_at").alias("at"), "file_id"))
    # Repeats collapse first; what is left of a group is a few terms and fetches.
    terms = rows.groupBy(*LIST_GROUP, "search_term", "fetch").agg(F.max("interest").alias("search_term_interest"))
    newest = F.max("fetch").over(Window.partitionBy(*LIST_GROUP))
    return terms.withColumn("newest", newest).where("fetch = newest").select("term_list", *STAGING_SCHEMA.fieldNames())


def load_term_lists(spark: SparkSession, root: str, landed: DataFrame) -> DataFrame:
    """Add landed rows to the lists' own ``raw``, ``staging`` and ``final`` under
    ``root`` and the unusable ones to ``quarantine``; returns final.

    A fetch is ranked and loaded as a whole, and a list's region and interval only
    once: a rerun or a later fetch adds to raw alone.
    """
    rejected = judged_rows(landed).where("reason is not null").select(*landed.columns, "reason")
    write_table(rejected, f"{root}/quarantine", rejected.schema, partition_column=None)
    appended = raw_rows(landed)
    write_table(appended, f"{root}/raw", appended.schema)
    fetches = newest_fetches(read_table(spark, f"{root}/raw", appended.schema))
    staging = _add_unseen(spark, f"{root}/staging", fetches)
    final = _add_unseen(spark, f"{root}/final", rank_terms(staging, LIST_GROUP))
    return final.select("term_list", *FINAL_SCHEMA.fieldNames())


def _add_unseen(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Add the lists, regions and intervals that the table lacks; returns the table."""
    schema = rows.schema
    if path_exists(spark, path):
        rows = rows.join(read_table(spark, path, schema).select(*LIST_GROUP), [*LIST_GROUP], "left_anti")
    write_table(reliable_checkpoint(rows), path, schema)
    return read_table(spark, path, schema)


def compare_all_terms(raw: DataFrame, landed: DataFrame, link: str = DEMOTED_TERM, terms=TERMS) -> DataFrame:
    """All terms of all lists on one scale per region and interval.

    Shares compare only within a fetch.  Every fetch that holds ``link`` gives its
    terms as multiples of it, and these multiples compare across fetches.  A term
    in several fetches takes the multiple from the one where ``link`` has the most
    interest, as its share is rounded least there; at equal interest the default
    list comes first, then the others in binary order.
    """
    default = to_staging_rows(latest_per_key(raw, terms=terms), terms).where("country is not null").withColumn("term_list", F.lit(None).cast("string"))
    fetches = default.unionByName(newest_fetches(raw_rows(landed)))
    by_fetch = Window.partitionBy(*LIST_GROUP)
    linked = fetches.withColumn("link", F.max(F.when(F.col("search_term") == link, F.col("search_term_interest"))).over(by_fetch))
    ratios = linked.where("link > 0 and search_term_interest >= 0").withColumn("ratio", F.col("search_term_interest") / F.col("link"))
    # Nulls come first in a struct, and so the default list.
    best = ratios.groupBy(*GROUP_KEY, "search_term").agg(F.min_by("ratio", F.struct(-F.col("link"), "term_list")).alias("ratio"))
    in_group = Window.partitionBy(*GROUP_KEY)
    ranked = best.withColumns({
        "share": 100 * F.col("ratio") / F.sum("ratio").over(in_group),
        "rank": F.row_number().over(in_group.orderBy(*rank_order("ratio", "search_term", link))).cast("long"),
    })
    return ranked.select(*GROUP_KEY, "search_term", "ratio", "share", "rank")
