"""Clean layers: which groups of final may be published, and keys stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termshare.functions.ordering import rank_order
from termshare.operators.keys import null_safe_key_join
from termshare.operators.latest import latest_per_key
from termshare.plans.reports import INTEREST
from termshare.schemas import FINAL_SCHEMA, GROUP_KEY, STAGING_KEY, TERMS


def judge_groups(final: DataFrame, tolerance: int = 2, terms=TERMS) -> DataFrame:
    """One row per region and interval: whether it may be published, else the
    first reason that holds it back.

    ``duplicate``: a term has several rows; ``terms``: not exactly the tracked
    terms; ``zero``: no interest above 0; ``total``: the shares are more than
    ``tolerance`` points from 100.
    """
    per_term = final.groupBy(*GROUP_KEY, "search_term").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(INTEREST).alias("_sum"), F.max(INTEREST).alias("_max")
    )
    groups = per_term.groupBy(*GROUP_KEY).agg(
        F.sum("_rows").alias("term_rows"),
        F.sum("_sum").alias("total"),
        F.max("_rows").alias("_most"),
        F.count(F.lit(1)).alias("_terms"),
        F.count_if(F.col("search_term").isin(list(terms))).alias("_tracked"),
        F.coalesce(F.max("_max"), F.lit(0)).alias("_max"),
    )
    reason = (
        F.when(F.col("_most") > 1, "duplicate")
        .when((F.col("_terms") != len(terms)) | (F.col("_tracked") != len(terms)), "terms")
        .when(F.col("_max") <= 0, "zero")
        .when(F.abs(F.col("total") - 100) > tolerance, "total")
    )
    return groups.select(*GROUP_KEY, "term_rows", "total", reason.isNull().alias("published"), reason.alias("reason"))


def rows_of_groups(final: DataFrame, groups: DataFrame) -> DataFrame:
    """The final rows of judged groups, each with its group's reason."""
    return null_safe_key_join(final, groups.select(*GROUP_KEY, "reason"), GROUP_KEY)


def one_row_per_staging_key(staging: DataFrame) -> DataFrame:
    """Staging with the greatest interest of every key."""
    kept = staging.groupBy(*STAGING_KEY).agg(F.max(INTEREST).alias(INTEREST))
    return kept.select(*staging.columns)


def one_row_per_final_key(final: DataFrame, rerank: bool = True) -> DataFrame:
    """Final with one row of every key: the smallest rank, then the greatest
    interest.  Groups that lose a row are ranked anew unless ``rerank`` is
    off; all others stay as stored."""
    best = F.min(F.struct("rank", F.col(INTEREST).isNull().alias("_null"), (-F.col(INTEREST)).alias("_down")))
    kept = final.groupBy(*STAGING_KEY).agg(best.alias("_best"), F.count(F.lit(1)).alias("_rows"))
    kept = kept.select(*STAGING_KEY, (-F.col("_best._down")).alias(INTEREST), F.col("_best.rank").alias("rank"), "_rows")
    if rerank:
        group = Window.partitionBy(*GROUP_KEY)
        anew = F.row_number().over(group.orderBy(*rank_order()))
        lost = F.max("_rows").over(group) > 1
        kept = kept.withColumns({"_anew": anew.cast("long"), "_lost": lost}).withColumn("rank", F.when(F.col("_lost"), F.col("_anew")).otherwise(F.col("rank")))
    return kept.select(*FINAL_SCHEMA.fieldNames())


def repaired_layers(raw: DataFrame, staging: DataFrame, final: DataFrame, terms=TERMS) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per layer, its repaired rows and the rows that the repair removes."""
    newest, highest = latest_per_key(raw, terms=terms), one_row_per_staging_key(staging)
    return {
        "raw": (newest, raw.exceptAll(newest)),
        "staging": (highest, staging.exceptAll(highest)),
        "final": (one_row_per_final_key(final), final.exceptAll(one_row_per_final_key(final, rerank=False))),
    }
