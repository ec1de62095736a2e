"""Data-quality checks on the layers.

Each check is a small aggregate plan; only its one-row or few-row result
ever needs to leave the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.schemas import FINAL_CHECK_KEY, GROUP_KEY, RAW_KEY, STAGING_KEY, TERMS

# The key each layer's duplicate check groups by.  The final check also
# groups by rank, so one key stored with two ranks passes it.
CHECK_KEYS = {"raw": RAW_KEY, "staging": STAGING_KEY, "final": FINAL_CHECK_KEY}


def count_by_key(rows: DataFrame, keys, count_column: str = "row_count") -> DataFrame:
    """Rows per key; NULLs group together."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_column))


def duplicate_groups(rows: DataFrame, keys=RAW_KEY, count_column: str = "row_count") -> DataFrame:
    """Keys held by more than one row, with their row count."""
    return count_by_key(rows, keys, count_column).where(F.col(count_column) > 1)


def count_is_zero(rows: DataFrame) -> DataFrame:
    """One row: ``passed`` is true when there are no rows (also on empty input)."""
    return rows.agg((F.count(F.lit(1)) == 0).alias("passed"))


def duplicate_check(check: str, rows: DataFrame, keys) -> DataFrame:
    """One report row: the check name, whether it passed and how many keys repeat."""
    n = duplicate_groups(rows, keys).agg(F.count(F.lit(1)).alias("duplicate_groups"))
    return n.select(
        F.lit(check).alias("check"),
        (F.col("duplicate_groups") == 0).alias("passed"),
        F.col("duplicate_groups").cast("long"),
    )


def check_raw_duplicates(raw: DataFrame) -> DataFrame:
    return duplicate_check("raw", raw, CHECK_KEYS["raw"])


def check_staging_duplicates(staging: DataFrame) -> DataFrame:
    return duplicate_check("staging", staging, CHECK_KEYS["staging"])


def check_final_duplicates(final: DataFrame) -> DataFrame:
    return duplicate_check("final", final, CHECK_KEYS["final"])


def duplicate_check_report(raw: DataFrame, staging: DataFrame, final: DataFrame) -> DataFrame:
    """The three layer duplicate checks as one three-row report."""
    parts = [check_raw_duplicates(raw), check_staging_duplicates(staging), check_final_duplicates(final)]
    return reduce(DataFrame.unionByName, parts)


def check_shares_total(staging: DataFrame, tolerance: int = 0) -> DataFrame:
    """Groups whose shares do not total 100 within ``tolerance``.

    ``total`` sums the non-NULL values of every row of the group (repeats
    counted) and is NULL when all are NULL; such groups are flagged too.
    """
    g = staging.groupBy(*GROUP_KEY).agg(
        F.sum("search_term_interest").cast("long").alias("total"),
        F.count(F.lit(1)).alias("term_rows"),
    )
    off = F.col("total").isNull() | (F.abs(F.col("total") - 100) > F.lit(int(tolerance)))
    return g.where(off).select(*GROUP_KEY, "total", "term_rows")


def check_zero_interest_rows(staging: DataFrame) -> DataFrame:
    """Single rows whose interest is exactly zero (NULL is not zero)."""
    return staging.where(F.col("search_term_interest") == 0)


def check_zero_interest_groups(staging: DataFrame) -> DataFrame:
    """Groups with at least one non-NULL value where every non-NULL value is 0."""
    v = F.col("search_term_interest")
    g = staging.groupBy(*GROUP_KEY).agg(
        F.count(v).alias("_valued"),
        F.count_if(v != 0).alias("_nonzero"),
        F.count(F.lit(1)).alias("term_rows"),
        F.count_if(v == 0).alias("zero_rows"),
    )
    return g.where((F.col("_valued") > 0) & (F.col("_nonzero") == 0)).select(
        *GROUP_KEY, "term_rows", F.col("zero_rows").cast("long")
    )


def partial_groups(rows: DataFrame, layer: str, terms=TERMS) -> DataFrame:
    """Groups that do not hold exactly one row for each term."""
    n = len(terms)
    g = rows.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("search_term").alias("distinct_terms"),
    )
    return g.where((F.col("row_count") != n) | (F.col("distinct_terms") != n)).select(
        F.lit(layer).alias("layer"), *GROUP_KEY, "row_count", F.col("distinct_terms").cast("long")
    )
