"""Keep the newest fetch of every raw key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.schemas import RAW_KEY, TERMS


def latest_per_key(
    raw: DataFrame,
    keys=RAW_KEY,
    version: str = "batch_date",
    terms=TERMS,
) -> DataFrame:
    """One row per key: the greatest ``version``; on a tie, the row first when
    ordered by the term columns in list order, each descending with NULL last.

    Written as a grouped ``max`` over a struct of (version, term values):
    struct comparison is field by field with NULL below any value, which is
    exactly the tie rule.  Unlike a window it combines partially on the map
    side, so a key holding a large share of the rows is reduced before the
    shuffle instead of being sorted in one task.
    """
    keys = list(keys)
    payload = [version] + list(terms)
    picked = raw.groupBy(*keys).agg(F.max(F.struct(*payload)).alias("_latest"))
    out = picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])
    return out.select(*[c for c in raw.columns if c in set(keys) | set(payload)])


def first_per_key_by_version(
    raw: DataFrame,
    keys=RAW_KEY,
    version: str = "batch_date",
    terms=TERMS,
) -> DataFrame:
    """One row per key from its *earliest* version; ties among the rows of
    that version as in :func:`latest_per_key` (term values descending, NULL
    last).  The version is negated so one grouped ``max`` does both."""
    keys = list(keys)
    payload = list(terms)
    neg = (-F.unix_date(F.col(version))).alias("_neg_version")
    picked = (
        raw.select(*keys, neg, *payload)
        .groupBy(*keys)
        .agg(F.max(F.struct("_neg_version", *payload)).alias("_p"))
    )
    out = picked.select(
        *keys,
        *[F.col(f"_p.{c}").alias(c) for c in payload],
        F.date_from_unix_date(-F.col("_p._neg_version")).alias(version),
    )
    return out.select(*[c for c in raw.columns if c in set(keys) | set(payload) | {version}])
