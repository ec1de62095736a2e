"""Key-based joins and filters used by the insert-if-absent loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.schemas import STAGING_KEY


def anti_join_new_keys(candidates: DataFrame, target: DataFrame, keys=STAGING_KEY) -> DataFrame:
    """Candidates whose key the target does not hold.

    Plain equality: a candidate with a NULL key part never matches, so it is
    kept on every run.  A candidate's own repeats are all kept.
    """
    keys = list(keys)
    return candidates.join(target.select(*keys), keys, "left_anti").select(*candidates.columns)


def null_safe_key_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; keeps the left key columns."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
