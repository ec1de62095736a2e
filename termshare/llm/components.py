"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.llm.tables import discard, stored


def _toward_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours (or only its smaller ones) to the smallest
    of them.  The minimum comes from an aggregate and a join, so a node with
    very many links is never gathered in one task."""
    both = links if only_smaller else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if only_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a smaller one.

    ``links`` has columns ``a`` and ``b``.  Returns ``node`` and
    ``component``; a node that is the smallest of its component, or has no
    link, has no row.  Rounds alternate between linking a node's larger
    neighbours and its smaller ones to the smallest, until nothing changes;
    links that are null or lead from a node to itself are ignored.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )

    def digest(x: DataFrame):
        return x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = digest(links)
    while before[0]:
        earlier, links = links, stored(_toward_smallest(_toward_smallest(links, False), True), "links")
        discard(earlier)
        after = digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
