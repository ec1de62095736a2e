"""Regions whose interest moves alike, as stand-ins for thin or missing weeks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termshare.plans.reports import INTEREST, final_view
from termshare.session import reliable_checkpoint


def interest_profiles(final: DataFrame) -> tuple[DataFrame, int]:
    """How far each region's weekly interest lies from its mean in that term, and
    the number of places in a profile.

    A profile has one place for each term and week, so its length depends on the
    calendar and not on the number of regions.  Only places other than 0 are kept,
    and a region whose interest never moves has no profile.
    """
    values = final_view(final, weekly_only=True).where(F.col(INTEREST).isNotNull())
    places = sorted(tuple(r) for r in values.select("search_term", "start_date").distinct().collect())
    numbered = final.sparkSession.createDataFrame([(*p, k) for k, p in enumerate(places)], "search_term string, start_date date, place int")
    move = F.col(INTEREST) - F.avg(INTEREST).over(Window.partitionBy("country", "search_term"))
    moves = values.select("country", "search_term", "start_date", move.alias("move")).where("move != 0")
    moves = moves.join(F.broadcast(numbered), ["search_term", "start_date"])
    return moves.groupBy("country").agg(F.collect_list(F.struct("place", "move")).alias("moves")), len(places)


def most_alike(table: np.ndarray, these: np.ndarray, those: np.ndarray, others: int, step: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """For each row number in ``these`` the ``others`` in ``those`` with the largest
    products, and these products.  A few rows at a time are multiplied, so that the
    products of all pairs are never held together."""
    right, places, products = table[those].T, [], []
    for k in range(0, len(these), step):
        some = these[k : k + step]
        values = table[some] @ right
        values[some[:, None] == those] = -np.inf
        top = np.argsort(-values, axis=1, kind="stable")[:, :others]
        places.append(those[top])
        products.append(np.take_along_axis(values, top, 1))
    return np.concatenate(places), np.concatenate(products)


def regions_alike(final: DataFrame, others: int = 5, block: int = 2048) -> DataFrame:
    """For every region the ``others`` whose interest moves most like its own.

    Likeness is the cosine of the angle between two profiles.  Weekly interest is
    so noisy that the best stand-ins are hardly more alike than the next best, so
    an approximate index would miss many of them, and all regions are compared.
    They are dealt to blocks; a task multiplies two blocks as matrices and passes
    on only the best of each region, so no list of all pairs exists.
    """
    profiles, width = interest_profiles(final)
    profiles = reliable_checkpoint(profiles)
    blocks = max(1, -(-profiles.count() // block))
    dealt = profiles.select("country", "moves.place", "moves.move", F.pmod(F.xxhash64("country"), F.lit(blocks)).alias("own"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")

    def best(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((len(rows), width))
        for row, place, move in zip(table, rows["place"], rows["move"]):
            row[place] = move
        table /= np.linalg.norm(table, axis=1, keepdims=True)
        names, own = rows["country"].to_numpy(), rows["own"].to_numpy()
        left, right = (np.flatnonzero(own == k) for k in key)
        sides = [(left, right)] if key[0] == key[1] else [(left, right), (right, left)]
        found = []
        for these, those in sides:
            if len(these) and len(those):
                top, likeness = most_alike(table, these, those, others)
                found.append(pd.DataFrame({"country": names[these].repeat(top.shape[1]), "other_country": names[top.ravel()], "likeness": likeness.ravel()}))
        if not found:
            return pd.DataFrame({"country": names[:0], "other_country": names[:0], "likeness": np.zeros(0)})
        return pd.concat(found).query("likeness > -2")

    candidates = dealt.groupBy("low", "high").applyInPandas(best, "country string, other_country string, likeness double")
    place = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("likeness"), "other_country"))
    ranked = candidates.withColumn("place", place.cast("long")).where(F.col("place") <= others)
    return ranked.select("country", "place", "other_country", "likeness")
