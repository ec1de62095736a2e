"""Hard negatives for contrastive training, by exact scores of whole vectors.

Vectors are whole numbers, ``floor(scale * x)`` for each component.  A row's
components are stored as bit planes: one byte holds one bit of eight of them.
For an anchor, a table for each group of eight components holds the sums of all
256 subsets.  A byte of a plane picks the subset's sum, so a score is a few
lookups, each plane's sum doubled and added to the next.  No score is estimated.

All rows are scored against all anchors in tiles: a block of rows meets a block
of anchors in one task, which returns only its best pairs.  Rows of an anchor's
own label are scored first, as its positives; the others follow, once the
positives' scores say which range of scores counts as hard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termshare.llm.tables import discard, stored

#: Anchors and rows that meet in one task.
ANCHOR_BLOCK, ROW_BLOCK = 2048, 8192
#: Anchors whose subset sums are in use at once: few enough for a core's cache.
AT_ONCE = 128


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bytes of rows, planes and groups of eight components, highest plane first."""
    bits = [np.packbits((values >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in reversed(range(planes))]
    return np.stack(bits, axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sum of each subset of them for
    each anchor: groups, subsets and anchors."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, anchors.shape[0])
    sums = np.zeros((groups.shape[0], 256, anchors.shape[0]), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, k, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all rows with all anchors."""
    total = np.zeros((planes.shape[0], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for k in range(planes.shape[1]):
        total <<= 1
        for group, table in enumerate(sums):
            np.take(table, planes[:, k, group], axis=0, out=found, mode="clip")
            total += found
    return total


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _tiles(
    anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], lowest: int, best: Callable[[dict, np.ndarray, np.ndarray], list[tuple]], same_label: bool, schema: str
) -> DataFrame:
    """Score every row against every anchor of its own label, or of the others.

    ``best`` gets an anchor, the rows' ids in ascending order and a key for each
    row that rises with its score and, at equal scores, with a smaller id."""
    of_anchors, of_rows = (max(1, -(-n // block)) for n, block in zip(sizes, (ANCHOR_BLOCK, ROW_BLOCK)))
    tile = ["anchor_block", "row_block"]

    def each(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both sides need blocks of one type, or they are dealt out differently.
        copies = df.withColumn(own, F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return copies.repartition(min(10_000, 4 * of_anchors * of_rows), *tile).groupBy(*tile)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            right = right.take(np.argsort(_numbers(right, "vec_id"), kind="stable"))
            ids, labels = _numbers(right, "vec_id"), _numbers(right, "label")
            vectors = _matrix(left, "vector")
            planes = np.frombuffer(b"".join(right.column("planes").to_pylist()), np.uint8).reshape(right.num_rows, -1, -(-vectors.shape[1] // 8))
            # The planes hold what components exceed the lowest one by.
            bound = int(np.abs(vectors).sum(axis=1).max()) << planes.shape[1]
            vectors = vectors.astype(np.int32 if bound < 1 << 31 else np.int64)
            details = left.drop_columns(["vector"]).to_pylist()
            anchor_labels = _numbers(left, "label")
            for label in np.unique(anchor_labels):
                own = np.flatnonzero(anchor_labels == label)
                at = np.flatnonzero((labels == label) == same_label)
                for low in range(0, own.size if at.size else 0, AT_ONCE):
                    part = own[low : low + AT_ONCE]
                    products = scores(subset_sums(vectors[part]), planes[at]).T + lowest * vectors[part].sum(axis=1, dtype=np.int64)[:, None]
                    keys = products * at.size + np.arange(at.size - 1, -1, -1)
                    for k, row in zip(part, keys):
                        found += best(details[k], ids[at], row)
        names = [x.split()[0] for x in schema.split(", ")]
        return pa.table({name: pa.array([x[k] for x in found], pa.int64()) for k, name in enumerate(names)})

    left = each(anchors, tile[0], of_anchors, tile[1], of_rows)
    right = each(rows, tile[1], of_rows, tile[0], of_anchors)
    return left.cogroup(right).applyInArrow(run, schema)


def _first(pairs: DataFrame, group: list[str], name: str, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``; an
    anchor is a row that satisfies ``is_anchor``.  Its positives are the
    ``positives`` rows of its label with the highest inner products with it.  For
    each, the ``negatives`` best rows of other labels follow whose score lies
    between the two percentages of the positive's score.  At equal scores the
    smaller ``vec_id`` comes first.  Fewer are returned where there are fewer.

    A row with a null id, label or vector, or with a component that is null or
    not finite, takes no part.  A shorter vector counts as filled up with zeros.
    Rows with the anchor's own id are no partners; other repeated rows each
    count.  Components whose products could exceed 62 bits are an error.
    """
    clean = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(clean, F.lit(False)))
    whole = stored(
        usable.select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("long"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
            F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "whole-vectors",
    )
    facts = whole.agg(
        F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width"),
        F.min(F.array_min("vector")).alias("least"), F.max(F.array_max("vector")).alias("most"),
    ).first()
    width, lowest, highest = max(1, facts["width"] or 1), min(0, facts["least"] or 0), max(0, facts["most"] or 0)
    planes = max(1, (highest - lowest).bit_length())
    if (width * max(highest, -lowest) * (highest - lowest) * ROW_BLOCK * 4).bit_length() > 62:
        raise ValueError("components are too large for exact scores")

    filled = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
                data = [x.tobytes() for x in bit_planes(values - lowest, planes)]
                yield pa.record_batch([*batch.columns[:3], pa.array(data, pa.binary())], names=["vec_id", "label", "place", "planes"])

    rows = stored(filled.select("vec_id", "label", "place", "vector").mapInArrow(packed, "vec_id long, label long, place long, planes binary"), "bit-planes")
    anchors = stored(filled.where("is_anchor").select("vec_id", "label", "place", "vector"), "anchors")
    discard(whole)
    sizes = facts["anchors"], facts["rows"]

    def nearest(anchor: dict, ids: np.ndarray, keys: np.ndarray) -> list[tuple]:
        keys = keys[ids != anchor["vec_id"]]
        top = np.sort(np.partition(keys, -positives)[-positives:] if keys.size > positives else keys)[::-1]
        return [(anchor["vec_id"], int(ids[ids.size - 1 - key % ids.size]), int(key // ids.size), anchor["place"]) for key in top.tolist()]

    pairs = _tiles(anchors, rows, sizes, lowest, nearest, True, "anchor_id long, positive_id long, positive_score long, place long")
    chosen = stored(_first(pairs, ["place"], "positive", positives).select("place", "positive_id", "positive_score", F.col("rank").alias("positive_rank")), "positives")
    wanted = anchors.join(chosen.groupBy("place").agg(F.collect_list(F.struct("positive_rank", "positive_score")).alias("positives")), "place")

    def hard(anchor: dict, ids: np.ndarray, keys: np.ndarray) -> list[tuple]:
        keys, found = np.sort(keys), []
        for positive in anchor["positives"]:
            low, high = -(-percent[0] * positive["positive_score"] // 100), percent[1] * positive["positive_score"] // 100
            first, end = np.searchsorted(keys, [low * ids.size, (high + 1) * ids.size])
            for key in keys[max(first, end - negatives) : end].tolist():
                found.append((anchor["vec_id"], anchor["place"], positive["positive_rank"], int(ids[ids.size - 1 - key % ids.size]), key // ids.size))
        return found

    pairs = _tiles(wanted, rows, sizes, lowest, hard, False, "anchor_id long, place long, positive_rank long, negative_id long, negative_score long")
    return _first(pairs, ["place", "positive_rank"], "negative", negatives).join(chosen, ["place", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
