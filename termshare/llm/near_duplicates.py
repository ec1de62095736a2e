"""Near-duplicate documents by compressed min-hash registers.

Each document's set of word shingles is split over buckets; a bucket keeps
its smallest hash as a leading-zero count plus some mantissa bits.  Bands of
registers bring likely matches together, an estimate corrected for chance
collisions discards most of the rest, and the full shingle sets decide.

No step gathers a whole band or all copies of a text in one task, and no
step lists all pairs of a group: members are first linked to one leader per
band, and only documents that this leaves apart are compared with each other,
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termshare.llm.components import connected_components
from termshare.llm.tables import discard, stored
from termshare.llm.text import Texts, column_texts, mix, word_windows

SHINGLE_WORDS = 5
BANDS, ROWS = 36, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 26
#: Chance that the smallest hashes of two unrelated buckets share a register.
CHANCE = 1 / 3 / (1 << MANTISSA_BITS)
#: Documents of one band that are compared with each other in one block.
BLOCK = 1024
_HASH_BITS = 52


def shingle_sets(texts: Texts, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, all texts
    end to end, and where each text's begin (at most 4096 texts)."""
    row, _, hashes = word_windows(texts, words, short=True)
    keys = (row.astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS))
    keys.sort()
    if keys.size:
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & np.uint64((1 << _HASH_BITS) - 1), first


def compressed_registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of registers for each set: leading-zero count and mantissa bits
    of the smallest hash in each bucket, 0 for an empty bucket."""
    rows = first.size - 1
    least = np.full(rows * REGISTERS, np.iinfo(np.uint64).max)
    row = np.repeat(np.arange(rows), np.diff(first))
    rest = hashes // np.uint64(REGISTERS)
    np.minimum.at(least, row * REGISTERS + (hashes - rest * np.uint64(REGISTERS)).astype(np.int64), rest + np.uint64(1))
    empty = least == np.iinfo(np.uint64).max
    # As a float, the exponent holds the leading zeros and the mantissa follows it.
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    codes = bits - np.uint64(1023 << MANTISSA_BITS) + np.uint64(1)
    return np.where(empty, 0, codes).astype(np.uint32).reshape(rows, REGISTERS)


def band_hashes(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each set and band, and whether the band has any hash in it."""
    by_band = registers.reshape(-1, BANDS, ROWS).astype(np.uint64)
    place = np.arange(BANDS * ROWS, dtype=np.uint64).reshape(BANDS, ROWS) << np.uint64(32)
    return mix(mix(by_band + place).sum(axis=2, dtype=np.uint64)), by_band.any(axis=2)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of each row of ``a`` with that of ``b``,
    corrected for chance collisions, and its standard error at 0.8."""
    used = np.maximum(((a | b) != 0).sum(axis=1), 1)
    same = ((a == b) & (a != 0)).sum(axis=1) / used
    return (same - CHANCE) / (1 - CHANCE), 0.4 / np.sqrt(used)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in column_texts(batch.column(1), lower=True):
                hashes, first = shingle_sets(texts, words)
                sums = np.concatenate((np.zeros((1, 2), np.uint64), np.cumsum(np.stack((mix(hashes), mix(hashes + np.uint64(1 << 60))), 1), axis=0, dtype=np.uint64)))
                keys = np.ascontiguousarray(sums[first[1:]] - sums[first[:-1]])
                registers = compressed_registers(hashes, first)
                bands, filled = band_hashes(registers)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(np.diff(first).astype(np.int64)),
                        _rows_of_bytes(keys),
                        _rows_of_bytes(registers),
                        pa.ListArray.from_arrays(
                            np.concatenate(([0], np.cumsum(filled.sum(axis=1)))).astype(np.int32), bands[filled].view(np.int64)
                        ),
                    ],
                    names=["id", "n_shingles", "set_key", "registers", "bands"],
                )

    return run


def _rows_of_bytes(x: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = x.shape[1] * x.itemsize
    ends = np.arange(x.shape[0] + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(pa.binary(), x.shape[0], [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(x))])


def _matrix(column: pa.Array) -> np.ndarray:
    """Registers of a binary column, a row for each value."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.uint32).reshape(-1, REGISTERS)


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in column_texts(batch.column(1), lower=True):
                hashes, first = shingle_sets(texts, words)
                ends = (first * 8).astype(np.int32)
                sets = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(hashes)])
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), sets], names=["id", "shingles"])

    return run


def _likely(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                about, error = estimated_similarity(_matrix(batch.column(2)), _matrix(batch.column(3)))
                yield batch.select([0, 1]).filter(pa.array(about >= threshold - 5 * error))

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                if 100 * min(a.size, b.size) >= percent * max(a.size, b.size):
                    both = np.concatenate((a, b))
                    both.sort()
                    common = np.count_nonzero(both[1:] == both[:-1])
                    keep[i] = 100 * common >= percent * (both.size - common)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _similar(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of which sets reach the similarity, from the exact sizes of all
    intersections: a product of the 0/1 table of sets by shared shingles."""
    rows = first.size - 1
    row = np.repeat(np.arange(rows), np.diff(first))
    order = np.argsort(values, kind="stable")
    row, ranked = row[order], values[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], column[shared]
    if column.size:
        column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1])))
    common = np.zeros((rows, rows), np.float32)
    for low in range(0, int(column[-1]) + 1 if column.size else 0, 2048):
        at, to = np.searchsorted(column, (low, low + 2048))
        table = np.zeros((rows, min(2048, int(column[to - 1]) + 1 - low)), np.float32)
        table[row[at:to], column[at:to] - low] = 1
        common += table @ table.T
    size = np.diff(first).astype(np.float64)
    return 100 * common >= percent * (size[:, None] + size[None, :] - common)


def _apart(percent: int):
    """Links between the components of each block, at most one less than it has documents."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, component, side = (rows.column(k).to_numpy() for k in ("id", "component", "side"))
        sets = rows.column("shingles").combine_chunks()
        ends = np.frombuffer(sets.buffers()[1], np.int32)[sets.offset : sets.offset + len(sets) + 1]
        values = np.frombuffer(sets.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.uint64)
        near = _similar(values, (ends - ends[0]) // 8, percent) & ((side[:, None] != side[None, :]) | (side == 2)[:, None])
        _, label = np.unique(component, return_inverse=True)
        found, waiting = [], np.ones(ids.size, bool)
        for start in range(ids.size):
            open_ = [start] if waiting[start] else []
            waiting[start] = False
            while open_:
                i = open_.pop()
                reached = np.flatnonzero(waiting & (near[i] | (label == label[i])))
                waiting[reached] = False
                open_ += reached.tolist()
                found += [(ids[i], ids[j]) for j in reached if label[j] != label[i]]
        a, b = (np.array([x[k] for x in found], np.int64) for k in (0, 1))
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            block = rows.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1)]
            for at, to in zip(cuts, cuts[1:]):
                yield links(rows.slice(at, to - at))
            held = rows.slice(cuts[-1]) if len(rows) else None
        if held is not None and len(held):
            yield links(held)

    return run


def _blocks(members: Column) -> Column:
    return F.ceil(members / BLOCK).cast("int")


def _meetings(in_main: Column, own: Column, mains: Column, others: Column) -> Column:
    """The blocks that a member of a band goes to, and its side there.

    Members meet those of another side, and on side 2 each other as well.  One
    of the largest component goes to a block (kind 0) for each group of others.
    One of the others goes to a block for each group of that component, in the
    first of which it meets its own group too, and to a block (kind 1) for each
    other group of others.
    """

    def meeting(kind: int, low: Column, high: Column, side: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), low.alias("low"), high.alias("high"), side.cast("int").alias("side"))

    def upto(n: Column) -> Column:
        return F.sequence(F.lit(0), n - 1)

    of_main = F.transform(upto(others), lambda k: meeting(0, k, own, F.lit(1)))
    with_main = F.transform(upto(mains), lambda k: meeting(0, own, k, F.when(k == 0, 2).otherwise(0)))
    among_others = F.transform(F.filter(upto(others), lambda k: k != own), lambda k: meeting(1, F.least(k, own), F.greatest(k, own), own > k))
    return F.when(in_main, of_main).otherwise(F.concat(with_main, among_others))


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Component of near copies for every row of ``documents``.

    Words are runs without ASCII white space, with A-Z in lower case.  Two
    documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more; a text with fewer words is one
    shingle, and one with no word (or null) is linked with nothing.

    Returns the id, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable through links, itself included) and ``kept``
    (whether the id is that one).  An id on several rows counts as one
    document with several texts.  A row with a null id has no component and
    is kept.  Other columns are ignored.
    """
    threshold = percent / 100
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(
        rows.mapInArrow(_sketches(words), "id long, n_shingles long, set_key binary, registers binary, bands array<long>"),
        "sketches",
    )

    filled = sketches.where("n_shingles > 0 and id is not null")
    first = stored(filled.groupBy("set_key").agg(F.min("id").alias("first_id")), "first-copies")
    copies = filled.select("id", "set_key").join(first, "set_key").where("id > first_id")
    copies = copies.select(F.col("id").alias("a"), F.col("first_id").alias("b"))

    firsts = first.withColumnRenamed("first_id", "id")
    distinct = stored(filled.select("set_key", "id", "bands").join(firsts, ["set_key", "id"], "left_semi").select("id", "bands"), "distinct-sets")
    members = distinct.select("id", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1"), "bands")
    together = stored(members.join(shared, "band"), "band-members")
    discard(distinct, shared)
    led = together.where("id > leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()

    def with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(values.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs.select("a", "b", f"{column}_a", f"{column}_b")

    likely = stored(with_both(led, sketches, "registers").mapInArrow(_likely(threshold), "a long, b long"), "likely-pairs")
    counts = stored(sketches.select("id", "n_shingles"), "set-sizes")
    sets = stored(
        rows.join(together.select("id").distinct(), "id").select("id", "text").mapInArrow(_sets(words), "id long, shingles binary"),
        "sets",
    )
    links = stored(copies.unionAll(with_both(likely, sets, "shingles").mapInArrow(_linked(percent), "a long, b long")), "links")
    discard(sketches, first, likely)
    components = connected_components(links)

    # What the leaders leave apart: bands whose members are in several components.
    # The members of a band's largest component are linked already, so they only
    # meet the others, and mostly there are few others to repeat.
    placed = together.join(components.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("band", "size", "id", F.coalesce("component", "id").alias("component")).where("size > 2")
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("members"))
    mixed = parts.groupBy("band").agg(F.max(F.struct("members", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = placed.join(mixed.select("band", "main"), "band").withColumn("in_main", F.col("component") == F.col("main.component"))
    apart = apart.withColumns({"mains": _blocks(F.col("main.members")), "others": _blocks(F.col("size") - F.col("main.members"))})
    apart = apart.withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("in_main"), F.col("mains")).otherwise(F.col("others"))).cast("int"))
    blocks = apart.withColumn("at", F.explode(_meetings(F.col("in_main"), F.col("own"), F.col("mains"), F.col("others"))))
    blocks = blocks.select(F.xxhash64("band", "at.kind", "at.low", "at.high").alias("block"), "at.side", "id", "component").join(sets, "id")
    rest = stored(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_apart(percent), "a long, b long"), "links")
    discard(together, sets)
    if not rest.isEmpty():
        components = connected_components(links.unionAll(rest))
    discard(links, rest)

    return counts.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("id")), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """The documents with one of each group of near copies, all columns kept."""
    found = near_duplicates(documents, id_column, text_column, percent)
    dropped = stored(found.where(~F.col("kept")).select(id_column).distinct(), "dropped-copies")
    return documents.join(dropped, id_column, "left_anti").select(documents.columns)
