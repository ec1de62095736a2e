"""Documents that contain benchmark passages, also with words substituted.

Fixed masks pick some positions of each word window and ignore the others,
so a substituted word spoils only the windows that look at it.  Windows of
documents and benchmark items meet in a join on the hash of the picked
words; the words around each meeting then decide.  Items shorter than any
window meet documents on the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.llm.tables import stored
from termshare.llm.text import Texts, column_texts, mix

#: Positions that count in a window of nine or eight words.  The last mask finds
#: items of nine words whose first or last word is substituted.
MASKS = ("110110101", "101101011", "111001101", "11111111")
SPAN = 9
#: Word counts of items that no mask fits.
SHORT = range(1, min(map(len, MASKS)))
#: Words on either side of a window that are compared.
AROUND = 32
#: A filter of fixed size lets documents skip windows that no item has.
FILTER_BITS = 23
#: An equal word scores 1, another -2; the best stretch must reach this.
MIN_SCORE = 10
#: Or the whole item must reach this share of its words, in tenths: one word in
#: 9 to 14 may be substituted, two in 15 or 16.  Shorter items must be equal.
MIN_TENTHS = 6


def _seeds(texts: Texts, sizes: Iterable[int], whole: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask: row, first word and hash of every window.

    Then for each of ``sizes`` the same of every run of so many words, a
    repeated run once for each text; with ``whole``, only of texts of that size.
    """
    first = texts.words[2]
    words = texts.word_hashes
    count = np.diff(first)
    row = np.repeat(np.arange(len(texts)), count)
    left = first[1:][row] - np.arange(words.size)
    for mask in (*MASKS, *("1" * size for size in sizes)):
        at = np.flatnonzero(left >= len(mask))
        run = mask not in MASKS
        if run and whole:
            at = at[count[row[at]] == len(mask)]
        total = np.full(at.size, len(MASKS) + len(mask) if run else MASKS.index(mask) + 1, np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                total = (total ^ words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
        hashes = mix(total)
        if run:
            once = np.unique(hashes + row[at].astype(np.uint64), return_index=True)[1]
            at, hashes = at[once], hashes[once]
        yield row[at], at, hashes


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & low).astype(np.int64), ((hashes >> np.uint64(32)) & low).astype(np.int64)


def _surroundings(texts: Texts, row: np.ndarray, at: np.ndarray) -> pa.Array:
    """The words from ``AROUND`` before each window to as many after it, as
    32-bit hashes; 0 stands beyond the text's ends."""
    first = texts.words[2]
    places = at[:, None] + np.arange(-AROUND, SPAN + AROUND)
    inside = (places >= first[:-1][row][:, None]) & (places < first[1:][row][:, None])
    words = texts.word_hashes[np.where(inside, places, 0)] >> np.uint64(32) | np.uint64(1) if at.size else places
    width = SPAN + 2 * AROUND
    values = np.where(inside, words, 0).astype(np.uint32)
    ends = np.arange(at.size + 1, dtype=np.int32) * (4 * width)
    return pa.BinaryArray.from_buffers(pa.binary(), at.size, [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _words(column: pa.Array) -> np.ndarray:
    """What ``_surroundings`` packed, a row for each window."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SPAN + 2 * AROUND)


def _windows(sizes: Iterable[int], known=None):
    """Windows of each text; with a filter, only those that may be known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.unpackbits(np.frombuffer(known.value, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for start, texts in column_texts(batch.column(2), lower=True):
                for row, at, hashes in _seeds(texts, sizes, known is None):
                    if bits is not None:
                        one, two = _bits(hashes)
                        maybe = np.flatnonzero(bits[one])
                        maybe = maybe[bits[two[maybe]]]
                        row, at, hashes = row[maybe], at[maybe], hashes[maybe]
                    if at.size:
                        ids = [batch.column(k).take(pa.array(row + start)) for k in (0, 1)]
                        yield pa.record_batch(
                            [*ids, pa.array(hashes.view(np.int64)), _surroundings(texts, row, at)], names=["id", "text_key", "seed", "words"]
                        )

    return run


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << FILTER_BITS, bool)
    sizes: set[int] = set()
    for batch in batches:
        for places in _bits(batch.column(0).to_numpy().view(np.uint64)):
            bits[places] = True
        sizes.update(np.count_nonzero(_words(batch.column(1)), axis=1).tolist())
    short = [size for size in SHORT if size in sizes]
    yield pa.record_batch([pa.array([np.packbits(bits, bitorder="little").tobytes()]), pa.array([short], pa.list_(pa.int32()))], names=["bits", "short"])


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = SPAN + 2 * AROUND
    for batch in batches:
        a, b = _words(batch.column(3)), _words(batch.column(4))
        inside = (a != 0) & (b != 0)
        points = np.where(inside, np.where(a == b, 1, -2), -2 * width)
        sums = np.cumsum(points, axis=1)
        before = np.minimum.accumulate(np.concatenate((np.zeros((len(a), 1), sums.dtype), sums[:, :-1]), axis=1), axis=1)
        score = (sums - before).max(axis=1, initial=0)
        size = np.count_nonzero(b, axis=1)
        whole = np.where(b != 0, points, 0).sum(axis=1)
        keep = (score >= MIN_SCORE) | (10 * whole >= np.where(size < SPAN, 10, MIN_TENTHS) * size)
        yield pa.record_batch([*batch.columns[:3], pa.array(score.astype(np.int64))], names=["id", "text_key", "item", "score"]).filter(pa.array(keep))


def contaminated(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item whose passage it contains.

    Words are runs without ASCII white space, with A-Z in lower case.  An
    overlap counts when its best stretch scores 10 (1 for an equal word, -2
    for a substituted one), or when the whole item scores 60 % of its words:
    an item of 9 to 14 words may have one substituted, of 15 or 16 two.  Items
    under nine words must stand in the text unchanged, so one of a single
    common word matches most texts.  Null or empty items and texts match
    nothing; null ids are passed through.

    Returns ``id``, ``text_key`` (hash of the text, to tell rows apart that
    share an id), ``item`` and ``score``, a row for each pair.
    """
    session = documents.sparkSession

    def rows(table: DataFrame, key: str, text: str) -> DataFrame:
        return table.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).cast("string").alias("text"))

    def schema(table: DataFrame, key: str) -> str:
        return f"id {table.schema[key].dataType.simpleString()}, text_key long, seed long, words binary"

    items = stored(rows(benchmark, item_column, item_text).mapInArrow(_windows(SHORT), schema(benchmark, item_column)), "benchmark-windows")
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    short: set[int] = set()
    for row in items.select("seed", "words").mapInArrow(_filters, "bits binary, short array<int>").toLocalIterator():
        bits |= np.frombuffer(row.bits, np.uint8)
        short.update(row.short)
    known = session.sparkContext.broadcast(bits.tobytes())

    found = rows(documents, id_column, text_column).mapInArrow(_windows(sorted(short), known), schema(documents, id_column))
    meetings = found.join(items.select("seed", F.col("id").alias("item"), F.col("words").alias("item_words")), "seed")
    kinds = f"id {documents.schema[id_column].dataType.simpleString()}, text_key long, item {benchmark.schema[item_column].dataType.simpleString()}, score long"
    scored = meetings.select("id", "text_key", "item", "words", "item_words").mapInArrow(_scored, kinds)
    return scored.groupBy("id", "text_key", "item").agg(F.max("score").alias("score"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark passage, all columns kept."""
    found = stored(contaminated(documents, benchmark, id_column, text_column).select("id", "text_key").distinct(), "contaminated")
    same = F.col(f"d.{id_column}").eqNullSafe(F.col("c.id")) & (F.xxhash64(f"d.{text_column}") == F.col("c.text_key"))
    return documents.alias("d").join(found.alias("c"), same, "left_anti")
