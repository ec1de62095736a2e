"""Removal of long strings that stand more than once in a corpus.

Only suffixes that start at anchors are sorted.  Anchors are chosen by the
text itself (the smallest hash of a short run in each window), so every long
repeated string has one at the same place in all its copies.  Spark's sort,
which spills to disk, orders the suffixes of each anchor and the lengths of
their common prefixes follow.  Whether a string that starts before an anchor
repeats is induced from them: another suffix must share the bytes up to the
anchor and a long enough prefix from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.llm.tables import discard, stored
from termshare.llm.text import Texts, column_texts, mix

#: Bytes of the runs whose hashes choose anchors.
RUN = 64
#: Contexts of one anchor that one task sorts; larger groups are counted string by string.
MOST_CONTEXTS = 50_000


def _window_extreme(values: np.ndarray, size: int, function: np.ufunc, fill: int) -> np.ndarray:
    """Smallest (or largest) of each ``size`` consecutive values, by place of the first."""
    count = values.size + size - 1
    rows = np.full((-(-count // size) * size), fill, np.uint64)
    rows[: values.size] = values
    rows = rows.reshape(-1, size)
    before = function.accumulate(rows, axis=1).ravel()
    after = function.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return function(after[: values.size], before[size - 1 : size - 1 + values.size])


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of each anchor: every string of ``length`` bytes
    that lies in one text holds one, at the same place wherever it stands."""
    size = texts.data.size
    row_end = texts.offsets[1:]
    if size < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    runs = np.full(size, np.iinfo(np.uint64).max)
    start = np.arange(size - RUN + 1)
    runs[: start.size] = texts.hashes(start, start + RUN) | np.uint64(1)
    width = length - RUN + 1
    least = _window_extreme(runs, width, np.minimum, np.iinfo(np.uint64).max)
    for begin, end in zip(texts.offsets[:-1], row_end):
        least[max(begin, end - length + 1) : end] = 0
    # An anchor is the smallest run of a window that began up to width - 1 bytes before it.
    highest = _window_extreme(least[::-1], width, np.maximum, 0)[::-1]
    at = np.flatnonzero((highest == runs) & (highest > 0))
    return np.searchsorted(texts.offsets, at, "right") - 1, at, runs[at]


def _reach(texts: Texts, row: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the strings around each anchor reach to its left and right."""
    return np.minimum(at - texts.offsets[row], length - RUN), np.minimum(texts.offsets[row + 1] - at, length)


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in column_texts(batch.column(1)):
                row, at, hashes = anchors(texts, length)
                left, right = _reach(texts, row, at, length)
                context = mix(texts.hashes(at - left, at + right) + left.astype(np.uint64)) if at.size else hashes
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row + start)),
                        pa.array((at - texts.offsets[row]).astype(np.int32)),
                        pa.array(left.astype(np.int32)),
                        pa.array(right.astype(np.int32)),
                        pa.array(hashes.view(np.int64)),
                        pa.array(context.view(np.int64)),
                    ],
                    names=["text_key", "place", "left", "right", "anchor", "context"],
                )

    return run


def _contexts(length: int):
    """The bytes on both sides of chosen anchors, those on the left reversed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, chosen in zip(batch.column(0), batch.column(1).to_pylist()):
                data = text.as_buffer().to_pybytes()
                rows = [
                    {
                        "anchor": x["anchor"], "context": x["context"], "copies": x["copies"], "hot": x["hot"],
                        "before": data[max(0, x["place"] - length + RUN) : x["place"]][::-1], "after": data[x["place"] : x["place"] + length],
                    }
                    for x in chosen
                ]
                yield pa.RecordBatch.from_pylist(
                    rows,
                    pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("copies", pa.int64()), ("hot", pa.bool_()), ("before", pa.binary()), ("after", pa.binary())]),
                )

    return run


def _table(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a matrix, each byte plus one, and their lengths."""
    values = column.to_pylist()
    padded = np.array([x.ljust(width, b"\xff") for x in values], f"S{width}").view(np.uint8).reshape(-1, width) + np.uint8(1)
    return padded, np.array([len(x) for x in values])


def _common(rows: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the one before it; -1
    for the first of a group."""
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    shared = np.minimum(shared, np.minimum(sizes[1:], sizes[:-1]))
    return np.concatenate(([-1], np.where(group[1:] == group[:-1], shared, -1)))


def induced(group: np.ndarray, before: pa.ChunkedArray, after: pa.ChunkedArray, copies: np.ndarray, length: int) -> np.ndarray:
    """Whether each string repeats: a row for each context, a column for each
    number of bytes before the anchor.  Contexts are in order of their group
    and the bytes after the anchor."""
    right, right_size = _table(after, length)
    left, left_size = _table(before, length - RUN)
    right_shared = _common(right, right_size, group)
    order = np.lexsort((np.ascontiguousarray(left).view(f"S{left.shape[1]}").ravel(), group))
    left_shared = _common(left[order], left_size[order], group[order])
    repeats = np.zeros((group.size, length - RUN + 1), bool)
    alive = np.ones(group.size, bool)
    for k in range(length - RUN + 1):
        # Contexts with the same last k bytes before the anchor are neighbours in
        # one order, those with the same length - k bytes after it in the other.
        same_left = np.empty(group.size, np.int64)
        same_left[order] = np.cumsum(left_shared < k)
        alive &= left_size >= k
        alive &= np.bincount(same_left[alive], copies[alive], same_left.max() + 1)[same_left] > 1
        if not alive.any():
            break
        same_right = np.cumsum(right_shared < length - k)
        use = np.flatnonzero(alive & (right_size >= length - k))
        _, place = np.unique(same_left[use] * (group.size + 1) + same_right[use], return_inverse=True)
        repeats[use, k] = np.bincount(place, copies[use])[place] > 1 if use.size else False
    return repeats


def _induce(length: int):
    def spans(rows: pa.Table) -> pa.RecordBatch:
        repeats = induced(rows["anchor"].to_numpy(), rows["before"], rows["after"], rows["copies"].to_numpy(), length)
        # All these strings hold the anchor's run, so together they cover one stretch.
        begin = 1 - repeats.shape[1] + repeats[:, ::-1].argmax(axis=1)
        end = length - repeats.argmax(axis=1)
        found = pa.record_batch([rows["context"].combine_chunks(), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], names=["context", "begin", "end"])
        return found.filter(pa.array(repeats.any(axis=1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            anchor = held["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1])) if anchor.size else 0
            if whole >= 4096:
                yield spans(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and len(held):
            yield spans(held)

    return run


def _strings(length: int):
    """A hash of every string around an anchor, with its place and the anchor,
    for groups too large to sort in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, context, copies, before, after in zip(*(x.to_pylist() for x in batch.columns)):
                data = before[::-1] + after
                texts = Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                begin = np.arange(max(0, len(data) - length + 1))
                begin = begin[begin <= len(before)]
                count = begin.size
                begin_here = (begin - len(before)).astype(np.int32)
                own = np.array([anchor], np.int64).view(np.uint64) + (length + begin_here).astype(np.uint64)
                yield pa.record_batch(
                    [
                        pa.array(np.full(count, context)),
                        pa.array(np.full(count, copies)),
                        pa.array(begin_here),
                        pa.array(mix(texts.hashes(begin, begin + length) ^ mix(own)).view(np.int64)),
                    ],
                    names=["context", "copies", "begin", "string"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = text.as_buffer()
            edges = np.zeros(data.size + 1, np.int64)
            np.add.at(edges, spans.values.field(0).to_numpy(), 1)
            np.add.at(edges, spans.values.field(1).to_numpy(), -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (gone.size and gone[0]))
            rows.append((int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*rows) if rows else ([], [], [], [])
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.record_batch([batch.column(0), *(pa.array(x, k) for x, k in zip(columns, kinds))], names=["text_key", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_spans(documents: DataFrame, text_column: str = "text", length: int = 400, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """Stretches of each distinct text that strings of ``length`` bytes cover
    which also start elsewhere in the corpus, the same text included.

    Returns ``text_key`` (xxhash64 of the text) and ``spans``, a list of
    ``begin`` and ``end`` in bytes that may overlap.  Texts without any have
    no row.
    """
    texts = documents.select(F.xxhash64(text_column).alias("text_key"), F.col(text_column).cast("string").alias("text")).where(F.octet_length("text") >= length)
    found = texts.mapInArrow(_anchor_rows(length), "text_key long, place int, left int, right int, anchor long, context long")
    # Copies of a text have the same anchors, so they are counted and not listed.
    found = stored(found.groupBy("text_key", "place", "left", "right", "anchor", "context").agg(F.count("*").alias("copies")), "anchors")

    seen = found.groupBy("anchor").agg(F.sum("copies").alias("times"), F.min("context").alias("low"), F.max("context").alias("high"), F.approx_count_distinct("context").alias("size"))
    seen = stored(seen.where("times > 1").select("anchor", (F.col("low") < F.col("high")).alias("mixed"), (F.col("size") > most_contexts).alias("hot")), "repeated-anchors")
    places = found.join(seen, "anchor")

    # One text shows the bytes around each distinct context of an anchor that has several.
    shown = places.where("mixed").groupBy("context").agg(
        F.min(F.struct("text_key", "place", "anchor", "hot")).alias("at"), F.sum("copies").alias("copies")
    )
    shown = shown.groupBy(F.col("at.text_key").alias("text_key")).agg(
        F.collect_list(F.struct("at.place", "at.anchor", "at.hot", "context", "copies")).alias("chosen")
    )
    shown = stored(shown, "chosen-anchors")
    one_each = texts.join(shown, "text_key").select("text", "chosen")
    kinds = "anchor long, context long, copies long, hot boolean, before binary, after binary"
    contexts = stored(one_each.mapInArrow(_contexts(length), kinds).dropDuplicates(["context"]), "contexts")
    sorted_ = contexts.where("not hot").repartition("anchor").sortWithinPartitions("anchor", "after")
    spans = sorted_.select("anchor", "context", "copies", "before", "after").mapInArrow(_induce(length), "context long, begin int, end int")

    strings = contexts.where("hot").select("anchor", "context", "copies", "before", "after").mapInArrow(_strings(length), "context long, copies long, begin int, string long")
    strings = stored(strings, "strings")
    again = strings.groupBy("string").agg(F.sum("copies").alias("times")).where("times > 1")
    counted = strings.join(again, "string").groupBy("context").agg(F.min("begin").alias("begin"), (F.max("begin") + length).alias("end"))
    spans = stored(spans.unionAll(counted), "context-spans")
    discard(shown, contexts, strings)

    alone = places.where("not mixed and left + right >= {0}".format(length)).select("text_key", "place", (-F.col("left")).alias("begin"), F.col("right").alias("end"))
    placed = alone.unionAll(places.where("mixed").join(spans, "context").select("text_key", "place", "begin", "end"))
    stretch = F.struct((F.col("place") + F.col("begin")).alias("begin"), (F.col("place") + F.col("end")).alias("end"))
    return placed.groupBy("text_key").agg(F.collect_list(stretch).alias("spans"))


def without_repeated_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400) -> DataFrame:
    """Remove each byte that a repeated string of ``length`` bytes covers.

    Strings are compared as UTF-8 bytes, lie in one text each and are judged
    on the input, so all copies go.  A null text is empty, a text shorter than
    ``length`` loses nothing; repeated rows are copies of each other; null ids
    are passed through and other columns ignored.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` and ``kept`` (the remaining bytes, null where all
    remain, since that is the text itself).
    """
    spans = stored(repeated_spans(documents, text_column, length), "text-spans")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column), F.xxhash64(text_column).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    texts = documents.select(F.xxhash64(text_column).alias("text_key"), text.alias("text"))
    changed = texts.join(spans, "text_key").mapInArrow(_cut, "text_key long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    changed = changed.dropDuplicates(["text_key"])
    return rows.join(changed, "text_key", "left").select(
        id_column,
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
        "kept",
    )
