"""Quality rules for documents: counts with fixed limits and a learned verdict."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.llm.linear import TextModel, fit_text_model, labelled_sample
from termshare.llm.text import SPACE, Texts, column_texts, mix, word_windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5


def _repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value stands more than once in its row, and whether an
    equal one stands before it."""
    keys = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, again = np.zeros(keys.size, bool), np.zeros(keys.size, bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the rules look at, one value for each text."""
    start, end, first = texts.words
    counts = {
        "n_words": np.diff(first),
        "word_chars": texts.sums(((texts.data & 0xC0) != 0x80) & ~SPACE[texts.data]),
        "n_symbols": texts.sums(SYMBOLS[texts.data]),
    }
    rows = np.arange(len(texts))

    breaks = np.flatnonzero(texts.data == 10)
    begins = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    line_row = np.searchsorted(texts.offsets, begins, "right") - 1
    inside = begins < np.append(texts.offsets[1:], 0)[line_row]
    begins, line_row = begins[inside], line_row[inside]
    following = np.append(breaks, texts.data.size)[np.searchsorted(breaks, begins)] if begins.size else begins
    ends = np.minimum(following, texts.offsets[1:][line_row])
    worded = np.searchsorted(start, begins) < np.searchsorted(start, ends)
    begins, ends, line_row = begins[worded], ends[worded], line_row[worded]
    _, later = _repeated(line_row, texts.hashes(begins, ends))
    counts["n_dup_lines"] = np.bincount(line_row[later], minlength=rows.size)

    row, at, hashes = word_windows(texts, WINDOW_WORDS)
    again, _ = _repeated(row, hashes)
    edges = np.zeros(start.size + WINDOW_WORDS + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + WINDOW_WORDS, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edges)[: start.size] > 0)))
    counts["n_repeat_words"] = covered[first[1:]] - covered[first[:-1]]
    return counts


def _judge(model: TextModel, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in column_texts(batch.column(1)):
                counts = text_counts(texts)
                failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
                quality = model.probabilities(texts)[0]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(at, len(texts)),
                        *[pa.array(x.astype(np.int64)) for x in counts.values()],
                        pa.array(failed),
                        pa.array(~failed & (quality >= threshold)),
                        pa.array(quality),
                    ],
                    names=["id", *counts, "base_failed", "kept", "quality"],
                )

    return run


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    threshold: float = 0.5,
    max_labelled: int = 6000,
) -> DataFrame:
    """Counts, rule result and verdict for every row of ``documents``.

    A model over hashed word and character n-grams is fitted on at most
    ``max_labelled`` labelled ids and calibrated to probabilities.  A row is
    kept when it has at least 10 words, at most 20 % of its words lie in
    five-word runs that the text repeats, and its probability of being good
    reaches ``threshold``.  A null or blank text has no words and fails; a
    null id is passed through; repeated rows are judged alike; without any
    labels, the counts alone decide.  Other columns are ignored.
    """
    sample = labelled_sample(documents.select(id_column, text_column), labels, id_column, [label_column], max_labelled)
    model = fit_text_model(sample, text_column, ["label_0"], max_labelled)
    kind = documents.schema[id_column].dataType.simpleString()
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(
            _judge(model, threshold),
            f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
            " base_failed boolean, kept boolean, quality double",
        )
        .withColumnRenamed("id", id_column)
    )
