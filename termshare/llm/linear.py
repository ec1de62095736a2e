"""Logistic regression over hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.llm.text import Texts, column_texts, mix

BITS = 16
SIZE = 1 << BITS
CHARACTERS = 4
#: Standard errors by which an n-gram must differ from the overall rate.
SIGNIFICANCE = 5


def _buckets(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For single words, word pairs and runs of four characters (UTF-8 bytes):
    the bucket at each place, and where each text's places begin and end.  All
    pairs of a word with itself share a bucket."""
    first = texts.words[2]
    words = texts.word_hashes
    top = np.uint64(64 - BITS)
    yield (words >> top).astype(np.int32), first[:-1], first[1:]
    pairs = np.where(words[:-1] == words[1:], np.uint64(0), mix(words[:-1] + (words[1:] << np.uint64(1))) >> top)
    yield pairs.astype(np.int32) + SIZE, first[:-1], np.maximum(first[1:] - 1, first[:-1])
    data = texts.data.astype(np.uint32)
    count = max(data.size - CHARACTERS + 1, 0)
    runs = np.zeros(count, np.uint32)
    for k in range(CHARACTERS):
        runs |= data[k : k + count] << np.uint32(8 * k)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    begin = texts.offsets[:-1]
    yield runs.astype(np.int32) + 2 * SIZE, begin, np.maximum(texts.offsets[1:] - CHARACTERS + 1, begin)


def _scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Raw score of each text for each row of ``weights``."""
    total = np.zeros((len(weights), len(texts)))
    for buckets, begin, end in _buckets(texts):
        scale = 1 / np.sqrt(np.maximum(end - begin, 1))
        for k, own in enumerate(weights):
            sums = np.concatenate(([0], np.cumsum(own[buckets], dtype=np.float64)))
            total[k] += (sums[np.minimum(end, buckets.size)] - sums[np.minimum(begin, buckets.size)]) * scale
    return total


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket numbers and values of each text, with its labels."""
    for batch in batches:
        for at, texts in column_texts(batch.column(0), rows=64):
            keys, values = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
            for buckets, begin, end in _buckets(texts):
                for i in range(len(texts)):
                    key, count = np.unique(buckets[begin[i] : end[i]], return_counts=True)
                    keys[i].append(key)
                    values[i].append((count / np.sqrt(max(end[i] - begin[i], 1))).astype(np.float32))
            yield pa.record_batch(
                [
                    batch.column(1).slice(at, len(texts)),
                    pa.array([np.concatenate(k) for k in keys], pa.list_(pa.int32())),
                    pa.array([np.concatenate(v) for v in values], pa.list_(pa.float32())),
                ],
                names=["labels", "keys", "values"],
            )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(keys: np.ndarray, values: np.ndarray, starts: np.ndarray, label: np.ndarray, steps: int = 60) -> tuple[np.ndarray, float, float]:
    """Weights fitted on four of five rows, and the scale and shift that turn
    their scores into probabilities, fitted on the fifth.

    Only n-grams whose share of good rows differs from the overall share by
    more than chance would explain get a weight.
    """
    row = np.repeat(np.arange(label.size), np.diff(starts))
    held = np.arange(label.size) % 5 == 4
    if held.sum() < 20 or not 0 < label[held].sum() < held.sum():
        held[:] = False
    seen = ~held[row]
    rate = label[~held].mean()
    total = np.bincount(keys[seen], minlength=3 * SIZE)
    good = np.bincount(keys[seen], label[row[seen]], 3 * SIZE)
    telling = np.abs(good - total * rate) > SIGNIFICANCE * np.sqrt(total * rate * (1 - rate) + 1)
    use = telling[keys]
    keys, values, row = keys[use], values[use], row[use]
    weights, shift = np.zeros(3 * SIZE), np.log((label.mean() + 1e-3) / (1 - label.mean() + 1e-3))
    mean, square = np.zeros(3 * SIZE), np.zeros(3 * SIZE)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[keys] * values, label.size)
        error = np.where(held, 0, _sigmoid(score + shift) - label) / max((~held).sum(), 1)
        slope = np.bincount(keys, error[row] * values, 3 * SIZE) + 1e-6 * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        shift -= error.sum()
    score = np.bincount(row, weights[keys] * values, label.size)
    use = held if held.any() else ~held
    scale = 1.0
    # Newton steps with smoothed targets, so that separable rows keep finite odds.
    good = label[use].sum()
    target = np.where(label[use] > 0, (good + 1) / (good + 2), 1 / (use.sum() - good + 2))
    for _ in range(50):
        p = _sigmoid(scale * score[use] + shift)
        w = p * (1 - p) + 1e-9
        x = np.stack((score[use], np.ones(use.sum())))
        move = np.linalg.solve((x * w) @ x.T + 1e-6 * np.eye(2), x @ (p - target))
        move = np.clip(move, -1, 1)
        scale, shift = max(scale - move[0], 1e-3), shift - move[1]
    return weights.astype(np.float32), float(scale), float(shift)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if rows:
        labels = np.stack([np.asarray(x) for b in rows for x in b.column(0).to_pylist()]).astype(np.float64)
        starts = np.concatenate(([0], np.cumsum(np.concatenate([b.column(1).value_lengths().to_numpy() for b in rows]))))
        keys, values = (np.concatenate([b.column(k).flatten().to_numpy() for b in rows]) for k in (1, 2))
        fitted = [_fit(keys, values, starts, label) for label in labels.T]
        yield pa.record_batch(
            [pa.array([w.tobytes() for w, _, _ in fitted]), pa.array([s for _, s, _ in fitted]), pa.array([s for _, _, s in fitted]), pa.array(range(len(fitted)))],
            names=["weights", "scale", "shift", "label"],
        )


@dataclass(frozen=True)
class TextModel:
    """Weights, scale and shift for each label; without labelled rows, every
    probability is one half."""

    weights: np.ndarray
    scale: np.ndarray
    shift: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Calibrated probability of each label (rows) for each text (columns)."""
        return _sigmoid(_scores(texts, self.weights) * self.scale[:, None] + self.shift[:, None])


def fit_text_model(labelled: DataFrame, text_column: str, label_columns: list[str], max_rows: int = 6000) -> TextModel:
    """Fit one model for each 0/1 label column.

    Uses at most ``max_rows`` rows, chosen by a hash of their n-grams, so that
    reruns agree.  Rows with a null label or text are left out.  One task fits
    the models, as the sample is bounded.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.array(*[F.col(c).cast("int") for c in label_columns]).alias("labels"))
    rows = rows.where(" and ".join(["text is not null", *(f"labels[{k}] is not null" for k in range(len(label_columns)))]))
    examples = rows.mapInArrow(_examples, "labels array<int>, keys array<int>, values array<float>")
    fitted = examples.withColumn("order", F.xxhash64("keys", "values")).orderBy("order").limit(max_rows).drop("order")
    found = fitted.coalesce(1).mapInArrow(_train, "weights binary, scale double, shift double, label long").orderBy("label").collect()
    if not found:
        return TextModel(np.zeros((len(label_columns), 3 * SIZE), np.float32), np.zeros(len(label_columns)), np.zeros(len(label_columns)))
    return TextModel(
        np.stack([np.frombuffer(r.weights, np.float32) for r in found]), np.array([r["scale"] for r in found]), np.array([r["shift"] for r in found])
    )


def labelled_sample(documents: DataFrame, labels: DataFrame, id_column: str, label_columns: list[str], max_rows: int) -> DataFrame:
    """Texts of at most ``max_rows`` labelled ids, the same ones on each run.

    An id with several label rows takes the smallest value of each label.
    """
    chosen = labels.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(*[F.min(c).alias(f"label_{k}") for k, c in enumerate(label_columns)])
    chosen = chosen.orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    # The ids are as few as max_rows says, so they go to every task.
    return documents.join(F.broadcast(chosen), id_column)
