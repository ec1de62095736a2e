"""Hard negatives against all scores of all pairs, on vectors made up here."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termshare.llm import hard_negatives as module
from termshare.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, label int, embedding array<double>, place string, vector int"


def expected(rows, is_anchor, positives=5, negatives=3):
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, *_ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = Counter()
    for i, label, a in usable:
        if not is_anchor(i):
            continue
        others = sorted((-sum(x * y for x, y in zip(a, b)), j, other) for j, other, b in usable if j != i)
        for p, j, _ in [x for x in others if x[2] == label][:positives]:
            hard = [(-n, k) for n, k, other in others if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            for rank, (n, k) in enumerate(hard[:negatives], 1):
                found[i, j, rank, k, -p, n] += 1
    return found


def made_up(seed: int, size: int, spread: float):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(11)] for _ in range(3)]
    rows = []
    for i in range(size):
        label = rng.randrange(3)
        vector = [spread * (x + rng.gauss(0, 1)) for x in centres[label if rng.random() < 0.7 else 0]]
        rows.append((i, label, vector, "x", 1))
    rows += [(size + k, k % 3, rows[5][2], "x", 1) for k in range(12)]  # equal vectors
    odd = [[], [0.5], [None] * 11, [math.nan] * 11, [math.inf] + [0.0] * 10, None]
    rows += [(size + 20 + k, 1, v, "x", 1) for k, v in enumerate(odd)]
    return [*rows, (None, 1, rows[0][2], "x", 1), (size + 40, None, rows[0][2], "x", 1)]


@pytest.mark.parametrize("seed, spread, blocks", [(1, 0.3, (2048, 8192)), (2, 0.3, (7, 40)), (3, 300.0, (64, 64))])
def test_equals_all_pairs(spark, seed, spread, blocks, monkeypatch):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(module, "ROW_BLOCK", blocks[1])
    rows = made_up(seed, 220, spread)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 6 == 0)
    want = expected(rows, lambda i: i % 6 == 0)
    assert len(want) > 50
    assert Counter(tuple(r) for r in found.collect()) == want


def test_scores_are_exact():
    rng = np.random.default_rng(4)
    for planes, width in ((1, 3), (9, 64), (20, 17)):
        values, anchors = rng.integers(0, 1 << planes, (50, width)), rng.integers(-(1 << 20), 1 << 20, (9, width))
        assert (scores(subset_sums(anchors), bit_planes(values, planes)) == values @ anchors.T).all()


def test_nothing_to_compare(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, F.lit(True)).collect() == []
    single = spark.createDataFrame([(1, 1, [0.5], "x", 1)], SCHEMA)
    assert hard_negatives(single, F.lit(True)).collect() == []
    assert hard_negatives(single, F.lit(False)).collect() == []


def test_huge_components_are_an_error(spark):
    with pytest.raises(ValueError, match="too large"):
        hard_negatives(spark.createDataFrame([(1, 1, [1e12], "x", 1)], SCHEMA), F.lit(True))
