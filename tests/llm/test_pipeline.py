"""The whole pipeline on the smallest sample tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from termshare.llm.tables import stored
from tests.conftest import data_root


@pytest.fixture(scope="module")
def stages(spark):
    """The tables after each stage."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    data_dir = os.path.join(data_root(), "sf0.001")
    found = {"start": spark.read.parquet(f"{data_dir}/documents.parquet")}
    documents = found["start"]
    for name, stage in corpus_pipeline.STAGES:
        documents = found[name] = stored(stage(spark, documents, data_dir), name)
    return found


def test_stages_keep_the_columns_and_only_drop_or_repeat_rows(stages):
    tables = list(stages.values())
    for before, after in zip(tables[:-1], tables[1:-1]):
        assert after.columns == before.columns
        assert after.count() > 0 and not after.exceptAll(before.unionAll(before).unionAll(before)).count()


def test_token_files_keep_the_order_of_the_mix(stages):
    mixed = [r.doc_id for r in stages["mixing"].select("doc_id").collect()]
    placed = [r.doc_id for r in sorted(stages["token_files"].collect(), key=lambda r: r.start)]
    assert placed == mixed and placed != sorted(placed)
    twice = {i for i, n in Counter(placed).items() if n > 1}
    beside = sum(a == b for a, b in zip(placed, placed[1:]))
    assert twice and beside < len(twice) / 4
