"""Ids and decoded texts against the tokenizers library, on texts made up here."""

from __future__ import annotations

import os
import random

import pytest

from termshare.llm import word_pieces
from termshare.llm.word_pieces import WordPieces, decode_ids, encode_texts

SIGNS = list("abcdeéÉ'sßΣσ 日本<|>xá̧\n\t1२½_-—\xad\xa0İᾳ\x85\x1c") + ["<|endoftext|>", "'re", "the ", "🙂", "ﬁ"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    made = ["".join(rng.choices(SIGNS, k=rng.randrange(120))) for _ in range(400)]
    return [None, "", " \n ", "\xa0", "same text", "same text", "x" * 3000, "in the" * 900, "ΣΑΣ ΟΔΟΣ", *made]


@pytest.mark.parametrize("short, piece", [(64, 1 << 20), (3, 50)])
def test_ids_and_texts_equal_the_library(spark, vocabulary, library, texts, short, piece, monkeypatch):
    monkeypatch.setattr(word_pieces, "SHORT_WORD", short)
    monkeypatch.setattr(word_pieces, "PIECE_BYTES", piece)
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "ids long, text string, row string, `a.b` string").repartition(3)
    found = {r["row"]["ids"]: r for r in decode_ids(encode_texts(documents, vocabulary), vocabulary).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert found[k]["ids"] == expected
        assert found[k]["text"] == library.decode(expected, skip_special_tokens=False)
        assert found[k]["row"].asDict() == {"ids": k, "text": text, "row": "x", "a.b": "y"}


@pytest.mark.parametrize("short", [1, 10_000])
def test_long_and_short_words_merge_alike(vocabulary, library, short, monkeypatch):
    monkeypatch.setattr(word_pieces, "SHORT_WORD", short)
    rng = random.Random(8)
    words = ["".join(rng.choices("aehinrst", k=rng.randrange(1, 90))) for _ in range(500)]
    ids, counts = WordPieces(vocabulary).merge(words)
    assert ids.tolist() == library.encode(" ".join(words), add_special_tokens=False).ids
    assert counts.tolist() == [len(library.encode(w, add_special_tokens=False).ids) for w in words]


def test_words_are_learnt_again_when_the_memory_is_full(vocabulary, library, monkeypatch):
    import pyarrow as pa

    from termshare.llm.text import column_texts

    monkeypatch.setattr(word_pieces, "REMEMBERED", 3)
    known = WordPieces(vocabulary)
    for text in ("one two three four five", "five four", "two <|endoftext|> six"):
        for _, part in column_texts(pa.array([text])):
            assert known.encode(part)[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_missing_rows_and_ids(spark, vocabulary):
    empty = encode_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary)
    assert decode_ids(empty, vocabulary).collect() == []
    encoded = spark.sql("select struct(1 as k) as row, cast(null as array<int>) as ids union all select struct(2), cast(array() as array<int>)")
    assert {r["row"]["k"]: r["text"] for r in decode_ids(encoded, vocabulary).collect()} == {1: None, 2: ""}


def test_other_vocabularies_are_refused(vocabulary):
    with pytest.raises(ValueError, match="white space"):
        WordPieces(os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json"))
