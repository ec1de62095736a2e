"""Token ids of texts under a BPE vocabulary with word ends, and the way back.

The vocabulary file is a ``tokenizer.json`` whose pre-tokenizer drops white
space, so every word between ASCII blanks has ids of its own.  A task encodes
each distinct word once and remembers it.

Short words are merged in two arrays without gaps: the parts of each word, and
the rank of each part with the one after it.  In every round each word looks
for its least rank, deletes the boundary that it names, and renews the two ranks
beside it.  Many words go through the rounds side by side.  Words of over
``SHORT_WORD`` letters keep their pairs in a heap instead, so a text without
blanks costs no square of its length.

A null text counts as empty and has no ids.  Texts of any length are encoded
whole, in pieces that end at a blank.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from termshare.llm.text import SPACE, Texts, column_texts

#: Words of more letters than this are merged with a heap.
SHORT_WORD = 64
#: Bytes of a text that are encoded at once.
PIECE_BYTES = 1 << 19
#: Distinct words whose ids a task remembers.
REMEMBERED = 250_000
IDS = StructField("ids", ArrayType(IntegerType()))


class WordPieces:
    """One vocabulary: its merges, its tokens and the words encoded so far."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            parts = json.load(file)
        model, added = parts["model"], parts["added_tokens"]
        library = Tokenizer.from_file(tokenizer_file)
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        if model["type"] != "BPE" or parts["decoder"] or [x for x, _ in self.split("a  b ")] != ["a", "b"]:
            raise ValueError(f"{tokenizer_file} is no BPE vocabulary that drops white space and joins tokens with a space")
        if any(x["normalized"] or x["single_word"] or x["lstrip"] or x["rstrip"] or regex.search(r"^$|\s", x["content"]) for x in added):
            raise ValueError(f"{tokenizer_file} has added tokens that don't match as they are written")

        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.added = {x["content"]: x["id"] for x in added}
        longest_first = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)"
        self.special, self.unusual = regex.compile(f"({longest_first})"), regex.compile(rf"\s|{longest_first}")

        letters = [x for x in vocabulary if len(x) == 1 and x + end in vocabulary]
        #: Ids of single letters by code point, inside a word and at its end.
        self.letter, self.last_letter = np.full((2, max(map(ord, letters)) + 1), -1)
        for x in letters:
            self.letter[ord(x)], self.last_letter[ord(x)] = vocabulary[x], vocabulary[x + end]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        #: The rank of a merge is its place in the file; its last entry stands for none.
        self.merged = np.array([*(vocabulary[a + b] for a, b in pairs), -1])
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ends, self.pool = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids, or the number of merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), self.keys.size - 1)
        return np.where(self.keys[at] == keys, self.rank_of_key[at], self.merged.size - 1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words end to end, and how many each has.  The merge of
        least rank comes first, and of equal ones the leftmost."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids, ends = self.letter[letters], np.cumsum(sizes)
        ids[ends - 1] = self.last_letter[letters[ends - 1]]
        word = np.repeat(np.arange(sizes.size), sizes)
        done = []
        for k in np.flatnonzero(sizes > SHORT_WORD):
            found = self._merge_long(ids[ends[k] - sizes[k] : ends[k]].tolist())
            done.append((np.full(len(found), k), np.array(found)))
        short = (sizes <= SHORT_WORD)[word]
        word, ids = word[short], ids[short]

        none = self.merged.size - 1
        last = np.diff(word, append=-1) != 0
        ranks = np.where(last, none, self.ranks(ids, np.roll(ids, -1)))
        while ids.size:
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(ranks << 32 | np.arange(ids.size), first)
            merging = least >> 32 < none
            keep = np.repeat(merging, np.diff(first, append=ids.size))
            done.append((word[~keep], ids[~keep]))
            at = least[merging] & 0xFFFFFFFF
            ids[at] = self.merged[ranks[at]]
            keep[at + 1] = False
            word, ids, at = word[keep], ids[keep], (np.cumsum(keep) - 1)[at]
            ranks = ranks[keep]
            if ids.size:
                for left in (at[at > 0] - 1, at):
                    right = np.minimum(left + 1, ids.size - 1)
                    inside = (word[left] == word[right]) & (left < right)
                    ranks[left] = np.where(inside, self.ranks(ids[left], ids[right]), none)
        word, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=sizes.size)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for a word of any length: a heap of pairs, and the
        neighbours of each part.  A pair that has changed since is skipped."""
        none, size = self.merged.size - 1, len(ids)
        after, before = [*range(1, size), -1], list(range(-1, size - 1))
        ranks = [*self.ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist(), none]
        heap = [(rank, k) for k, rank in enumerate(ranks) if rank < none]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            if ranks[at] != rank:
                continue
            right = after[at]
            ids[at], ids[right], ranks[right] = int(self.merged[rank]), -1, none
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    ranks[left] = none if after[left] < 0 else int(self.ranks(np.array([ids[left]]), np.array([ids[after[left]]]))[0])
                    if ranks[left] < none:
                        heappush(heap, (ranks[left], left))
        return [x for x in ids if x >= 0]

    def _unusual_word(self, word: str) -> np.ndarray:
        """Ids of a word that holds added tokens or blanks beyond ASCII."""
        found = [np.zeros(0, np.int32)]
        for k, piece in enumerate(self.special.split(word)):
            if k % 2:
                found.append(np.array([self.added[piece]], np.int32))
            elif parts := [x for x, _ in self.split(self.normalize(piece))]:
                found.append(self.merge(parts)[0])
        return np.concatenate(found)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the pool, in their order."""
        usual = np.array([not self.unusual.search(x) for x in words])
        joined = self.normalize(" ".join(x for x, plain in zip(words, usual) if plain))
        blanks = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), "<u4") == 32)
        if blanks.size != max(0, np.count_nonzero(usual) - 1):
            raise ValueError("the normalizer adds or drops blanks")
        found, count = [], np.zeros(len(words), np.int64)
        if parts := self.split(joined):
            ids, sizes = self.merge([x for x, _ in parts])
            owner = np.searchsorted(blanks, np.fromiter((a for _, (a, _) in parts), np.int64, len(parts)))
            count[usual] = np.bincount(owner, sizes, minlength=np.count_nonzero(usual)).astype(np.int64)
            found.append((np.repeat(np.arange(len(words)), count), ids))
        for k in np.flatnonzero(~usual):
            ids = self._unusual_word(words[k])
            count[k] = ids.size
            found.append((np.full(ids.size, k), ids))
        if found:
            word, ids = (np.concatenate(x) for x in zip(*found))
            self.pool = np.concatenate((self.pool, ids[np.argsort(word, kind="stable")]))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(count)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        begin, end, first = texts.words
        if not begin.size:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        keys, index, inverse = np.unique(texts.word_hashes, return_index=True, return_inverse=True)
        if len(self.places) > REMEMBERED:
            self._forget()
        new = [(key, k) for key, k in zip(keys.tolist(), index.tolist()) if key not in self.places]
        if new:
            self._learn([texts.data[begin[k] : end[k]].tobytes().decode("utf-8", "replace") for _, k in new])
            self.places.update(zip((key for key, _ in new), range(len(self.places), len(self.places) + len(new))))
        places = np.fromiter((self.places[key] for key in keys.tolist()), np.int64, keys.size)[inverse]
        start = self.ends[places]
        count = self.ends[places + 1] - start
        total = np.cumsum(count)
        ids = self.pool[np.arange(total[-1]) + np.repeat(start - total + count, count)]
        return ids, np.diff(np.append(0, total)[first])


@lru_cache(maxsize=1)
def _vocabulary(tokenizer_file: str) -> WordPieces:
    return WordPieces(tokenizer_file)


@lru_cache(maxsize=1)
def _tokens(tokenizer_file: str) -> pa.Array:
    """The text of each id."""
    with open(tokenizer_file, encoding="utf-8") as file:
        parts = json.load(file)
    names = {number: token for token, number in parts["model"]["vocab"].items()} | {x["id"]: x["content"] for x in parts["added_tokens"]}
    return pa.array([names.get(k) for k in range(max(names) + 1)], pa.string())


def _pieces(texts: Texts) -> Iterator[Texts]:
    """A single long text in pieces that end before a blank; else all texts."""
    size = texts.data.size
    if len(texts) > 1 or size <= PIECE_BYTES:
        yield texts
        return
    blanks, at = np.flatnonzero(SPACE[texts.data]), 0
    while at < size:
        k = np.searchsorted(blanks, at + PIECE_BYTES)
        to = int(blanks[k]) if k < blanks.size else size
        yield Texts(texts.data[at:to], np.array([0, to - at]))
        at = to


def encode_texts(documents: DataFrame, tokenizer_file: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ids of each text: ``row``, a struct of the columns ``keep`` (default:
    all), and ``ids``.  Rows that repeat are each encoded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(tokenizer_file)
        for batch in batches:
            for at, texts in column_texts(batch.column(1), size=PIECE_BYTES):
                parts = [vocabulary.encode(x) for x in _pieces(texts)]
                ids = np.concatenate([x for x, _ in parts])
                counts = parts[0][1] if len(texts) > 1 else np.array([ids.size])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), lists], names=["row", "ids"])

    columns = documents.columns if keep is None else keep
    rows = documents.select(F.struct(*[F.col(f"`{x}`") for x in columns]).alias("row"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["row"], IDS]))


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text``, the tokens of ``ids`` joined with spaces, to the columns
    ``row`` and ``ids``.  No ids give an empty text, null gives null; an id that
    the vocabulary lacks is an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer_file)
        for batch in batches:
            lists = batch.column(1)
            ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0)).to_numpy()
            at = 0
            while at < len(lists):  # few enough ids at once for the joined text
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PIECE_BYTES, "right")))
                part = lists.slice(at, to - at)
                names = pc.take(tokens, part.flatten())
                if names.null_count:
                    raise ValueError("the vocabulary lacks an id")
                lengths = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
                named = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), names)
                text = pc.if_else(part.is_valid(), pc.binary_join(named, " "), None)
                yield pa.record_batch([batch.column(0).slice(at, to - at), part, text], names=["row", "ids", "text"])
                at = to

    return encoded.select("row", "ids").mapInArrow(run, StructType([encoded.schema["row"], IDS, StructField("text", StringType())]))
