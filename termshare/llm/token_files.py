"""Token ids of a corpus as flat binary files, and their reader.

Each shard has three files: ``.ids`` holds the ids end to end as unsigned
16-bit (or 32-bit, for larger vocabularies) little-endian integers, ``.ends``
the 64-bit position after each document's last id, and ``.docs`` the 64-bit
document ids, the smallest integer for null.  Shards are in ascending order of
document id, or in that of the table; the number of ids before a shard is the
running sum of the shards before it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termshare.llm.tables import file_system, stored
from termshare.llm.text import Texts, column_texts

END_ID = 2
NO_ID = -(1 << 63)
#: First bytes of the UTF-8 forms of white space beyond ASCII.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3, 32, *range(9, 14), *range(28, 32)]] = True


class PieceEncoder:
    """Encodes texts piece by piece and remembers recent pieces.

    A piece begins at a space before a visible character.  The byte-level
    pre-tokenizer splits there too, so the ids of a text are those of its
    pieces end to end, and a word that comes again needs no new encoding.
    """

    MOST = 1_300_000

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        added = self.tokenizer.get_added_tokens_decoder()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.width[number] = len(token.encode()) if number in added else len(token)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.start = np.zeros(1 << 16, np.int64)
        self.count = np.zeros(1 << 16, np.int64)
        self.pool = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _learn(self, texts: Texts, hashes: list[int], begin: np.ndarray, end: np.ndarray) -> None:
        """Encode new pieces: those that begin with a single space in one call,
        as their places in the ids follow from the tokens' lengths."""
        data = texts.data.tobytes()
        following = np.append(texts.data, 0)[np.minimum(begin + 1, end)]
        plain = (texts.data[begin] == 32) & (end - begin > 1) & ~_WIDE_SPACE[following]
        joined = b"".join(data[a:b] for a, b in zip(begin[plain], end[plain]))
        # The library's batch call leaves out the places in the text, which take it as long as the ids.
        ids = [np.array(self.tokenizer.encode_batch_fast([joined.decode()], add_special_tokens=False)[0].ids, np.uint32)]
        cuts = np.searchsorted(np.cumsum(self.width[ids[0]]), np.cumsum((end - begin)[plain]), "left") + 1
        counts = np.zeros(begin.size, np.int64)
        counts[plain] = np.diff(cuts, prepend=0)
        single = np.flatnonzero(~plain)
        for k, found in zip(single, self.tokenizer.encode_batch_fast([data[begin[k] : end[k]].decode() for k in single], add_special_tokens=False)):
            ids.append(np.array(found.ids, np.uint32))
            counts[k] = ids[-1].size
        order = np.concatenate((np.flatnonzero(plain), single))
        starts = np.empty(begin.size, np.int64)
        starts[order] = self.used + np.cumsum(counts[order]) - counts[order]
        new = np.concatenate(ids)
        size = len(self.places)
        if self.used + new.size > self.pool.size:
            self.pool = np.concatenate((self.pool[: self.used], np.zeros(self.used + 2 * new.size, np.uint32)))
        if size + begin.size > self.start.size:
            more = np.zeros(size + 2 * begin.size, np.int64)
            self.start, self.count = (np.concatenate((x[:size], more)) for x in (self.start, self.count))
        self.pool[self.used : self.used + new.size] = new
        self.start[size : size + begin.size], self.count[size : size + begin.size] = starts, counts
        self.used += new.size
        self.places.update(zip(hashes, range(size, size + begin.size)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's number of ids."""
        data = texts.data
        breaks = np.zeros(data.size, bool)
        breaks[:-1] = (data[:-1] == 32) & ~_WIDE_SPACE[data[1:]]
        first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        breaks[texts.offsets[1:-1][texts.offsets[1:-1] > 0] - 1] = False
        breaks[first] = True
        begin = np.flatnonzero(breaks)
        if not begin.size:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        end = np.append(begin[1:], data.size)
        distinct, index, inverse = np.unique(texts.hashes(begin, end), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.places) > self.MOST:
            self._forget()
        new = [k for k, key in enumerate(keys) if key not in self.places]
        if new:
            self._learn(texts, [keys[k] for k in new], begin[index[new]], end[index[new]])
        places = np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))[inverse]
        start, count = self.start[places], self.count[places]
        total = np.cumsum(count)
        ids = self.pool[np.arange(total[-1]) + np.repeat(start - total + count, count)]
        until = np.append(0, total)[np.searchsorted(begin, texts.offsets)]
        return ids, np.diff(until)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_file)


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        kind = np.dtype("<u2" if max(encoder.width.size - 1, end_id) < 1 << 16 else "<u4")
        files, base = file_system(folder)
        name, shard, rows, total = uuid.uuid4().hex, None, 0, 0
        for batch in batches:
            if batch.num_rows and shard is None:
                files.create_dir(base, recursive=True)
                ids_file, ends_file, docs_file = (files.open_output_stream(f"{base}/{name}.{x}") for x in ("ids", "ends", "docs"))
                shard = batch.column(2)[0].as_py()
            if batch.num_rows:
                docs_file.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            for _, texts in column_texts(batch.column(1)):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                ids_file.write(np.insert(ids, ends, end_id).astype(kind).tobytes())
                ends_file.write((total + ends + np.arange(1, ends.size + 1)).astype("<i8").tobytes())
                total += int(ids.size + ends.size)
                rows += ends.size
        if shard is not None:
            for file in (ids_file, ends_file, docs_file):
                file.close()
            columns = {"shard": [shard], "file": [name], "id_bytes": [kind.itemsize], "n_documents": [rows], "n_ids": [total]}
            yield pa.record_batch([pa.array(x) for x in columns.values()], names=list(columns))

    return run


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the file system allows it."""
    files, base = file_system(folder)
    path = f"{base}/{name}"
    if files.type_name == "local":
        return np.memmap(path, kind, "r")
    with files.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _mapped(folder, f"{row['file']}.ids", f"<u{row['id_bytes']}")
                ends, docs = (_mapped(folder, f"{row['file']}.{x}", "<i8") for x in ("ends", "docs"))
                for low in range(0, ends.size, 4096):
                    own = ends[low : low + 4096].astype(np.int64)
                    begin = np.concatenate((ends[low - 1 : low] if low else [0], own[:-1])).astype(np.int64)
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begin, own)]
                    ids_here = docs[low : low + 4096].astype(np.int64)
                    yield pa.record_batch(
                        [
                            pa.array(ids_here, mask=ids_here == NO_ID),
                            pa.array(begin + row["base"]),
                            pa.array(own - begin),
                            pa.array(np.array(sums, np.int64)),
                        ],
                        names=["id", "start", "n_tokens", "ids_crc32"],
                    )

    return run


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID, by_id: bool = True
) -> DataFrame:
    """Encode all texts into files in ``folder``, a path or URI that every
    executor reaches.

    Returns the table of shards (``file``, ``id_bytes``, ``n_documents``,
    ``n_ids`` and ``base``, the number of ids before it).  Every document ends
    with ``end_id``; a null text is empty.  Null ids come first, and rows that
    share an id are ordered by a hash of the text.  Without ``by_id`` the documents
    stay in the order in which they are read, so that a mix keeps its shards, and
    each partition becomes one shard.  A task that is run again
    writes new files; files that the table of shards doesn't name are
    leftovers of lost tasks.
    """
    order = [F.col("id").asc_nulls_first(), F.col("text_key").asc_nulls_first()]
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), F.xxhash64(text_column).alias("text_key"))
    if by_id:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = rows.select("id", "text", F.spark_partition_id().cast("long").alias("shard"))
    shards = stored(
        ranged.select("id", "text", "shard").mapInArrow(_writer(folder, tokenizer_file, end_id), "shard long, file string, id_bytes long, n_documents long, n_ids long"),
        "token-shards",
    )
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    return shards.withColumn("base", before).drop("shard")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """A row for each document in the files: ``id``, ``start`` (ids of all
    documents before it), ``n_tokens`` (with the end id) and ``ids_crc32`` (of
    the ids as little-endian 32-bit integers).  A task reads one shard."""
    spread = shards.select("file", "id_bytes", "base").repartition(max(1, shards.count()))
    return spread.mapInArrow(_reader(folder), "id long, start long, n_tokens long, ids_crc32 long")
