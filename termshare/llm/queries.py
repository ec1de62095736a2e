"""Each operator over its whole table: functions of a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termshare.llm.decontamination import contaminated
from termshare.llm.mixing import mix_sources
from termshare.llm.near_duplicates import near_duplicates
from termshare.llm.quality_rules import judge_quality
from termshare.llm.repeated_text import without_repeated_text
from termshare.llm.site_lines import without_site_lines
from termshare.llm.site_quality import site_quality
from termshare.llm.token_files import read_token_files, write_token_files
from termshare.llm.warc import read_archives, write_archives
from termshare.llm.word_pieces import decode_ids, encode_texts
from termshare.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    folder = new_work_dir(spark, "archives")
    return read_archives(write_archives(_table(spark, data_dir, "pages"), folder), folder)


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without 400-byte strings that repeat."""
    return without_repeated_text(_table(spark, data_dir, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    found = contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.groupBy(F.col("id").alias("doc_id"), F.col("item").alias("item_id")).agg(F.max("score").alias("score"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies at a similarity of 0.85 over five-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and keep-or-drop verdict of each document."""
    return judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def site_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document given its text, its source and the source's
    part in its language."""
    found = site_quality(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), F.col("source"), F.col("lang"), ["doc_id"]
    )
    return found.select("row.doc_id", "own", "path_rate", "posterior", "kept")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and list what the files hold."""
    folder = new_work_dir(spark, "token-files")
    shards = write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(shards, folder).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of them."""
    found = without_site_lines(_table(spark, data_dir, "documents"), F.col("source"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.col("kept_text").alias("text"))


def word_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's word-piece ids and of the text they decode to."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    texts = decode_ids(encode_texts(_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"]), vocabulary)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return texts.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
