"""From raw documents to token files, in five stages.

Each stage takes (spark, documents, data_dir) and returns a table that is
written and read again before the next one.  All but the last return the
columns of ``documents``.

A null or empty text is judged like any other: it is nobody's copy, holds no
benchmark passage, and adds no words to the mix.  Repeated rows count as copies, so one
of them stays.  A null source is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termshare.llm.decontamination import without_contaminated
from termshare.llm.mixing import mixed_documents
from termshare.llm.near_duplicates import without_near_duplicates
from termshare.llm.queries import tokenizer_file
from termshare.llm.site_quality import site_quality
from termshare.llm.tables import stored
from termshare.llm.token_files import read_token_files, write_token_files
from termshare.session import new_work_dir


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    judged = site_quality(documents, labels, F.col("source"), F.col("lang"), documents.columns)
    return judged.where("kept").select("row.*")


def keep_one_copy(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(documents)


def keep_clean(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return without_contaminated(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks for."""
    return mixed_documents(documents)


def write_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Write token files in the order of the mix; returns each document's place in them."""
    folder = new_work_dir(spark, "token-files")
    shards = write_token_files(documents, folder, tokenizer_file("byte_bpe_50k.json"), by_id=False)
    return read_token_files(shards, folder).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_clean),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), name)
    return documents
