"""Turn a table of raw documents into token sequences for training.

Each stage takes all documents that the stage before it kept.  Its result is
written as Parquet and read again, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import decontaminate, mixing, quality, sequences, shingle_join
from adtide.llm.common import documents
from adtide.session import written


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose measures are usual for their language and source."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return shingle_join.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited ones included."""
    return decontaminate.without_items(docs, decontaminate.benchmark(spark, tables_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents by source weight; one that the mix takes twice has two rows."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences on disk, and where each document lies in them.

    Documents stay in the order of the mix, which is that of the files and rows they are read from, so
    their texts are not shuffled again.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    return sequences.store_and_read(docs, stored=(file, F.col("_metadata.row_index")))


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("token sequences", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
