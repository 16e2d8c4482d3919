"""Streaming readers over tables and hour-partitioned text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.sources.logs import LINE_SCHEMA, LZO_CODECS


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, a file or a folder of files, as it grows.

    A stream's path must be a folder; the pattern that fits one name only
    makes Spark take a single file too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_text_log(spark: SparkSession, root: str, pattern: str | None = None,
                    codecs: str | None = LZO_CODECS) -> DataFrame:
    """Stream new text files below ``<root>/pday=/phour=`` as log lines."""
    reader = spark.readStream.format("text").schema(LINE_SCHEMA).option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if codecs:
        reader = reader.option("io.compression.codecs", codecs)
    return reader.load(root).withColumn("file_name", F.col("_metadata.file_name"))


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
