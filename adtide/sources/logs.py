"""Hour-partitioned log lines.

A log is a folder tree ``<root>/pday=yyyyMMdd/phour=HH/<file>`` of text
files, one record per line.  Every reader returns the same frame:
``value, pday, phour, file_name`` (all strings), so the jobs work the same
on raw text and on lines already loaded into a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.globs import glob_match
from adtide.functions.hours import hours_predicate, ptime_range

# File name patterns of the two logs the enrichment job takes.
EVENT_FILES = "vcvr*.lzo"
BID_FILES = "impression_bid*.lzo"

LINE_SCHEMA = "value string, pday string, phour string"
LOG_SCHEMA = "value string, pday string, phour string, file_name string"

# Hadoop codec list that lets the text reader inflate ``.lzo`` files with
# the LZO codec that ships with Spark; without it the raw bytes come back.
LZO_CODECS = ("org.apache.hadoop.io.compress.DefaultCodec,"
              "org.apache.hadoop.io.compress.GzipCodec,"
              "io.airlift.compress.lzo.LzopCodec")


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Log lines kept as a columnar table with the four log columns."""
    return spark.read.parquet(path).select("value", "pday", "phour", "file_name")


def read_text_log(spark: SparkSession, root: str, first: str, last: str | None = None,
                  pattern: str | None = None, codecs: str | None = LZO_CODECS) -> DataFrame:
    """Read the text files of hours ``first..last`` below ``root``.

    Only the listed hour folders are visited (a brace glob with
    ``basePath``), so a root with years of history is not listed.  An
    absent hour adds no rows; when none of the hours exists the result is
    empty.  ``pattern`` filters file names while listing.  Partition values
    stay strings (``phour=09`` is not read as 9).
    """
    hours = ptime_range(first, last or first)
    alternatives = ",".join(f"pday={h[:8]}/phour={h[8:]}" for h in hours)
    reader = (spark.read.format("text").schema(LINE_SCHEMA)
              .option("basePath", root).option("lineSep", "\n"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if codecs:
        reader = reader.option("io.compression.codecs", codecs)
    try:
        df = reader.load(f"{root.rstrip('/')}/{{{alternatives}}}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise
    return df.select("value", "pday", "phour",
                     F.col("_metadata.file_name").alias("file_name"))


def take_files(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of files whose whole name matches the glob ``pattern``."""
    return lines.where(glob_match("file_name", pattern))


def scan_hours(lines: DataFrame, first: str, last: str | None = None,
               pattern: str | None = None) -> DataFrame:
    """Lines of hours ``first..last`` (and files matching ``pattern``)."""
    out = lines.where(hours_predicate(first, last or first))
    if pattern:
        out = take_files(out, pattern)
    return out


def scan_hour_log(lines: DataFrame, ptime: str, pattern: str = EVENT_FILES) -> DataFrame:
    """One hour's lines of the files that match ``pattern``."""
    return scan_hours(lines, ptime, ptime, pattern).select("value", "pday", "phour")


def scan_text_partition(lines: DataFrame, ptime: str) -> DataFrame:
    """Every line of one hour, whatever file held it."""
    return scan_hours(lines, ptime, ptime).select("value", "pday", "phour")


def read_written_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read back lines written by ``sinks.files.write_hour_lines``.

    Only ``\\n`` ends a line, so a value ending in ``\\r`` keeps it.
    """
    return read_partitioned_text(spark, root, LINE_SCHEMA)


def read_partitioned_text(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Text lines plus their partition columns; empty when nothing was written.

    The partition columns are the fields of ``schema`` after ``value``.
    """
    depth = len([f for f in schema.split(",") if f.strip()]) - 1
    pattern = root.rstrip("/") + "/" + "/".join(["*"] * depth)
    try:
        return (spark.read.format("text").schema(schema).option("basePath", root)
                .option("lineSep", "\n").load(pattern))
    except AnalysisException as exc:
        # A run that produced no rows leaves no partition folders.
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
