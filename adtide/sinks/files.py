"""Partitioned file outputs that a rerun replaces period by period.

Writes use Spark's dynamic partition overwrite: new files are staged first
and each partition folder the run produces is swapped in when the job
commits, so a failed run leaves the old output in place and other periods are
left alone.  A folder of the rerun period for which the run has no rows any
more is overwritten with an empty table afterwards (:func:`replacing`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def by_folder(df: DataFrame, cols: list, partitions: int | None = None) -> DataFrame:
    """Hash rows on their output folder so each folder is written by one task.

    Without this every task writes a file into every folder it holds rows
    for (tasks x folders small files), and a small result may be coalesced
    into one task that opens every folder in turn.  An explicit partition
    count keeps adaptive execution from collapsing the write.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def _files(spark: SparkSession, patterns: list[str]) -> set[str]:
    """Data files that match Hadoop glob patterns."""
    found = set()
    for pattern in patterns:
        path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        found |= {f.getPath().toString() for f in system.globStatus(path) or []}
    return {f for f in found if not f.rsplit("/", 1)[1].startswith(("_", "."))}


def _clear(spark: SparkSession, files: set[str], kind: str, schema: str | T.StructType) -> None:
    """Overwrite files with an empty table.

    Spark writes the empty table to the first folder; the files of the others
    get copies of it, which takes no Spark job.
    """
    fs, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    folders: dict[str, list[str]] = {}
    for file in sorted(files):
        folders.setdefault(file.rsplit("/", 1)[0], []).append(file)
    ending = lambda file: file.rsplit(".", 1)[-1]  # compressed text is told by it
    empty: dict[str, str] = {}
    for folder, held in folders.items():
        if not {ending(f) for f in held} <= empty.keys():
            spark.createDataFrame([], schema).write.mode("overwrite").format(kind).save(folder)
            empty |= {ending(f): f for f in _files(spark, [f"{folder}/*"])}
            continue
        for file in held:
            source, target = fs.Path(empty[ending(file)]), fs.Path(file)
            system = target.getFileSystem(conf)
            fs.FileUtil.copy(system, source, system, target, False, True, conf)


@contextmanager
def replacing(spark: SparkSession, folders: list[str], kind: str, schema: str | T.StructType) -> Iterator[None]:
    """Let the writes inside replace all output below ``folders`` (glob patterns).

    Dynamic overwrite replaces a folder's files as a whole, so one that still
    holds a file from before the writes got no rows: it is overwritten with
    an empty table.  If the writes fail nothing is cleared.
    """
    patterns = [f"{f}/*" for f in folders]
    before = _files(spark, patterns)
    yield
    if before:
        _clear(spark, before & _files(spark, patterns), kind, schema)


ROWS_PER_FILE = 2_000_000


def spread_by_folder(df: DataFrame, cols: list[str], rows_per_file: int = ROWS_PER_FILE,
                     max_files: int | None = None, few_folders: bool = False) -> DataFrame:
    """Shuffle rows so each output folder gets ``ceil(rows / rows_per_file)`` files.

    Rows of a folder are hashed into that many buckets (at most
    ``max_files``) and shuffled on (folder, bucket): a small folder is one
    file written by one task, and a folder holding a third of the data is
    written by many tasks in parallel.  The per-folder counts are one row
    per output folder; ``few_folders`` says that number is bounded by the
    caller's parameters (an hour range), which allows broadcasting them.
    ``df`` is read twice (counts, then rows): persist it first when it is
    expensive to compute.
    """
    files = F.ceil(F.col("_rows") / F.lit(rows_per_file))
    if max_files:
        files = F.least(files, F.lit(max_files))
    sizes = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias("_k" + c) for c in cols], files.cast("long").alias("_files"))
    cond = [F.col(c).eqNullSafe(F.col("_k" + c)) for c in cols]
    joined = df.join(F.broadcast(sizes) if few_folders else sizes, cond)
    joined = joined.select(*df.columns, "_files")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_files"))
    spread = by_folder(joined.withColumn("_bucket", bucket),
                       [*(F.col(c) for c in cols), F.col("_bucket")])
    return spread.select(*df.columns)


def write_hour_lines(lines: DataFrame, root: str, max_files_per_hour: int | None = None,
                     partition_cols: tuple[str, ...] = ("pday", "phour"),
                     rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``value`` lines as text under ``<root>/pday=/phour=``.

    Each hour gets ``ceil(rows / rows_per_file)`` files, at most
    ``max_files_per_hour``, written in parallel (unlike ``coalesce``, which
    would also shrink the upstream join).  The hours of one run are a
    bounded set, so their row counts are broadcast.  The lines are kept while
    they are counted and written.
    """
    cols = list(partition_cols)
    lines = lines.select("value", *cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df = spread_by_folder(lines, cols, rows_per_file, max_files_per_hour, few_folders=True)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .option("lineSep", "\n").partitionBy(*cols).text(root))
    finally:
        lines.unpersist()


def write_orc_days(rows: DataFrame, root: str, partition_by: str = "client_id",
                   rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write rows as ORC under ``<root>/pday=/<partition_by>=``.

    A (day, value) folder holding a large share of the rows is split over
    several files and tasks.
    """
    # Rollup rows are an aggregation: keep them rather than compute twice.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df = spread_by_folder(rows, ["pday", partition_by], rows_per_file)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("pday", partition_by).orc(root))
    finally:
        rows.unpersist()


def write_sorted_days(rows: DataFrame, root: str, sort_by: str) -> None:
    """Write rows as ORC under ``<root>/pday=``, those of near ``sort_by`` values side by side.

    The number of files follows the amount of data, not the number of values,
    and readers of one value skip the others by the files' statistics.  The
    hash lets a frequent value take several files and tasks.
    """
    # Ranges are found in a pass of its own: keep the rows rather than compute them twice.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (rows.repartitionByRange("pday", sort_by, F.xxhash64(*rows.columns)).sortWithinPartitions("pday", sort_by)
             .write.partitionBy("pday").orc(root))
    finally:
        rows.unpersist()


def read_orc_days(spark: SparkSession, root: str, schema: T.StructType,
                  columns: tuple[str, ...]) -> DataFrame:
    """Read a day-partitioned ORC store back with the given column types.

    An explicit schema keeps ``pday`` a string and ids ``bigint`` instead of
    letting partition inference guess.
    """
    return spark.read.schema(schema).orc(root).select(*columns)
