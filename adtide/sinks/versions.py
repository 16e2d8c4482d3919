"""A table of days that keeps every version of itself.

A run writes its days into a folder of its own, ``data/run=<id>/pday=<day>/``,
where no reader looks.  A version is one small file that names the folder of
each of its days.  That file takes its final name in one step once the data
are complete, so readers see the old version or the new one, never a mixture,
and a run that stops earlier changes nothing for them.  Versions share the
folders of days that did not change.  Of two runs that end at the same time,
the second finds its version number taken and fails.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.sinks.files import write_sorted_days

VERSION_SCHEMA = "day string, run string"


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def version_table(spark: SparkSession, root: str) -> DataFrame:
    """``version, day, run`` for every day of every version (``day`` as its folder is named)."""
    number = F.regexp_extract("_metadata.file_name", r"^(\d+)", 1).cast("int")
    try:
        return spark.read.schema(VERSION_SCHEMA).json(f"{root}/versions").select(number.alias("version"), "day", "run")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], "version int, " + VERSION_SCHEMA)
        raise


def version_days(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, dict[str, str]]:
    """The number and ``{day: run}`` of a version, by default the current one; -1 before the first."""
    files = _path(spark, f"{root}/versions")
    system = files.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in system.listStatus(files)] if system.exists(files) else []
    numbers = {int(n.split(".")[0]) for n in names if n[0].isdigit()}
    if version is None:
        version = max(numbers, default=-1)
        if version < 0:
            return -1, {}
    if version not in numbers:
        raise ValueError(f"no version {version} in {root}")
    lines = spark.read.schema(VERSION_SCHEMA).json(f"{root}/versions/{version:08d}.json")
    return version, {r.day: r.run for r in lines.where("day IS NOT NULL").collect()}


def _switch(spark: SparkSession, root: str, version: int, days: dict[str, str]) -> None:
    """Make ``days`` the content of ``version``; fails if that version exists."""
    text = "\n".join(f'{{"day": "{d}", "run": "{r}"}}' for d, r in sorted(days.items())) or "{}"
    draft = _path(spark, f"{root}/versions/.{uuid.uuid4().hex}")
    final = _path(spark, f"{root}/versions/{version:08d}.json")
    hadoop = spark._jsc.hadoopConfiguration()
    stream = draft.getFileSystem(hadoop).create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    # Unlike FileSystem.rename, this never replaces a file that is there.
    fs = spark._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
    fs.FileContext.getFileContext(final.toUri(), hadoop).rename(draft, final, no_options)


def add_version(rows: DataFrame, root: str, days: list[str] | None = None, partition_by: str = "client_id") -> int:
    """Store ``rows`` as the new content of their days; all other days stay.  Returns the new version.

    ``days`` also lists days that were computed but may have no rows: these
    are empty in the new version.  Within a day, rows with near values of ``partition_by`` share files.
    """
    spark = rows.sparkSession
    version, kept = version_days(spark, root)
    run = uuid.uuid4().hex
    write_sorted_days(rows, f"{root}/data/run={run}", partition_by)
    folders = _path(spark, f"{root}/data/run={run}/pday=*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders) or []
    for day in days or []:
        kept.pop(f"pday={day}", None)
    _switch(spark, root, version + 1, kept | {f.getPath().getName(): run for f in found})
    return version + 1


def restore_version(spark: SparkSession, root: str, version: int) -> int:
    """Return to an earlier version: its content becomes the newest version, whose number is returned."""
    _, days = version_days(spark, root, version)
    current, _ = version_days(spark, root)
    _switch(spark, root, current + 1, days)
    return current + 1


def read_version(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """Rows of one version, by default the current one."""
    _, days = version_days(spark, root, version)
    folders = [f"{root}/data/run={run}/{day}" for day, run in days.items()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/data").orc(folders).select(*schema.names)


def read_all_runs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every run with ``run``, to be joined with :func:`version_table` by run and day."""
    return spark.read.schema(T.StructType([*schema, T.StructField("run", T.StringType())])).orc(f"{root}/data")
