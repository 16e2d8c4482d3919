"""Group report rows by their keys, sum the measures, merge tag names.

The sums and the tag merge run in one aggregation, so the report is
shuffled once.  Each row's valid tag names are exploded with their
position; measures are summed only at position 0 (or for rows without
names), and the names go into a set.  The per-group buffer is therefore
the group's distinct names, and both the sums and the sets are combined
map-side before the shuffle, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.functions.tags import join_names, row_tag_names

# The nine grouping keys, the six summed measures and the tag column of
# the report table, and the column order of the rollup output.
REPORT_KEYS = ("partner_id", "pday", "phour", "pyid", "client_id", "campaign_division_id",
               "sub_campaign_division_id", "exe_campaign_division_id", "sub_platform")
MEASURES = ("total_cost", "unbid", "bid", "imp", "click", "reach")
TAGS = "pytags"
ROLLUP_COLUMNS = ("partner_id", "total_cost", "unbid", "bid", "imp", "click", "reach",
                  "pday", "phour", "pyid", "pytags", "client_id", "campaign_division_id",
                  "sub_campaign_division_id", "exe_campaign_division_id", "sub_platform")


def sum_measures(report: DataFrame, keys=REPORT_KEYS, measures=MEASURES) -> DataFrame:
    """One row per key combination (NULL is a value) with each measure's sum.

    A sum over only NULLs is NULL; repeated rows count each time.
    """
    return report.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def merge_tag_names(report: DataFrame, keys=REPORT_KEYS, tags: str = TAGS) -> DataFrame:
    """One row per key combination with its merged tag names (``''`` if none)."""
    return rollup(report, keys, (), tags).select(*keys, tags)


def rollup(report: DataFrame, keys=REPORT_KEYS, measures=MEASURES, tags: str = TAGS) -> DataFrame:
    """Sums of ``measures`` and merged names of ``tags`` per key combination.

    Output columns: the keys, the measures, then ``tags``.
    """
    names = F.posexplode_outer(row_tag_names(tags)).alias("_pos", "_name")
    exploded = report.select(*keys, *measures, names)
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    sums = [F.sum(F.when(first, F.col(m))).alias(m) for m in measures]
    merged = join_names(F.collect_set("_name")).alias(tags)
    return exploded.groupBy(*keys).agg(*sums, merged)


def daily_rollup_rows(report: DataFrame) -> DataFrame:
    """The report rollup in the output column order."""
    return rollup(report).select(*ROLLUP_COLUMNS)
