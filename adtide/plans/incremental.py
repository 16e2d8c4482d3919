"""Fold report rows into the rollup one hour at a time.

The state is a table of partial rollups (key columns, measure sums and
the set of names) stored by ``pday``/``phour``.  Because both are grouping
keys, an hour's rows can only touch state rows of that hour, so each step
reads just that partition of the state, merges the new rows into it and
rewrites it.  Every step is durable: an interrupted fold resumes from the
state already written, and the merge is associative and commutative, so
hour order never changes the final state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.hours import ptime_of
from adtide.functions.tags import join_names, row_tag_names
from adtide.operators import rollup as ru
from adtide.plans import tables as tb
from adtide.session import new_run_dir

STATE_SCHEMA = ("partner_id bigint, pyid string, client_id bigint, campaign_division_id bigint, "
                "sub_campaign_division_id bigint, exe_campaign_division_id bigint, "
                "sub_platform string, total_cost decimal(28,2), unbid bigint, bid bigint, "
                "imp bigint, click bigint, reach bigint, names array<string>, "
                "pday string, phour string")


def partial_rollup(rows: DataFrame) -> DataFrame:
    """Sums and distinct names per key combination, names kept as an array."""
    exploded = rows.select(*ru.REPORT_KEYS, *ru.MEASURES,
                           F.posexplode_outer(row_tag_names("pytags")).alias("_pos", "_name"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return exploded.groupBy(*ru.REPORT_KEYS).agg(
        *[F.sum(F.when(first, F.col(m))).cast("decimal(28,2)" if m == "total_cost" else "bigint")
          .alias(m) for m in ru.MEASURES],
        F.collect_set("_name").alias("names"))


def merge_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two partial rollups: sums add (NULL only if both NULL), names unite."""
    both = a.select(*ru.REPORT_KEYS, *ru.MEASURES, "names").unionByName(
        b.select(*ru.REPORT_KEYS, *ru.MEASURES, "names"))
    return both.groupBy(*ru.REPORT_KEYS).agg(
        *[F.sum(m).cast("decimal(28,2)" if m == "total_cost" else "bigint").alias(m)
          for m in ru.MEASURES],
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"))


def state_hours(spark: SparkSession, state_root: str) -> set[str]:
    """Hours that already have state (one row per hour: small)."""
    rows = read_state(spark, state_root).select("pday", "phour").distinct().collect()
    return {r[0] + r[1] for r in rows}


def fold_hour(spark: SparkSession, report: DataFrame, state_root: str, ptime: str,
              has_state: bool = True) -> None:
    """Merge one hour of report rows into the state table.

    ``has_state=False`` says the hour has no state yet, which skips reading
    and re-materialising it.
    """
    day, hour = ptime[:8], ptime[8:]
    rows = report.where((F.col("pday") == day) & (F.col("phour") == hour))
    merged = partial_rollup(rows)
    if has_state:
        state = read_state(spark, state_root).where(
            (F.col("pday") == day) & (F.col("phour") == hour))
        # The state partition being replaced is also read: materialise first.
        merged = merge_partials(state, merged).checkpoint()
    # A step fills exactly one hour folder; the aggregation's partitions,
    # coalesced by adaptive execution, already size its files.
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pday", "phour").parquet(state_root))


def read_state(spark: SparkSession, state_root: str) -> DataFrame:
    try:
        return spark.read.schema(STATE_SCHEMA).parquet(state_root)
    except AnalysisException as exc:  # no hour folded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], STATE_SCHEMA)
        raise


def state_rollup(state: DataFrame) -> DataFrame:
    """The rollup rows of a state table, in the output column order."""
    return state.withColumn("pytags", join_names("names")).select(*ru.ROLLUP_COLUMNS)


def incremental_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold every report hour, in ascending order, into a fresh state."""
    from adtide.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    report = tb.report_base(spark, tables_dir)
    state_root = new_run_dir(spark, "rollup_state")
    # The list of hours is one row per hour of the report: small by nature.
    hours = sorted(r[0] for r in report.select(ptime_of("pday", "phour")).distinct().collect())
    present = state_hours(spark, state_root)
    for h in hours:
        fold_hour(spark, report, state_root, h, h in present)
    return state_rollup(read_state(spark, state_root))


def _rollup_all_sql() -> str:
    from adtide.plans.rollup import DAILY_ROLLUP_ALL_SQL
    return DAILY_ROLLUP_ALL_SQL


# DuckDB statement of the final state: the rollup of every report day.
INCREMENTAL_HOURLY_ROLLUP_SQL = _rollup_all_sql()
