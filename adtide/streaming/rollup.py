"""The daily rollup maintained as report rows stream in.

A streaming aggregation keeps, per key combination, the measure sums and
the set of valid tag names in Spark's state store (restored from the
checkpoint after a stop).  Each micro-batch's updated groups are written
under ``changes/batch=<id>``; a replayed batch overwrites its own folder.
The current rollup is, per key, the row of the latest batch that updated
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.tags import join_names, row_tag_names
from adtide.operators import rollup as ru
from adtide.sources.report import REPORT_COLUMNS
from adtide.streaming.sources import run_available, stream_table

REPORT_SCHEMA = ("partner_id bigint, total_cost decimal(18,2), unbid bigint, bid bigint, "
                 "imp bigint, click bigint, reach bigint, pday string, phour string, pyid string, "
                 "pytags string, client_id bigint, campaign_division_id bigint, "
                 "sub_campaign_division_id bigint, exe_campaign_division_id bigint, "
                 "sub_platform string")


def streaming_rollup(rows: DataFrame) -> DataFrame:
    """Streaming aggregation: sums and name sets per key combination."""
    exploded = rows.select(*ru.REPORT_KEYS, *ru.MEASURES,
                           F.posexplode_outer(row_tag_names("pytags")).alias("_pos", "_name"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return exploded.groupBy(*ru.REPORT_KEYS).agg(
        *[F.sum(F.when(first, F.col(m))).alias(m) for m in ru.MEASURES],
        F.collect_set("_name").alias("names"))


def run_streaming_rollup(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Run the aggregation to exhaustion, writing changed groups per batch."""
    def each(batch_df: DataFrame, batch_id: int) -> None:
        (batch_df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{root}/changes"))

    query = (streaming_rollup(rows).writeStream.outputMode("update").foreachBatch(each)
             .trigger(availableNow=True).option("checkpointLocation", f"{root}/_checkpoint")
             .start())
    run_available(query)


def current_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the newest version written by the streaming rollup."""
    changes = spark.read.parquet(f"{root}/changes")
    latest = changes.groupBy(*ru.REPORT_KEYS).agg(
        F.max_by(F.struct(*ru.MEASURES, "names"), "batch").alias("_v"))
    return latest.select(*ru.REPORT_KEYS, "_v.*").withColumn(
        "pytags", join_names("names")).select(*ru.ROLLUP_COLUMNS)


def streaming_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the report table through the rollup; return the final state."""
    from adtide.session import new_run_dir
    root = new_run_dir(spark, "stream_rollup")
    rows = stream_table(spark, tables_dir, "report_base", REPORT_SCHEMA).select(*REPORT_COLUMNS)
    run_streaming_rollup(spark, rows, root)
    return current_rollup(spark, root)


def _rollup_all_sql() -> str:
    from adtide.plans.rollup import DAILY_ROLLUP_ALL_SQL
    return DAILY_ROLLUP_ALL_SQL


# DuckDB statement of the final state: the rollup of every report day.
STREAMING_DAILY_ROLLUP_SQL = _rollup_all_sql()
