"""Load the named tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.sources.logs import read_log_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_table(spark, f"{tables_dir.rstrip('/')}/event_log.parquet")


def impression_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_table(spark, f"{tables_dir.rstrip('/')}/impression_log.parquet")


def report_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "report_base")


def rollup_prev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "rollup_prev")


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "job_runs")
