"""The launcher's run history: status per period, gaps, and resumable backfills.

A history table has one row per attempt: ``run_id, job, period, status,
started_at, finished_at, exit_code``.  Jobs append to it; they never
rewrite it.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.hours import (day_range, hour_number, pday_of, phour_of, ptime_of,
                                    ptime_range)
from adtide.plans import tables as tb
from adtide.sources.logs import EVENT_FILES, take_files

SUCCEEDED, FAILED, RUNNING = "succeeded", "failed", "running"
RUNS_SCHEMA = ("run_id bigint, job string, period string, status string, "
               "started_at timestamp_ntz, finished_at timestamp_ntz, exit_code int")


def run_status(runs: DataFrame) -> DataFrame:
    """Per job and period: attempts, latest status, last start, success flags."""
    order = F.struct("started_at", "run_id")
    return (runs.groupBy("job", "period").agg(
                F.count(F.lit(1)).alias("attempts"),
                F.max_by("status", order).alias("latest_status"),
                F.max("started_at").alias("last_started_at"),
                F.bool_or(F.col("status") == SUCCEEDED).alias("ever_succeeded"))
            .withColumn("ever_succeeded", F.coalesce("ever_succeeded", F.lit(False)))
            .withColumn("still_running",
                        F.coalesce(F.col("latest_status") == RUNNING, F.lit(False))))


def succeeded_periods(runs: DataFrame, job: str) -> DataFrame:
    return (runs.where((F.col("job") == job) & (F.col("status") == SUCCEEDED))
            .select("period").distinct())


def publish_backlog_of(runs: DataFrame) -> DataFrame:
    """Hours enriched successfully but not published successfully afterwards."""
    hourly = runs.where(F.length("period") == 10)
    enriched = (hourly.where((F.col("job") == "enrich") & (F.col("status") == SUCCEEDED))
                .groupBy("period").agg(F.max("finished_at").alias("last_enriched_at")))
    published = (hourly.where((F.col("job") == "publish") & (F.col("status") == SUCCEEDED))
                 .select("period", F.col("started_at").alias("published_at")))
    done = enriched.join(published, "period").where(
        F.col("published_at") >= F.col("last_enriched_at")).select("period")
    return enriched.join(done, "period", "left_anti").select("period", "last_enriched_at")


def hour_grid(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per hour ``first..last`` (``period``), on the zone-free calendar."""
    ptime_range(first, last)
    lo = hour_number(F.lit(first[:8]), F.lit(first[8:]))
    hi = hour_number(F.lit(last[:8]), F.lit(last[8:]))
    hours = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("_h"))
    return hours.select(F.concat(pday_of("_h"), phour_of("_h")).alias("period"))


def coverage_gaps(event_lines: DataFrame, runs: DataFrame, grid: DataFrame) -> DataFrame:
    """Hours needing an enrich run, and enrich runs that had no input."""
    present = (take_files(event_lines, EVENT_FILES)
               .select(ptime_of("pday", "phour").alias("period")).distinct()
               .withColumn("has_events", F.lit(True)))
    enriched = succeeded_periods(runs, "enrich").withColumn("enriched", F.lit(True))
    g = (grid.join(present, "period", "left").join(enriched, "period", "left")
         .fillna(False, ["has_events", "enriched"]))
    issue = (F.when(F.col("has_events") & ~F.col("enriched"), F.lit("not_enriched"))
             .when(~F.col("has_events") & F.col("enriched"), F.lit("enriched_without_events")))
    return g.select("period", issue.alias("issue")).where(F.col("issue").isNotNull())


def new_run_rows(spark: SparkSession, job: str, outcomes: list[tuple[str, str, _dt.datetime,
                 _dt.datetime]]) -> DataFrame:
    """History rows for attempts made by this process: (period, status, start, end)."""
    base = time.time_ns() // 1000
    rows = [(base + i, job, p, s, t0, t1, 0 if s == SUCCEEDED else 1)
            for i, (p, s, t0, t1) in enumerate(outcomes)]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def record_runs(spark: SparkSession, history_root: str, job: str,
                outcomes: list[tuple[str, str, _dt.datetime, _dt.datetime]]) -> None:
    """Append attempt rows to a history folder."""
    if outcomes:
        new_run_rows(spark, job, outcomes).write.mode("append").parquet(history_root)


def pending_periods(runs: DataFrame, job: str, periods: list[str]) -> list[str]:
    """Periods of ``periods`` without a successful run of ``job``.

    Only the successes inside the given range are fetched, so the list is
    bounded by the range length.
    """
    done = {r[0] for r in succeeded_periods(runs.where(F.col("period").isin(periods)), job)
            .collect()}
    return [p for p in periods if p not in done]


# ---------------------------------------------------------------------------
# Named queries over a folder of tables.

def job_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_status(tb.job_runs(spark, tables_dir))


def publish_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_backlog_of(tb.job_runs(spark, tables_dir))


def run_coverage_gaps(spark: SparkSession, tables_dir: str, first: str = "2026022400",
                      last: str = "2026030323") -> DataFrame:
    grid = hour_grid(spark, first, last)
    return coverage_gaps(tb.event_log(spark, tables_dir), tb.job_runs(spark, tables_dir), grid)


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


def copy_history(spark: SparkSession, runs: DataFrame, root: str) -> None:
    columns = [c.split()[0] for c in RUNS_SCHEMA.split(", ")]
    runs.select(*columns).write.mode("overwrite").parquet(root)


def _stretches(days: list[str], whole: list[str]) -> list[list[str]]:
    """``days`` in stretches that follow each other in ``whole``."""
    out: list[list[str]] = []
    for k, day in enumerate(whole):
        if day in days:
            if not k or whole[k - 1] not in days:
                out.append([])
            out[-1].append(day)
    return out


def resume_rollup(spark: SparkSession, report: DataFrame, history_root: str, start: str,
                  last: str, store_root: str) -> list[str]:
    """Roll up days ``start..last`` that have no successful run; record the attempts.

    Each stretch of pending days is one run, which replaces its days entirely.
    """
    from adtide.plans.rollup import next_day, run_rollup
    days = day_range(start, next_day(last))
    pending = pending_periods(spark.read.parquet(history_root), "rollup", days)
    for stretch in _stretches(pending, days):
        t0, status = _now(), FAILED
        try:
            run_rollup(report, stretch[0], next_day(stretch[-1]), store_root)
            status = SUCCEEDED
        finally:
            record_runs(spark, history_root, "rollup", [(d, status, t0, _now()) for d in stretch])
    return pending


def resume_enrich(spark: SparkSession, event_lines: DataFrame, impression_lines: DataFrame,
                  history_root: str, first: str, last: str,
                  roots: tuple[str, str, str]) -> tuple[list[str], list[str]]:
    """Enrich hours ``first..last`` that have no successful run; record attempts.

    Returns (pending hours, hours enriched).  A pending hour without event
    files is recorded as failed and stays pending.
    """
    from adtide.plans.enrich import NoEventFiles, run_enrich
    hours = ptime_range(first, last)
    pending = pending_periods(spark.read.parquet(history_root), "enrich", hours)
    if not pending:
        return [], []
    t0 = _now()
    done: list[str] = []
    try:
        done = run_enrich(event_lines, impression_lines, pending[0], pending[-1], *roots,
                          hours=pending)
    except NoEventFiles:
        done = []
    finally:
        t1 = _now()
        record_runs(spark, history_root, "enrich",
                    [(h, SUCCEEDED if h in done else FAILED, t0, t1) for h in pending])
    return pending, done


def resume_rollup_backfill(spark: SparkSession, tables_dir: str, start: str = "20260224",
                           last: str = "20260303") -> DataFrame:
    """Restart a daily backfill: roll up only days without a successful run."""
    from adtide.plans.rollup import read_rollup
    from adtide.session import new_run_dir
    base = new_run_dir(spark, "resume_rollup")
    history, store = f"{base}/job_runs", f"{base}/rollup"
    copy_history(spark, tb.job_runs(spark, tables_dir), history)
    done = resume_rollup(spark, tb.report_base(spark, tables_dir), history, start, last, store)
    if not done:
        from adtide.plans.rollup import ROLLUP_SCHEMA
        from adtide.operators.rollup import ROLLUP_COLUMNS
        return spark.createDataFrame([], ROLLUP_SCHEMA).select(*ROLLUP_COLUMNS)
    return read_rollup(spark, store)


def resume_enrich_backfill(spark: SparkSession, tables_dir: str, first: str = "2026022400",
                           last: str = "2026030323") -> DataFrame:
    """Restart an hourly backfill: enrich only hours without a successful run.

    Returns the outputs of every enriched hour with ``period``; a rejected
    impression line appears once for each enriched hour whose window holds it.
    """
    from adtide.plans.enrich import read_enriched
    from adtide.session import new_run_dir
    base = new_run_dir(spark, "resume_enrich")
    history = f"{base}/job_runs"
    roots = (f"{base}/matched", f"{base}/unmatched", f"{base}/rejected")
    copy_history(spark, tb.job_runs(spark, tables_dir), history)
    _, done = resume_enrich(spark, tb.event_log(spark, tables_dir),
                            tb.impression_log(spark, tables_dir), history, first, last, roots)
    out = read_enriched(spark, *roots)
    own = out.where(F.col("outcome") != "rejected_impression").withColumn(
        "period", ptime_of("pday", "phour"))
    # Hours enriched in this run: a bounded list (at most the range length).
    served = spark.createDataFrame([(h,) for h in done], "period string").select(
        "period", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("_lag"))
    served = served.select("period", (hour_number(F.substring("period", 1, 8),
                                                  F.substring("period", 9, 2))
                                      - F.col("_lag")).alias("_hour"))
    bad_bids = (out.where(F.col("outcome") == "rejected_impression")
                .withColumn("_hour", hour_number("pday", "phour"))
                .join(F.broadcast(served), "_hour").drop("_hour"))
    cols = ["period", "outcome", "value", "pday", "phour"]
    return own.select(*cols).unionByName(bad_bids.select(*cols))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the queries above return.

JOB_RUN_STATUS_SQL = """SELECT job, period, count(*) AS attempts,
  arg_max(status, (started_at, run_id)) AS latest_status,
  max(started_at) AS last_started_at,
  bool_or(status = 'succeeded') AS ever_succeeded,
  arg_max(status, (started_at, run_id)) = 'running' AS still_running
FROM job_runs GROUP BY job, period"""

PUBLISH_BACKLOG_SQL = """WITH e AS (
  SELECT period, max(finished_at) AS last_enriched_at FROM job_runs
  WHERE job = 'enrich' AND status = 'succeeded' AND length(period) = 10 GROUP BY period)
SELECT period, last_enriched_at FROM e WHERE NOT EXISTS (
  SELECT 1 FROM job_runs p WHERE p.job = 'publish' AND p.status = 'succeeded'
    AND p.period = e.period AND p.started_at >= e.last_enriched_at)"""

RUN_COVERAGE_GAPS_SQL = """WITH g AS (
  SELECT strftime(t, '%Y%m%d%H') AS period
  FROM generate_series(TIMESTAMP '2026-02-24 00:00:00', TIMESTAMP '2026-03-03 23:00:00',
                       INTERVAL 1 HOUR) s(t)),
x AS (
  SELECT period,
    period IN (SELECT pday || phour FROM event_log WHERE file_name GLOB 'vcvr*.lzo') AS has_events,
    period IN (SELECT period FROM job_runs WHERE job = 'enrich' AND status = 'succeeded') AS enriched
  FROM g)
SELECT period, CASE WHEN has_events THEN 'not_enriched' ELSE 'enriched_without_events' END AS issue
FROM x WHERE has_events <> enriched"""

RESUME_ROLLUP_BACKFILL_SQL = None  # set below, after the rollup statements load


def _resume_sqls():
    from adtide.plans.enrich import LOGS_SQL
    from adtide.plans.rollup import _rollup_sql
    rollup = _rollup_sql(
        "pday BETWEEN '20260224' AND '20260303' AND pday NOT IN "
        "(SELECT period FROM job_runs WHERE job = 'rollup' AND status = 'succeeded')")
    enrich = LOGS_SQL + """,
pending AS (
  SELECT strftime(t, '%Y%m%d%H') AS period
  FROM generate_series(TIMESTAMP '2026-02-24 00:00:00', TIMESTAMP '2026-03-03 23:00:00',
                       INTERVAL 1 HOUR) s(t)
  WHERE strftime(t, '%Y%m%d%H') NOT IN (
    SELECT period FROM job_runs WHERE job = 'enrich' AND status = 'succeeded')),
ran AS (
  SELECT DISTINCT ev.pday || ev.phour AS period, ev.hr FROM ev
  WHERE ev.pday || ev.phour IN (SELECT period FROM pending))
SELECT pday || phour AS period, 'matched' AS outcome, value || chr(3) || bid AS value, pday, phour
FROM j WHERE bid IS NOT NULL AND pday || phour IN (SELECT period FROM ran)
UNION ALL
SELECT pday || phour, 'unmatched', value, pday, phour
FROM j WHERE bid IS NULL AND pday || phour IN (SELECT period FROM ran)
UNION ALL
SELECT pday || phour, 'rejected_event', value, pday, phour
FROM ev WHERE bid_uuid IS NULL AND pday || phour IN (SELECT period FROM ran)
UNION ALL
SELECT ran.period, 'rejected_impression', b.value, b.pday, b.phour
FROM bids b JOIN ran ON b.hr BETWEEN ran.hr - 3 AND ran.hr
WHERE b.bid IS NULL OR NOT b.has_slot_group"""
    return rollup, enrich


RESUME_ROLLUP_BACKFILL_SQL, RESUME_ENRICH_BACKFILL_SQL = _resume_sqls()
