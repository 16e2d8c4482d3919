"""Daily rollup of the report table.

One job rolls up any half-open range of days; because ``pday`` is a
grouping key the result equals the single-day runs combined.  Output is ORC
under ``pday=/<partition_by>=``; a rerun replaces the days it produces.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.hours import day_range, parse_pday
from adtide.functions.tags import register_tag_functions
from adtide.operators import rollup as ru
from adtide.plans import tables as tb
from adtide.session import new_run_dir
from adtide.sinks.files import read_orc_days, replacing, write_orc_days
from adtide.sinks.versions import add_version, read_all_runs, read_version, version_table
from adtide.sources.report import scan_report_day, scan_report_days

DEFAULT_DAY = "20260228"
DEFAULT_START, DEFAULT_END = "20260224", "20260304"
PARTITION_BY = "client_id"

ROLLUP_SCHEMA = T.StructType([
    T.StructField("partner_id", T.LongType()),
    T.StructField("total_cost", T.DecimalType(28, 2)),
    *[T.StructField(m, T.LongType()) for m in ("unbid", "bid", "imp", "click", "reach")],
    T.StructField("phour", T.StringType()),
    T.StructField("pyid", T.StringType()),
    T.StructField("pytags", T.StringType()),
    T.StructField("campaign_division_id", T.LongType()),
    T.StructField("sub_campaign_division_id", T.LongType()),
    T.StructField("exe_campaign_division_id", T.LongType()),
    T.StructField("sub_platform", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("pday", T.StringType()),
])


def check_partition_column(partition_by: str) -> None:
    allowed = [k for k in ru.REPORT_KEYS if k != "pday"]
    if partition_by not in allowed:
        raise ValueError(f"partition column {partition_by!r} is not one of the keys below pday {allowed}")


def daily_rollup_of(report: DataFrame, pday: str) -> DataFrame:
    """Rollup of one validated day."""
    return ru.daily_rollup_rows(scan_report_day(report, pday))


def rollup_range_of(report: DataFrame, start: str, end: str) -> DataFrame:
    """Rollup of days ``start <= pday < end``."""
    return ru.daily_rollup_rows(scan_report_days(report, start, end))


def write_rollup(rows: DataFrame, root: str, partition_by: str = PARTITION_BY) -> None:
    """Write rollup rows as ORC; each (day, partition value) folder is replaced."""
    check_partition_column(partition_by)
    write_orc_days(rows, root, partition_by)


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Read a rollup store back in the 16-column order."""
    return read_orc_days(spark, root, ROLLUP_SCHEMA, ru.ROLLUP_COLUMNS)


def run_rollup(report: DataFrame, start: str, end: str, root: str,
               partition_by: str = PARTITION_BY) -> list[str]:
    """Roll up days ``start <= D < end`` and write them; returns the days.

    The days are replaced entirely: a folder of theirs that gets no rows any
    more is cleared once the new ones are written.  Other days stay.
    """
    days = day_range(start, end)
    check_partition_column(partition_by)
    stored = T.StructType([f for f in ROLLUP_SCHEMA if f.name not in ("pday", partition_by)])
    with replacing(report.sparkSession, [f"{root}/pday={d}/*" for d in days], "orc", stored):
        if days:
            write_rollup(rollup_range_of(report, start, end), root, partition_by)
    return days


def next_day(pday: str) -> str:
    return (parse_pday(pday) + _dt.timedelta(days=1)).strftime("%Y%m%d")


def upsert_rows(store: DataFrame, fresh: DataFrame, keys=ru.REPORT_KEYS) -> DataFrame:
    """Fresh rows, plus stored rows whose key (NULL equals NULL) is not fresh."""
    cond = [store[k].eqNullSafe(fresh[k]) for k in keys]
    old_only = store.join(fresh.select(*keys), cond, "left_anti")
    return fresh.select(*ru.ROLLUP_COLUMNS).unionByName(old_only.select(*ru.ROLLUP_COLUMNS))


def store_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Rows of a versioned rollup store, by default of its current version."""
    return read_version(spark, root, ROLLUP_SCHEMA, version).select(*ru.ROLLUP_COLUMNS)


def rerun_into_store(report: DataFrame, start: str, end: str, root: str, partition_by: str = PARTITION_BY) -> int:
    """Roll up days ``start <= D < end`` as the next version of the store, replacing these days entirely."""
    check_partition_column(partition_by)
    return add_version(rollup_range_of(report, start, end), root, day_range(start, end), partition_by)


def merge_into_store(fresh: DataFrame, root: str, partition_by: str = PARTITION_BY) -> int:
    """Upsert rollup rows by the nine keys as the next version of the store.

    Only days with fresh rows are written anew.  Readers see all of the
    merge or nothing of it.
    """
    check_partition_column(partition_by)
    store = store_version(fresh.sparkSession, root)
    days = fresh.select(F.col("pday").alias("_pday")).distinct()
    near = store.join(days, F.col("pday").eqNullSafe(F.col("_pday")), "left_semi")
    return add_version(upsert_rows(near, fresh), root, partition_by=partition_by)


def version_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per version and day of a rollup store: its rows and their cost, impressions and clicks.

    Days that versions share are read and summed once.
    """
    versions = version_table(spark, root).select("version", "run", F.substring_index("day", "=", -1).alias("pday"))
    sums = (read_all_runs(spark, root, ROLLUP_SCHEMA).groupBy("run", "pday")
            .agg(F.count(F.lit(1)).alias("groups"), F.sum("total_cost").cast("decimal(38,2)").alias("total_cost"),
                 F.sum("imp").alias("imp"), F.sum("click").alias("click")))
    return versions.join(sums, ["run", "pday"]).select("version", "pday", "groups", "total_cost", "imp", "click")


# ---------------------------------------------------------------------------
# Named queries over a folder of tables.

def sum_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ru.sum_measures(tb.report_base(spark, tables_dir))


def merge_tag_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ru.merge_tag_names(tb.report_base(spark, tables_dir))


def day_level_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup to whole days: the daily keys without ``phour``."""
    keys = tuple(k for k in ru.REPORT_KEYS if k != "phour")
    return ru.rollup(tb.report_base(spark, tables_dir), keys)


def scan_report_day_query(spark: SparkSession, tables_dir: str,
                          pday: str = DEFAULT_DAY) -> DataFrame:
    return scan_report_day(tb.report_base(spark, tables_dir), pday)


def daily_rollup(spark: SparkSession, tables_dir: str, pday: str = DEFAULT_DAY) -> DataFrame:
    """Roll up one day, write it as ORC by day and client, read it back."""
    root = new_run_dir(spark, "rollup")
    run_rollup(tb.report_base(spark, tables_dir), pday, next_day(pday), root)
    return read_rollup(spark, root).where(F.col("pday") == pday)


def daily_rollup_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Backfill a half-open day range in one job and read it back."""
    root = new_run_dir(spark, "rollup_range")
    if not run_rollup(tb.report_base(spark, tables_dir), start, end, root):
        return spark.createDataFrame([], ROLLUP_SCHEMA).select(*ru.ROLLUP_COLUMNS)
    return read_rollup(spark, root)


def sink_partitioned_orc(spark: SparkSession, tables_dir: str, pday: str = DEFAULT_DAY,
                         partition_by: str = PARTITION_BY) -> DataFrame:
    """Write one day's rollup sub-partitioned by a key column; read it back."""
    check_partition_column(partition_by)
    root = new_run_dir(spark, "rollup_orc")
    write_rollup(daily_rollup_of(tb.report_base(spark, tables_dir), pday), root, partition_by)
    return read_rollup(spark, root)


def _seed_store(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, DataFrame]:
    """A store made for this run, filled with the earlier rollup output."""
    root = new_run_dir(spark, job)
    write_rollup(tb.rollup_prev(spark, tables_dir).select(*ru.ROLLUP_COLUMNS), root)
    return root, read_rollup(spark, root)


def replace_partition(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Rerun a day range into an existing store and read the store back."""
    root, _ = _seed_store(spark, tables_dir, "rollup_store")
    run_rollup(tb.report_base(spark, tables_dir), start, end, root)
    return read_rollup(spark, root)


def upsert_rollup_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the rollup of all report days into the store by the nine keys."""
    root = new_run_dir(spark, "rollup_upsert")
    add_version(tb.rollup_prev(spark, tables_dir).select(*ru.ROLLUP_COLUMNS), root)
    merge_into_store(ru.daily_rollup_rows(tb.report_base(spark, tables_dir)), root)
    return store_version(spark, root)


def rollup_store_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun every report day into a versioned store, one version a day; totals of all versions."""
    root, report = new_run_dir(spark, "rollup_versions"), tb.report_base(spark, tables_dir)
    add_version(tb.rollup_prev(spark, tables_dir).select(*ru.ROLLUP_COLUMNS), root)
    for day in sorted(r.pday for r in report.select("pday").distinct().collect()):
        rerun_into_store(report, day, next_day(day), root)
    return version_totals(spark, root)


def store_diff(store: DataFrame, fresh: DataFrame, keys=ru.REPORT_KEYS) -> DataFrame:
    """Per day: groups only in the fresh rollup, only in the store, changed, unchanged.

    Compared by the nine keys (NULL equals NULL); a group is changed when any
    measure or its tag string differs.  Tag strings of the store are
    compared after sorting their names, since a store may hold them in any
    order.  One shuffled join on the keys, then a per-day count.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        names = F.array_join(F.array_sort(F.split(F.col("pytags"), ",")), ",")
        return df.select(*keys, *[F.col(m).alias(tag + m) for m in ru.MEASURES],
                         F.when(F.col("pytags") == "", F.lit("")).otherwise(names)
                         .alias(tag + "pytags"), F.lit(True).alias(tag + "here"))
    a, b = side(fresh, "n_"), side(store, "o_")
    cond = [a[k].eqNullSafe(b[k]) for k in keys]
    j = a.join(b, cond, "full")
    day = F.coalesce(a["pday"], b["pday"])
    same = F.lit(True)
    for c in (*ru.MEASURES, "pytags"):
        same = same & F.col("n_" + c).eqNullSafe(F.col("o_" + c))
    state = (F.when(F.col("o_here").isNull(), F.lit("added"))
             .when(F.col("n_here").isNull(), F.lit("removed"))
             .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    x = j.select(day.alias("pday"), state.alias("state"))
    return x.groupBy("pday").agg(*[F.count(F.when(F.col("state") == s, 1)).alias(s)
                                   for s in ("added", "removed", "changed", "unchanged")])


def rollup_store_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What replacing the stored rollup with a fresh one would change, per day."""
    fresh = ru.daily_rollup_rows(tb.report_base(spark, tables_dir))
    return store_diff(tb.rollup_prev(spark, tables_dir), fresh)


def sql_merge_tags(spark: SparkSession, tables_dir: str, pday: str = DEFAULT_DAY) -> DataFrame:
    """The daily rollup as one SQL statement using the ``toextract`` function."""
    parse_pday(pday)
    register_tag_functions(spark)
    view = "report_day_" + pday
    scan_report_day(tb.report_base(spark, tables_dir), pday).createOrReplaceTempView(view)
    return spark.sql(ROLLUP_STATEMENT.format(view=view))


# The daily rollup as Spark SQL over a view of one day's report rows.
ROLLUP_STATEMENT = """
SELECT partner_id, sum(total_cost) AS total_cost, sum(unbid) AS unbid, sum(bid) AS bid,
       sum(imp) AS imp, sum(click) AS click, sum(reach) AS reach, pday, phour, pyid,
       toextract(collect_set(tagnames(pytags))) AS pytags, client_id, campaign_division_id,
       sub_campaign_division_id, exe_campaign_division_id, sub_platform
FROM {view}
GROUP BY partner_id, pday, phour, pyid, client_id, campaign_division_id,
         sub_campaign_division_id, exe_campaign_division_id, sub_platform
"""


# ---------------------------------------------------------------------------
# DuckDB statements stating what the queries above return.

KEYS_SQL = ", ".join(ru.REPORT_KEYS)

ROW_NAMES_SQL = r"""list_filter(
      list_transform(coalesce(string_split(pytags, ','), []::VARCHAR[]), lambda t: split_part(t, '=', 1)),
      lambda n: regexp_matches(n, '[^\x00-\x20]') AND NOT regexp_matches(n, '[.$#|:]|'''''))"""

MERGED_SQL = "array_to_string(list_sort(list_distinct(flatten(list(names)))), ',')"

SUMS_SQL = ("sum(total_cost) AS total_cost, sum(unbid)::BIGINT AS unbid, sum(bid)::BIGINT AS bid, "
            "sum(imp)::BIGINT AS imp, sum(click)::BIGINT AS click, sum(reach)::BIGINT AS reach")


def _rollup_sql(where: str) -> str:
    return f"""WITH r AS (SELECT *, {ROW_NAMES_SQL} AS names FROM report_base WHERE {where})
SELECT partner_id, {SUMS_SQL}, pday, phour, pyid, {MERGED_SQL} AS pytags, client_id,
       campaign_division_id, sub_campaign_division_id, exe_campaign_division_id, sub_platform
FROM r GROUP BY {KEYS_SQL}"""


SUM_MEASURES_SQL = f"SELECT {KEYS_SQL}, {SUMS_SQL} FROM report_base GROUP BY {KEYS_SQL}"

MERGE_TAG_NAMES_SQL = f"""WITH r AS (SELECT *, {ROW_NAMES_SQL} AS names FROM report_base)
SELECT {KEYS_SQL}, {MERGED_SQL} AS pytags FROM r GROUP BY {KEYS_SQL}"""

DAILY_ROLLUP_SQL = _rollup_sql("pday = '20260228'")
SQL_MERGE_TAGS_SQL = DAILY_ROLLUP_SQL
SINK_PARTITIONED_ORC_SQL = DAILY_ROLLUP_SQL
DAILY_ROLLUP_RANGE_SQL = _rollup_sql("pday >= '20260224' AND pday < '20260304'")
DAILY_ROLLUP_ALL_SQL = _rollup_sql("TRUE")

DAY_LEVEL_ROLLUP_SQL = f"""WITH r AS (SELECT *, {ROW_NAMES_SQL} AS names FROM report_base)
SELECT partner_id, pday, pyid, client_id, campaign_division_id, sub_campaign_division_id,
       exe_campaign_division_id, sub_platform, {SUMS_SQL}, {MERGED_SQL} AS pytags
FROM r GROUP BY partner_id, pday, pyid, client_id, campaign_division_id,
       sub_campaign_division_id, exe_campaign_division_id, sub_platform"""

SCAN_REPORT_DAY_SQL = """SELECT partner_id, total_cost, unbid, bid, imp, click, reach, pday, phour,
       pyid, pytags, client_id, campaign_division_id, sub_campaign_division_id,
       exe_campaign_division_id, sub_platform
FROM report_base WHERE pday = '20260228'"""

_COLS16 = ("partner_id, total_cost, unbid, bid, imp, click, reach, pday, phour, pyid, pytags, "
           "client_id, campaign_division_id, sub_campaign_division_id, exe_campaign_division_id, "
           "sub_platform")

REPLACE_PARTITION_SQL = (
    f"SELECT {_COLS16} FROM rollup_prev WHERE NOT (pday >= '20260224' AND pday < '20260304')\n"
    "UNION ALL\nSELECT * FROM (" + DAILY_ROLLUP_RANGE_SQL + ")")

UPSERT_ROLLUP_STORE_SQL = f"""WITH fresh AS ({_rollup_sql('TRUE')})
SELECT {_COLS16} FROM fresh
UNION ALL
SELECT {_COLS16} FROM rollup_prev p WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE """ + " AND ".join(
    f"f.{k} IS NOT DISTINCT FROM p.{k}" for k in ru.REPORT_KEYS) + ")"

ROLLUP_STORE_VERSIONS_SQL = f"""WITH d AS (SELECT pday, row_number() OVER (ORDER BY pday) AS version
  FROM (SELECT DISTINCT pday FROM report_base)),
rows AS (SELECT pday, 0 AS since, total_cost, imp, click FROM rollup_prev
  UNION ALL SELECT f.pday, d.version, f.total_cost, f.imp, f.click FROM ({_rollup_sql('TRUE')}) f JOIN d USING (pday)),
v AS (SELECT 0 AS version UNION ALL SELECT version FROM d)
SELECT v.version::INTEGER AS version, r.pday, count(*) AS groups, sum(r.total_cost) AS total_cost,
       sum(r.imp)::BIGINT AS imp, sum(r.click)::BIGINT AS click
FROM v JOIN rows r ON r.since <= v.version LEFT JOIN d ON d.pday = r.pday
WHERE r.since > 0 OR d.version IS NULL OR d.version > v.version
GROUP BY v.version, r.pday"""

ROLLUP_STORE_DIFF_SQL = f"""WITH fresh AS ({_rollup_sql('TRUE')}),
o AS (SELECT *, CASE WHEN pytags = '' THEN '' ELSE
        array_to_string(list_sort(string_split(pytags, ',')), ',') END AS tags FROM rollup_prev),
j AS (SELECT coalesce(f.pday, o.pday) AS pday,
        CASE WHEN o.pday IS NULL THEN 'added' WHEN f.pday IS NULL THEN 'removed'
             WHEN f.total_cost IS NOT DISTINCT FROM o.total_cost AND f.unbid IS NOT DISTINCT FROM o.unbid
              AND f.bid IS NOT DISTINCT FROM o.bid AND f.imp IS NOT DISTINCT FROM o.imp
              AND f.click IS NOT DISTINCT FROM o.click AND f.reach IS NOT DISTINCT FROM o.reach
              AND f.pytags IS NOT DISTINCT FROM o.tags THEN 'unchanged' ELSE 'changed' END AS state
      FROM fresh f FULL JOIN o ON """ + " AND ".join(
    f"f.{k} IS NOT DISTINCT FROM o.{k}" for k in ru.REPORT_KEYS) + """)
SELECT pday, count(*) FILTER (WHERE state = 'added') AS added,
       count(*) FILTER (WHERE state = 'removed') AS removed,
       count(*) FILTER (WHERE state = 'changed') AS changed,
       count(*) FILTER (WHERE state = 'unchanged') AS unchanged
FROM j GROUP BY pday"""
