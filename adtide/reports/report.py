"""Checks and summaries of the report table and its rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.functions.tags import VISIBLE_CHAR, name_of, row_tag_names, tag_tokens
from adtide.operators import rollup as ru
from adtide.plans import tables as tb
from adtide.session import new_run_dir
from adtide.sources.report import REPORT_COLUMNS

# Share of report rows a tag name must reach to be reported as frequent.
FREQUENT_SHARE = 0.01
QUANTILE_ACCURACY = 10_000


def validation_reasons() -> F.Column:
    """Sorted codes of everything wrong with a report row (empty if valid)."""
    day_ok = F.col("pday").rlike(r"\A[0-9]{8}\z") & F.try_to_date("pday", "yyyyMMdd").isNotNull()
    hour_ok = F.col("phour").rlike(r"\A([01][0-9]|2[0-3])\z")
    negative = F.lit(False)
    for m in ru.MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    codes = F.array(F.when(F.col("pday").isNotNull() & ~day_ok, F.lit("bad_pday")),
                    F.when(F.col("phour").isNotNull() & ~hour_ok, F.lit("bad_phour")),
                    F.when(negative, F.lit("negative_measure")))
    return F.array_sort(F.filter(codes, lambda c: c.isNotNull()))


def split_valid(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with ``reasons``)."""
    tagged = report.withColumn("reasons", validation_reasons())
    return (tagged.where(F.size("reasons") == 0).drop("reasons"),
            tagged.where(F.size("reasons") > 0))


def report_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid report rows (written apart, then read back)."""
    _, bad = split_valid(tb.report_base(spark, tables_dir).select(*REPORT_COLUMNS))
    root = new_run_dir(spark, "report_quarantine")
    bad.write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)


def report_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tb.report_base(spark, tables_dir).select(*REPORT_COLUMNS)
    return (rows.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def tag_name_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tb.report_base(spark, tables_dir)
    names = rows.select("pday", F.explode(row_tag_names("pytags")).alias("tag_name"))
    return names.groupBy("pday", "tag_name").agg(F.count(F.lit(1)).alias("rows"))


def rejected_tag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens the cleaning rules drop, counted by the first rule that drops them."""
    tokens = tb.report_base(spark, tables_dir).select(F.explode(tag_tokens("pytags")).alias("t"))
    name = name_of(F.col("t"))
    reason = (F.when(~F.col("t").rlike(VISIBLE_CHAR), F.lit("blank"))
              .when(~name.rlike(VISIBLE_CHAR), F.lit("empty_name"))
              .when(name.rlike("[.$#|:]"), F.lit("forbidden_character"))
              .when(name.contains("''"), F.lit("doubled_quote")))
    return (tokens.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("tokens")))


def partner_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tb.report_base(spark, tables_dir)
    return rows.groupBy("pday", "partner_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(m) for m in ru.MEASURES])


def campaign_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = tb.report_base(spark, tables_dir).groupBy("pday", "campaign_division_id").agg(
        F.sum("imp").alias("imp"), F.sum("click").alias("click"),
        F.sum("total_cost").alias("total_cost"))
    has_imp = F.col("imp").isNotNull() & (F.col("imp") != 0)
    return s.select("pday", "campaign_division_id", "imp", "click", "total_cost",
                    F.when(has_imp, F.col("click").cast("double") / F.col("imp")).alias("ctr"),
                    F.when(has_imp, F.col("total_cost").cast("double") * 1000 / F.col("imp"))
                    .alias("cpm"))


def top_campaigns_by_cost(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per day, the ``top`` campaign divisions by total cost."""
    rows = tb.report_base(spark, tables_dir).where(
        F.col("campaign_division_id").isNotNull() & F.col("total_cost").isNotNull())
    totals = rows.groupBy("pday", "campaign_division_id").agg(
        F.sum("total_cost").alias("total_cost"))
    # Ranking runs per day over one row per division of that day.
    w = Window.partitionBy("pday").orderBy(F.col("total_cost").desc(),
                                           F.col("campaign_division_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("pday", F.col("rank").cast("int"), "campaign_division_id", "total_cost"))


def daily_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, impressions and clicks per day at partner+client, partner and day level."""
    rows = tb.report_base(spark, tables_dir)
    g = rows.rollup("pday", "partner_id", "client_id").agg(
        F.grouping_id().alias("_g"), F.sum("total_cost").alias("total_cost"),
        F.sum("imp").alias("imp"), F.sum("click").alias("click"))
    level = (F.when(F.col("_g") == 0, F.lit("partner_client"))
             .when(F.col("_g") == 1, F.lit("partner"))
             .when(F.col("_g") == 3, F.lit("day")))
    return (g.select(level.alias("level"), "pday", "partner_id", "client_id", "total_cost",
                     "imp", "click").where(F.col("level").isNotNull()))


def hourly_cumulative_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly cost per partner and day with its running total through the day."""
    rows = tb.report_base(spark, tables_dir)
    hourly = rows.groupBy("pday", "partner_id", "phour").agg(
        F.coalesce(F.sum("total_cost"), F.lit(0).cast("decimal(28,2)")).alias("cost"))
    # Each window partition holds at most 24 rows (one per hour of a day).
    w = (Window.partitionBy("pday", "partner_id").orderBy("phour")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hourly.withColumn("running_cost", F.sum("cost").over(w).cast("decimal(28,2)"))


def approx_cost_quantiles_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of row cost per partner (GK sketch)."""
    rows = tb.report_base(spark, tables_dir).where(
        F.col("partner_id").isNotNull() & F.col("total_cost").isNotNull())
    q = F.percentile_approx("total_cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("partner_id").agg(q.alias("_q")).select(
        "partner_id", *[F.col("_q")[i].cast("double").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_tag_names(spark: SparkSession, tables_dir: str,
                         share: float = FREQUENT_SHARE) -> DataFrame:
    """Tag names held by at least ``share`` of all report rows.

    Counts are combined map-side per name, so the shuffle carries one row
    per distinct name per task; the name vocabulary is small, so the counts
    are exact, which meets any approximation bound.
    """
    rows = tb.report_base(spark, tables_dir)
    n = rows.count()
    counts = (rows.select(F.explode(row_tag_names("pytags")).alias("tag_name"))
              .groupBy("tag_name").agg(F.count(F.lit(1)).alias("est_rows")))
    return counts.where(F.col("est_rows") >= F.lit(n * share))


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: does the rollup keep the report's totals and rows?"""
    rows = tb.report_base(spark, tables_dir)
    return reconcile(rows, ru.daily_rollup_rows(rows))


def reconcile(rows: DataFrame, rolled: DataFrame) -> DataFrame:
    """Compare report rows with the rollup rows a job makes of them, per day."""
    inp = rows.groupBy("pday").agg(F.count(F.lit(1)).alias("input_rows"),
                                   *[F.sum(m).alias("in_" + m) for m in ru.MEASURES])
    out = rolled.groupBy("pday").agg(
        F.count(F.lit(1)).alias("groups"), *[F.sum(m).alias("out_" + m) for m in ru.MEASURES])
    j = inp.join(out, "pday")
    balanced = F.lit(True)
    for m in ru.MEASURES:
        balanced = balanced & F.col("in_" + m).eqNullSafe(F.col("out_" + m))
    return j.select("pday", "input_rows", "groups",
                    F.col("in_total_cost").cast("decimal(28,2)").alias("input_total_cost"),
                    F.col("out_total_cost").cast("decimal(28,2)").alias("output_total_cost"),
                    F.col("in_imp").alias("input_imp"), F.col("out_imp").alias("output_imp"),
                    balanced.alias("balanced"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the queries above return.

_COLS16 = ", ".join(REPORT_COLUMNS)

REPORT_ROW_VALIDATION_SQL = f"""WITH r AS (
  SELECT {_COLS16}, list_sort(list_filter([
    CASE WHEN pday IS NOT NULL AND (NOT regexp_full_match(pday, '[0-9]{{8}}')
                                    OR try_strptime(pday, '%Y%m%d') IS NULL) THEN 'bad_pday' END,
    CASE WHEN phour IS NOT NULL AND NOT regexp_full_match(phour, '([01][0-9]|2[0-3])') THEN 'bad_phour' END,
    CASE WHEN unbid < 0 OR bid < 0 OR imp < 0 OR click < 0 OR reach < 0 OR total_cost < 0
         THEN 'negative_measure' END], lambda x: x IS NOT NULL)) AS reasons
  FROM report_base)
SELECT * FROM r WHERE len(reasons) > 0"""

REPORT_DUPLICATE_ROWS_SQL = f"""SELECT {_COLS16}, count(*) AS copies FROM report_base
GROUP BY ALL HAVING count(*) > 1"""

_NAMES = r"""list_distinct(list_filter(
      list_transform(coalesce(string_split(pytags, ','), []::VARCHAR[]), lambda t: split_part(t, '=', 1)),
      lambda n: regexp_matches(n, '[^\x00-\x20]') AND NOT regexp_matches(n, '[.$#|:]|''''')))"""

TAG_NAME_FREQUENCY_SQL = f"""SELECT pday, tag_name, count(*) AS rows
FROM (SELECT pday, unnest({_NAMES}) AS tag_name FROM report_base) GROUP BY ALL"""

REJECTED_TAG_TOKENS_SQL = r"""WITH t AS (SELECT unnest(string_split(pytags, ',')) AS t FROM report_base
           WHERE pytags IS NOT NULL),
r AS (SELECT CASE
    WHEN NOT regexp_matches(t, '[^\x00-\x20]') THEN 'blank'
    WHEN NOT regexp_matches(split_part(t, '=', 1), '[^\x00-\x20]') THEN 'empty_name'
    WHEN regexp_matches(split_part(t, '=', 1), '[.$#|:]') THEN 'forbidden_character'
    WHEN contains(split_part(t, '=', 1), '''''') THEN 'doubled_quote' END AS reason FROM t)
SELECT reason, count(*) AS tokens FROM r WHERE reason IS NOT NULL GROUP BY ALL"""

PARTNER_DAILY_TOTALS_SQL = """SELECT pday, partner_id, count(*) AS rows, sum(total_cost) AS total_cost,
  sum(unbid)::BIGINT AS unbid, sum(bid)::BIGINT AS bid, sum(imp)::BIGINT AS imp,
  sum(click)::BIGINT AS click, sum(reach)::BIGINT AS reach
FROM report_base GROUP BY ALL"""

CAMPAIGN_DAILY_KPIS_SQL = """WITH s AS (
  SELECT pday, campaign_division_id, sum(imp)::BIGINT AS imp, sum(click)::BIGINT AS click,
         sum(total_cost) AS total_cost FROM report_base GROUP BY ALL)
SELECT *, CASE WHEN imp <> 0 THEN click::DOUBLE / imp END AS ctr,
          CASE WHEN imp <> 0 THEN total_cost::DOUBLE * 1000 / imp END AS cpm FROM s"""

TOP_CAMPAIGNS_BY_COST_SQL = """WITH s AS (
  SELECT pday, campaign_division_id, sum(total_cost) AS total_cost FROM report_base
  WHERE campaign_division_id IS NOT NULL AND total_cost IS NOT NULL GROUP BY ALL)
SELECT pday, (row_number() OVER (PARTITION BY pday ORDER BY total_cost DESC,
       campaign_division_id))::INTEGER AS rank, campaign_division_id, total_cost
FROM s QUALIFY rank <= 10"""

DAILY_SUBTOTALS_SQL = """SELECT CASE grouping(partner_id, client_id) WHEN 0 THEN 'partner_client'
       WHEN 1 THEN 'partner' ELSE 'day' END AS level, pday, partner_id, client_id,
       sum(total_cost) AS total_cost, sum(imp)::BIGINT AS imp, sum(click)::BIGINT AS click
FROM report_base GROUP BY GROUPING SETS ((pday, partner_id, client_id), (pday, partner_id), (pday))"""

HOURLY_CUMULATIVE_COST_SQL = """WITH h AS (
  SELECT pday, partner_id, phour, coalesce(sum(total_cost), 0) AS cost FROM report_base GROUP BY ALL)
SELECT pday, partner_id, phour, cost,
       sum(cost) OVER (PARTITION BY pday, partner_id ORDER BY phour) AS running_cost FROM h"""

APPROX_TOP_TAG_NAMES_SQL = f"""WITH c AS (
  SELECT tag_name, count(*) AS est_rows
  FROM (SELECT unnest({_NAMES}) AS tag_name FROM report_base) GROUP BY ALL)
SELECT * FROM c WHERE est_rows >= 0.01 * (SELECT count(*) FROM report_base)"""

ROLLUP_RECONCILIATION_SQL = """WITH i AS (
  SELECT pday, count(*) AS input_rows, sum(total_cost) AS tc, sum(unbid) AS u, sum(bid) AS b,
         sum(imp) AS im, sum(click) AS c, sum(reach) AS r FROM report_base GROUP BY pday),
g AS (
  SELECT pday, sum(total_cost) AS tc, sum(unbid) AS u, sum(bid) AS b, sum(imp) AS im,
         sum(click) AS c, sum(reach) AS r
  FROM report_base GROUP BY partner_id, pday, phour, pyid, client_id, campaign_division_id,
       sub_campaign_division_id, exe_campaign_division_id, sub_platform),
o AS (SELECT pday, count(*) AS groups, sum(tc) AS tc, sum(u) AS u, sum(b) AS b, sum(im) AS im,
             sum(c) AS c, sum(r) AS r FROM g GROUP BY pday)
SELECT i.pday, i.input_rows, o.groups, i.tc AS input_total_cost, o.tc AS output_total_cost,
       i.im::BIGINT AS input_imp, o.im::BIGINT AS output_imp,
       (i.tc IS NOT DISTINCT FROM o.tc AND i.u IS NOT DISTINCT FROM o.u AND i.b IS NOT DISTINCT FROM o.b
        AND i.im IS NOT DISTINCT FROM o.im AND i.c IS NOT DISTINCT FROM o.c
        AND i.r IS NOT DISTINCT FROM o.r) AS balanced
FROM i JOIN o USING (pday)"""
