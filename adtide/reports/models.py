"""Models over the report and the logs: anomalies, click rates, completed views, volumes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.functions.hours import hour_number, pday_of, phour_of
from adtide.operators import rollup as ru
from adtide.operators.parse import video_bids
from adtide.plans import tables as tb
from adtide.reports.views import completion_by_bid_hour
from adtide.session import new_run_dir
from adtide.sources.logs import BID_FILES, EVENT_FILES, take_files

Z_THRESHOLD = 3.0
HOLDOUT_PERCENT = 20
# Every tag name is hashed to one of these features.
TAG_FEATURES = 1024
# What is known of a bid is hashed to these features.
COMPLETION_FEATURES = 1 << 14
# A value that fewer bids carry than this says little yet.
COMPLETION_SMOOTHING = 20.0
# Weight of a day in the volume forecast against the day after it.
DAILY_FADING = 0.8
# An hour with fewer lines than this share of its log's median holds stragglers only.
FULL_HOUR_SHARE = 0.1


# -- hourly cost anomalies ----------------------------------------------------

def cost_anomalies(report: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Score each partner-hour against the partner's other hours.

    The model of a partner-hour is the mean and standard deviation of the
    same partner's *other* hours (leave-one-out, from the partner's sums
    and sums of squares, so no hour is compared with itself).  An hour is
    an anomaly when its cost is more than ``threshold`` deviations away.
    """
    hourly = (report.where(F.col("partner_id").isNotNull())
              .groupBy("partner_id", "pday", "phour")
              .agg(F.sum("total_cost").cast("double").alias("cost"))
              .where(F.col("cost").isNotNull()))
    stats = hourly.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cost").alias("_s"),
        F.sum(F.col("cost") * F.col("cost")).alias("_q"))
    x = hourly.join(stats, "partner_id")
    n1 = F.col("_n") - 1
    mean = F.try_divide(F.col("_s") - F.col("cost"), n1)
    var = F.try_divide(F.col("_q") - F.col("cost") * F.col("cost"), n1) - mean * mean
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    z = F.when((n1 >= 2) & (std > 0), F.try_divide(F.col("cost") - mean, std))
    return x.select("partner_id", "pday", "phour", "cost",
                    F.when(n1 >= 1, mean).alias("expected_cost"),
                    F.when(n1 >= 2, std).alias("expected_spread"),
                    z.alias("z_score"),
                    F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"))


def hourly_cost_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_anomalies(tb.report_base(spark, tables_dir))


# -- click-rate model -----------------------------------------------------------

def report_groups(report: DataFrame) -> DataFrame:
    """Rollup groups with click rate, names and a stable train/test split."""
    g = ru.rollup(report, ru.REPORT_KEYS, ("imp", "click"))
    key_hash = F.pmod(F.xxhash64(*[F.coalesce(F.col(k).cast("string"), F.lit("\x00"))
                                   for k in ru.REPORT_KEYS]), F.lit(100))
    has_rate = F.col("imp").isNotNull() & (F.col("imp") > 0) & F.col("click").isNotNull()
    return (g.withColumn("ctr", F.when(has_rate, F.col("click") / F.col("imp")))
            .withColumn("names", F.when(F.col("pytags") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("pytags", ",")))
            .withColumn("platform", F.coalesce("sub_platform", F.lit("(none)")))
            .withColumn("hour", F.coalesce("phour", F.lit("(none)")))
            .withColumn("split", F.when(key_hash < HOLDOUT_PERCENT, F.lit("test"))
                        .otherwise(F.lit("train"))))


def click_rate_pipeline() -> Pipeline:
    """Platform and hour one-hot, tag names as binary counts, weighted linear fit."""
    stages = [
        StringIndexer(inputCols=["platform", "hour"], outputCols=["_pi", "_hi"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_pi", "_hi"], outputCols=["_pv", "_hv"], handleInvalid="keep"),
        HashingTF(inputCol="names", outputCol="_tv", binary=True, numFeatures=TAG_FEATURES),
        VectorAssembler(inputCols=["_pv", "_hv", "_tv"], outputCol="features"),
        LinearRegression(labelCol="ctr", weightCol="imp", regParam=0.01, elasticNetParam=0.0,
                         predictionCol="_raw"),
    ]
    return Pipeline(stages=stages)


def click_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training groups, score every group (predictions in [0, 1])."""
    # Every fitting step reads the groups: write them once.
    root = new_run_dir(spark, "click_rate")
    report_groups(tb.report_base(spark, tables_dir)).write.parquet(root)
    groups = spark.read.parquet(root)
    train = groups.where((F.col("split") == "train") & F.col("ctr").isNotNull())
    model = click_rate_pipeline().fit(train)
    scored = model.transform(groups)
    pred = F.least(F.greatest(F.col("_raw"), F.lit(0.0)), F.lit(1.0))
    return scored.select(*ru.REPORT_KEYS, "imp", "click", "ctr",
                         pred.alias("predicted_ctr"), "split")


# -- completed views --------------------------------------------------------------

def viewed_bids(event_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    """Every video bid that led to a view, whether it was watched to the end, and what the model may know.

    That is the bid record and its hour, nothing that happens later.
    """
    rows = video_bids(impression_lines).withColumn("_bid_hour", hour_number("pday", "phour"))
    part = lambda group, field: fl.field_at("bid", (fl.GROUP_SEP, group), (fl.FIELD_SEP, field))
    known = {"exchange": part(0, 1), "partner": part(2, 0), "client": part(2, 1), "region": part(5, 1),
             "system": part(6, 0), "slot_size": part(7, 2), "hour": F.col("phour")}
    price = F.coalesce(fl.whole_number(fl.field_at("bid", *fl.PRICE_IN_BID)), F.lit(0))
    return rows.join(completion_by_bid_hour(event_lines), ["bid_uuid", "_bid_hour"]).select(
        "bid_uuid", "pday", "phour", F.col("complete").alias("completed"), (F.log1p(price) / 10).alias("price"),
        *[F.coalesce(c, F.lit("(none)")).alias(name) for name, c in known.items()])


def completion_scores(bids: DataFrame, smoothing: float = COMPLETION_SMOOTHING) -> DataFrame:
    """``bids`` with ``score``, the probability that the view is completed.

    A logistic regression on all rows, in which each value weighs as much as
    the number of its bids allows (``smoothing``).  The constant term is free
    of that, so the scores add up to the number of completed views, and the
    model cannot do worse than giving every row the same score.
    """
    total, done = bids.agg(F.count(F.lit(1)), F.count_if("completed")).first()
    if done in (0, total):  # nothing to learn, the empty table included
        return bids.withColumn("score", F.col("completed").cast("double"))
    names = ["exchange", "partner", "client", "region", "system", "slot_size", "hour", "price"]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=names, outputCol="_features", numFeatures=COMPLETION_FEATURES),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability", predictionCol="_class",
                           rawPredictionCol="_raw", regParam=smoothing / total, standardization=False, maxIter=100, tol=1e-8),
    ]).fit(bids.withColumn("_label", F.col("completed").cast("double")))
    scored = model.transform(bids).withColumn("score", F.get(vector_to_array("_probability"), F.lit(1)))
    return scored.select(*bids.columns, "score")


def view_completion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each viewed video bid was to be watched to the end."""
    found = viewed_bids(take_files(tb.event_log(spark, tables_dir), EVENT_FILES),
                        take_files(tb.impression_log(spark, tables_dir), BID_FILES))
    root = new_run_dir(spark, "completion")  # every fitting step reads the rows: write them once
    found.write.parquet(root)
    return completion_scores(spark.read.schema(found.schema).parquet(root)).select(
        "bid_uuid", "pday", "phour", "completed", "score")


# -- event volume forecast ------------------------------------------------------

def hourly_line_counts(event_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    """Lines per log and hour number, zero-filled over each log's span."""
    ev = take_files(event_lines, EVENT_FILES).select(F.lit("event").alias("log"), "pday", "phour")
    im = take_files(impression_lines, BID_FILES).select(F.lit("impression").alias("log"), "pday",
                                                         "phour")
    counts = (ev.unionByName(im).groupBy("log", hour_number("pday", "phour").alias("_h"))
              .agg(F.count(F.lit(1)).alias("lines")))
    span = counts.groupBy("log").agg(F.min("_h").alias("lo"), F.max("_h").alias("hi"))
    grid = span.select("log", F.explode(F.sequence("lo", "hi")).alias("_h"))
    return grid.join(counts, ["log", "_h"], "left").fillna(0, ["lines"])


def seasonal_forecast(counts: DataFrame) -> DataFrame:
    """Lines of every log in the 24 hours after the last hour that all logs have in full.

    Late lines trickle into hours after that one; those hours are neither
    forecast from nor counted.  An hour's forecast is the mean of the same
    hour on all past days, each weighing ``DAILY_FADING`` of the day after
    it; ``low`` and ``high`` are the least and most of those days.
    """
    usual = counts.groupBy("log").agg(F.median("lines").alias("_usual"))
    full = counts.join(usual, "log").where(F.col("lines") >= F.col("_usual") * FULL_HOUR_SHARE)
    end = full.groupBy("log").agg(F.max("_h").alias("_h")).agg(F.min("_h")).first()[0] or 0
    target = end + 1 + F.pmod(F.col("_h") - end - 1, F.lit(24))
    weight = F.pow(F.lit(DAILY_FADING), (target - F.col("_h")) / 24)
    f = counts.where(F.col("_h") <= end).groupBy("log", target.alias("_target")).agg(
        (F.sum(F.col("lines") * weight) / F.sum(weight)).alias("forecast_lines"),
        F.min("lines").alias("low"), F.max("lines").alias("high"), F.count(F.lit(1)).alias("days_used"))
    return f.select("log", pday_of("_target").alias("pday"), phour_of("_target").alias("phour"),
                    "forecast_lines", "low", "high", "days_used")


def event_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = hourly_line_counts(tb.event_log(spark, tables_dir),
                                tb.impression_log(spark, tables_dir))
    return seasonal_forecast(counts)
