"""What became of video views: typed lines, costs per exchange, and the funnel per partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.functions.hours import hour_number
from adtide.operators.lookback import MAX_LAG, MIN_LAG
from adtide.operators.parse import VIDEO, well_formed_events
from adtide.plans import tables as tb
from adtide.session import new_run_dir
from adtide.sources.logs import BID_FILES, EVENT_FILES, take_files

# Types of view events in the order in which a view passes them.
STAGES = ("vstart", "vq1", "vmid", "vq3", "vcomplete")
CLICK = "vclick"


def typed_lines(matched: DataFrame) -> DataFrame:
    """Columns of enriched lines (event, ``\\x03``, bid record).

    Text stays as it is; numbers and times that are not well-formed are NULL.
    """
    bid = F.substring_index("value", fl.RECORD_SEP, -1)
    event = F.substring(F.col("value"), F.lit(1), F.length("value") - F.length(bid) - 1)
    rows = matched.select(event.alias("event"), bid.alias("bid"), "pday", "phour")
    part = lambda group, field: ((fl.GROUP_SEP, group), (fl.FIELD_SEP, field))
    number = lambda field: fl.whole_number(fl.field_at("event", *part(1, field)))
    millis = fl.field_at("event", *fl.EVENT_TIME_MS)
    time = F.when(millis.rlike(r"\A[0-9]{13}\z"), millis).cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return rows.select(
        fl.field_at("event", *fl.EVENT_ID).alias("event_id"), fl.field_at("event", *fl.EVENT_TYPE).alias("event_type"),
        (epoch + F.make_dt_interval(secs=(time / F.lit(1000).cast("decimal(18,6)")))).alias("event_time"),
        number(0).alias("partner_id"), number(1).alias("client_id"), number(2).alias("campaign_division_id"),
        fl.field_at("event", *part(1, 6)).alias("sub_platform"), fl.field_at("event", *fl.EVENT_BID_ID).alias("bid_id"),
        fl.field_at("event", *fl.EVENT_USER).alias("user_id"), fl.field_at("event", *part(2, 3)).alias("page_url"),
        fl.field_at("bid", *fl.EXCHANGE_IN_BID).alias("exchange"),
        fl.whole_number(fl.field_at("bid", *fl.PRICE_IN_BID)).alias("bid_price"),
        fl.field_at("bid", *fl.SLOT_SIZE_IN_BID).alias("slot_size"), "pday", "phour")


def enriched_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored enriched lines as a typed table by day; lines without a bid go to a table of their own."""
    root = new_run_dir(spark, "typed_lines")
    matched = tb.table(spark, tables_dir, "enriched_prev").where(F.col("outcome") == "matched")
    whole = F.contains("value", F.lit(fl.RECORD_SEP))
    matched.where(~whole).write.parquet(f"{root}/without_bid")
    rows = typed_lines(matched.where(whole))
    rows.write.partitionBy("pday").parquet(f"{root}/lines")
    return spark.read.schema(rows.schema).parquet(f"{root}/lines").select(*rows.columns)


def completion_by_bid_hour(event_lines: DataFrame) -> DataFrame:
    """For each bid id and bid hour that some event looks back to, whether such an event is a completed view.

    One row per id and hour (``bid_uuid, _bid_hour, complete``), however many events there are.
    """
    complete = F.coalesce(fl.field_at("value", *fl.EVENT_TYPE) == STAGES[-1], F.lit(False))
    return (well_formed_events(event_lines).groupBy("bid_uuid", hour_number("pday", "phour").alias("_hour"))
            .agg(F.max(complete).alias("complete"))
            .select("bid_uuid", "complete", "_hour", F.explode(F.sequence(F.lit(MIN_LAG), F.lit(MAX_LAG))).alias("_lag"))
            .groupBy("bid_uuid", (F.col("_hour") - F.col("_lag")).alias("_bid_hour"))
            .agg(F.max("complete").alias("complete")))


def view_costs(event_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    """Per bid day and exchange: bids, wins, spend, and bids that were viewed and completed.

    Events are reduced to one row per id and hour before the join, so
    repeated events change nothing and no pairs are built.
    """
    bid = fl.field_at("value", *fl.BID_RECORD)
    slot = fl.field_at(bid, *fl.SLOT_GROUP_IN_BID, *fl.SLOT_TYPE_IN_SLOT)
    bids = impression_lines.where(slot == VIDEO).select(
        "pday", hour_number("pday", "phour").alias("_bid_hour"), fl.field_at(bid, *fl.BID_ID_IN_BID).alias("bid_uuid"),
        fl.field_at(bid, *fl.EXCHANGE_IN_BID).alias("exchange"),
        F.coalesce(fl.field_at("value", *fl.WIN_FLAG) == "1", F.lit(False)).alias("won"),
        fl.whole_number(fl.field_at("value", *fl.SETTLE_PRICE)).alias("price"))
    seen = completion_by_bid_hour(event_lines)
    rows = bids.join(seen, ["bid_uuid", "_bid_hour"], "left").groupBy("pday", "exchange").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if("won").alias("won"), F.sum(F.when(F.col("won"), F.col("price"))).alias("spend"),
        F.count("complete").alias("viewed"), F.count_if(F.coalesce("complete", F.lit(False))).alias("completed"))
    return rows.withColumn("cost_per_completed", F.col("spend") / F.nullif("completed", F.lit(0)))


def exchange_view_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What won video bids cost per day and exchange, and what a completed view cost."""
    return view_costs(take_files(tb.event_log(spark, tables_dir), EVENT_FILES),
                      take_files(tb.impression_log(spark, tables_dir), BID_FILES))


def view_funnel(event_lines: DataFrame) -> DataFrame:
    """Per day and partner, the views that reached each stage.

    A view is all events of one partner and bid id and belongs to the day of
    its first hour.  It reached a stage if an event of that stage or a later
    one arrived, since events get lost.
    """
    kind = fl.field_at("value", *fl.EVENT_TYPE)
    stage = F.array_position(F.array(*map(F.lit, STAGES)), F.coalesce(kind, F.lit("")))
    views = (well_formed_events(event_lines)
             .groupBy(fl.field_at("value", *fl.EVENT_PARTNER).alias("partner"), "bid_uuid")
             .agg(F.substring(F.min(F.concat("pday", "phour")), 1, 8).alias("pday"), F.max(stage).alias("stage"),
                  F.max(F.coalesce(kind == CLICK, F.lit(False))).alias("clicked")))
    reached = [F.count_if(F.col("stage") >= k).alias(name)
               for k, name in enumerate(("started", "q1", "mid", "q3", "completed"), 1)]
    rows = views.groupBy("pday", "partner").agg(F.count(F.lit(1)).alias("views"), *reached,
                                                F.count_if("clicked").alias("clicked"))
    return rows.withColumn("completion_rate", F.col("completed") / F.nullif("started", F.lit(0)))


def partner_view_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many views of each partner started, reached each quartile, completed and were clicked."""
    return view_funnel(take_files(tb.event_log(spark, tables_dir), EVENT_FILES))
