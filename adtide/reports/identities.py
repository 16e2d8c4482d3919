"""Which user ids belong to one viewer.

The event log and the bidders name users by ids of their own.  An enriched
line holds both, so it links them; ids linked directly or through others are
one viewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.functions.hours import hour_number
from adtide.operators.components import components
from adtide.operators.lookback import window_bids
from adtide.operators.parse import video_bids, well_formed_events
from adtide.plans import tables as tb
from adtide.plans.enrich import LOGS_SQL
from adtide.session import written
from adtide.sources.logs import BID_FILES, EVENT_FILES, take_files


def user_links(event_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    """Links ``a, b`` between user ids that join the same ids as all enriched lines do.

    The events of one bid id and hour match all bids of their window.  So each
    user there is linked with one user of the other log only, and the pairs of
    events and bids are never built.
    """
    own = ~F.col("bid_uuid").isin(*fl.SHARED_BID_IDS)
    events = well_formed_events(event_lines).where(own).select(
        "bid_uuid", hour_number("pday", "phour").alias("_hour"), fl.field_at("value", *fl.EVENT_USER).alias("user"),
        F.lit(True).alias("event"))
    bids = window_bids(video_bids(impression_lines).where(own)).select(
        "bid_uuid", "_hour", fl.field_at("bid", *fl.USER_IN_BID).alias("user"), F.lit(False).alias("event"))
    users = events.unionAll(bids).where(F.col("user") != "").distinct()
    both = users.groupBy("bid_uuid", "_hour").agg(
        F.min(F.when(F.col("event"), F.col("user"))).alias("of_event"),
        F.min(F.when(~F.col("event"), F.col("user"))).alias("of_bid")).where("of_event IS NOT NULL AND of_bid IS NOT NULL")
    other = F.when(F.col("event"), F.col("of_bid")).otherwise(F.col("of_event"))
    return users.join(both, ["bid_uuid", "_hour"]).select(F.col("user").alias("a"), other.alias("b")).distinct()


def viewers_of(links: DataFrame) -> DataFrame:
    """``user_id, viewer_id`` (the viewer's smallest user id) and ``viewer_ids`` (how many it has)."""
    links = written(links, "user_links")
    joined = components(links)
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component")).join(
        joined.select("node"), "node", "left_anti")
    found = joined.unionAll(alone)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("viewer_ids"))
    return found.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("viewer_id"), "viewer_ids")


def linked_viewer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewer of every user id that an enriched line links with another log's."""
    return viewers_of(user_links(take_files(tb.event_log(spark, tables_dir), EVENT_FILES),
                                 take_files(tb.impression_log(spark, tables_dir), BID_FILES)))


LINKED_VIEWER_IDS_SQL = LOGS_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """, l AS (
  SELECT string_split(string_split(value, chr(1))[3], chr(2))[1] AS a, string_split(string_split(bid, chr(1))[9], chr(2))[1] AS b
  FROM j WHERE bid IS NOT NULL AND bid_uuid NOT IN ('', '00000000-0000-0000-0000-000000000000')),
k AS (SELECT a, b FROM l WHERE a != '' AND b != '' UNION SELECT b, a FROM l WHERE a != '' AND b != ''),
reached AS (SELECT a AS user_id, a AS other FROM k UNION SELECT r.user_id, k.b FROM reached r JOIN k ON k.a = r.other)
SELECT user_id, min(other) AS viewer_id, count(*) AS viewer_ids FROM reached GROUP BY user_id"""
