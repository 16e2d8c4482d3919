"""Cut the values the jobs need out of raw event and impression lines.

Malformed lines never fail a job: they are returned apart, with the reason,
unless the caller asks for strict handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.functions import fields as fl

VIDEO = "video"


def key_events(lines: DataFrame) -> DataFrame:
    """Pair each event line with the bid id it carries (NULL when absent)."""
    return lines.select(fl.field_at("value", *fl.EVENT_BID_ID).alias("bid_uuid"),
                        "value", "pday", "phour")


def well_formed_events(lines: DataFrame) -> DataFrame:
    """Event lines that carry a bid id, keyed by it."""
    return key_events(lines).where(F.col("bid_uuid").isNotNull())


def malformed_events(lines: DataFrame) -> DataFrame:
    """Event lines with no bid id field."""
    return (lines.where(fl.field_at("value", *fl.EVENT_BID_ID).isNull())
            .withColumn("reason", F.lit("no_bid_id")))


def extract_bids(lines: DataFrame) -> DataFrame:
    """The bid record of each impression line, keyed by bid id.

    ``bid`` is record 1 (NULL if absent); ``slot_type`` is field 1 of the
    bid's group 7, NULL when that group is absent or has one field.
    """
    bid = fl.field_at("value", *fl.BID_RECORD)
    return lines.select(
        fl.field_at(bid, *fl.BID_ID_IN_BID).alias("bid_uuid"),
        bid.alias("bid"),
        fl.field_at(bid, *fl.SLOT_GROUP_IN_BID, *fl.SLOT_TYPE_IN_SLOT).alias("slot_type"),
        "pday", "phour")


def bid_line_reason():
    """Why an impression line cannot be parsed, or NULL when it can."""
    bid = fl.field_at("value", *fl.BID_RECORD)
    return (F.when(bid.isNull(), F.lit("no_bid_record"))
            .when(fl.field_at(bid, *fl.SLOT_GROUP_IN_BID).isNull(), F.lit("no_slot_group")))


def malformed_bids(lines: DataFrame) -> DataFrame:
    """Impression lines lacking a bid record or its ad-slot group."""
    return (lines.withColumn("reason", bid_line_reason())
            .where(F.col("reason").isNotNull()))


def filter_video_bids(bids: DataFrame, slot_type: str = VIDEO) -> DataFrame:
    """Bids whose ad-slot type is exactly ``slot_type`` (case and spaces count)."""
    return (bids.where(F.col("slot_type") == F.lit(slot_type))
            .select("bid_uuid", "bid", "pday", "phour"))


def video_bids(lines: DataFrame, slot_type: str = VIDEO) -> DataFrame:
    """Video bids of impression lines: ``bid_uuid, bid, pday, phour``."""
    return filter_video_bids(extract_bids(lines), slot_type)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Event lines with their bid id (NULL marks a malformed line), parsed once."""
    return lines.select("value", "pday", "phour",
                        fl.field_at("value", *fl.EVENT_BID_ID).alias("bid_uuid"))


def parse_impression_lines(lines: DataFrame, slot_type: str = VIDEO) -> DataFrame:
    """The parts of impression lines the enrichment needs, in one pass.

    Keeps only video bids (``bid_uuid, bid``) and malformed lines (their raw
    ``value`` and ``reason``); every other line is dropped at the scan, so a
    cached copy holds a fraction of the log.
    """
    bid = fl.field_at("value", *fl.BID_RECORD)
    slot = fl.field_at(bid, *fl.SLOT_GROUP_IN_BID)
    video = F.coalesce(fl.field_at(slot, *fl.SLOT_TYPE_IN_SLOT) == F.lit(slot_type), F.lit(False))
    reason = (F.when(bid.isNull(), F.lit("no_bid_record"))
              .when(slot.isNull(), F.lit("no_slot_group")))
    return (lines.select("pday", "phour",
                         F.when(video, fl.field_at(bid, *fl.BID_ID_IN_BID)).alias("bid_uuid"),
                         F.when(video, bid).alias("bid"),
                         reason.alias("reason"),
                         F.when(reason.isNotNull(), F.col("value")).alias("value"))
            .where(video | reason.isNotNull()))


def rejected_log_lines(event_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    """Every malformed line of both logs with the reason it cannot be parsed."""
    cols = ["log", "reason", "value", "pday", "phour", "file_name"]
    ev = malformed_events(event_lines).withColumn("log", F.lit("event")).select(*cols)
    im = malformed_bids(impression_lines).withColumn("log", F.lit("impression")).select(*cols)
    return ev.unionByName(im)
