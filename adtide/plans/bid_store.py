"""A typed table of bids by hour, parsed once and joined many times.

The table is bucketed by bid id.  The enrichment of an hour reads the stored
bids of its window and joins them bucket by bucket: they are neither parsed
nor shuffled again, only the events of the hour move.

Ids that at least one in a hundred lines carry (the all-zero default id, the
empty id) would keep one bucket busy alone.  There are at most a hundred of
them in each log; their lines are joined apart, by a shuffle whose large
partitions Spark splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.functions.hours import hours_predicate, shift_ptime
from adtide.operators import lookback as lb
from adtide.operators.parse import VIDEO, malformed_bids, parse_event_lines
from adtide.plans import tables as tb
from adtide.session import new_run_dir
from adtide.sinks.files import ROWS_PER_FILE, spread_by_folder
from adtide.sources.logs import BID_FILES, EVENT_FILES, scan_hours, take_files

BID_COLUMNS = ("bid_id string, bid string, bid_time timestamp_ntz, exchange string, bid_price bigint, partner_id bigint, "
               "client_id bigint, creative string, region string, slot_type string, slot_size string, user_id string, "
               "won boolean, settle_price bigint, pday string, phour string")
HOT_SHARE = 0.01
HOT_LINES = 100_000


def typed_bids(lines: DataFrame) -> DataFrame:
    """The columns of the store for every impression line that holds a bid with an ad slot.

    Text stays as it is; numbers and times that are not well-formed are NULL.
    """
    bid = fl.field_at("value", *fl.BID_RECORD)
    rows = lines.where(fl.field_at(bid, *fl.SLOT_GROUP_IN_BID).isNotNull()).select("value", bid.alias("bid"), "pday", "phour")
    part = lambda group, field: fl.field_at("bid", (fl.GROUP_SEP, group), (fl.FIELD_SEP, field))
    number = lambda group, field: fl.whole_number(part(group, field))
    millis = F.when(part(0, 0).rlike(r"\A[0-9]{13}\z"), part(0, 0)).cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return rows.select(
        part(1, 0).alias("bid_id"), "bid",
        (epoch + F.make_dt_interval(secs=millis / F.lit(1000).cast("decimal(18,6)"))).alias("bid_time"),
        part(0, 1).alias("exchange"), number(1, 1).alias("bid_price"), number(2, 0).alias("partner_id"),
        number(2, 1).alias("client_id"), part(4, 0).alias("creative"), part(5, 1).alias("region"),
        part(7, 1).alias("slot_type"), part(7, 2).alias("slot_size"), part(8, 0).alias("user_id"),
        F.coalesce(fl.field_at("value", *fl.WIN_FLAG) == "1", F.lit(False)).alias("won"),
        fl.whole_number(fl.field_at("value", *fl.SETTLE_PRICE)).alias("settle_price"), "pday", "phour")


def create_store(spark: SparkSession, table: str, path: str, buckets: int) -> None:
    """Define the bid table over folder ``path``.  The number of buckets holds for the life of the folder.

    For joins without a shuffle of the bids, choose at least as many buckets
    as the session has shuffle partitions.
    """
    spark.sql(f"CREATE TABLE {table} ({BID_COLUMNS}) USING parquet PARTITIONED BY (pday, phour) "
              f"CLUSTERED BY (bid_id) INTO {int(buckets)} BUCKETS LOCATION '{path}'")


def _buckets(spark: SparkSession, table: str) -> int:
    rows = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0].data_type)


def store_hours(lines: DataFrame, table: str, malformed_root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Parse impression lines into the bid table; hours that they cover are replaced, others stay.

    Lines without a bid or ad slot go to ``malformed_root`` by hour, with the reason.
    """
    spark = lines.sparkSession
    bids = typed_bids(lines)
    hours = {(r.pday, r.phour) for r in lines.select("pday", "phour").distinct().collect()}
    full = {(r.pday, r.phour) for r in bids.select("pday", "phour").distinct().collect()}
    bucket = F.pmod(F.hash("bid_id"), F.lit(_buckets(spark, table)))
    rows = spread_by_folder(bids.withColumn("_place", bucket), ["pday", "phour", "_place"], rows_per_file)
    rows.select(*bids.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
    none = spark.createDataFrame([], bids.schema).drop("pday", "phour")
    for pday, phour in sorted(hours - full):  # an hour that has no bids any more
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (pday = '{pday}', phour = '{phour}') SELECT * FROM {{none}}",
                  none=none)
    (malformed_bids(lines).select("reason", "value", "file_name", "pday", "phour").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pday", "phour").parquet(malformed_root))


def _hot_ids(rows: DataFrame) -> set[str]:
    """Ids on at least ``HOT_SHARE`` of the rows (so at most ``1 / HOT_SHARE`` of them) and on ``HOT_LINES`` of them."""
    counts = rows.groupBy("bid_uuid").agg(F.count(F.lit(1)).alias("n"))
    least = max(HOT_LINES, HOT_SHARE * rows.count())
    return {r.bid_uuid for r in counts.where(F.col("n") >= least).collect()}


def _without(ids: set[str]) -> Column:
    return ~F.col("bid_uuid").isin(sorted(ids)) if ids else F.lit(True)


def enrich_hour_from_store(event_lines: DataFrame, table: str, hour: str, min_lag: int = lb.MIN_LAG,
                           max_lag: int = lb.MAX_LAG, slot_type: str = VIDEO) -> lb.Enriched:
    """Enrich the events of one hour against the stored bids of its window.

    Equals an enrichment from the raw log.  Malformed impression lines were
    set apart when the bids were stored; ``rejected`` holds event lines.
    """
    spark = event_lines.sparkSession
    events = parse_event_lines(scan_hours(event_lines, hour, hour, EVENT_FILES))
    good = events.where(F.col("bid_uuid").isNotNull())
    window = hours_predicate(shift_ptime(hour, -max_lag), shift_ptime(hour, -min_lag))
    bids = (spark.table(table).where(window & (F.col("slot_type") == slot_type))
            .select(F.col("bid_id").alias("bid_uuid"), "bid", "pday", "phour"))
    hot = _hot_ids(good) | _hot_ids(bids)
    few, stored = good.where(_without(hot)), bids.where(_without(hot))
    # All stored bids lie in the window of this one hour, so the id alone decides.
    matched = few.join(stored.select("bid_uuid", "bid"), "bid_uuid").select("value", "bid", "pday", "phour")
    unmatched = few.join(stored.select("bid_uuid"), "bid_uuid", "left_anti").select("value", "pday", "phour")
    if hot:
        many, others = good.where(~_without(hot)), bids.where(~_without(hot))
        matched = matched.unionByName(lb.matched_events(many, others, min_lag, max_lag).select(*matched.columns))
        unmatched = unmatched.unionByName(lb.unmatched_events(many, others, min_lag, max_lag).select(*unmatched.columns))
    bad = events.where(F.col("bid_uuid").isNull()).select(F.lit("rejected_event").alias("outcome"), "value", "pday", "phour")
    return lb.Enriched(lb.append_bid(matched), unmatched, bad)


def hourly_bid_store(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Parse the whole impression log into a bid store and return what it holds.

    Without ``buckets``, there are as many as fill the files of the largest hour.
    """
    lines = take_files(tb.impression_log(spark, tables_dir), BID_FILES)
    if buckets is None:
        largest = lines.groupBy("pday", "phour").count().agg(F.max("count")).first()[0] or 0
        buckets = 1 + largest // ROWS_PER_FILE
    root = new_run_dir(spark, "bids")
    table = "bids_" + root.rsplit("/", 1)[1]
    create_store(spark, table, f"{root}/bids", buckets)
    store_hours(lines, table, f"{root}/malformed")
    return spark.table(table)


# DuckDB statement of what the store holds.
_NUMBER = lambda text: f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN {text}::BIGINT END"
_PART = lambda group, field: f"string_split(string_split(bid, chr(1))[{group + 1}], chr(2))[{field + 1}]"
_WIN = lambda field: f"string_split(string_split(string_split(value, chr(3))[3], chr(1))[1], chr(2))[{field + 1}]"

HOURLY_BID_STORE_SQL = f"""WITH b AS (SELECT *, string_split(value, chr(3))[2] AS bid FROM impression_log
  WHERE file_name GLOB 'impression_bid*.lzo')
SELECT {_PART(1, 0)} AS bid_id, bid,
  CASE WHEN regexp_full_match({_PART(0, 0)}, '[0-9]{{13}}') THEN make_timestamp({_PART(0, 0)}::BIGINT * 1000) END AS bid_time,
  {_PART(0, 1)} AS exchange, {_NUMBER(_PART(1, 1))} AS bid_price, {_NUMBER(_PART(2, 0))} AS partner_id,
  {_NUMBER(_PART(2, 1))} AS client_id, {_PART(4, 0)} AS creative, {_PART(5, 1)} AS region, {_PART(7, 1)} AS slot_type,
  {_PART(7, 2)} AS slot_size, {_PART(8, 0)} AS user_id, coalesce({_WIN(0)} = '1', FALSE) AS won,
  {_NUMBER(_WIN(1))} AS settle_price, pday, phour
FROM b WHERE string_split(bid, chr(1))[8] IS NOT NULL"""
