"""The lookback join and the enrichment job on hand-built lines.

Every line below is made up for the test; ids, slot types and hours are
chosen to hit one rule each.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from adtide.operators import lookback as lb
from adtide.operators.parse import video_bids, well_formed_events
from adtide.operators.prefilter import bloom_prefilter
from adtide.plans.enrich import (MalformedLines, NoEventFiles, enrich, read_enriched,
                                 run_enrich)
from adtide.sinks.files import write_hour_lines
from adtide.sources.logs import read_written_lines

A, B, C = "\x01", "\x02", "\x03"
HOUR = "2018030100"
LOG = "value string, pday string, phour string, file_name string"


def event_line(n: int, bid_id: str) -> str:
    return f"v{n}" + A + B * 13 + bid_id + A + "view"


def bid_line(n: int, bid_id: str, slot: str | None) -> str:
    slot_group = "s" if slot is None else "s" + B + slot
    return f"i{n}" + C + "c0" + A + bid_id + A * 6 + slot_group + A + f"u{n}"


# (id, events, bids, bid hour, slot type, matched rows, unmatched rows)
CASES = [
    ("a", 1, 1, "2018030100", "video", 1, 0),    # same hour
    ("b", 1, 1, "2018022821", "video", 1, 0),    # oldest hour allowed
    ("c", 1, 1, "2018022820", "video", 0, 1),    # one hour too old
    ("d", 1, 1, "2018030101", "video", 0, 1),    # bid after the event
    ("e", 2, 3, "2018022823", "video", 6, 0),    # fan-out
    ("f", 1, 1, "2018022823", "banner", 0, 1),   # other slot type
    ("g", 1, 1, "2018022823", "Video", 0, 1),    # case matters
    ("h", 1, 1, "2018022823", None, 0, 1),       # one-field slot group
    ("i", 1, 0, None, None, 0, 1),               # no bid
    ("j", 0, 1, "2018022823", "video", 0, 0),    # no event
    ("", 1, 1, "2018022823", "video", 1, 0),     # empty id matches empty id
]


@pytest.fixture(scope="module")
def case_lines(spark):
    events, bids, n = [], [], 0
    for bid_id, n_ev, n_bid, bid_hour, slot, _, _ in CASES:
        for _ in range(n_ev):
            n += 1
            events.append((event_line(n, bid_id), HOUR[:8], HOUR[8:], "vcvr_1.lzo"))
        for _ in range(n_bid):
            n += 1
            bids.append((bid_line(n, bid_id, slot), bid_hour[:8], bid_hour[8:], "impression_bid_1.lzo"))
    events.append(("broken", HOUR[:8], HOUR[8:], "vcvr_1.lzo"))
    bids.append(("broken", "20180228", "23", "impression_bid_1.lzo"))
    return spark.createDataFrame(events, LOG), spark.createDataFrame(bids, LOG)


def _by_id(rows):
    out = {}
    for r in rows:
        bid_id = r.value.split(A)[1].split(B)[13]
        out[bid_id] = out.get(bid_id, 0) + 1
    return out


def test_lookback_cases(case_lines):
    ev, im = case_lines
    out = enrich(ev, im)
    matched, unmatched = _by_id(out.matched.collect()), _by_id(out.unmatched.collect())
    for bid_id, _, _, _, _, want_m, want_u in CASES:
        assert matched.get(bid_id, 0) == want_m, bid_id
        assert unmatched.get(bid_id, 0) == want_u, bid_id
    rejected = sorted(r.outcome for r in out.rejected.collect())
    assert rejected == ["rejected_event", "rejected_impression"]


def test_matched_line_is_event_then_bid(case_lines):
    ev, im = case_lines
    row = [r for r in enrich(ev, im).matched.collect() if r.value.startswith("v1" + A)][0]
    event, bid = row.value.split(C, 1)
    assert event == event_line(1, "a") and bid == bid_line(2, "a", "video").split(C)[1]
    assert (row.pday, row.phour) == ("20180301", "00")


def test_min_lag_one_skips_the_event_hour(case_lines):
    ev, im = case_lines
    matched = _by_id(lb.matched_events(well_formed_events(ev), video_bids(im), min_lag=1, max_lag=3).collect())
    assert matched.get("a", 0) == 0 and matched.get("b", 0) == 1


def test_a_hot_bid_id_is_split(spark):
    """Made-up logs in which most bids carry one id that few events refer to."""
    events = spark.range(400).select(
        F.when(F.col("id") < 2, "0").otherwise(F.col("id").cast("string")).alias("bid_uuid"),
        F.concat(F.lit("event"), "id").alias("value"), F.lit("20260301").alias("pday"),
        F.when(F.col("id") < 200, "01").otherwise("02").alias("phour"))
    bids = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, "0").otherwise(F.col("id").cast("string")).alias("bid_uuid"),
        F.sha2(F.col("id").cast("string"), 512).alias("bid"), F.lit("20260301").alias("pday"),
        F.when(F.col("id") < 50_000, "00").otherwise("01").alias("phour"))
    settings = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lb.matched_events(events, bids)
        assert joined.groupBy().count().first()[0] >= 2 * 40_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_rerun_leaves_no_old_line(spark, case_lines, tmp_root):
    ev, im = case_lines
    roots = [f"{tmp_root}/{n}" for n in ("matched", "unmatched", "rejected")]
    hours = ev.select(F.concat("pday", "phour")).distinct().collect()
    first, last = min(hours)[0], max(hours)[0]
    run_enrich(ev, im, first, last, *roots)
    assert read_enriched(spark, *roots).where("outcome = 'matched'").count() > 0
    # Another hour's output must outlive the rerun.
    other = spark.createDataFrame([("kept", "20170101", "00")], "value string, pday string, phour string")
    write_hour_lines(other, roots[0])
    run_enrich(ev, im.limit(0), first, last, *roots)
    rows = read_enriched(spark, *roots).where("outcome = 'matched'").collect()
    assert [r.value for r in rows] == ["kept"]


def test_every_event_is_matched_or_unmatched_once(spark):
    from tests.conftest import data_dir
    from adtide.plans import tables as tb
    from adtide.sources.logs import EVENT_FILES, BID_FILES, take_files
    d = data_dir("sf0.01")
    events = well_formed_events(take_files(tb.event_log(spark, d), EVENT_FILES))
    joined = lb.lookback_join(events, video_bids(take_files(tb.impression_log(spark, d), BID_FILES)))
    hits = joined.groupBy("value", "pday", "phour").agg(
        F.max(F.col("bid").isNotNull().cast("int")).alias("hit"),
        F.sum(F.col("bid").isNull().cast("int")).alias("nulls"))
    # An event with a bid never also appears with a NULL bid.
    assert hits.where((F.col("hit") == 1) & (F.col("nulls") > 0)).count() == 0
    per_line = events.groupBy("value", "pday", "phour").count()
    unmatched = joined.where(F.col("bid").isNull()).groupBy("value", "pday", "phour").count()
    assert unmatched.join(per_line, ["value", "pday", "phour"]).where(
        unmatched["count"] != per_line["count"]).count() == 0


def test_prefilter_is_a_small_superset_and_keeps_the_join(spark):
    from tests.conftest import data_dir
    from adtide.plans import tables as tb
    from adtide.sources.logs import EVENT_FILES, BID_FILES, take_files
    d = data_dir("sf0.01")
    events = well_formed_events(take_files(tb.event_log(spark, d), EVENT_FILES))
    bids = video_bids(take_files(tb.impression_log(spark, d), BID_FILES))
    exact = lb.semi_join_bids(bids, events)
    approx = bloom_prefilter(bids, events)
    assert exact.exceptAll(approx).count() == 0
    extra = approx.exceptAll(exact).count()
    assert extra <= 0.01 * bids.exceptAll(exact).count()
    a = lb.lookback_join(events, approx)
    b = lb.lookback_join(events, bids)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0



@pytest.mark.parametrize("cache_parsed", [False, True])
def test_run_enrich_writes_replaces_and_refuses(spark, case_lines, tmp_root, cache_parsed):
    ev, im = case_lines
    roots = [f"{tmp_root}/m", f"{tmp_root}/u", f"{tmp_root}/r"]
    assert run_enrich(ev, im, HOUR, HOUR, *roots, cache_parsed=cache_parsed) == [HOUR]
    first = read_enriched(spark, *roots).collect()
    # A rerun replaces, never appends.
    run_enrich(ev, im, HOUR, HOUR, *roots, cache_parsed=cache_parsed)
    again = read_enriched(spark, *roots).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    counts = {}
    for r in again:
        counts[r.outcome] = counts.get(r.outcome, 0) + 1
    assert counts == {"matched": 9, "unmatched": 6, "rejected_event": 1, "rejected_impression": 1}
    files = glob.glob(f"{tmp_root}/m/pday=20180301/phour=00/part-*")
    assert 1 <= len(files) <= 20
    with pytest.raises(NoEventFiles):
        run_enrich(ev, im, "2018030105", "2018030105", *roots)
    with pytest.raises(MalformedLines):
        run_enrich(ev, im, HOUR, HOUR, *roots, strict=True)


def test_range_run_equals_single_hours(spark, tmp_root):
    from tests.conftest import data_dir
    from adtide.plans import tables as tb
    d = data_dir("sf0.01")
    ev, im = tb.event_log(spark, d), tb.impression_log(spark, d)
    hours = ["2026030100", "2026030101", "2026030102"]
    rng = [f"{tmp_root}/range/{x}" for x in "mur"]
    run_enrich(ev, im, hours[0], hours[-1], *rng)
    whole = read_enriched(spark, *rng)
    parts = None
    for h in hours:
        roots = [f"{tmp_root}/{h}/{x}" for x in "mur"]
        run_enrich(ev, im, h, h, *roots)
        got = read_enriched(spark, *roots)
        parts = got if parts is None else parts.unionByName(got)
    own = F.col("outcome") != "rejected_impression"
    assert whole.where(own).exceptAll(parts.where(own)).count() == 0
    assert parts.where(own).exceptAll(whole.where(own)).count() == 0
    bad_whole = whole.where(~own)
    bad_parts = parts.where(~own).distinct()
    assert bad_whole.exceptAll(bad_parts).count() == 0 and bad_parts.exceptAll(bad_whole).count() == 0


def test_text_log_round_trip_keeps_carriage_returns(spark, tmp_root):
    from adtide.sinks.files import write_hour_lines
    from adtide.sources.logs import read_text_log
    rows = [("a\r", "20260301", "01"), ("", "20260301", "01"), ("b" + A + "c", "20260228", "23")]
    lines = spark.createDataFrame(rows, "value string, pday string, phour string")
    write_hour_lines(lines, tmp_root + "/t")
    back = read_written_lines(spark, tmp_root + "/t").collect()
    assert sorted(map(tuple, back)) == sorted(rows)
    got = read_text_log(spark, tmp_root + "/t", "2026022822", "2026030101", codecs=None)
    assert sorted((r.value, r.pday, r.phour) for r in got.collect()) == sorted(rows)
    assert all(r.file_name.startswith("part-") for r in got.collect())
    none = read_text_log(spark, tmp_root + "/t", "2026010100", "2026010101", codecs=None)
    assert none.count() == 0


def test_lzo_text_round_trip(spark, tmp_root):
    from adtide.sources.logs import LZO_CODECS, read_text_log
    rows = [("x" + B + "y", "20260301", "01"), ("z", "20260301", "01")]
    df = spark.createDataFrame(rows, "value string, pday string, phour string")
    (df.write.option("compression", "io.airlift.compress.lzo.LzopCodec")
       .partitionBy("pday", "phour").text(tmp_root + "/lzo"))
    names = [os.path.basename(p) for p in glob.glob(tmp_root + "/lzo/pday=*/phour=*/*")]
    assert any(n.endswith(".lzo") for n in names)
    got = read_text_log(spark, tmp_root + "/lzo", "2026030101", pattern="part*.lzo",
                        codecs=LZO_CODECS)
    assert sorted((r.value, r.pday, r.phour) for r in got.collect()) == sorted(rows)


def test_latest_bid_counts_once(spark):
    # Made-up events and bids.
    events = spark.createDataFrame(
        [("a", "e1", "20260301", "00"), ("a", "e1", "20260228", "23"), ("a", "e1", "20260228", "23"),
         ("a", "e2", "20260301", "03"), ("", "e3", "20260301", "01"), ("b", "e4", "20260301", "01")],
        "bid_uuid string, value string, pday string, phour string")
    bids = spark.createDataFrame(
        [("a", "z", "20260228", "20"), ("a", "m", "20260228", "23"), ("a", "n", "20260228", "23"), ("a", "y", "20260301", "00"),
         ("", "x", "20260301", "01"), ("", "x", "20260301", "01"), ("b", "late", "20260301", "02"), ("b", "old", "20260228", "21")],
        "bid_uuid string, bid string, pday string, phour string")
    got = sorted(tuple(r) for r in lb.latest_bid(events, bids).collect())
    assert got == [("e1", "20260228", "23", "n"), ("e2", "20260301", "03", "y"), ("e3", "20260301", "01", "x"),
                   ("e4", "20260301", "01", None)]
