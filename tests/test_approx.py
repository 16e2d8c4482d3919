"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from adtide.reports import logs, matching, report
from tests.conftest import data_dir, duck_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_bid_ids_within_bound(spark, sf):
    d = data_dir(sf)
    got = {(r.pday, r.phour): r.approx_bid_ids
           for r in logs.approx_distinct_bid_ids_by_hour(spark, d).collect()}
    _, exact = duck_rows(d, """SELECT pday, phour, count(DISTINCT
        string_split(string_split(string_split(value, chr(3))[2], chr(1))[2], chr(2))[1])
        FROM impression_log WHERE file_name GLOB 'impression_bid*.lzo'
          AND string_split(value, chr(3))[2] IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for pday, phour, n in exact:
        assert abs(got[(pday, phour)] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_users_within_bound(spark, sf):
    d = data_dir(sf)
    got = {(r.pday, r.phour): r.approx_users
           for r in logs.approx_distinct_users_by_hour(spark, d).collect()}
    _, exact = duck_rows(d, """SELECT pday, phour,
        count(DISTINCT string_split(string_split(value, chr(1))[3], chr(2))[1])
        FROM event_log WHERE file_name GLOB 'vcvr*.lzo'
          AND string_split(string_split(value, chr(1))[2], chr(2))[14] IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for pday, phour, n in exact:
        assert abs(got[(pday, phour)] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cost_quantiles_within_rank_bound(spark, sf):
    d = data_dir(sf)
    got = {r.partner_id: r for r in report.approx_cost_quantiles_by_partner(spark, d).collect()}
    con = duckdb.connect()
    costs = {}
    for pid, cost in con.sql(f"""SELECT partner_id, total_cost::DOUBLE FROM
            read_parquet('{d}/report_base.parquet')
            WHERE partner_id IS NOT NULL AND total_cost IS NOT NULL""").fetchall():
        costs.setdefault(pid, []).append(cost)
    assert set(got) == set(costs)
    for pid, values in costs.items():
        values.sort()
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[pid], name)
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_sample_is_reproducible_sub_multiset_of_right_size(spark):
    d = data_dir("sf0.01")
    a = matching.sampled_matched_audit(spark, d, fraction=0.1, seed=5)
    b = matching.sampled_matched_audit(spark, d, fraction=0.1, seed=5)
    c = matching.sampled_matched_audit(spark, d, fraction=0.1, seed=6)
    from adtide.plans.enrich import append_bid
    population = append_bid(spark, d)
    n, k = population.count(), a.count()
    assert a.exceptAll(population).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert c.exceptAll(a).count() > 0
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_frequent_tags_are_above_the_lower_bound(spark):
    d = data_dir("sf0.01")
    n = spark.read.parquet(f"{d}/report_base.parquet").count()
    rows = report.approx_top_tag_names(spark, d).collect()
    assert rows and all(r.est_rows >= 0.005 * n for r in rows)
    assert report.approx_top_tag_names(spark, d).where(F.col("tag_name") == "").count() == 0


def test_sampled_pairs_are_independent_of_copies_and_buckets(spark):
    from adtide.operators.sample import sampled_matches
    # Made-up lines: 60 events and 50 bids share one id, and ten pairs have ids of their own.
    place = ["'20260301' AS pday", "'00' AS phour"]
    key = lambda n: f"CASE WHEN id < {n} THEN 'hot' ELSE concat('b', id - {n}) END AS bid_uuid"
    events = spark.range(70).selectExpr(key(60), "concat('e', id div 2) AS value", *place)
    bids = spark.range(60).selectExpr(key(50), "concat('c', id) AS bid", *place)
    for fraction in (0.02, 0.5, 0.97):
        drawn = sampled_matches(events, bids, fraction, seed=3, bucket=20)
        n, k = 60 * 50 + 10, drawn.count()
        assert abs(k - fraction * n) <= 4 * math.sqrt(fraction * (1 - fraction) * n) + 1
        most = drawn.where("bid < 'c50' AND value < 'e30'").groupBy("value", "bid").count().agg({"count": "max"}).first()[0]
        assert most <= 2  # every line was made twice
