"""Models: leave-one-out anomalies, held-out click rates, seasonal forecasts.

The report rows built here are made up for the test.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from adtide.reports import models
from tests.conftest import data_dir


def test_anomaly_scores_match_brute_force(spark):
    costs = [10, 11, 9, 10, 12, 10, 95, 11, 10, 9]
    rows = [(1, Decimal(c), "20260301", f"{h:02d}") for h, c in enumerate(costs)]
    rows += [(2, Decimal(5), "20260301", "00")]
    df = spark.createDataFrame(rows, "partner_id bigint, total_cost decimal(18,2), pday string, phour string")
    got = {(r.partner_id, r.phour): r for r in models.cost_anomalies(df).collect()}
    for h, c in enumerate(costs):
        others = costs[:h] + costs[h + 1:]
        mean = sum(others) / len(others)
        std = math.sqrt(sum((x - mean) ** 2 for x in others) / len(others))
        r = got[(1, f"{h:02d}")]
        assert abs(r.expected_cost - mean) < 1e-9
        assert abs(r.z_score - (c - mean) / std) < 1e-6
        assert r.is_anomaly == (abs((c - mean) / std) > 3)
    assert got[(1, "06")].is_anomaly and not got[(1, "05")].is_anomaly
    assert got[(2, "00")].z_score is None and not got[(2, "00")].is_anomaly


def test_click_rate_model_beats_the_mean_on_held_out_groups(spark):
    scored = models.click_rate_model(spark, data_dir("sf0.01"))
    test = scored.where((F.col("split") == "test") & F.col("ctr").isNotNull())
    train_mean = scored.where((F.col("split") == "train") & F.col("ctr").isNotNull()).agg(
        (F.sum("click") / F.sum("imp")).alias("m")).first().m
    err = test.agg(
        F.sum(F.col("imp") * (F.col("predicted_ctr") - F.col("ctr")) ** 2).alias("model"),
        F.sum(F.col("imp") * (F.lit(train_mean) - F.col("ctr")) ** 2).alias("base")).first()
    assert test.count() > 0
    assert err.model <= err.base
    assert scored.where((F.col("predicted_ctr") < 0) | (F.col("predicted_ctr") > 1)).count() == 0


def test_seasonal_forecast_repeats_a_daily_pattern(spark):
    pattern = [h % 5 + 1 for h in range(24)]
    rows = [("event", d * 24 + h, pattern[h] * 10) for d in range(10) for h in range(24)]
    counts = spark.createDataFrame(rows, "log string, _h bigint, lines bigint")
    got = {r.phour: r for r in models.seasonal_forecast(counts).collect()}
    assert len(got) == 24
    for h in range(24):
        r = got[f"{h:02d}"]
        assert abs(r.forecast_lines - pattern[h] * 10) < 1e-9 and r.days_used == 10
        assert r.pday == "19700111"


def test_forecast_ignores_a_tail_of_late_lines(spark):
    rows = [(log, h, 100) for log in ("event", "impression") for h in range(72)]
    rows += [("event", h, 1) for h in range(72, 90)]
    counts = spark.createDataFrame(rows, "log string, _h bigint, lines bigint")
    got = models.seasonal_forecast(counts).collect()
    assert {(r.log, r.pday, int(r.phour)) for r in got} == {
        (log, "19700104", h) for log in ("event", "impression") for h in range(24)}
    assert all(abs(r.forecast_lines - 100) < 1e-9 for r in got)


def test_reconciliation_finds_a_doubled_sum(spark):
    from adtide.operators import rollup as ru
    from adtide.plans import tables as tb
    from adtide.reports.report import reconcile
    rows = tb.report_base(spark, data_dir("sf0.001"))
    rolled = ru.daily_rollup_rows(rows)
    assert {r.balanced for r in reconcile(rows, rolled).collect()} == {True}
    doubled = rolled.withColumn("imp", F.col("imp") * 2)
    assert False in {r.balanced for r in reconcile(rows, doubled).collect()}


def _views(spark, n, rate):
    """``n`` made-up viewed bids; ``rate(exchange, number)`` says whether a view was completed."""
    rows = [(f"b{i}", "20260301", "00", bool(rate(i % 4, i)), 1.0, f"x{i % 4}", *[f"{c}{i * 7919 % 97}" for c in "pcr"],
             "os", "s", "00") for i in range(n)]
    return spark.createDataFrame(rows, "bid_uuid string, pday string, phour string, completed boolean, price double, "
                                 "exchange string, partner string, client string, region string, system string, "
                                 "slot_size string, hour string")


def _loss(rows, score):
    return -sum(math.log(score(r) if r.completed else 1 - score(r)) for r in rows) / len(rows)


def test_completion_scores_follow_what_matters(spark):
    # Views of exchange x0 are completed in 3 of 5 cases, others in 1 of 10.
    scored = models.completion_scores(_views(spark, 4000, lambda x, i: i // 4 % 10 < (6 if x == 0 else 1))).collect()
    mean = lambda rows: sum(r.score for r in rows) / len(rows)
    share = sum(r.completed for r in scored) / len(scored)
    assert abs(mean(scored) - share) < 0.001
    assert abs(mean([r for r in scored if r.exchange == "x0"]) - 0.6) < 0.05
    assert abs(mean([r for r in scored if r.exchange != "x0"]) - 0.1) < 0.03
    assert _loss(scored, lambda r: r.score) < _loss(scored, lambda r: share) * 0.9


def test_completion_scores_without_anything_to_learn(spark):
    assert {r.score for r in models.completion_scores(_views(spark, 9, lambda x, i: True)).collect()} == {1.0}
    assert {r.score for r in models.completion_scores(_views(spark, 9, lambda x, i: False)).collect()} == {0.0}
    assert models.completion_scores(_views(spark, 9, lambda x, i: True).limit(0)).count() == 0


def test_completion_scores_of_the_logs_keep_the_share(spark):
    rows = models.view_completion_model(spark, data_dir("sf0.01")).collect()
    share = sum(r.completed for r in rows) / len(rows)
    assert abs(sum(r.score for r in rows) / len(rows) - share) <= 0.05 * share
    assert _loss(rows, lambda r: r.score) <= 1.01 * _loss(rows, lambda r: share)
