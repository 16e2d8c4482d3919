"""Each named query against a DuckDB statement of what it must return."""

from __future__ import annotations

import pytest

from adtide.plans import bid_store, enrich, incremental, publish, republish, rollup, runs, scans
from adtide.reports import identities, logs, matching, outputs, report, viewers, win_rates
from adtide.streaming import enrich as stream_enrich
from adtide.streaming import publish as stream_publish
from adtide.streaming import rollup as stream_rollup
from tests.conftest import data_dir, duck_rows, normalized

CASES = [
    (enrich.enrich_events, enrich.ENRICH_EVENTS_SQL),
    (enrich.enrich_events_range, enrich.ENRICH_EVENTS_RANGE_SQL),
    (enrich.key_events, enrich.KEY_EVENTS_SQL),
    (enrich.extract_bids, enrich.EXTRACT_BIDS_SQL),
    (enrich.filter_video_bids, enrich.FILTER_VIDEO_BIDS_SQL),
    (enrich.distinct_event_keys, enrich.DISTINCT_EVENT_KEYS_SQL),
    (enrich.semi_join_bids, enrich.SEMI_JOIN_BIDS_SQL),
    (enrich.lookback_join, enrich.LOOKBACK_JOIN_SQL),
    (enrich.left_join_bids, enrich.LEFT_JOIN_BIDS_SQL),
    (enrich.filter_matched, enrich.FILTER_MATCHED_SQL),
    (enrich.append_bid, enrich.APPEND_BID_SQL),
    (enrich.anti_join_events, enrich.ANTI_JOIN_EVENTS_SQL),
    (enrich.sink_matched_text, enrich.SINK_MATCHED_TEXT_SQL),
    (enrich.sink_unmatched_text, enrich.SINK_UNMATCHED_TEXT_SQL),
    (enrich.rejected_log_lines, enrich.REJECTED_LOG_LINES_SQL),
    (enrich.single_bid_enrichment, enrich.SINGLE_BID_ENRICHMENT_SQL),
    (rollup.sum_measures, rollup.SUM_MEASURES_SQL),
    (rollup.merge_tag_names, rollup.MERGE_TAG_NAMES_SQL),
    (rollup.day_level_rollup, rollup.DAY_LEVEL_ROLLUP_SQL),
    (rollup.scan_report_day_query, rollup.SCAN_REPORT_DAY_SQL),
    (rollup.daily_rollup, rollup.DAILY_ROLLUP_SQL),
    (rollup.daily_rollup_range, rollup.DAILY_ROLLUP_RANGE_SQL),
    (rollup.sink_partitioned_orc, rollup.SINK_PARTITIONED_ORC_SQL),
    (rollup.sql_merge_tags, rollup.SQL_MERGE_TAGS_SQL),
    (rollup.replace_partition, rollup.REPLACE_PARTITION_SQL),
    (rollup.upsert_rollup_store, rollup.UPSERT_ROLLUP_STORE_SQL),
    (rollup.rollup_store_versions, rollup.ROLLUP_STORE_VERSIONS_SQL),
    (scans.delimited_field, scans.DELIMITED_FIELD_SQL),
    (scans.hour_buckets, scans.HOUR_BUCKETS_SQL),
    (scans.scan_hour_log, scans.SCAN_HOUR_LOG_SQL),
    (scans.scan_lookback_log, scans.SCAN_LOOKBACK_LOG_SQL),
    (scans.scan_text_partition, scans.SCAN_TEXT_PARTITION_SQL),
    (scans.tag_names, scans.TAG_NAMES_SQL),
    (scans.clean_tag_names, scans.CLEAN_TAG_NAMES_SQL),
    (publish.publish_hour, publish.PUBLISH_HOUR_SQL),
    (publish.sink_kafka, publish.SINK_KAFKA_SQL),
    (publish.enrich_and_publish_hour, publish.ENRICH_AND_PUBLISH_HOUR_SQL),
    (republish.republish_after_rerun, republish.REPUBLISH_AFTER_RERUN_SQL),
    (runs.job_run_status, runs.JOB_RUN_STATUS_SQL),
    (runs.publish_backlog, runs.PUBLISH_BACKLOG_SQL),
    (runs.run_coverage_gaps, runs.RUN_COVERAGE_GAPS_SQL),
    (runs.resume_rollup_backfill, runs.RESUME_ROLLUP_BACKFILL_SQL),
    (runs.resume_enrich_backfill, runs.RESUME_ENRICH_BACKFILL_SQL),
    (matching.match_rate_by_hour, matching.MATCH_RATE_BY_HOUR_SQL),
    (matching.partner_match_rate, matching.PARTNER_MATCH_RATE_SQL),
    (matching.match_lag_distribution, matching.MATCH_LAG_DISTRIBUTION_SQL),
    (matching.bid_fanout_hotspots, matching.BID_FANOUT_HOTSPOTS_SQL),
    (matching.orphan_video_bids, matching.ORPHAN_VIDEO_BIDS_SQL),
    (matching.unmatched_reasons, matching.UNMATCHED_REASONS_SQL),
    (matching.rematch_unmatched_events, matching.REMATCH_UNMATCHED_EVENTS_SQL),
    (outputs.enrich_stale_hour_outputs, outputs.STALE_HOUR_OUTPUTS_SQL),
    (identities.linked_viewer_ids, identities.LINKED_VIEWER_IDS_SQL),
    (win_rates.win_rate_curve, win_rates.WIN_RATE_CURVE_SQL),
    (logs.slot_type_mix, logs.SLOT_TYPE_MIX_SQL),
    (logs.hour_completeness, logs.HOUR_COMPLETENESS_SQL),
    (logs.log_file_inventory, logs.LOG_FILE_INVENTORY_SQL),
    (logs.duplicate_event_lines, logs.DUPLICATE_EVENT_LINES_SQL),
    (logs.late_event_arrivals, logs.LATE_EVENT_ARRIVALS_SQL),
    (logs.event_volume_by_type, logs.EVENT_VOLUME_BY_TYPE_SQL),
    (logs.user_event_frequency, logs.USER_EVENT_FREQUENCY_SQL),
    (report.report_row_validation, report.REPORT_ROW_VALIDATION_SQL),
    (report.report_duplicate_rows, report.REPORT_DUPLICATE_ROWS_SQL),
    (report.tag_name_frequency, report.TAG_NAME_FREQUENCY_SQL),
    (report.rejected_tag_tokens, report.REJECTED_TAG_TOKENS_SQL),
    (report.partner_daily_totals, report.PARTNER_DAILY_TOTALS_SQL),
    (report.campaign_daily_kpis, report.CAMPAIGN_DAILY_KPIS_SQL),
    (report.top_campaigns_by_cost, report.TOP_CAMPAIGNS_BY_COST_SQL),
    (report.daily_subtotals, report.DAILY_SUBTOTALS_SQL),
    (report.hourly_cumulative_cost, report.HOURLY_CUMULATIVE_COST_SQL),
    (report.approx_top_tag_names, report.APPROX_TOP_TAG_NAMES_SQL),
    (report.rollup_reconciliation, report.ROLLUP_RECONCILIATION_SQL),
    (matching.hot_bid_ids, matching.HOT_BID_IDS_SQL),
    (matching.enrich_hour_report, matching.ENRICH_HOUR_REPORT_SQL),
    (rollup.rollup_store_diff, rollup.ROLLUP_STORE_DIFF_SQL),
    (bid_store.hourly_bid_store, bid_store.HOURLY_BID_STORE_SQL),
    (viewers.viewing_sessions, viewers.VIEWING_SESSIONS_SQL),
    (stream_enrich.streaming_enrich_events, stream_enrich.STREAMING_ENRICH_EVENTS_SQL),
    (stream_enrich.streaming_hourly_match_rate, stream_enrich.STREAMING_HOURLY_MATCH_RATE_SQL),
    (stream_rollup.streaming_daily_rollup, stream_rollup.STREAMING_DAILY_ROLLUP_SQL),
    (stream_publish.streaming_publish_events, stream_publish.STREAMING_PUBLISH_EVENTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__module__.split(".")[-1] + "." + q.__name__
                                                  for q, _ in CASES])
def test_query_matches_statement(spark, sf, query, sql):
    d = data_dir(sf)
    df = query(spark, d)
    got = df.collect()
    cols, want = duck_rows(d, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert normalized(got) == normalized(want)


def test_hourly_fold_matches_statement(spark, tmp_root):
    # A folder holding the first six report hours of the smallest tables,
    # so the fold visits a handful of hours rather than every hour.
    from pyspark.sql import functions as F
    rows = spark.read.parquet(data_dir("sf0.001") + "/report_base.parquet")
    hours = sorted(r[0] for r in rows.select(F.concat("pday", "phour")).distinct().collect())[:6]
    rows.where(F.concat("pday", "phour").isin(hours)).write.parquet(
        tmp_root + "/tables/report_base.parquet")
    df = incremental.incremental_hourly_rollup(spark, tmp_root + "/tables")
    cols, want = duck_rows(tmp_root + "/tables", incremental.INCREMENTAL_HOURLY_ROLLUP_SQL)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert normalized(df.collect()) == normalized(want)
