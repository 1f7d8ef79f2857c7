"""Every job with an SQL statement of its result returns exactly what DuckDB returns for it."""

import pytest

from clickledger.plans import ingest, layouts, ledger, promotions, reports, serving, streams
from compare import diff, duck

CHECKS = [
    (ingest, "json_decode", "JSON_DECODE_SQL"),
    (ingest, "drop_invalid", "DROP_INVALID_SQL"),
    (ingest, "storage_mapping", "STORAGE_MAPPING_SQL"),
    (ingest, "json_encode", "JSON_ENCODE_SQL"),
    (ingest, "jsonl_line_rejects", "JSONL_LINE_REJECTS_SQL"),
    (ingest, "reject_reason_counts", "REJECT_REASON_COUNTS_SQL"),
    (ingest, "reject_trend", "REJECT_TREND_SQL"),
    (ingest, "duplicate_delivery_report", "DUPLICATE_DELIVERY_REPORT_SQL"),
    (ingest, "key_collision_report", "KEY_COLLISION_REPORT_SQL"),
    (ingest, "late_arrival_report", "LATE_ARRIVAL_REPORT_SQL"),
    (ingest, "store_change_set", "STORE_CHANGE_SET_SQL"),
    (ingest, "late_upsert_impact", "LATE_UPSERT_IMPACT_SQL"),
    (ingest, "activity_upsert", "ACTIVITY_TABLE_SQL"),
    (ingest, "store_merge_upsert", "STORE_MERGE_UPSERT_SQL"),
    (ingest, "jsonl_backfill_ingest", "JSONL_BACKFILL_INGEST_SQL"),
    (reports, "activity_by_referrer", "ACTIVITY_BY_REFERRER_SQL"),
    (reports, "referrer_daily_counts", "REFERRER_DAILY_COUNTS_SQL"),
    (reports, "promo_efficiency", "PROMO_EFFICIENCY_SQL"),
    (reports, "promo_margin_impact", "PROMO_MARGIN_IMPACT_SQL"),
    (reports, "action_mix_by_product", "ACTION_MIX_BY_PRODUCT_SQL"),
    (reports, "discount_tier_summary", "DISCOUNT_TIER_SUMMARY_SQL"),
    (reports, "forced_action_audit", "FORCED_ACTION_AUDIT_SQL"),
    (reports, "user_activity_summary", "USER_ACTIVITY_SUMMARY_SQL"),
    (reports, "top_products_by_activity", "TOP_PRODUCTS_BY_ACTIVITY_SQL"),
    (reports, "latest_activity_per_product", "LATEST_ACTIVITY_PER_PRODUCT_SQL"),
    (reports, "product_recent_activity", "PRODUCT_RECENT_ACTIVITY_SQL"),
    (reports, "product_time_range_scan", "PRODUCT_TIME_RANGE_SCAN_SQL"),
    (reports, "approx_top_products", "APPROX_TOP_PRODUCTS_SQL"),
    (reports, "promo_lift_by_referrer", "PROMO_LIFT_BY_REFERRER_SQL"),
    (reports, "referrer_spellings", "REFERRER_SPELLINGS_SQL"),
    (reports, "session_conversion", "SESSION_CONVERSION_SQL"),
    (reports, "time_to_action2", "TIME_TO_ACTION2_SQL"),
    (reports, "products_used_together", "PRODUCTS_USED_TOGETHER_SQL"),
    (serving, "skipped_message_repair", "SKIPPED_MESSAGE_REPAIR_SQL"),
    (serving, "lambda_referrer_view", "LAMBDA_REFERRER_VIEW_SQL"),
    (serving, "shopper_erasure", "SHOPPER_ERASURE_SQL"),
    (promotions, "price_catalog", "PRICE_CATALOG_SQL"),
    (promotions, "price_lookup", "PRICE_LOOKUP_SQL"),
    (promotions, "product_discount", "PRODUCT_DISCOUNT_SQL"),
    (promotions, "product_margin", "PRODUCT_MARGIN_SQL"),
    (promotions, "cart_discount", "CART_DISCOUNT_SQL"),
    (promotions, "action_override", "ACTION_OVERRIDE_SQL"),
    (promotions, "promo_assignment", "PROMO_ASSIGNMENT_SQL"),
    (promotions, "click_dedup", "CLICK_DEDUP_SQL"),
    (promotions, "shopper_action_quality", "SHOPPER_ACTION_QUALITY_SQL"),
    (promotions, "referrer_mix_by_promo", "REFERRER_MIX_BY_PROMO_SQL"),
    (promotions, "catalog_coverage_check", "CATALOG_COVERAGE_CHECK_SQL"),
    (promotions, "activity_stream_publish", "ACTIVITY_STREAM_PUBLISH_SQL"),
    (promotions, "activity_file_export", "ACTIVITY_FILE_EXPORT_SQL"),
    (ledger, "ledger_scan", "LEDGER_SCAN_SQL"),
    (ledger, "latest_offsets", "LATEST_OFFSETS_SQL"),
    (ledger, "resume_positions", "RESUME_POSITIONS_SQL"),
    (ledger, "offset_ranges", "OFFSET_RANGES_SQL"),
    (ledger, "ledger_gap_audit", "LEDGER_GAP_AUDIT_SQL"),
    (ledger, "ledger_coverage_intervals", "LEDGER_COVERAGE_INTERVALS_SQL"),
    (ledger, "consumer_lag", "CONSUMER_LAG_SQL"),
    (ledger, "ledger_upsert", "LEDGER_UPSERT_SQL"),
    (ledger, "ledger_layout", "LEDGER_UPSERT_SQL"),
    (layouts, "clustered_layout", "CLUSTERED_LAYOUT_SQL"),
    (layouts, "raw_archive", "RAW_ARCHIVE_SQL"),
    (layouts, "jsonl_export", "JSONL_EXPORT_SQL"),
    (layouts, "topic_publish", "TOPIC_PUBLISH_SQL"),
    (streams, "stream_subscribe", "STREAM_SUBSCRIBE_SQL"),
    (streams, "stream_resume", "STREAM_RESUME_SQL"),
    (streams, "stream_dedup_by_offset", "STREAM_DEDUP_BY_OFFSET_SQL"),
    (streams, "jsonl_stream_ingest", "JSONL_STREAM_INGEST_SQL"),
    (streams, "activity_stream_ingest", None),
    (streams, "ingest_restart_from_ledger", "INGEST_RESTART_FROM_LEDGER_SQL"),
    (streams, "ingest_restart_from_checkpoint", None),
    (streams, "referrer_counts_stream", "REFERRER_COUNTS_STREAM_SQL"),
    (streams, "activity_by_referrer_stream", "ACTIVITY_BY_REFERRER_STREAM_SQL"),
    (streams, "hourly_activity_windows", "HOURLY_ACTIVITY_WINDOWS_SQL"),
    (streams, "sliding_activity_windows", "SLIDING_ACTIVITY_WINDOWS_SQL"),
    (streams, "user_sessions", "USER_SESSIONS_SQL"),
    (streams, "stateful_product_summary", "STATEFUL_PRODUCT_SUMMARY_SQL"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("module,name,sql_name", CHECKS, ids=[c[1] for c in CHECKS])
def test_matches_sql_statement(spark, folder_and_duck, module, name, sql_name):
    folder, con = folder_and_duck
    sql = getattr(module, sql_name) if sql_name else ingest.ACTIVITY_TABLE_SQL
    n_spark, n_duck, only_spark, only_duck = diff(getattr(module, name)(spark, folder), con, sql)
    assert (only_spark, only_duck) == ([], []), (n_spark, n_duck)
    assert n_spark == n_duck
