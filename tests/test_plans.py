"""Physical plan shapes: no pair-producing joins, no Python evaluation, map-side reduction."""

import pytest

from clickledger.plans import ingest, ledger, promotions, reports

LAZY_JOBS = [
    (ingest, n) for n in ["json_decode", "drop_invalid", "storage_mapping", "json_encode", "jsonl_line_rejects",
                          "reject_reason_counts", "duplicate_delivery_report", "key_collision_report",
                          "late_arrival_report", "store_change_set", "late_upsert_impact"]
] + [
    (reports, n) for n in ["activity_by_referrer", "referrer_daily_counts", "promo_efficiency",
                           "promo_lift_by_referrer", "action_mix_by_product", "discount_tier_summary",
                           "forced_action_audit", "user_activity_summary", "top_products_by_activity",
                           "latest_activity_per_product", "product_recent_activity", "product_time_range_scan",
                           "referrer_spellings", "approx_distinct_users_per_product", "approx_price_quantiles",
                           "stratified_activity_sample", "session_conversion"]
] + [
    (promotions, n) for n in ["price_catalog", "price_lookup", "cart_discount", "action_override",
                              "promo_assignment", "click_dedup", "shopper_action_quality",
                              "referrer_mix_by_promo", "catalog_coverage_check"]
] + [
    (ledger, n) for n in ["latest_offsets", "resume_positions", "offset_ranges", "ledger_gap_audit",
                          "ledger_coverage_intervals", "consumer_lag"]
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_pairs_and_no_python(spark, sf0001, module, name):
    plan = getattr(module, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, bad


def test_key_resolution_limits_before_the_shuffle(spark, sf0001):
    plan = ingest.activities(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = reports.activity_by_referrer(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("timestampType" not in line and "key" not in line.split("ReadSchema")[-1] for line in scan)
