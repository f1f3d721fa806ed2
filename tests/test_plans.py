"""Physical plans: no cartesian products or Python in batch queries, no global sort for top-k."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordersight.plans import jobs

BATCH_QUERIES = [
    "raw_orders", "order_facts", "sales_summary", "delivery_performance", "top_customers", "revenue_by_region",
    "region_revenue_share", "delivery_scorecard", "delivery_listing", "sales_summary_page", "sales_by_region",
    "top_sales_report", "monthly_sales_trend", "monthly_order_sales", "sales_summary_json", "typed_orders",
    "order_delivery_times", "late_orders", "pending_orders", "monthly_delivery_performance",
    "estimate_accuracy_by_region", "delivery_stage_times", "cancellation_rate_by_month", "weekday_hour_orders",
    "new_vs_returning_by_month", "cohort_retention", "region_code_variants", "monthly_sales_by_region",
    "region_overview", "repeat_buyer_share_by_region", "orders_per_person_histogram", "order_value_bands",
    "sample_orders_by_region", "order_payment_totals", "payment_type_mix", "distinct_order_lines", "top_products",
    "seller_late_rate", "freight_share_by_region", "payment_reconciliation", "order_fanout_profile",
    "duplicate_rows_report", "input_quality_report", "orphan_rows_report", "contract_violations",
    "order_state_changes", "stale_shipments", "approx_distinct_buyers_by_region", "approx_monthly_distinct_buyers",
    "approx_delivery_days_quantiles", "daily_order_backlog", "signup_channel_value", "region_normalized_delivery_performance",
    "late_delivery_causes", "region_late_alerts", "delivery_promise", "revenue_bridge",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_or_python(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["top_customers", "sales_summary_page", "top_sales_report", "top_products"])
def test_top_k_does_not_sort_globally(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(jobs.delivery_performance(spark, sf_dir))
    assert "customer_city" not in plan and "customer_zip_code_prefix" not in plan
    assert "payment_value" not in plan


def _scans(df) -> list[str]:
    return [line for line in _plan(df).split("\n") if "FileScan" in line]


def test_report_on_raw_orders_reads_only_needed_columns(spark, sf_dir):
    scans = "\n".join(_scans(jobs.monthly_sales_trend(spark, sf_dir)))
    for unused in ("order_status", "order_approved_at", "customer_city", "product_id", "price", "payment_type"):
        assert unused not in scans, unused


def test_snapshot_analysis_reads_only_needed_columns(spark, sf_dir):
    scans = "\n".join(_scans(jobs.weekday_hour_orders(spark, sf_dir)))
    assert "order_purchase_timestamp" in scans
    for unused in ("order_status", "order_delivered_customer_date", "customer_id"):
        assert unused not in scans, unused


def test_revenue_bridge_ends_at_the_reports(spark, data_root):
    for folder in (f"{data_root}/odd", f"{data_root}/sf0.001"):
        steps = jobs.revenue_bridge(spark, folder).toPandas()
        for report in ("sales_summary", "monthly_sales_trend"):
            amounts = steps[steps.report == report].sort_values("position").amount.tolist()
            shown = getattr(jobs, report)(spark, folder).agg(F.sum("total_sales")).first()[0]
            assert sum(amounts[:-1]) == amounts[-1] and abs(float(amounts[-1]) - shown) < 0.01
