"""Runnable queries: each takes a Spark session and the folder holding the exports.

These are the entry points a scheduler or notebook calls. Each reads the exports it needs from
``source_dir`` (see ``sources.OrderExports`` for file names) and returns a lazy DataFrame; the
DataFrame-level logic lives in the other ``plans`` modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight import schemas
from ordersight.operators import quality
from ordersight.plans import (
    cleaning, datasets, estimates, feed, lateness, lines, models, payments, refresh, reports, signups, snapshot,
)
from ordersight.schemas import LINE_TIME_COLUMNS, ORDER_TIME_COLUMNS, UPDATE_TIME_COLUMNS
from ordersight.session import new_run_dir, stored
from ordersight.sources import sinks
from ordersight.sources.exports import OrderExports
from ordersight.streaming import feed_jobs, sales_jobs


def _facts(x: OrderExports) -> DataFrame:
    return datasets.order_facts_exact(x.orders(stored_order=True), x.customers(), x.payments())


def raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return datasets.raw_orders(x.orders(), x.customers(), x.lines(True), x.payments(True))


def import_csv_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """``raw_orders`` from headed CSV exports, with every further column that they have."""
    x = OrderExports(spark, source_dir, fmt="csv", keep_extra=True, multi_line=True)
    x.require("orders", "customers", "lines", "payments")
    return datasets.raw_orders(x.orders(), x.customers(), x.lines(True), x.payments(True))


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return datasets.order_facts(x.orders(), x.customers(), x.payments())


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return datasets.sales_summary(_facts(OrderExports(spark, source_dir)))


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return datasets.delivery_performance(datasets.order_facts_exact(x.orders(), x.customers(), x.payments()))


def _summary_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return datasets.sales_summary_exact(_facts(OrderExports(spark, source_dir)))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(sales_summary(spark, source_dir))


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_region(sales_summary(spark, source_dir))


def region_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_revenue_share(sales_summary(spark, source_dir))


def delivery_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_scorecard(delivery_performance(spark, source_dir))


def delivery_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_listing(delivery_performance(spark, source_dir))


def sales_summary_page(spark: SparkSession, source_dir: str, page: int = 1, page_size: int = 10) -> DataFrame:
    return reports.sales_summary_page(sales_summary(spark, source_dir), page, page_size)


def sales_by_region(spark: SparkSession, source_dir: str, region: str = "QN") -> DataFrame:
    return reports.sales_by_region(sales_summary(spark, source_dir), region)


def top_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_sales_report(sales_summary(spark, source_dir))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(raw_orders(spark, source_dir))


def monthly_order_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return reports.monthly_order_sales(datasets.order_facts_exact(x.orders(), x.customers(), x.payments()))


def sales_summary_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records, which are also written as a JSON-lines folder under the checkpoint root."""
    records = reports.sales_summary_json(sales_summary(spark, source_dir))
    sinks.write_json_lines(records, f"{new_run_dir(spark, 'sales_summary_json')}/records")
    return records


# ---- snapshot analyses -------------------------------------------------------------------

def typed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.typed_orders(OrderExports(spark, source_dir).orders())


def order_delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.order_delivery_times(OrderExports(spark, source_dir).orders())


def late_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.late_orders(x.orders(), x.customers())


def pending_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.pending_orders(x.orders(), x.customers())


def monthly_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.monthly_delivery_performance(datasets.order_facts_exact(x.orders(), x.customers(), x.payments()))


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.daily_order_backlog(x.orders(), x.customers())


def signup_channel_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return signups.signup_channel_value(OrderExports(spark, source_dir).signups(), sales_summary(spark, source_dir))


def estimate_accuracy_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.estimate_accuracy_by_region(x.orders(), x.customers())


def delivery_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.delivery_stage_times(OrderExports(spark, source_dir).orders())


def cancellation_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.cancellation_rate_by_month(OrderExports(spark, source_dir).orders())


def weekday_hour_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.weekday_hour_orders(OrderExports(spark, source_dir).orders())


def new_vs_returning_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.new_vs_returning_by_month(datasets.order_facts_exact(x.orders(), x.customers(), x.payments()))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.cohort_retention(datasets.order_facts_exact(x.orders(), x.customers(), x.payments()))


def region_code_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.region_code_variants(OrderExports(spark, source_dir).customers())


def monthly_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.monthly_sales_by_region(datasets.order_facts_exact(x.orders(), x.customers(), x.payments()))


def region_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.region_overview(_summary_exact(spark, source_dir), delivery_performance(spark, source_dir))


def repeat_buyer_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.repeat_buyer_share_by_region(sales_summary(spark, source_dir))


def orders_per_person_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.orders_per_person_histogram(_summary_exact(spark, source_dir))


def order_value_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.order_value_bands(x.orders(), x.payments())


def sample_orders_by_region(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.sample_orders_by_region(x.orders(), x.customers(), fraction, seed)


def order_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return datasets.payment_totals(OrderExports(spark, source_dir).payments())


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_type_mix(OrderExports(spark, source_dir).payments())


# ---- order lines ------------------------------------------------------------------------

def distinct_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.distinct_order_lines(OrderExports(spark, source_dir).lines(True))


def seller_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lines.seller_revenue(x.lines(True), x.orders())


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lines.top_products(x.lines(True), x.orders())


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lines.products_bought_together(x.lines(True), x.orders())


def seller_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lines.seller_late_rate(x.lines(True), x.orders())


def freight_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lines.freight_share_by_region(x.lines(True), x.orders(), x.customers())


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lines.payment_reconciliation(x.orders(), x.lines(True), x.payments())


def order_fanout_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lines.order_fanout_profile(x.orders(), x.lines(), x.payments())


# ---- data quality -----------------------------------------------------------------------

TABLE_KEYS = {
    "shop_orders": ("orders", ["order_id"]),
    "shop_customers": ("customers", ["customer_id"]),
    "order_lines": ("lines", ["order_id", "order_item_id"]),
    "order_payments": ("payments", ["order_id", "payment_sequential"]),
    "order_updates": ("updates", ["update_id"]),
}
TIME_TEXT_COLUMNS = {
    "shop_orders": ORDER_TIME_COLUMNS,
    "order_lines": LINE_TIME_COLUMNS,
    "order_updates": UPDATE_TIME_COLUMNS,
}


def _tables(x: OrderExports) -> dict:
    return {name: (x.read(export), key) for name, (export, key) in TABLE_KEYS.items()}


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(_tables(OrderExports(spark, source_dir)))


def input_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.input_quality_report(_tables(OrderExports(spark, source_dir)), TIME_TEXT_COLUMNS)


def orphan_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    orders, customers = x.orders(), x.customers()
    checks = [
        quality.orphan_check(orders, "customer_id", customers, "customer_id", "orders_without_customer"),
        quality.orphan_check(customers, "customer_id", orders, "customer_id", "customers_without_order"),
        quality.orphan_check(x.lines(), "order_id", orders, "order_id", "lines_without_order"),
        quality.orphan_check(x.payments(), "order_id", orders, "order_id", "payments_without_order"),
        quality.orphan_check(x.updates(), "order_id", orders, "order_id", "updates_without_order"),
        quality.orphan_check(orders, "order_id", x.lines(), "order_id", "orders_without_lines"),
    ]
    return quality._union_all(checks)


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = sales_summary(spark, source_dir)
    performance = delivery_performance(spark, source_dir)
    return quality.contract_violations(summary, "sales_summary", schemas.SALES_SUMMARY_CONTRACT).unionByName(
        quality.contract_violations(performance, "delivery_performance", schemas.DELIVERY_PERFORMANCE_CONTRACT))


# ---- status-change feed (batch) ---------------------------------------------------------

def current_order_state_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return feed.current_order_state(x.orders(), x.updates())


def current_delivery_performance_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return feed.current_delivery_performance(feed.current_order_state(x.orders(), x.updates()), x.customers())


def dedup_order_updates_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.dedup_order_updates(OrderExports(spark, source_dir).updates())


def order_status_transitions_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.order_status_transitions(OrderExports(spark, source_dir).updates())


def late_update_report_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.late_update_report(OrderExports(spark, source_dir).updates())


def hourly_status_counts_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.hourly_status_counts(OrderExports(spark, source_dir).updates())


def order_status_milestones_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.order_status_milestones(OrderExports(spark, source_dir).updates())


def order_state_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return feed.order_state_changes(x.orders(), feed.current_order_state(x.orders(), x.updates()))


def stale_shipments(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return feed.stale_shipments(x.orders(), x.updates(), days)


# ---- status-change feed (streaming) -----------------------------------------------------
# Each runs its streaming job over the feed until the available events are consumed, in a
# fresh folder under the session's checkpoint directory, and returns the resulting table. The state
# has one partition per core; a long-lived job that will outgrow its first cluster passes its own number.

def _feed_path(x: OrderExports) -> str:
    return x.path("updates")


def dedup_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "dedup_order_updates")
    feed_jobs.dedup_order_updates(spark, _feed_path(x), work, state_partitions=spark.sparkContext.defaultParallelism)
    return feed_jobs.read_deduplicated_updates(spark, work)


def current_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "current_order_state")
    feed_jobs.current_order_state(
        spark, _feed_path(x), work, x.orders(), state_partitions=spark.sparkContext.defaultParallelism)
    return feed_jobs.read_current_order_state(spark, work)


def current_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "current_delivery_performance")
    feed_jobs.current_order_state(spark, _feed_path(x), work, orders=x.orders(), customers=x.customers(),
                                  state_partitions=spark.sparkContext.defaultParallelism)
    return feed_jobs.read_current_delivery_performance(spark, work)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "order_status_transitions")
    feed_jobs.order_status_history(spark, _feed_path(x), work, state_partitions=spark.sparkContext.defaultParallelism)
    return feed_jobs.read_order_status_transitions(spark, work)


def late_update_report(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "late_update_report")
    feed_jobs.late_update_report(spark, _feed_path(x), work, state_partitions=spark.sparkContext.defaultParallelism)
    return feed_jobs.read_late_update_report(spark, work)


def hourly_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "hourly_status_counts")
    feed_jobs.hourly_status_counts(spark, _feed_path(x), work, state_partitions=spark.sparkContext.defaultParallelism)
    return feed_jobs.read_hourly_status_counts(spark, work)


def order_status_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "order_status_milestones")
    feed_jobs.order_status_milestones(spark, _feed_path(x), work, state_partitions=spark.sparkContext.defaultParallelism)
    return feed_jobs.read_order_status_milestones(spark, work)


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "order_status_history")
    feed_jobs.order_status_history(spark, _feed_path(x), work, state_partitions=spark.sparkContext.defaultParallelism)
    return feed_jobs.read_order_status_history(spark, work)


def streaming_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    work = new_run_dir(spark, "streaming_sales_summary")
    sales_jobs.streaming_sales_summary(spark, x.path("orders"), work, x.customers(), x.payments(),
                                       state_partitions=spark.sparkContext.defaultParallelism)
    return sales_jobs.read_streaming_sales_summary(spark, work)


# ---- estimates ----------------------------------------------------------------------------

def approx_distinct_buyers_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_buyers_by_region(OrderExports(spark, source_dir).customers())


def approx_monthly_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return estimates.approx_monthly_distinct_buyers(datasets.order_facts_exact(x.orders(), x.customers(), x.payments()))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return estimates.approx_delivery_days_quantiles(x.orders(), x.customers())


def approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_sellers(OrderExports(spark, source_dir).lines())


# ---- refresh job and sinks ----------------------------------------------------------------

def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the refresh into a fresh folder under the checkpoint directory; rows per table."""
    return refresh.full_refresh(spark, source_dir, new_run_dir(spark, "full_refresh"))


def refresh_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of two refreshes in a row."""
    work = new_run_dir(spark, "refresh_run_log")
    for _ in range(2):
        refresh.logged_refresh(spark, source_dir, f"{work}/tables", f"{work}/log")
    return refresh.read_run_log(spark, f"{work}/log")


def dashboard_from_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the stored tables and answers the dashboard from them."""
    work = new_run_dir(spark, "dashboard_from_store")
    refresh.full_refresh(spark, source_dir, work)
    return refresh.stored_dashboard(spark, work)


def stored_tables_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the stored tables and asks them in SQL whether each seller's buyers come back and live where deliveries are late."""
    work = new_run_dir(spark, "stored_tables_sql")
    refresh.full_refresh(spark, source_dir, work)
    return refresh.ask(spark, work, refresh.SELLER_LOYALTY)


def warehouse_jdbc_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three tables into an in-process Derby database (the JDBC driver bundled with
    Spark) and return rows written per table, as read back from the database."""
    name = new_run_dir(spark, "warehouse_jdbc_load").rsplit("/", 1)[-1]
    url = f"jdbc:derby:memory:ordersight_{name};create=true"
    refresh.warehouse_jdbc_load(spark, source_dir, url)
    counts = [
        spark.read.option("pushDownPredicate", "false").jdbc(url, f"(SELECT COUNT(*) AS N FROM {t}) q")
        .selectExpr(f"'{t}' AS table_name", "CAST(N AS BIGINT) AS row_count")
        for t in refresh.TABLES
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# ---- learning tasks -------------------------------------------------------------------------

def _features(x: OrderExports) -> DataFrame:
    # Training reads the features many times.
    return stored(models.order_features(x.orders(), x.customers(), x.lines(True), x.payments()), "order-features")


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return models.late_delivery_model(_features(x), new_run_dir(spark, "late_delivery_model") + "/model")


def delivery_days_model(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return models.delivery_days_model(_features(x), new_run_dir(spark, "delivery_days_model") + "/model")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = stored(sales_summary(spark, source_dir), "segment-persons")
    return models.customer_segments(summary, new_run_dir(spark, "customer_segments") + "/model")


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.monthly_sales_forecast(monthly_sales_by_region(spark, source_dir))


def repeat_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    features = models.purchase_features(x.orders(), x.customers(), x.lines(True), x.payments())
    return models.repeat_purchase_model(features, x.customers(), new_run_dir(spark, "repeat_purchase_model") + "/model")


# ---- further analyses -----------------------------------------------------------------------

def region_normalized_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return snapshot.region_normalized_delivery_performance(
        datasets.order_facts_exact(x.orders(), x.customers(), x.payments()))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lines.seller_scorecard(x.lines(True), x.orders())


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lateness.late_delivery_causes(x.orders(), x.customers(), x.lines(True))


def region_late_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lateness.region_late_alerts(x.orders(), x.customers())


def delivery_promise(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return lateness.delivery_promise(x.orders(), x.customers())


def clean_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the exports, refreshes the stored tables from the clean ones, and returns what is in quarantine."""
    work = new_run_dir(spark, "clean_exports")
    report = cleaning.clean_exports(spark, source_dir, f"{work}/clean", f"{work}/quarantine")
    refresh.full_refresh(spark, f"{work}/clean", f"{work}/tables")
    return report


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    x = OrderExports(spark, source_dir)
    return payments.revenue_bridge(x.orders(), x.customers(), x.lines(), x.payments(True))
