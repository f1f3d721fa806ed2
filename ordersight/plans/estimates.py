"""Estimates in bounded memory: distinct buyers, delivery-day quantiles, top sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions import times as TM
from ordersight.operators import sketches
from ordersight.plans.snapshot import orders_with_region


def approx_distinct_buyers_by_region(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per stored region code of the customers export."""
    rows = customers.where(F.col("customer_state").isNotNull()).select(
        F.col("customer_state").alias("region"), "customer_unique_id")
    return sketches.approx_distinct(rows, ["region"], "customer_unique_id", rsd).withColumnRenamed(
        "estimate", "buyers_estimate")


def approx_monthly_distinct_buyers(facts_exact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons buying in each purchase month."""
    rows = facts_exact.where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
    ).select(TM.month_start("order_purchase_timestamp").alias("month"), "customer_unique_id")
    return sketches.approx_distinct(rows, ["month"], "customer_unique_id", rsd).withColumnRenamed(
        "estimate", "buyers_estimate")


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: delivered orders and approximate median and 90th percentile of days."""
    o = orders_with_region(orders, customers).where(F.col("region").isNotNull())
    days = o.select("region", TM.whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("d"))
    q = sketches.approx_quantiles(days.where(F.col("d").isNotNull()), ["region"], "d", [0.5, 0.9], accuracy)
    return q.select("region", F.col("n").alias("orders"), F.col("q0").cast("long").alias("p50_days"),
                    F.col("q1").cast("long").alias("p90_days"))


def approx_top_sellers(lines: DataFrame, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order lines, from one bounded pass."""
    hh = sketches.heavy_hitters(lines, "seller_id", min_share, counters)
    return hh.select(
        F.col("item").alias("seller_id"), F.col("estimate").alias("lines_estimate"),
        (F.col("estimate") * F.lit(100.0) / F.col("rows")).alias("share_estimate"))
