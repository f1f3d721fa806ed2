"""Analyses of the payments export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions import times as TM
from ordersight.operators.joins import left_join_nonnull
from ordersight.sources.exports import STORED_ORDER


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: rows, distinct orders, amount, mean instalments and share of amount."""
    per_order = payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("value"),
        F.sum("payment_installments").alias("inst"), F.count("payment_installments").alias("inst_n"))
    per_type = per_order.groupBy("payment_type").agg(
        F.sum("n").alias("payments"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(18,2)").alias("total_value"),
        F.sum("inst").alias("inst"), F.sum("inst_n").alias("inst_n"))
    # One row per payment type reaches this window.
    everything = F.sum("total_value").over(Window.partitionBy())
    return per_type.select(
        "payment_type", "payments", "orders", "total_value",
        M.mean_or_null("inst", "inst_n").alias("avg_installments"),
        M.percent_or_zero(F.col("total_value"), everything).alias("share"),
    )


def revenue_bridge(orders: DataFrame, customers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Why the payments export, the sales summary and the dashboard trend show different revenue, step by step.

    Both reports start from all payments and leave out those of unknown orders. The summary then loses orders without a
    customer and counts repeated order and customer rows again. The trend loses orders without a purchase time and repeated
    payments, and counts each payment once per item. A report's ``total`` is the sum of its earlier steps.

    Every export is brought down to one row per order (or customer) before the joins, so nothing fans out. ``payments``
    needs ``_stored_order``.
    """
    value = F.coalesce("payment_value", F.lit(0).cast("decimal(18,2)"))
    paid = (
        payments.groupBy("order_id", "payment_sequential")
        .agg(F.sum(value).alias("paid"), F.min(F.struct(STORED_ORDER, value.alias("value")))["value"].alias("first"))
        .groupBy("order_id").agg(F.sum("paid").cast("decimal(18,2)").alias("paid"), F.sum("first").cast("decimal(18,2)").alias("once"))
    )
    known = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"), F.min("customer_id").alias("customer_id"),
        F.min(TM.parse_time("order_purchase_timestamp")).alias("purchased"),
    )
    items = lines.select("order_id", "order_item_id").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    buyers = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_rows"))
    per_order = left_join_nonnull(paid.join(known, "order_id", "left").join(items, "order_id", "left"), buyers, "customer_id")

    is_known, bought = F.col("order_rows").isNotNull(), F.col("customer_rows").isNotNull()
    timed, paid, once = F.col("purchased").isNotNull(), F.col("paid"), F.col("once")
    start = [("payments_export", paid), ("unknown_order", F.when(~is_known, -paid))]
    steps = {
        "sales_summary": [
            *start, ("no_customer", F.when(is_known & ~bought, -paid)),
            ("repeated_rows", F.when(bought, paid * (F.col("order_rows") * F.col("customer_rows") - 1))),
            ("total", F.when(bought, paid * (F.col("order_rows") * F.col("customer_rows")))),
        ],
        "monthly_sales_trend": [
            *start, ("no_purchase_time", F.when(is_known & ~timed, -paid)), ("repeated_payments", F.when(timed, once - paid)),
            ("counted_per_item", F.when(timed, once * (F.coalesce("items", F.lit(1)) - 1))),
            ("total", F.when(timed, once * F.coalesce("items", F.lit(1)))),
        ],
    }
    rows = [(report, n, step, amount) for report, found in steps.items() for n, (step, amount) in enumerate(found, 1)]
    sums = per_order.agg(*(F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,2)").alias(f"{report} {n}") for report, n, _, amount in rows))
    return sums.select(F.inline(F.array(*(
        F.struct(F.lit(report).alias("report"), F.lit(n).alias("position"), F.lit(step).alias("step"), F.col(f"{report} {n}").alias("amount"))
        for report, n, step, _ in rows
    ))))
