"""Analyses of order lines: sellers, products, freight, reconciliation and fan-out.

Lines are first reduced to one row per (order_id, order_item_id), the first as stored, and
hash-partitioned by ``order_id``; the semi-join to known orders and the order lookups then
reuse that partitioning. Per-seller and per-product aggregates use partial aggregation, so the
dominant seller (about a tenth of all lines) adds one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions import times as TM
from ordersight.operators.dedup import distinct_copies
from ordersight.operators.ranking import top_k
from ordersight.operators.ordering import global_position
from ordersight.plans import datasets
from ordersight.plans.snapshot import customer_regions, distinct_orders
from ordersight.session import stored


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def distinct_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id), the first as stored; shipping limit parsed."""
    first = datasets.distinct_lines(lines)
    return first.withColumn("shipping_limit_date", TM.parse_time("shipping_limit_date")).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")


def _order_ids(orders: DataFrame) -> DataFrame:
    return distinct_copies(orders.select("order_id"), cluster_by=["order_id"])


def known_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """First line per item key, only for orders present in the orders export."""
    return datasets.distinct_lines(lines).join(_order_ids(orders), "order_id", "left_semi")


def seller_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Items, orders, revenue and freight per seller, ranked by revenue (ties by seller)."""
    per_order = known_lines(lines, orders).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
        F.sum(F.coalesce("freight_value", _zero())).alias("freight"))
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("freight").cast("decimal(18,2)").alias("freight"))
    ranked = global_position(per_seller, [F.col("revenue").desc(), F.col("seller_id").asc()])
    return ranked.select("position", "seller_id", "items", "orders", "revenue", "freight")


def top_products(lines: DataFrame, orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products sold most often (ties by revenue, then id) with orders and revenue."""
    per_order = known_lines(lines, orders).groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    per_product = per_order.groupBy("product_id").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    order = [F.col("items").desc(), F.col("revenue").desc(), F.col("product_id").asc()]
    top = top_k(per_product, order, k)
    return top.select(F.col("position").cast("int"), "product_id", "items", "orders", "revenue")


def seller_late_rate(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: its orders with both delivery and estimate known, and how many were late."""
    o = distinct_orders(orders).select(
        "order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    o = o.where(F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    # The inner join with the orders keeps only lines of known orders.
    l = datasets.distinct_lines(lines).select("order_id", "seller_id")
    pairs = l.join(o, "order_id").groupBy("seller_id", "order_id").agg(
        F.max(M.flag_late("order_delivered_customer_date", "order_estimated_delivery_date")).alias("late"))
    agg = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("late").cast("long").alias("late_orders"))
    return agg.withColumn("late_rate", M.percent_or_zero("late_orders", "orders"))


def freight_share_by_region(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight against item prices per customer region."""
    o = distinct_copies(orders.select("order_id", "customer_id"), cluster_by=["order_id"])
    regions = o.join(customer_regions(customers), "customer_id").where(F.col("region").isNotNull())
    l = datasets.distinct_lines(lines).join(regions.select("order_id", "region"), "order_id")
    agg = l.groupBy("region").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(18,2)").alias("price_total"),
        F.sum(F.coalesce("freight_value", _zero())).cast("decimal(18,2)").alias("freight_total"),
    )
    return agg.select(
        "region", "items", "price_total", "freight_total",
        M.percent_or_zero(F.col("freight_total"), F.col("price_total") + F.col("freight_total")).alias("freight_share"),
        M.ratio_or_zero(F.col("freight_total"), F.col("items")).alias("freight_per_item"),
    )


def payment_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: item prices plus freight against payments received, and the difference."""
    o = distinct_copies(orders.select("order_id", "order_status"), cluster_by=["order_id"])
    items = datasets.distinct_lines(lines).groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce("freight_value", _zero())).alias("items_total"))
    paid = datasets.payment_totals(payments).select("order_id", F.col("payment_value").alias("paid_total"))
    joined = o.join(items, "order_id", "left").join(paid, "order_id", "left")
    items_total = F.coalesce("items_total", _zero()).cast("decimal(18,2)")
    paid_total = F.coalesce("paid_total", _zero()).cast("decimal(18,2)")
    return joined.select(
        "order_id", "order_status", items_total.alias("items_total"), paid_total.alias("paid_total"),
        (paid_total - items_total).cast("decimal(18,2)").alias("difference"),
    )


def order_fanout_profile(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: line and payment rows, distinct item and payment numbers, and the rows it
    contributes to ``raw_orders`` (items x payments, each at least 1)."""
    o = _order_ids(orders)

    def profile(df: DataFrame, key: str, rows: str, ids: str) -> DataFrame:
        # One shuffle by order_id serves both aggregation steps and the join that follows.
        per_key = df.repartition("order_id").groupBy("order_id", key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.groupBy("order_id").agg(F.sum("n").alias(rows), F.count(F.lit(1)).alias(ids))

    lp = profile(lines, "order_item_id", "line_rows", "item_ids")
    pp = profile(payments, "payment_sequential", "payment_rows", "payment_ids")
    zero = F.lit(0).cast("long")
    joined = o.join(lp, "order_id", "left").join(pp, "order_id", "left").select(
        "order_id",
        F.coalesce("line_rows", zero).alias("line_rows"), F.coalesce("payment_rows", zero).alias("payment_rows"),
        F.coalesce("item_ids", zero).alias("item_ids"), F.coalesce("payment_ids", zero).alias("payment_ids"),
    )
    one = F.lit(1).cast("long")
    return joined.withColumn(
        "raw_rows", F.greatest("item_ids", one) * F.greatest("payment_ids", one))


def seller_scorecard(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: items, orders, revenue, freight share, and over its orders with both times
    known, the late share and mean days past the estimate (exact days, negative when early).

    Lines are the first row per item key of known orders. An order with several sellers
    counts for each. Sellers are ranked by revenue, ties by id.
    """
    o = distinct_orders(orders).select(
        "order_id",
        TM.elapsed_seconds("order_estimated_delivery_date", "order_delivered_customer_date").alias("past_secs"))
    l = datasets.distinct_lines(lines).join(o, "order_id")
    # past_secs is one value per order, so it rides in the key and the step stays a hash aggregate.
    per_order = l.groupBy("seller_id", "order_id", "past_secs").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
        F.sum(F.coalesce("freight_value", _zero())).alias("freight"))
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("freight").cast("decimal(18,2)").alias("freight"),
        F.count("past_secs").alias("timed_orders"),
        F.count_if(F.col("past_secs") > 0).alias("late_orders"),
        F.sum("past_secs").alias("past_sum"))
    scored = per_seller.select(
        "seller_id", "items", "orders", "revenue", "freight",
        M.percent_or_zero(F.col("freight"), F.col("revenue") + F.col("freight")).alias("freight_share"),
        "timed_orders", "late_orders",
        M.percent_or_zero("late_orders", "timed_orders").alias("late_rate"),
        (M.mean_or_null("past_sum", "timed_orders") / F.lit(float(TM.SECONDS_PER_DAY))).alias("mean_days_past_estimate"),
    )
    ranked = global_position(scored, [F.col("revenue").desc(), F.col("seller_id").asc()])
    return ranked


def products_bought_together(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every pair of products found in one order, with its lift over chance.

    The lift is the pair's number of orders over the number expected if both products were bought
    independently. The order's distinct products are written once and joined with themselves by order, so an order
    with very many products is only one skewed join key, never one group in memory.
    """
    baskets = stored(known_lines(lines, orders).select("order_id", "product_id").distinct(), "order-products")
    n = baskets.select(F.count_distinct("order_id")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    counted = pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * n / by_chance).alias("lift"))
