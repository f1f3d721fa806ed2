"""The three stored tables and the per-order facts they share.

* ``raw_orders``: every order with its customer, lines and payments, one row per
  (order, item number, payment number).
* ``order_facts``: one row per order row after the customer join, with the order's paid total,
  delivery days and delivered / late / pending flags. Not stored; both summaries read it.
* ``sales_summary``: one row per person (``customer_unique_id``).
* ``delivery_performance``: one row per customer region (``customer_state`` as stored).

Money is summed as decimals and turned into doubles only in the published columns, so totals
do not depend on partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions import times as TM
from ordersight.operators.dedup import keep_first, one_per_key
from ordersight.operators.joins import left_join_nonnull
from ordersight.schemas import (
    CUSTOMERS_COLUMNS, LINE_TIME_COLUMNS, LINES_COLUMNS, ORDER_TIME_COLUMNS, ORDERS_COLUMNS, PAYMENTS_COLUMNS,
)
from ordersight.sources.exports import STORED_ORDER

RAW_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS,
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "payment_sequential", "payment_type", "payment_installments", "payment_value",
]
ORDER_FACTS_COLUMNS = [
    "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status",
    "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
    "paid_total", "delivery_days", "is_delivered", "is_late", "is_pending",
]
SALES_SUMMARY_COLUMNS = [
    "customer_unique_id", "customer_id", "region", "total_orders", "total_sales",
    "avg_order_value", "last_order_date",
]
DELIVERY_PERFORMANCE_COLUMNS = [
    "region", "total_orders", "delivered_count", "pending_count", "avg_delivery_days",
    "total_late", "percent_late", "percent_pending",
]


def parse_order_times(orders: DataFrame, columns=ORDER_TIME_COLUMNS) -> DataFrame:
    """Turn the order time text columns into ``timestamp_ntz`` (bad values become NULL)."""
    return orders.withColumns({c: TM.parse_time(c) for c in columns})


MONEY_COLUMNS = ["price", "freight_value", "payment_value"]


def fill_money_nulls(df: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Missing money becomes 0 in the given columns (those present in ``df``)."""
    zero = F.lit(0).cast("decimal(18,2)")
    return df.withColumns({c: F.coalesce(F.col(c), zero) for c in columns if c in df.columns})


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order id of the payments export: exact paid sum (repeats count), rows, NULL values.

    Partial aggregation runs before the shuffle, so an order with many payment rows costs one
    row per task.
    """
    return payments.groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("payment_value"),
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_if(F.col("payment_value").isNull()).alias("null_values"),
    )


def distinct_lines(lines: DataFrame, cluster_by_order: bool = True) -> DataFrame:
    """One line per (order_id, order_item_id), the first as stored; a repeated key keeps its
    first price. Needs ``_stored_order`` on ``lines``; the result is hash-partitioned by
    ``order_id`` for the joins that follow."""
    return keep_first(
        lines, ["order_id", "order_item_id"], [F.col(STORED_ORDER)],
        cluster_by=["order_id"] if cluster_by_order else None,
    ).drop(STORED_ORDER)


def _with_extras(columns: list[str], exports: dict[str, tuple[DataFrame, dict]]) -> tuple[list[str], list[DataFrame]]:
    """``columns`` followed by those of ``exports`` (name: frame and its declared columns), and the frames.

    An export's columns that are not declared follow its own; one whose name is taken gets the export's name in front.
    """
    columns, frames = list(columns), []
    for name, (df, declared) in exports.items():
        taken = {c.lower() for c in [*RAW_ORDERS_COLUMNS, *columns]}
        extra = {c: f"{name}_{c}" if c.lower() in taken else c for c in df.columns if c not in declared and c != STORED_ORDER}
        columns += [c for c in declared if c not in columns and c in df.columns] + list(extra.values())
        frames.append(df.withColumnsRenamed(extra))
    return columns, frames


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order row with each row of its customer, and with parsed times; orders without a customer stay.

    The order table and both summaries begin with this step.
    """
    columns, (orders, customers) = _with_extras([], {"orders": (orders, ORDERS_COLUMNS), "customers": (customers, CUSTOMERS_COLUMNS)})
    # Parsed times take less room than their text when the rows are shuffled.
    parsed = parse_order_times(orders, [c for c in ORDER_TIME_COLUMNS if c in orders.columns])
    kept = [STORED_ORDER] if STORED_ORDER in orders.columns else []
    return left_join_nonnull(parsed, customers, "customer_id").select(*columns, *kept)


def keep_by_order(known: DataFrame) -> DataFrame:
    """Persists rows from :func:`with_customers`, dealt out by order, so that all that is built from them shares one join.

    The number of partitions is fixed, as joins with lines and payments would otherwise deal the rows out again.
    """
    partitions = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return known.repartition(partitions, "order_id").persist(StorageLevel.MEMORY_AND_DISK)


def raw_orders(orders: DataFrame, customers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """The denormalised order table.

    Each order row is left-joined to its customer, its lines and its payments, then one row is
    kept per (order_id, order_item_id, payment_sequential), the earliest in stored order of
    orders, lines, payments. Because rows with equal order_id (or customer_id) are copies, that
    earliest row is built from the first line per item key and the first payment per payment
    key, so each side is deduplicated before the join and the item x payment fan-out is never
    larger than the output. Time text is parsed and NULL money becomes 0. A payment appears
    once per distinct item number of its order.

    ``lines`` and ``payments`` need ``_stored_order``. Columns that are not declared for an export follow that
    export's own; one whose name is taken gets the export's name in front.
    """
    return raw_orders_of(with_customers(orders, one_per_key(customers, ["customer_id"])), lines, payments)


def raw_orders_of(known: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """:func:`raw_orders` from order rows that :func:`with_customers` has joined."""
    known = known.drop(STORED_ORDER)
    columns, (lines, payments) = _with_extras(
        known.columns, {"lines": (lines, LINES_COLUMNS), "payments": (payments, PAYMENTS_COLUMNS)})
    per_order = one_per_key(known, ["order_id"])
    first_lines = distinct_lines(parse_order_times(lines, LINE_TIME_COLUMNS))
    first_payments = keep_first(
        payments, ["order_id", "payment_sequential"], [F.col(STORED_ORDER)], cluster_by=["order_id"]
    ).drop(STORED_ORDER)
    joined = per_order.join(first_lines, "order_id", "left").join(first_payments, "order_id", "left")
    return fill_money_nulls(joined.select(*columns))


def order_facts_exact(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_facts`` with the exact decimal ``paid_exact`` and the order row's ``_stored_order``
    kept, for the summaries."""
    cust = customers.select("customer_id", "customer_unique_id", "customer_state")
    return order_facts_of(with_customers(orders, cust), payments)


def order_facts_of(known: DataFrame, payments: DataFrame) -> DataFrame:
    """:func:`order_facts_exact` from order rows that :func:`with_customers` has joined."""
    totals = payment_totals(payments).select("order_id", F.col("payment_value").alias("paid_exact"))
    facts = delivery_flags(known.join(totals, "order_id", "left"))
    return facts.withColumn("paid_exact", F.coalesce(F.col("paid_exact"), F.lit(0).cast("decimal(18,2)")))


def delivery_facts(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery flags per row of parsed orders joined to every customer row of their
    customer_id (repeats kept), for the delivery aggregates. Orders are taken as given."""
    cust = customers.select("customer_id", "customer_unique_id", "customer_state")
    return delivery_flags(left_join_nonnull(current, cust, "customer_id"))


def delivery_flags(facts: DataFrame) -> DataFrame:
    """``facts`` (parsed order times and status) with delivery days and the three 0/1 flags."""
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return facts.withColumns({
        "delivery_days": TM.whole_days("order_purchase_timestamp", delivered),
        "is_delivered": M.flag_delivered(delivered),
        "is_late": M.flag_late(delivered, estimated),
        "is_pending": M.flag_pending(delivered, F.col("order_status")),
    })


def order_facts(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order row x matching customer row (repeats kept; at least one per order).

    paid_total is the order's payment sum (0 when none), delivery_days whole days from
    purchase to delivery rounded down, and the three 0/1 flags follow the delivery rules.
    """
    facts = order_facts_exact(orders, customers, payments)
    return facts.withColumn("paid_total", F.col("paid_exact").cast("double")).select(*ORDER_FACTS_COLUMNS)


def _first_non_null(value: str):
    """Aggregate: the value of the earliest row (by ``_stored_order``) where it is not NULL."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(STORED_ORDER).alias("at"), F.col(value).alias("v"))))


def person_order_rollup(facts: DataFrame) -> DataFrame:
    """First aggregation step of the sales summary: one row per (person, order)."""
    known = facts.where(F.col("customer_unique_id").isNotNull())
    return known.groupBy("customer_unique_id", "order_id").agg(
        F.sum("paid_exact").alias("sales"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        _first_non_null("customer_id").alias("first_customer"),
        _first_non_null("customer_state").alias("first_region"),
    )


def person_rollup(per_order: DataFrame) -> DataFrame:
    """Second step: one row per person from :func:`person_order_rollup` rows."""
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("sales").alias("sales_exact"),
        F.max("last_purchase").alias("last_order_date"),
        F.min("first_customer").alias("first_customer"),
        F.min("first_region").alias("first_region"),
    )
    total_sales = F.col("sales_exact").cast("double")
    return per_person.select(
        "customer_unique_id",
        F.col("first_customer.v").alias("customer_id"),
        F.col("first_region.v").alias("region"),
        "total_orders",
        total_sales.alias("total_sales"),
        M.ratio_or_zero(total_sales, F.col("total_orders")).alias("avg_order_value"),
        "last_order_date",
        "sales_exact",
    )


def sales_summary_exact(facts: DataFrame) -> DataFrame:
    """Per-person summary with the exact decimal total ``sales_exact`` kept.

    Aggregates in two steps: first per (person, order), which spreads a very active person's
    orders over many tasks, then per person, where partial aggregation leaves one row per task
    for even the largest account. customer_id and region are each the first non-NULL value in
    the stored order of the order rows.
    """
    return person_rollup(person_order_rollup(facts))


def sales_summary(facts: DataFrame) -> DataFrame:
    """One row per person: first customer id and region, distinct orders, total paid, average
    order value and latest purchase. ``facts`` comes from :func:`order_facts_exact`."""
    return sales_summary_exact(facts).select(*SALES_SUMMARY_COLUMNS)


def delivery_counts(facts: DataFrame, group_by: list[str]) -> DataFrame:
    """Exact delivery counts per group of order-fact rows with non-NULL ``customer_state``.

    total_orders counts distinct order ids; the other counts include repeated rows.
    ``days_sum`` / ``days_count`` give the mean delivery days. Aggregated first per
    (group, order) and then per group, with partial aggregation before the one shuffle, so a
    dominant region costs one row per task.
    """
    rows = facts.where(F.col("customer_state").isNotNull()).withColumnRenamed("customer_state", "region")
    # Copies of an order share its customer_id, so adding customer_id to the key leaves the
    # groups unchanged; the rows are already hash-partitioned by customer_id after the
    # customer join, so this step needs no shuffle of its own.
    per_order = rows.groupBy(*group_by, "customer_id", "order_id").agg(
        F.sum("is_delivered").alias("delivered"),
        F.sum("is_pending").alias("pending"),
        F.sum("is_late").alias("late"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days_count"),
    )
    return per_order.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("delivered").alias("delivered_count"),
        F.sum("pending").alias("pending_count"),
        F.sum("late").alias("total_late"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_count").alias("days_count"),
    )


def delivery_measures(counts: DataFrame, group_by: list[str]) -> DataFrame:
    """Contract columns from :func:`delivery_counts`: mean days and the two percentages."""
    return counts.select(
        *group_by,
        "total_orders",
        "delivered_count",
        "pending_count",
        M.mean_or_null("days_sum", "days_count").alias("avg_delivery_days"),
        "total_late",
        M.percent_or_zero("total_late", "delivered_count").alias("percent_late"),
        M.percent_or_zero("pending_count", "total_orders").alias("percent_pending"),
    )


def delivery_performance(facts: DataFrame) -> DataFrame:
    """Per customer region (exact ``customer_state``): orders, delivered, pending and late
    counts, mean delivery days, late share of delivered and pending share of all orders."""
    return delivery_measures(delivery_counts(facts, ["region"]), ["region"])
