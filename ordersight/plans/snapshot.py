"""Analyses of the order snapshot: timing, cancellations, buyers over time, regions.

Most of these work per distinct order: rows of the orders export with equal ``order_id`` are
copies, so they are collapsed first (one shuffle by ``order_id``), and a customer's region is
looked up from the customers export collapsed the same way by ``customer_id``. Counts of
distinct things are computed in two aggregation steps (per group and key, then per group) so
that a dominant region or account never lands on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions import times as TM
from ordersight.operators.dedup import distinct_copies, one_per_key
from ordersight.operators.joins import left_join_nonnull
from ordersight.plans import datasets
from ordersight.schemas import ORDER_TIME_COLUMNS


def distinct_orders(orders: DataFrame, parse_times: bool = True) -> DataFrame:
    """One row per order id (its rows are copies), time columns parsed."""
    one = one_per_key(orders, ["order_id"])
    return datasets.parse_order_times(one) if parse_times else one


def customer_regions(customers: DataFrame) -> DataFrame:
    """``customer_id`` to its ``customer_state`` (named ``region``), one row per customer id."""
    return one_per_key(customers.select("customer_id", F.col("customer_state").alias("region")), ["customer_id"])


def orders_with_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct, parsed orders with the region of their customer (NULL when none matches)."""
    return left_join_nonnull(distinct_orders(orders), customer_regions(customers), "customer_id")


def typed_orders(orders: DataFrame) -> DataFrame:
    """The orders export as stored, time text parsed to timestamps (bad values NULL)."""
    return datasets.parse_order_times(orders).select("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS)


def order_delivery_times(orders: DataFrame) -> DataFrame:
    """Per order: whole hours to approval and whole days to carrier, to delivery and past the
    estimate, each rounded down and NULL when a time is missing."""
    o = distinct_orders(orders)
    return o.select(
        "order_id",
        TM.whole_hours("order_purchase_timestamp", "order_approved_at").alias("approval_hours"),
        TM.whole_days("order_approved_at", "order_delivered_carrier_date").alias("carrier_days"),
        TM.whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        TM.whole_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("days_past_estimate"),
    )


def late_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders delivered strictly after their estimate, with whole hours late and region."""
    o = orders_with_region(orders, customers)
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return o.where(delivered > estimated).select(
        "order_id", "region", "order_status", delivered.alias("order_delivered_customer_date"),
        estimated.alias("order_estimated_delivery_date"),
        TM.whole_hours(estimated, delivered).alias("hours_late"),
    )


def pending_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with no delivery time whose status is not exactly delivered, canceled or
    unavailable (a NULL or variant status is pending)."""
    o = orders_with_region(orders, customers)
    pending = M.flag_pending(F.col("order_delivered_customer_date"), F.col("order_status")) == 1
    return o.where(pending).select("order_id", "region", "order_status", "order_purchase_timestamp")


def daily_order_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders purchased, delivered and still open per region and day with a purchase or delivery.

    Counts orders with a purchase time and a region that are delivered or pending; canceled orders
    without delivery never were a backlog.
    """
    o = orders_with_region(orders, customers)
    purchased, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    o = o.where(purchased.isNotNull() & F.col("region").isNotNull()).where(
        delivered.isNotNull() | (M.flag_pending(delivered, F.col("order_status")) == 1))
    moves = o.select("region", F.inline(F.array(
        F.struct(F.to_date(purchased).alias("day"), F.lit(1).alias("bought"), F.lit(0).alias("arrived")),
        F.struct(F.to_date(delivered).alias("day"), F.lit(0).alias("bought"), F.lit(1).alias("arrived")),
    ))).where(F.col("day").isNotNull())
    daily = moves.groupBy("region", "day").agg(F.sum("bought").alias("purchased"), F.sum("arrived").alias("delivered"))
    # One row per day reaches this window, however many orders a region has.
    so_far = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("open_orders", F.sum(F.col("purchased") - F.col("delivered")).over(so_far))


def monthly_delivery_performance(facts_exact: DataFrame) -> DataFrame:
    """Delivery performance per (region, purchase month), by the per-region rules."""
    dated = facts_exact.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "month", TM.month_start("order_purchase_timestamp"))
    counts = datasets.delivery_counts(dated, ["region", "month"])
    return datasets.delivery_measures(counts, ["region", "month"])


def estimate_accuracy_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How far delivery lands from the promised date per region, in exact days."""
    o = orders_with_region(orders, customers)
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    o = o.where(F.col("region").isNotNull() & delivered.isNotNull() & estimated.isNotNull())
    secs = TM.elapsed_seconds(estimated, delivered)
    agg = o.groupBy("region").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(secs).alias("secs_sum"),
        F.count_if(delivered > estimated).alias("late_orders"),
        F.max(secs).alias("secs_max"),
    )
    return agg.select(
        "region", "delivered_orders",
        (F.col("secs_sum").cast("double") / F.col("delivered_orders") / F.lit(float(TM.SECONDS_PER_DAY))).alias("mean_days_vs_estimate"),
        "late_orders",
        (F.col("secs_max").cast("double") / F.lit(float(TM.SECONDS_PER_DAY))).alias("max_days_late"),
    )


def delivery_stage_times(orders: DataFrame) -> DataFrame:
    """Mean hours to approval and days to carrier and in transit, per purchase month."""
    o = distinct_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())
    approval = TM.elapsed_seconds("order_purchase_timestamp", "order_approved_at")
    carrier = TM.elapsed_seconds("order_approved_at", "order_delivered_carrier_date")
    transit = TM.elapsed_seconds("order_delivered_carrier_date", "order_delivered_customer_date")
    agg = o.groupBy(TM.month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(approval).alias("a_sum"), F.count(approval).alias("a_n"),
        F.sum(carrier).alias("c_sum"), F.count(carrier).alias("c_n"),
        F.sum(transit).alias("t_sum"), F.count(transit).alias("t_n"),
    )
    return agg.select(
        "month", "orders",
        (M.mean_or_null("a_sum", "a_n") / F.lit(float(TM.SECONDS_PER_HOUR))).alias("approval_hours"),
        (M.mean_or_null("c_sum", "c_n") / F.lit(float(TM.SECONDS_PER_DAY))).alias("carrier_days"),
        (M.mean_or_null("t_sum", "t_n") / F.lit(float(TM.SECONDS_PER_DAY))).alias("transit_days"),
    )


def cancellation_rate_by_month(orders: DataFrame) -> DataFrame:
    """Share of orders canceled or unavailable (exact status) per purchase month."""
    o = distinct_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())
    agg = o.groupBy(TM.month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        F.count_if(F.col("order_status") == "unavailable").alias("unavailable"),
    )
    return agg.withColumn("cancel_rate", M.percent_or_zero(F.col("canceled") + F.col("unavailable"), F.col("orders")))


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Orders per (weekday 1 = Monday .. 7, hour 0..23) of the zone-less purchase time."""
    o = distinct_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())
    return o.groupBy(
        TM.weekday_monday_first("order_purchase_timestamp").alias("weekday"),
        F.hour("order_purchase_timestamp").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("orders"))


def _person_months(facts_exact: DataFrame) -> DataFrame:
    """Distinct (person, purchase month) with the person's first month, from order facts."""
    known = facts_exact.where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    pm = known.select("customer_unique_id", TM.month_start("order_purchase_timestamp").alias("month")).distinct()
    # One row per month a person bought in: even the busiest account has few rows here.
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return pm.withColumn("first_month", first)


def new_vs_returning_by_month(facts_exact: DataFrame) -> DataFrame:
    """Per purchase month: first-time persons, returning persons and distinct orders."""
    pm = _person_months(facts_exact)
    persons = pm.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("new_persons"),
        F.count_if(F.col("month") > F.col("first_month")).alias("returning_persons"),
    )
    known = facts_exact.where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    orders = (
        known.select(TM.month_start("order_purchase_timestamp").alias("month"), "order_id").distinct()
        .groupBy("month").agg(F.count(F.lit(1)).alias("orders"))
    )
    return persons.join(orders, "month").select("month", "new_persons", "returning_persons", "orders")


def cohort_retention(facts_exact: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase: active persons k months later and retention %."""
    pm = _person_months(facts_exact)
    since = F.months_between("month", "first_month").cast("int")
    active = pm.groupBy(F.col("first_month").alias("cohort"), since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_persons"))
    # Rows here are (cohort, offset) pairs, a few thousand at most.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn(
        "retention", M.percent_or_zero("active_persons", "cohort_size"))


def region_code_variants(customers: DataFrame) -> DataFrame:
    """Stored region codes that differ from another only by case or surrounding white space."""
    normalized = normalized_region("customer_state")
    per_variant = (
        customers.where(F.col("customer_state").isNotNull())
        .groupBy(normalized.alias("normalized"), F.col("customer_state").alias("variant"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return per_variant.withColumn("_n", variants).where(F.col("_n") >= 2).drop("_n")


def monthly_sales_by_region(facts_exact: DataFrame) -> DataFrame:
    """Paid revenue and distinct orders per (region, purchase month)."""
    rows = facts_exact.where(
        F.col("customer_state").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    per_order = rows.groupBy(
        F.col("customer_state").alias("region"), TM.month_start("order_purchase_timestamp").alias("month"), "order_id"
    ).agg(F.sum("paid_exact").alias("paid"))
    return per_order.groupBy("region", "month").agg(
        F.sum("paid").cast("double").alias("total_sales"), F.count(F.lit(1)).alias("orders"))


def region_overview(summary_exact: DataFrame, performance: DataFrame) -> DataFrame:
    """Buyers and revenue (by each person's first region) next to delivery counts (by each
    order's region); a region missing on one side has NULLs there and 0 persons."""
    buyers = (
        summary_exact.where(F.col("region").isNotNull()).groupBy("region")
        .agg(F.count(F.lit(1)).alias("persons"), F.sum("sales_exact").cast("double").alias("total_sales"))
    )
    delivery = performance.select("region", "total_orders", "delivered_count", "percent_late")
    both = buyers.join(delivery, "region", "full_outer")
    return both.select(
        "region", F.coalesce("persons", F.lit(0).cast("long")).alias("persons"), "total_sales",
        "total_orders", "delivered_count", "percent_late",
    )


def repeat_buyer_share_by_region(summary: DataFrame) -> DataFrame:
    """Share of persons with two or more orders, per person's region."""
    agg = summary.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("total_orders") >= 2).alias("repeat_persons"),
    )
    return agg.withColumn("repeat_share", M.percent_or_zero("repeat_persons", "persons"))


def orders_per_person_histogram(summary_exact: DataFrame) -> DataFrame:
    """How many persons placed n orders, with their revenue, per n."""
    return summary_exact.groupBy("total_orders").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("sales_exact").cast("double").alias("total_sales"))


# Order value bands (lower bound inclusive, upper exclusive; the last is open).
VALUE_BANDS = [(0, 50), (50, 100), (100, 200), (200, 500), (500, 1000), (1000, None)]


def order_value_bands(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and paid sum per fixed money band of each order's paid amount; all bands shown."""
    totals = datasets.payment_totals(payments).select("order_id", F.col("payment_value").alias("paid"))
    ids = distinct_copies(orders.select("order_id"), cluster_by=["order_id"])
    paid = ids.join(totals, "order_id", "left").select(
        F.coalesce("paid", F.lit(0).cast("decimal(18,2)")).alias("paid"))
    descending = [lo for lo, _ in reversed(VALUE_BANDS)]
    low = F.when(F.col("paid") >= F.lit(descending[0]), F.lit(descending[0]))
    for lo in descending[1:]:
        low = low.when(F.col("paid") >= F.lit(lo), F.lit(lo))
    per_band = paid.groupBy(low.cast("decimal(18,2)").alias("band_low")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("total_paid"))
    spark = orders.sparkSession
    bands = spark.createDataFrame(
        [(lo, hi) for lo, hi in VALUE_BANDS], "band_low int, band_high int"
    ).select(F.col("band_low").cast("decimal(18,2)"), F.col("band_high").cast("decimal(18,2)"))
    # The band list is a fixed six-row table, so broadcasting it is always safe.
    out = per_band.join(F.broadcast(bands), "band_low", "right")
    return out.select(
        "band_low", "band_high",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("total_paid", F.lit(0)).cast("decimal(18,2)").alias("total_paid"),
    )


def sample_orders_by_region(
    orders: DataFrame, customers: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Independent Bernoulli sample of orders with a region, by a hash of id and seed.

    The keep decision depends only on ``order_id`` and ``seed``, never on partitioning or task
    retries, so the same inputs give the same rows on any cluster; every region is sampled at
    the same rate, which stratifies by region.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    o = orders_with_region(orders, customers).where(F.col("region").isNotNull())
    buckets = 1 << 53
    u = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(buckets)).cast("double") / F.lit(float(buckets))
    return o.where(u < F.lit(fraction)).select("order_id", "region", "order_status", "order_purchase_timestamp")


def normalized_region(region) -> Column:
    """A region code with surrounding white space removed and upper-cased."""
    col = F.col(region) if isinstance(region, str) else region
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def region_normalized_delivery_performance(facts_exact: DataFrame) -> DataFrame:
    """Delivery performance with region codes normalised, so 'qn' and 'QN ' count as 'QN'.

    Same rules and columns as the per-region table; only the grouping key differs.
    """
    normalized = facts_exact.withColumn("customer_state", normalized_region("customer_state"))
    return datasets.delivery_measures(datasets.delivery_counts(normalized, ["region"]), ["region"])
