"""Why deliveries are late, where that is changing, and what could be promised instead.

All analyses take distinct orders with their customer's region; orders without a region are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import display as D
from ordersight.functions import measures as M
from ordersight.functions import times as TM
from ordersight.plans.lines import distinct_order_lines
from ordersight.plans.snapshot import orders_with_region

DELIVERED, ESTIMATED, PURCHASED = "order_delivered_customer_date", "order_estimated_delivery_date", "order_purchase_timestamp"


def _delivered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    found = orders_with_region(orders, customers)
    return found.where(F.col("region").isNotNull() & F.col(DELIVERED).isNotNull())


def late_delivery_causes(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per region and hand-over (late, in time or unknown): orders, late deliveries, their rates and mean days late.

    A hand-over to the carrier is late if it comes after the latest shipping limit among the order's lines. ``lines`` needs ``_stored_order``.
    """
    limits = distinct_order_lines(lines).groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    handed_over = F.col("order_delivered_carrier_date") > F.col("limit")
    rows = _delivered_orders(orders, customers).where(F.col(ESTIMATED).isNotNull()).join(limits, "order_id", "left")
    late = F.col(DELIVERED) > F.col(ESTIMATED)
    counts = rows.groupBy("region", F.when(handed_over, "late").when(~handed_over, "in_time").otherwise("unknown").alias("handover")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, TM.elapsed_seconds(ESTIMATED, DELIVERED))).alias("seconds"),
    )
    # Three rows at most for each region reach this window.
    all_late = F.sum("late_orders").over(Window.partitionBy("region"))
    return counts.select(
        "region", "handover", "orders", "late_orders", M.percent_or_zero("late_orders", "orders").alias("late_rate"),
        M.percent_or_zero(F.col("late_orders"), all_late).alias("share_of_late"),
        (M.mean_or_null("seconds", "late_orders") / TM.SECONDS_PER_DAY).alias("mean_days_late"),
    )


def region_late_alerts(orders: DataFrame, customers: DataFrame, days: int = 30) -> DataFrame:
    """The days on which a region's late share over the last ``days`` days changed its colour on the dashboard.

    Only days with a delivery are judged. A region's first such day is always reported, with no previous colour.
    """
    daily = _delivered_orders(orders, customers).groupBy("region", F.to_date(DELIVERED).alias("day")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col(DELIVERED) > F.col(ESTIMATED)).alias("late"))
    # One row per region and day reaches the windows, however many orders there are.
    by_day = Window.partitionBy("region").orderBy(F.unix_date("day"))
    recent = by_day.rangeBetween(1 - days, 0)
    judged = daily.select("region", "day", F.sum("delivered").over(recent).alias("delivered"), F.sum("late").over(recent).alias("late"))
    percent = M.round_ratio_half_away(F.col("late") * 100, "delivered", 2)
    banded = judged.withColumn("band", D.threshold_band(percent, *D.LATE_BANDS)).withColumn("previous_band", F.lag("band").over(by_day))
    return banded.where(~F.col("band").eqNullSafe(F.col("previous_band"))).select(
        "region", "day", "previous_band", "band", "delivered", "late", percent.alias("percent_late"))


def delivery_promise(
    orders: DataFrame, customers: DataFrame, until: str = "2023-07-01 00:00:00", most_late: int = 10
) -> DataFrame:
    """Per region the fewest days that could be promised with less than ``most_late`` per cent late deliveries.

    A promise of d days ends at the start of the purchase day plus d days. It is found on orders purchased before ``until`` and tried
    on later ones, beside the estimates that were given.
    """
    def start(time: str) -> Column:
        return F.to_date(time).cast("timestamp_ntz")

    rows = _delivered_orders(orders, customers).where(F.col(ESTIMATED).isNotNull() & F.col(PURCHASED).isNotNull()).select(
        "region", (F.col(PURCHASED) < F.lit(until).cast("timestamp_ntz")).alias("earlier"),
        # The shortest promise that the delivery would have kept.
        F.greatest(F.lit(0), F.ceil(TM.elapsed_seconds(start(PURCHASED), DELIVERED) / TM.SECONDS_PER_DAY)).cast("int").alias("needed"),
        (F.col(DELIVERED) > F.col(ESTIMATED)).alias("late"), F.date_diff(F.to_date(ESTIMATED), F.to_date(PURCHASED)).alias("estimate_days"),
    )
    # From here on there is one row for each region and number of days.
    counts = rows.groupBy("region", "earlier", "needed").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late"), F.sum("estimate_days").alias("estimate_days"))
    region = Window.partitionBy("region")
    beyond = F.sum("orders").over(region) - F.sum("orders").over(region.orderBy("needed"))
    promises = (
        counts.where("earlier").withColumns({"beyond": beyond, "every": F.sum("orders").over(region)})
        .where(F.col("beyond") * 100 < F.col("every") * most_late)
        .groupBy("region").agg(F.min("needed").alias("promise_days"))
    )
    tried = promises.join(counts.where(~F.col("earlier")), "region", "left").groupBy("region", "promise_days").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("test_orders"),
        F.sum(F.when(F.col("needed") > F.col("promise_days"), F.col("orders")).otherwise(0)).alias("over_promise"),
        F.sum("late").alias("over_estimate"), F.sum("estimate_days").alias("estimate_days"),
    )
    return tried.select(
        "region", "promise_days", "test_orders", M.mean_or_null(F.col("over_promise") * 100, "test_orders").alias("promise_late_rate"),
        M.mean_or_null(F.col("over_estimate") * 100, "test_orders").alias("estimate_late_rate"),
        M.mean_or_null("estimate_days", "test_orders").alias("mean_estimate_days"),
    )
