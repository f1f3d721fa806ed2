"""Analyses of the sign-up export, which tells how each person came to the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.operators.dedup import one_per_key
from ordersight.plans.reports import exact_sales


def signup_channel_value(signups: DataFrame, summary: DataFrame) -> DataFrame:
    """Persons, buyers, orders, revenue and repeat buyers per sign-up channel.

    Case and outer spaces of a channel do not matter. A missing or empty channel is 'unknown'; buyers who
    never signed up have a row of their own with a NULL channel. ``summary`` is the sales summary.
    """
    channel = F.lower(F.trim("signup_channel"))
    people = one_per_key(signups, ["customer_unique_id"]).select(
        "customer_unique_id", F.coalesce(F.nullif(channel, F.lit("")), F.lit("unknown")).alias("signup_channel"))
    buyers = summary.select("customer_unique_id", "total_orders", exact_sales().alias("sales"))
    channels = people.join(buyers, "customer_unique_id", "full").groupBy("signup_channel").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count("total_orders").alias("buyers"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)).alias("total_sales"),
        F.count_if(F.col("total_orders") >= 2).alias("repeat_buyers"),
    )
    return channels.withColumn("repeat_share", M.percent_or_zero("repeat_buyers", "buyers"))
