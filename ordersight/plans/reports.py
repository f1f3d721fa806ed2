"""Dashboard panels and API responses over the derived tables.

Each report is a small plan on top of ``sales_summary``, ``delivery_performance`` or
``raw_orders``. Ranked reports break ties by the row key so a position is reproducible, and
top-k reports never sort the whole table (see ``operators.ranking``). They need only the published columns, so
they work on the tables that a refresh stored as well as on fresh ones: exact cents come back from ``total_sales``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import display as D
from ordersight.functions import measures as M
from ordersight.functions import times as TM
from ordersight.operators.ordering import global_position
from ordersight.operators.ranking import check_page, page, top_k
from ordersight.plans.datasets import DELIVERY_PERFORMANCE_COLUMNS, SALES_SUMMARY_COLUMNS


def exact_sales() -> Column:
    """``total_sales`` as the decimal it was summed as."""
    return F.col("total_sales").cast("decimal(27,2)")


def sales_rank() -> list:
    """Biggest spenders first, ties by person id (byte order)."""
    return [F.col("total_sales").desc(), F.col("customer_unique_id").asc()]


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` persons with the highest total paid, ties by id; position 1..k."""
    top = top_k(summary.select("customer_unique_id", "total_sales"), sales_rank(), k)
    return top.select(F.col("position").cast("int"), "customer_unique_id", "total_sales")


def revenue_by_region_exact(summary: DataFrame) -> DataFrame:
    """Exact decimal revenue per person's region (non-NULL regions)."""
    return (
        summary.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sum(exact_sales()).alias("sales_exact"))
    )


def revenue_by_region(summary: DataFrame) -> DataFrame:
    """Total paid per region, highest first, ties by region."""
    by_region = revenue_by_region_exact(summary)
    return by_region.select("region", F.col("sales_exact").cast("double").alias("total_sales")).orderBy(
        F.col("total_sales").desc(), F.col("region").asc()
    )


def region_revenue_share(summary: DataFrame) -> DataFrame:
    """Each region's percent of the revenue of all persons with a region (the pie chart)."""
    by_region = revenue_by_region_exact(summary)
    # One row per region reaches this window, so the single partition stays small.
    everything = F.sum("sales_exact").over(Window.partitionBy())
    return by_region.select(
        "region",
        F.col("sales_exact").cast("double").alias("total_sales"),
        M.percent_or_zero(F.col("sales_exact"), everything).alias("percent"),
    ).orderBy(F.col("total_sales").desc(), F.col("region").asc())


def delivery_scorecard(performance: DataFrame) -> DataFrame:
    """Rounded delivery table with traffic-light bands, most delivered first.

    Percentages are rounded half away from zero on the exact ratios. So are the mean days: the
    shortest decimal text of a mean that lies on the half is that half.
    """
    late = F.when(F.col("delivered_count") == 0, F.lit(0.0)).otherwise(
        M.round_ratio_half_away(F.col("total_late") * 100, F.col("delivered_count"), 2))
    pending = F.when(F.col("total_orders") == 0, F.lit(0.0)).otherwise(
        M.round_ratio_half_away(F.col("pending_count") * 100, F.col("total_orders"), 2))
    rounded = performance.select(
        "region", "delivered_count", "pending_count",
        M.round_half_away("avg_delivery_days", 1).alias("avg_delivery_days"),
        late.alias("percent_late"),
        pending.alias("percent_pending"),
    )
    position = F.row_number().over(Window.orderBy(F.col("delivered_count").desc(), F.col("region").asc()))
    return rounded.select(
        position.alias("position"), "*",
        D.threshold_band("percent_late", *D.LATE_BANDS).alias("late_band"),
        D.threshold_band("percent_pending", *D.PENDING_BANDS).alias("pending_band"),
    ).orderBy("position")


def delivery_listing(performance: DataFrame) -> DataFrame:
    """Every region with all delivery columns, unrounded, by region."""
    return performance.select(*DELIVERY_PERFORMANCE_COLUMNS).orderBy(F.col("region").asc())


def sales_summary_page(summary: DataFrame, page_number: int = 1, page_size: int = 10) -> DataFrame:
    """One API page of the summary, biggest spenders first (page from 1, size 1 to 100)."""
    rows = page(summary.select(*SALES_SUMMARY_COLUMNS), sales_rank(), page_number, page_size)
    return rows.select(F.col("position").cast("long"), *SALES_SUMMARY_COLUMNS)


#: The number of a block of ranked rows, as text, by which the ranked summary is stored.
BLOCK = "block"
#: Rows in a block.
BLOCK_ROWS = 100_000


def ranked_summary(summary: DataFrame) -> DataFrame:
    """The whole summary with each row's ``position``, biggest spenders first, and its ``block``."""
    ranked = global_position(summary.select(*SALES_SUMMARY_COLUMNS), sales_rank())
    return ranked.withColumn(BLOCK, F.floor((F.col("position") - 1) / BLOCK_ROWS).cast("string"))


def ranked_page(read_block: Callable[[str], DataFrame], page_number: int = 1, page_size: int = 10) -> DataFrame:
    """The page that :func:`sales_summary_page` returns, from a stored :func:`ranked_summary`.

    ``read_block`` returns the rows of a block. A page lies in one block or two, whatever its depth.
    """
    check_page(page_number, page_size)
    last = page_number * page_size
    blocks = sorted({(last - page_size) // BLOCK_ROWS, (last - 1) // BLOCK_ROWS})
    rows = reduce(DataFrame.unionByName, [read_block(str(block)) for block in blocks])
    return rows.where(F.col("position").between(last - page_size + 1, last)).select("position", *SALES_SUMMARY_COLUMNS).orderBy("position")


def sales_by_region(summary: DataFrame, region: str) -> DataFrame:
    """Summary rows whose region equals ``region`` exactly (case and spaces count)."""
    return summary.where(F.col("region") == F.lit(region)).select(*SALES_SUMMARY_COLUMNS)


def top_sales_report(summary: DataFrame, k: int = 20) -> DataFrame:
    """The web page table: top ``k`` persons by total paid, formatted for display.

    Money is rounded half away from zero to cents from the exact values before formatting.
    """
    top = top_k(summary, sales_rank(), k)
    cents_total = (exact_sales() * 100).cast("long")
    avg_cents = M.round_ratio_half_away(cents_total, F.col("total_orders"), 0)
    avg_value = F.when(F.col("total_orders") == 0, F.lit(0)).otherwise(avg_cents).cast("decimal(38,0)") / 100
    return top.select(
        F.col("position").cast("int"),
        D.abbreviate("customer_unique_id").alias("customer"),
        D.default_label("region").alias("region"),
        "total_orders",
        D.money_text(exact_sales()).alias("total_sales"),
        D.money_text(avg_value).alias("avg_order_value"),
        D.date_text("last_order_date").alias("last_order_date"),
    ).orderBy("position")


def monthly_sales_trend(raw: DataFrame) -> DataFrame:
    """Payments per purchase month over ``raw_orders``, months ascending.

    ``raw_orders`` repeats each payment once per item number of its order; the trend keeps
    that repetition as the dashboard always showed it. See ``monthly_order_sales`` for the
    per-order form.
    """
    return (
        raw.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(TM.month_start("order_purchase_timestamp").alias("time"))
        .agg(F.sum("payment_value").cast("double").alias("total_sales"))
        .orderBy("time")
    )


def monthly_order_sales(facts_exact: DataFrame) -> DataFrame:
    """Paid revenue and distinct orders per purchase month, each order row counted once."""
    dated = facts_exact.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "time", TM.month_start("order_purchase_timestamp"))
    per_order = dated.groupBy("time", "order_id").agg(F.sum("paid_exact").alias("paid"))
    return (
        per_order.groupBy("time")
        .agg(F.sum("paid").cast("double").alias("total_sales"), F.count(F.lit(1)).alias("orders"))
        .orderBy("time")
    )


def json_records(df: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Each row as one JSON object with exactly ``fields`` in order, NULLs written as null
    and zone-less timestamps as ``yyyy-MM-ddTHH:mm:ss``; ``keep`` columns ride along."""
    record = F.to_json(
        F.struct(*[F.col(c) for c in fields]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"},
    )
    return df.select(*(keep or []), record.alias("record"))


def sales_summary_json(summary: DataFrame) -> DataFrame:
    """Each summary row as a JSON record of the response contract's fields."""
    return json_records(summary, SALES_SUMMARY_COLUMNS, keep=["customer_unique_id"])


def dashboard(raw: DataFrame, summary: DataFrame, performance: DataFrame) -> DataFrame:
    """The rows of the four dashboard panels in one long table: one row per panel, position and measure.

    The arguments are the three stored tables. ``position`` counts a panel's rows from 1 in its own order.
    """
    def panel(name: str, rows: DataFrame, label: str, measures: list[str], order: list | None = None) -> DataFrame:
        # Months, regions or ten persons: few rows reach the window.
        position = F.row_number().over(Window.orderBy(*order)) if order else F.col("position")
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return rows.select(
            F.lit(name).alias("panel"), position.cast("long").alias("position"), F.col(label).cast("string").alias("label"),
            values.alias("values"),
        ).select("panel", "position", "label", F.inline("values"))

    by_revenue = [F.col("total_sales").desc(), F.col("region").asc()]
    delivery = ["delivered_count", "pending_count", "avg_delivery_days", "percent_late", "percent_pending"]
    return (
        panel("sales_trend", monthly_sales_trend(raw), "time", ["total_sales"], [F.col("time").asc()])
        .unionByName(panel("top_customers", top_customers(summary), "customer_unique_id", ["total_sales"]))
        .unionByName(panel("region_revenue", revenue_by_region(summary), "region", ["total_sales"], by_revenue))
        .unionByName(panel("delivery", delivery_scorecard(performance), "region", delivery))
    )
