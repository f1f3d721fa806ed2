"""The sales summary kept current while order rows stream in.

The orders export is read as a file stream (stored order taken at the scan); customers and
payments are complete tables joined to each micro-batch. Two streaming aggregations, each with
its own checkpoint, upsert per-person rows:

* ``person_sales``: total paid (repeated rows count again), latest purchase, and first-seen
  customer id and region as minima over stored order. All are sums, maxima or minima of the
  rows, so the state store folds each micro-batch in without looking at older rows, and rows
  arriving later never replace an earlier first value.
* ``person_orders``: distinct orders per person, counted after dropping repeated
  (person, order) pairs in the state store.

Both touch only the persons of the current micro-batch. ``read_streaming_sales_summary``
joins the two upserted tables into the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.functions import measures as M
from ordersight.plans import datasets
from ordersight.streaming.changelog import ChangelogTable
from ordersight.streaming.feed_jobs import COMPACT_EVERY, _start
from ordersight.streaming.sources import stream_export

KEY = ["customer_unique_id"]


def streaming_sales_summary(
    spark: SparkSession, orders_path: str, work_dir: str, customers: DataFrame, payments: DataFrame,
    max_files_per_trigger: int | None = None, available_now: bool = True, trigger_seconds: int = 60,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start (and with ``available_now`` run to completion) the two per-person streams."""
    orders = stream_export(spark, orders_path, "orders", max_files_per_trigger, stored_order=True)
    facts = datasets.order_facts_exact(orders, customers, payments).where(F.col("customer_unique_id").isNotNull())
    sales = facts.groupBy(*KEY).agg(
        F.sum("paid_exact").alias("sales_exact"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        datasets._first_non_null("customer_id").alias("first_customer"),
        datasets._first_non_null("customer_state").alias("first_region"),
    )
    counts = facts.select(*KEY, "order_id").dropDuplicates([*KEY, "order_id"]).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_orders"))
    queries = []
    for name, agg in (("person_sales", sales), ("person_orders", counts)):
        table = ChangelogTable(f"{work_dir}/{name}", KEY, COMPACT_EVERY)
        writer = agg.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id, table=table: table.write(df, batch_id))
        queries.append(_start(writer, work_dir, f"streaming_sales_summary_{name}", available_now, trigger_seconds,
                              wait=False, state_partitions=state_partitions, spark=spark))
    if available_now:
        # Both run side by side; wait for both to catch up.
        for query in queries:
            query.awaitTermination()
    return queries


def read_streaming_sales_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    sales = ChangelogTable(f"{work_dir}/person_sales", KEY).current(spark)
    counts = ChangelogTable(f"{work_dir}/person_orders", KEY).current(spark)
    both = sales.join(counts, KEY)
    total_sales = F.col("sales_exact").cast("double")
    return both.select(
        *KEY,
        F.col("first_customer.v").alias("customer_id"),
        F.col("first_region.v").alias("region"),
        "total_orders",
        total_sales.alias("total_sales"),
        M.ratio_or_zero(total_sales, F.col("total_orders")).alias("avg_order_value"),
        "last_order_date",
    )
