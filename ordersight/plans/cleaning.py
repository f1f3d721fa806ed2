"""Splitting the exports into clean tables, ready for a refresh, and a quarantine of bad rows with the reasons.

A row is bad if an earlier row has its key (``repeated_key``), if it belongs to an order that isn't in the orders export
(``unknown_order``), or if a time in it can't be read (``bad_time``). The first two keep it out of the clean table. A row with only bad
times stays there, with those times NULL. The quarantine has every bad row whole, as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.functions import times as TM
from ordersight.operators.joins import left_join_nonnull
from ordersight.schemas import LINE_TIME_COLUMNS, ORDER_TIME_COLUMNS
from ordersight.sources.exports import STORED_ORDER, OrderExports

#: Key columns of each export; the second one, if there is one, numbers the rows of an order.
KEYS = {
    "orders": ["order_id"], "customers": ["customer_id"], "lines": ["order_id", "order_item_id"], "payments": ["order_id", "payment_sequential"],
}
TIMES = {"orders": ORDER_TIME_COLUMNS, "lines": LINE_TIME_COLUMNS}
REASONS = "_reasons"


#: Marks that are sent to every task, some 100 MB; if there are more, the rows are shuffled to meet them.
FEW_MARKS = 500_000


def find_bad_rows(rows: DataFrame, keys: list[str], times: list[str], orders: DataFrame | None = None) -> DataFrame:
    """``_stored_order`` of every bad row of ``rows`` and the ``_reasons`` why it is bad.

    ``orders`` has the ids of known orders; without it every order is known. Only keys and places are shuffled.
    """
    bad_time = reduce(lambda a, b: a | b, [TM.is_unparsable_time(c) for c in times], F.lit(False))
    # Rows are dealt out by the first key column, which serves the look-up of orders too.
    earlier = F.row_number().over(Window.partitionBy(*keys).orderBy(STORED_ORDER)) > 1
    marked = rows.select(*keys, STORED_ORDER, bad_time.alias("_bad_time")).repartition(keys[0]).withColumn("_repeated", earlier)
    unknown = F.lit(False)
    if orders is not None:
        known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
        marked, unknown = left_join_nonnull(marked, known, "order_id"), F.col("_known").isNull()
    reasons = [("repeated_key", F.col("_repeated")), ("unknown_order", unknown), ("bad_time", F.col("_bad_time"))]
    found = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in reasons]))
    return marked.select(STORED_ORDER, found.alias(REASONS)).where(F.size(REASONS) > 0)


def clean_exports(spark: SparkSession, source_dir: str, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the clean tables and the quarantine of the four exports in ``source_dir``; returns :func:`quarantine_report`.

    ``clean_dir`` can be refreshed from like any folder of exports; its rows lie in the order in which they were stored.
    """
    source, clean, quarantine = (OrderExports(spark, folder) for folder in (source_dir, clean_dir, quarantine_dir))
    source.require(*KEYS)
    for export, keys in KEYS.items():
        times = TIMES.get(export, [])
        orders = source.orders() if export in ("lines", "payments") else None
        rows = source.read(export, stored_order=True)
        # The marks are found once; both tables are then cut from the export as it is read.
        work = f"{quarantine.path(export)}.marked"
        find_bad_rows(rows, keys, times, orders).write.parquet(work)
        marks = spark.read.parquet(work)
        if marks.count() <= FEW_MARKS:
            marks = F.broadcast(marks)
        bad = rows.join(marks, STORED_ORDER).drop(STORED_ORDER).withColumnRenamed(REASONS, "reasons")
        bad.write.parquet(quarantine.path(export), compression="zstd")
        leaves = F.arrays_overlap(REASONS, F.array(F.lit("repeated_key"), F.lit("unknown_order")))
        stays = rows.join(marks, STORED_ORDER, "left").where(~F.coalesce(leaves, F.lit(False))).drop(REASONS)
        readable = {c: F.when(~TM.is_unparsable_time(c), F.col(c)) for c in times}
        ordered = stays.withColumns(readable).repartitionByRange(STORED_ORDER).sortWithinPartitions(STORED_ORDER)
        ordered.drop(STORED_ORDER).write.parquet(clean.path(export), compression="zstd")
    return quarantine_report(spark, quarantine_dir)


def quarantine_report(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Bad rows per table, key and reason. A row counts under each of its reasons."""
    exports = OrderExports(spark, quarantine_dir)

    def count(export: str, keys: list[str]) -> DataFrame:
        number = F.col(keys[1]) if len(keys) > 1 else F.lit(None)
        return spark.read.parquet(exports.path(export)).select(
            F.lit(exports.names[export]).alias("table_name"), F.col(keys[0]).alias("id"), number.cast("int").alias("item_number"),
            F.explode("reasons").alias("reason"))

    rows = reduce(DataFrame.unionByName, [count(export, keys) for export, keys in KEYS.items()])
    return rows.groupBy("table_name", "id", "item_number", "reason").agg(F.count(F.lit(1)).alias("rows"))
