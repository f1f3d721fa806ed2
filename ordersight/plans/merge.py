"""Merging deliveries of new orders into the stored tables instead of rebuilding them.

An :class:`OrderStore` is a folder with one upsert table each for ``raw_orders``, ``sales_summary`` and
``delivery_performance``. Beside them it keeps what a merge must look up: the customers, lines and payments, the orders delivered so
far, and what each person spent per order. These are stored in buckets of their key's hash. A merge first finds the buckets
that its orders touch and reads no others, so its cost follows the delivery and not what was stored before.

Deliveries are numbered from 0. Merging a delivery again under its number replaces what it wrote before with the same rows,
so a merge that failed part-way is simply run again. A store that has taken some thousand deliveries opens as many folders; begin
a new one from complete exports then. The tables end equal to a full refresh over all deliveries in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.joins import only_keys_of
from ordersight.plans import datasets
from ordersight.sources.exports import STORED_ORDER
from ordersight.streaming.changelog import ChangelogTable

KEYS = {
    "raw_orders": ["order_id", "order_item_id", "payment_sequential"],
    "sales_summary": ["customer_unique_id"],
    "delivery_performance": ["region"],
}
COUNTS = ["total_orders", "delivered_count", "pending_count", "total_late", "days_sum", "days_count"]
#: Kept with the counts for the next merge, but no part of the table.
INNER = ["days_sum", "days_count"]
BUCKET = "_bucket"


class OrderStore:
    """The tables in the folder ``path``, with what is looked up dealt into ``buckets``.

    A store keeps the number of buckets it began with. A few thousand suit a large one: a delivery reads about as many
    buckets as it has orders, and a bucket should hold some 100 MB at least.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _log(self, name: str) -> ChangelogTable:
        # The summaries are small beside raw_orders and are folded together now and then, so that readers open few folders.
        return ChangelogTable(f"{self.path}/{name}", KEYS[name], None if name == "raw_orders" else 50)

    def _bucketed(self, df: DataFrame, key: str) -> DataFrame:
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        return df.withColumn(BUCKET, bucket)

    def _save(self, df: DataFrame, key: str, path: str) -> None:
        """Writes ``df`` by bucket of ``key``; a bucket with very many rows gets several files."""
        self._bucketed(df, key).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path, compression="zstd")

    def touched(self, keys: DataFrame, key: str) -> list[int]:
        """The buckets of the ``key`` values in ``keys``: a list that is never longer than the number of buckets."""
        return [row[0] for row in self._bucketed(keys.select(key), key).select(BUCKET).distinct().collect()]

    def look_up(self, name: str, buckets: list[int], before: int | None = None) -> DataFrame | None:
        """The rows of a bucketed table in ``buckets``; of one that deliveries add to, those of deliveries before ``before``."""
        if before is None:
            table = self.spark.read.parquet(f"{self.path}/{name}")
        elif before == 0:
            return None
        else:
            root = f"{self.path}/{name}"
            table = self.spark.read.option("basePath", root).parquet(*[f"{root}/delivery={n}" for n in range(before)])
        return table.where(F.col(BUCKET).isin(buckets)).drop(BUCKET)

    def prepare(self, customers: DataFrame, lines: DataFrame, payments: DataFrame) -> None:
        """Stores the exports that merges look things up in. ``lines`` and ``payments`` need ``_stored_order``."""
        self._save(customers, "customer_id", f"{self.path}/customers")
        self._save(lines, "order_id", f"{self.path}/lines")
        self._save(payments, "order_id", f"{self.path}/payments")

    def merge(self, delivery: DataFrame, number: int) -> None:
        """Merge the order rows of ``delivery`` (with ``_stored_order``) into the tables as delivery ``number``."""
        # Rows of an earlier delivery count as stored before those of a later one.
        place = F.struct(F.lit(number).alias("delivery"), F.col(STORED_ORDER).alias("row"))
        self._save(delivery.withColumn(STORED_ORDER, place), "order_id", f"{self.path}/orders/delivery={number}")
        new = self.spark.read.parquet(f"{self.path}/orders/delivery={number}").drop(BUCKET)

        orders = self.touched(new, "order_id")
        lines, payments = [only_keys_of(self.look_up(name, orders), new, "order_id") for name in ("lines", "payments")]
        customers = self.look_up("customers", self.touched(new.where("customer_id is not null"), "customer_id"))
        earlier = self.look_up("orders", orders, number)
        if earlier is not None:
            earlier = only_keys_of(earlier, new, "order_id")
        known = datasets.keep_by_order(datasets.with_customers(new, only_keys_of(customers, new, "customer_id")))
        try:
            self._log("raw_orders").write(datasets.raw_orders_of(known, lines, payments), number)
            self._merge_persons(datasets.order_facts_of(known, payments), number)
            self._merge_regions(known, earlier, number)
        finally:
            known.unpersist()

    def _merge_persons(self, facts: DataFrame, number: int) -> None:
        """What the delivery adds per person and order joins what was stored; the persons it concerns are summed up again."""
        added = f"{self.path}/person_orders/delivery={number}"
        self._save(datasets.person_order_rollup(facts), "customer_unique_id", added)
        parts = [self.spark.read.parquet(added).drop(BUCKET)]
        persons = parts[0].select("customer_unique_id").distinct()
        stored = self.look_up("person_orders", self.touched(persons, "customer_unique_id"), number)
        if stored is not None:
            parts.append(stored.drop("delivery").join(persons, "customer_unique_id", "left_semi"))
        together = reduce(DataFrame.unionByName, parts).groupBy("customer_unique_id", "order_id").agg(
            F.sum("sales").alias("sales"), F.max("last_purchase").alias("last_purchase"),
            F.min("first_customer").alias("first_customer"), F.min("first_region").alias("first_region"),
        )
        self._log("sales_summary").write(datasets.person_rollup(together).select(*datasets.SALES_SUMMARY_COLUMNS), number)

    def _merge_regions(self, known: DataFrame, earlier: DataFrame | None, number: int) -> None:
        """Counts add up over deliveries, but an order that was delivered before is no further order."""
        def count(orders: DataFrame) -> DataFrame:
            return datasets.delivery_counts(datasets.delivery_flags(orders), ["region"]).select("region", *COUNTS)

        log = self._log("delivery_performance")
        added = count(known)
        parts = [added]
        if earlier is not None:
            again = count(known.join(earlier, "order_id", "left_semi"))
            parts.append(again.select("region", (-F.col("total_orders")).alias("total_orders"), *[F.lit(0).alias(c) for c in COUNTS[1:]]))
        before = log.current(self.spark, before=number)
        if before is not None:
            parts.append(before.join(added, "region", "left_semi").select("region", *COUNTS))
        counts = reduce(DataFrame.unionByName, parts).groupBy("region").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
        measures = datasets.delivery_measures(counts, ["region"])
        log.write(measures.join(counts.select("region", "days_sum", "days_count"), "region"), number)

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """The stored table ``name`` as of now, or as it was before delivery ``before``."""
        return self._log(name).current(self.spark, before).drop(*INNER)

    def report(self, number: int) -> DataFrame:
        """Per table: rows that delivery ``number`` inserted, updated and left as they were, and all rows after it."""
        def compare(name: str) -> DataFrame:
            both = self._log(name).changes(self.spark, number, without=INNER)
            return both.select(
                F.lit(name).alias("table_name"),
                F.count_if(F.col("old").isNull()).alias("inserted"),
                F.count_if(F.col("old").isNotNull() & (F.col("old") != F.col("new"))).alias("updated"),
                F.count_if(F.col("old") == F.col("new")).alias("unchanged"),
                F.count(F.lit(1)).alias("row_count"),
            )

        return reduce(DataFrame.unionByName, [compare(name) for name in KEYS])
