"""Streaming jobs over the status-change feed.

Every job takes the feed location (a folder that receives files, or one file), a ``work_dir``
holding its checkpoint and output tables, and runs either until the available input is consumed
(``available_now=True``, the default, as a scheduled job would) or continuously. Running the job
again with the same ``work_dir`` resumes from its checkpoint: no event is lost or applied twice.

* ``dedup_order_updates``: each event once, appended to a parquet table (exactly-once file sink).
* ``current_order_state`` / ``current_delivery_performance``: the state begins as the orders snapshot and takes in each
  order's events. Changed orders are upserted whole, and the per-region counts move by the difference.
* ``hourly_status_counts``, ``order_status_milestones``, ``late_update_report``: built-in
  streaming aggregations (after dropping redelivered copies) in update mode, upserted by key.
* ``order_status_history``: the state store keeps each order's events, and the order's status periods are
  upserted when an event arrives, late ones included. Transition counts are read from the same table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.functions import times as TM
from ordersight.operators.joins import left_join_nonnull
from ordersight.plans import datasets, feed
from ordersight.plans.snapshot import distinct_orders
from ordersight.streaming.changelog import ChangelogTable
from ordersight.streaming.sources import stream_export


def _start(writer, work_dir: str, name: str, available_now: bool, trigger_seconds: int,
           wait: bool = True, state_partitions: int | None = None, spark: SparkSession | None = None,
           ) -> StreamingQuery:
    """Start a query with its checkpoint under ``work_dir``; with ``available_now`` it stops
    once the input available at start is consumed (awaited unless ``wait`` is False).

    ``state_partitions`` sets how many partitions the query's state is spread over. Spark
    fixes that number when the query first starts and keeps it in the checkpoint, so it only
    matters on the first run; by default it is the session's ``spark.sql.shuffle.partitions``.
    """
    writer = writer.option("checkpointLocation", f"{work_dir}/_checkpoints/{name}").queryName(
        f"{name}_{abs(hash(work_dir)) % 10**8}")
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    if state_partitions and spark is not None:
        # The query takes a copy of the session's settings when it starts.
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            query = writer.trigger(**trigger).start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    else:
        query = writer.trigger(**trigger).start()
    if available_now and wait:
        query.awaitTermination()
    return query


def _events(spark: SparkSession, updates_path: str, max_files_per_trigger: int | None) -> DataFrame:
    """The feed as a stream without redelivered copies, however late a copy arrives."""
    return stream_export(spark, updates_path, "updates", max_files_per_trigger).dropDuplicates(["update_id"])


# ---- dedup_order_updates ----------------------------------------------------------------

def dedup_order_updates(
    spark: SparkSession, updates_path: str, work_dir: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, trigger_seconds: int = 60,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each new event once to ``<work_dir>/events`` (parquet)."""
    events = _events(spark, updates_path, max_files_per_trigger)
    writer = events.writeStream.format("parquet").outputMode("append").option("path", f"{work_dir}/events")
    return _start(writer, work_dir, "dedup_order_updates", available_now, trigger_seconds,
                  state_partitions=state_partitions, spark=spark)


def read_deduplicated_updates(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/events")


# ---- current order state and per-region delivery counts ---------------------------------

_REGION_COUNTS = ["total_orders", "delivered_count", "pending_count", "total_late", "days_sum", "days_count"]


def _store_snapshot(orders: DataFrame, customers: DataFrame | None, work_dir: str) -> str:
    """Writes the orders that the feed is applied to, with the regions of their customer rows, once; returns the folder.

    It appears under its final name only when it is complete, so a start that was cut short leaves nothing to trip over.
    """
    spark, target = orders.sparkSession, f"{work_dir}/snapshot"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(target)):
        snapshot = distinct_orders(orders).withColumn("regions", F.lit(None).cast("array<string>"))
        if customers is not None:
            regions = customers.groupBy("customer_id").agg(F.collect_list("customer_state").alias("regions"))
            snapshot = left_join_nonnull(snapshot.drop("regions"), regions, "customer_id")
        draft = f"{work_dir}/_snapshot-{uuid.uuid4().hex}"
        snapshot.write.parquet(draft)
        files.rename(path(draft), path(target))
    return target


def _region_counts(rows: DataFrame, sign: int) -> DataFrame:
    """What current order ``rows`` with their ``regions`` add to (or, with sign -1, take from) each region's counts."""
    facts = datasets.delivery_flags(rows.withColumn("customer_state", F.explode("regions")))
    counts = datasets.delivery_counts(facts, ["region"])
    return counts.select("region", *[(F.col(c) * F.lit(sign)).alias(c) for c in _REGION_COUNTS])


def current_order_state(
    spark: SparkSession, updates_path: str, work_dir: str, orders: DataFrame,
    customers: DataFrame | None = None, max_files_per_trigger: int | None = None,
    available_now: bool = True, trigger_seconds: int = 60, state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert whole order rows into ``<work_dir>/current_orders`` as the feed changes them.

    The stream begins with the snapshot ``orders``, each of which enters the state with its fields. With ``customers`` the job
    also keeps ``<work_dir>/region_counts``, the exact per-region delivery counts of the current orders. After the first
    micro-batch neither export is read again: the state knows what an order was before an event, so the counts move by
    the difference.
    """
    snapshot_path = _store_snapshot(orders, customers, work_dir)
    schema = spark.read.parquet(snapshot_path).schema
    # All rows of a micro-batch carry its time, which a replay repeats. It tells what was known before this batch.
    now = F.current_timestamp()
    snapshot = spark.readStream.schema(schema).parquet(snapshot_path).select(
        "order_id", F.struct(*schema.names, now.alias("seen")).alias("snapshot"))
    events = stream_export(spark, updates_path, "updates", max_files_per_trigger).select("order_id", F.struct(
        "updated_at", "update_id", "order_status", F.col("order_delivered_customer_date").alias("delivered_text"),
        now.alias("seen")).alias("event"))
    state = snapshot.unionByName(events, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("snapshot").alias("snapshot"), F.collect_set("event").alias("events"))
    advanced = state.where("snapshot is not null").select(
        "snapshot.*", F.array_max("events").alias("ev"),
        F.array_max(F.filter("events", lambda e: e["seen"] < now)).alias("ev_before"),
        (F.col("snapshot.seen") < now).alias("known_before"),
    )
    orders_table = ChangelogTable(f"{work_dir}/current_orders", ["order_id"], COMPACT_EVERY)
    region_table = ChangelogTable(f"{work_dir}/region_counts", ["region"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Older events and redelivered copies change nothing.
        newer = ~F.col("ev.update_id").eqNullSafe(F.col("ev_before.update_id"))
        changed = batch.where(~F.col("known_before") | newer).persist()
        try:
            orders_table.write(feed.current_rows(changed), batch_id)
            if customers is None:
                return
            before = changed.where("known_before").withColumn("ev", F.col("ev_before"))
            parts = [_region_counts(feed.current_rows(changed, "regions"), 1), _region_counts(feed.current_rows(before, "regions"), -1)]
            base = region_table.latest_batch(spark, before=batch_id)
            if base is not None:
                parts.append(base)
            counts = reduce(DataFrame.unionByName, parts).groupBy("region").agg(
                *[F.sum(c).cast("long").alias(c) for c in _REGION_COUNTS]).where("total_orders > 0")
            region_table.write(counts.coalesce(1), batch_id)
        finally:
            changed.unpersist()

    writer = advanced.writeStream.outputMode("update").foreachBatch(apply)
    return _start(writer, work_dir, "current_order_state", available_now, trigger_seconds,
                  state_partitions=state_partitions, spark=spark)


def read_current_order_state(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current-orders table: one row per order."""
    return ChangelogTable(f"{work_dir}/current_orders", ["order_id"]).current(spark)


def read_current_delivery_performance(spark: SparkSession, work_dir: str) -> DataFrame:
    counts = ChangelogTable(f"{work_dir}/region_counts", ["region"]).latest_batch(spark)
    return datasets.delivery_measures(counts, ["region"])


# ---- keyed streaming aggregations -------------------------------------------------------

# Upsert tables fold their micro-batch log into a compaction this often.
COMPACT_EVERY = 50


def _upsert_aggregate(agg: DataFrame, key: list[str], work_dir: str, name: str,
                      available_now: bool, trigger_seconds: int, state_partitions: int | None = None,
                      ) -> StreamingQuery:
    table = ChangelogTable(f"{work_dir}/{name}", key, COMPACT_EVERY)
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: table.write(df, batch_id))
    return _start(writer, work_dir, name, available_now, trigger_seconds,
                  state_partitions=state_partitions, spark=agg.sparkSession)


def hourly_status_counts(
    spark: SparkSession, updates_path: str, work_dir: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, trigger_seconds: int = 60, state_partitions: int | None = None,
) -> StreamingQuery:
    """Events per (UTC hour of updated_at, status); late events still update their window."""
    events = _events(spark, updates_path, max_files_per_trigger)
    agg = events.groupBy(F.window("updated_at", "1 hour").alias("w"), "order_status").agg(
        F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_status", "events")
    return _upsert_aggregate(agg, ["window_start", "order_status"], work_dir, "hourly_status_counts",
                             available_now, trigger_seconds, state_partitions)


def read_hourly_status_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    return ChangelogTable(f"{work_dir}/hourly_status_counts", ["window_start", "order_status"]).current(spark)


def order_status_milestones(
    spark: SparkSession, updates_path: str, work_dir: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, trigger_seconds: int = 60, state_partitions: int | None = None,
) -> StreamingQuery:
    """Per order: first approval, shipment and delivery times, events, latest status."""
    events = _events(spark, updates_path, max_files_per_trigger)
    agg = events.groupBy("order_id").agg(*feed.milestone_aggregates()).select(
        "order_id", "approved_at", "shipped_at", "delivered_at", "events",
        F.col("_latest.order_status").alias("last_status"))
    return _upsert_aggregate(agg, ["order_id"], work_dir, "order_status_milestones", available_now,
                             trigger_seconds, state_partitions)


def read_order_status_milestones(spark: SparkSession, work_dir: str) -> DataFrame:
    return ChangelogTable(f"{work_dir}/order_status_milestones", ["order_id"]).current(spark)


def late_update_report(
    spark: SparkSession, updates_path: str, work_dir: str, lateness_seconds: int = 3600,
    max_files_per_trigger: int | None = None, available_now: bool = True, trigger_seconds: int = 60,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Per UTC day: events, late arrivals, worst and total lag, kept current as events arrive."""
    events = _events(spark, updates_path, max_files_per_trigger)
    lag = F.unix_micros("received_at") - F.unix_micros("updated_at")
    agg = events.groupBy(TM.utc_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > F.lit(lateness_seconds * 1_000_000)).alias("late_events"),
        F.max(lag).alias("max_lag_us"), F.sum(lag).alias("sum_lag_us"))
    return _upsert_aggregate(agg, ["day"], work_dir, "late_update_report", available_now, trigger_seconds,
                             state_partitions)


def read_late_update_report(spark: SparkSession, work_dir: str) -> DataFrame:
    agg = ChangelogTable(f"{work_dir}/late_update_report", ["day"]).current(spark)
    return agg.select(
        "day", "events", "late_events",
        F.floor(F.col("max_lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        (F.col("sum_lag_us").cast("double") / F.col("events") / F.lit(1e6)).alias("mean_lag_seconds"))


# ---- status history and transitions -------------------------------------------------------

def order_status_history(
    spark: SparkSession, updates_path: str, work_dir: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, trigger_seconds: int = 60, state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep every order's status periods in ``<work_dir>/status_history``.

    The state holds each order's distinct events. When one arrives, however late, that order's periods are
    built again and replace its stored ones.
    """
    table = ChangelogTable(f"{work_dir}/status_history", ["order_id"], COMPACT_EVERY)
    events = stream_export(spark, updates_path, "updates", max_files_per_trigger)
    histories = events.groupBy("order_id").agg(
        F.collect_set(F.struct("updated_at", "update_id", "order_status")).alias("events"))
    writer = histories.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: table.write(feed.status_periods(df), batch_id))
    return _start(writer, work_dir, "order_status_history", available_now, trigger_seconds,
                  state_partitions=state_partitions, spark=spark)


def read_order_status_history(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per order and period, from the history table."""
    table = ChangelogTable(f"{work_dir}/status_history", ["order_id"]).current(spark)
    return table.select("order_id", F.inline("periods"))


def read_order_status_transitions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Counts of (previous status, status) between consecutive events, from the history table.

    A period's first event follows the status of the period before; its other events repeat its own.
    """
    table = ChangelogTable(f"{work_dir}/status_history", ["order_id"]).current(spark)
    steps = table.select(F.inline(F.transform("periods", lambda p, i: F.struct(
        F.get("periods", i - 1)["order_status"].alias("before"), p["order_status"].alias("to_status"), p["events"].alias("events")))))
    pairs = steps.select("to_status", F.inline(F.array(
        F.struct(F.col("before").alias("from_status"), F.lit(1).cast("long").alias("n")),
        F.struct(F.col("to_status").alias("from_status"), (F.col("events") - 1).alias("n")))))
    return pairs.where("n > 0").groupBy("from_status", "to_status").agg(F.sum("n").alias("transitions"))
