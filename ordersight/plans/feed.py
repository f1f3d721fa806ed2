"""The status-change feed in batch form: what each feed query returns over the whole feed.

Events are distinct ``update_id`` values (a redelivered copy is identical and counts once).
Copies share their ``order_id``, so the feed is deduplicated with a shuffle by ``order_id``; the
per-order steps that follow (latest event, milestones, transitions) then run without another
shuffle. The streaming jobs in ``ordersight.streaming`` end equal to these results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import times as TM
from ordersight.operators.dedup import distinct_copies, one_per_key
from ordersight.plans import datasets
from ordersight.plans.snapshot import distinct_orders

CURRENT_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "last_update_id",
]


def distinct_events(updates: DataFrame) -> DataFrame:
    """One row per update_id (copies share their order_id), hash-partitioned by order_id."""
    return one_per_key(updates, ["order_id", "update_id"], cluster_by=["order_id"])


def latest_event_column():
    """Aggregate picking an order's latest event: greatest updated_at, then update_id."""
    return F.max(F.struct(
        F.col("updated_at").alias("updated_at"), F.col("update_id").alias("update_id"),
        F.col("order_status").alias("order_status"),
        F.col("order_delivered_customer_date").alias("delivered_text"),
    ))


def latest_events(updates: DataFrame) -> DataFrame:
    """Per order id: ``ev``, its latest event. Repeated copies do not change a maximum."""
    return updates.groupBy("order_id").agg(latest_event_column().alias("ev"))


def apply_latest_events(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Snapshot orders (distinct, parsed) with their latest event applied.

    The event sets the status; its delivery time replaces the snapshot's only when it parses.
    Orders without events keep their values; events of unknown orders are ignored.
    """
    return current_rows(snapshot.join(latest, "order_id", "left"))


def current_rows(joined: DataFrame, *further: str) -> DataFrame:
    """The current order rows from snapshot orders beside their latest event ``ev``, with the ``further`` columns kept."""
    has_event = F.col("ev").isNotNull()
    event_delivery = TM.parse_time(F.col("ev.delivered_text"))
    return joined.select(
        "order_id", "customer_id",
        F.when(has_event, F.col("ev.order_status")).otherwise(F.col("order_status")).alias("order_status"),
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        F.coalesce(F.when(has_event, event_delivery), F.col("order_delivered_customer_date")).alias(
            "order_delivered_customer_date"),
        "order_estimated_delivery_date",
        F.col("ev.update_id").alias("last_update_id"), *further,
    )


def current_order_state(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Each order's current row: the snapshot with its latest feed event applied."""
    return apply_latest_events(distinct_orders(orders), latest_events(distinct_events(updates)))


def current_delivery_performance(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery performance per region over current order rows (one per order) joined to
    every customer row with their customer_id."""
    facts = datasets.delivery_facts(current, customers)
    return datasets.delivery_measures(datasets.delivery_counts(facts, ["region"]), ["region"])


def order_state_changes(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Orders whose status after the feed differs (NULL-safe, exact) from the snapshot's."""
    snap = distinct_orders(orders, parse_times=False).select("order_id", F.col("order_status").alias("snapshot_status"))
    cur = current.where(F.col("last_update_id").isNotNull()).select(
        "order_id", F.col("order_status").alias("current_status"), "last_update_id")
    both = snap.join(cur, "order_id")
    return both.where(~F.col("snapshot_status").eqNullSafe(F.col("current_status"))).select(
        "order_id", "snapshot_status", "current_status", "last_update_id")


def stale_shipments(orders: DataFrame, updates: DataFrame, days: int = 30) -> DataFrame:
    """Orders still 'shipped' and undelivered whose last sign of life is more than ``days``
    before the end of the feed."""
    events = distinct_events(updates)
    latest = latest_events(events)
    current = apply_latest_events(distinct_orders(orders), latest)
    last_event = latest.select("order_id", TM.utc_wall_clock("ev.updated_at").alias("last_event_at"))
    as_of = TM.utc_wall_clock(updates.agg(F.max("updated_at")).scalar())
    rows = current.join(last_event, "order_id", "left").withColumn(
        "last_seen", F.coalesce("last_event_at", "order_delivered_carrier_date"))
    gap = TM.elapsed_seconds("last_seen", as_of)
    return rows.where(
        (F.col("order_status") == "shipped") & F.col("order_delivered_customer_date").isNull()
        & F.col("last_seen").isNotNull() & (gap > F.lit(days * TM.SECONDS_PER_DAY))
    ).select("order_id", "last_seen", TM.whole_days("last_seen", as_of).alias("days_since"))


def order_status_transitions(updates: DataFrame) -> DataFrame:
    """Counts of (previous status, status) between consecutive events of each order."""
    events = distinct_events(updates)
    w = Window.partitionBy("order_id").orderBy("updated_at", "update_id")
    pairs = events.select(F.lag("order_status").over(w).alias("from_status"), F.col("order_status").alias("to_status"))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def status_periods(histories: DataFrame) -> DataFrame:
    """Per order: ``periods``, the runs of neighbouring events with one status, oldest first.

    ``histories`` has ``order_id`` and ``events``, an order's distinct events in any order, each with its
    ``updated_at``, ``update_id`` and ``order_status``. A period ends where the next one begins; the last is open.
    """
    ordered = histories.select("order_id", F.array_sort("events").alias("e"))
    begins = F.filter(F.sequence(F.lit(0), F.size("e") - 1), lambda i: (i == 0) | ~F.get("e", i)["order_status"].eqNullSafe(
        F.get("e", i - 1)["order_status"]))
    cut = ordered.select("order_id", "e", begins.alias("at"))

    def period(start, number):
        after = F.get("at", number + 1)
        return F.struct(
            F.get("e", start)["order_status"].alias("order_status"), F.get("e", start)["updated_at"].alias("valid_from"),
            F.get("e", after)["updated_at"].alias("valid_to"), F.get("e", start)["update_id"].alias("first_update_id"),
            (F.coalesce(after, F.size("e")) - start).cast("long").alias("events"),
        )

    return cut.select("order_id", F.transform("at", period).alias("periods"))


def late_update_report(updates: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per UTC day of updated_at: events, events that arrived more than ``lateness_seconds``
    after they happened, the worst lag (whole seconds) and the mean lag."""
    events = distinct_events(updates)
    lag = F.unix_micros("received_at") - F.unix_micros("updated_at")
    agg = events.groupBy(TM.utc_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > F.lit(lateness_seconds * 1_000_000)).alias("late_events"),
        F.max(lag).alias("max_lag_us"),
        F.sum(lag).alias("sum_lag_us"),
    )
    return agg.select(
        "day", "events", "late_events",
        F.floor(F.col("max_lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        (F.col("sum_lag_us").cast("double") / F.col("events") / F.lit(1e6)).alias("mean_lag_seconds"),
    )


def hourly_status_counts(updates: DataFrame) -> DataFrame:
    """Events per (UTC hour of updated_at, exact status)."""
    events = distinct_events(updates)
    agg = events.groupBy(F.window("updated_at", "1 hour").alias("w"), "order_status").agg(
        F.count(F.lit(1)).alias("events"))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_status", "events")


def milestone_aggregates():
    """Aggregates of one order's events: first approval, shipment, delivery, count, latest."""
    def first_at(status: str):
        return F.min(F.when(F.col("order_status") == status, F.col("updated_at")))
    return [
        first_at("approved").alias("approved_at"),
        first_at("shipped").alias("shipped_at"),
        first_at("delivered").alias("delivered_at"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.struct("updated_at", "update_id", "order_status")).alias("_latest"),
    ]


def order_status_milestones(updates: DataFrame) -> DataFrame:
    """Per order in the feed: first approved, shipped and delivered times, events, last status."""
    agg = distinct_events(updates).groupBy("order_id").agg(*milestone_aggregates())
    return agg.select(
        "order_id", "approved_at", "shipped_at", "delivered_at", "events",
        F.col("_latest.order_status").alias("last_status"))


def dedup_order_updates(updates: DataFrame) -> DataFrame:
    """Each event once, all columns unchanged."""
    return distinct_copies(updates, cluster_by=["update_id"])
