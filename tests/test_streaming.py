"""Streaming jobs, stopped part-way and restarted from their checkpoint, end equal to the batch
queries over the whole feed (late, out-of-order and redelivered events included)."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from ordersight.plans import feed
from ordersight.plans.sql import load
from ordersight.sources.exports import OrderExports
from ordersight.streaming import feed_jobs
from tests.helpers import assert_same_rows, duckdb_rows


def _split_feed(source: str, folder: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival (stored) order, oldest modified first."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged(sf_dir):
    root = tempfile.mkdtemp(prefix="feed-")
    staging = os.path.join(root, "all")
    os.makedirs(staging)
    return root, _split_feed(os.path.join(sf_dir, "order_updates.parquet"), staging, 6)


def _run_in_two_stops(spark, staged, job, **kwargs):
    """Run ``job`` on the first half of the files, then again after the rest arrive."""
    root, files = staged
    incoming = tempfile.mkdtemp(prefix="incoming-", dir=root)
    work = tempfile.mkdtemp(prefix="work-", dir=root)
    for i, f in enumerate(files):
        if i == 3:
            job(spark, incoming, work, max_files_per_trigger=1, **kwargs)
        target = os.path.join(incoming, os.path.basename(f))
        os.link(f, target)
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    job(spark, incoming, work, max_files_per_trigger=1, **kwargs)
    return work


def _cols(df):
    return df.columns, df.collect()


def test_dedup_restart(spark, sf_dir, staged):
    work = _run_in_two_stops(spark, staged, feed_jobs.dedup_order_updates)
    want = feed.dedup_order_updates(OrderExports(spark, sf_dir).updates())
    assert_same_rows(feed_jobs.read_deduplicated_updates(spark, work).select(*want.columns), *_cols(want))


def test_current_state_and_regions_restart(spark, sf_dir, staged):
    x = OrderExports(spark, sf_dir)
    work = _run_in_two_stops(spark, staged, feed_jobs.current_order_state, orders=x.orders(), customers=x.customers())
    current = feed.current_order_state(x.orders(), x.updates())
    assert_same_rows(feed_jobs.read_current_order_state(spark, work), *_cols(current))
    regions = feed.current_delivery_performance(current, x.customers())
    assert_same_rows(feed_jobs.read_current_delivery_performance(spark, work), *_cols(regions))


def test_later_batches_do_without_the_exports(spark, sf_dir, staged):
    """Once the stream has begun, the orders and customers exports may even be gone."""
    exports = tempfile.mkdtemp(prefix="exports-")
    for name in ("shop_orders", "shop_customers"):
        shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), exports)
    there, moved = OrderExports(spark, exports), OrderExports(spark, sf_dir)
    incoming, work = tempfile.mkdtemp(prefix="incoming-"), tempfile.mkdtemp(prefix="work-")
    orders, customers = there.orders(), there.customers()
    for i, f in enumerate(staged[1][:2]):
        os.link(f, os.path.join(incoming, os.path.basename(f)))
        feed_jobs.current_order_state(spark, incoming, work, orders, customers)
        for name in ("shop_orders", "shop_customers") if i == 0 else ():
            os.remove(os.path.join(exports, f"{name}.parquet"))
    current = feed.current_order_state(moved.orders(), spark.read.parquet(incoming))
    assert_same_rows(feed_jobs.read_current_order_state(spark, work), *_cols(current))
    regions = feed.current_delivery_performance(current, moved.customers())
    assert_same_rows(feed_jobs.read_current_delivery_performance(spark, work), *_cols(regions))


@pytest.mark.parametrize("job,reader,batch", [
    (feed_jobs.hourly_status_counts, feed_jobs.read_hourly_status_counts, feed.hourly_status_counts),
    (feed_jobs.order_status_milestones, feed_jobs.read_order_status_milestones, feed.order_status_milestones),
    (feed_jobs.late_update_report, feed_jobs.read_late_update_report, feed.late_update_report),
    (feed_jobs.order_status_history, feed_jobs.read_order_status_transitions, feed.order_status_transitions),
])
def test_aggregate_restart(spark, sf_dir, staged, job, reader, batch):
    work = _run_in_two_stops(spark, staged, job)
    want = batch(OrderExports(spark, sf_dir).updates())
    assert_same_rows(reader(spark, work).select(*want.columns), *_cols(want))


def test_status_history_restart(spark, sf_dir, staged):
    work = _run_in_two_stops(spark, staged, feed_jobs.order_status_history)
    assert_same_rows(feed_jobs.read_order_status_history(spark, work), *duckdb_rows(sf_dir, load("order_status_history")))


def test_streaming_sales_summary_restart(spark, sf_dir):
    from ordersight.plans import datasets
    from ordersight.streaming import sales_jobs

    root = tempfile.mkdtemp(prefix="orders-")
    staging = os.path.join(root, "all")
    os.makedirs(staging)
    files = _split_feed(os.path.join(sf_dir, "shop_orders.parquet"), staging, 5)
    x = OrderExports(spark, sf_dir)

    def job(s, path, work, **kw):
        return sales_jobs.streaming_sales_summary(s, path, work, x.customers(), x.payments(), **kw)

    work = _run_in_two_stops(spark, (root, files), job)
    want = datasets.sales_summary(datasets.order_facts_exact(x.orders(stored_order=True), x.customers(), x.payments()))
    assert_same_rows(sales_jobs.read_streaming_sales_summary(spark, work), *_cols(want))


def test_current_state_alone_restart(spark, sf_dir, staged):
    x = OrderExports(spark, sf_dir)
    work = _run_in_two_stops(spark, staged, feed_jobs.current_order_state, orders=x.orders())
    current = feed.current_order_state(x.orders(), x.updates())
    assert_same_rows(feed_jobs.read_current_order_state(spark, work), *_cols(current))


def test_changelog_compaction_keeps_the_current_rows(spark):
    from ordersight.streaming.changelog import ChangelogTable

    table = ChangelogTable(tempfile.mkdtemp(prefix="log-") + "/t", ["k"])
    assert table.current(spark) is None
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    table.write(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    table.compact(spark, 1)
    table.write(spark.createDataFrame([("b", 3), ("c", 3)], "k string, v int"), 2)
    table.write(spark.createDataFrame([("b", 3), ("c", 3)], "k string, v int"), 2)  # a replay replaces itself
    table.write(spark.createDataFrame([("b", 4)], "k string, v int"), 3)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [("a", 2), ("b", 4), ("c", 3)]
    assert sorted(tuple(r) for r in table.current(spark, before=2).collect()) == [("a", 2), ("b", 1)]
    assert sorted(tuple(r) for r in table.latest_batch(spark).collect()) == [("b", 4)]
    table.compact(spark, 1)  # already compacted: nothing new is written
    auto = ChangelogTable(tempfile.mkdtemp(prefix="log-") + "/t", ["k"], compact_every=2)
    for batch in range(5):
        auto.write(spark.createDataFrame([("a", batch), (f"k{batch}", batch)], "k string, v int"), batch)
    assert [c[0] for c in auto._compactions(spark)] == [2, 4]
    assert sorted(tuple(r) for r in auto.current(spark).collect()) == sorted(
        [("a", 4)] + [(f"k{b}", b) for b in range(5)])
