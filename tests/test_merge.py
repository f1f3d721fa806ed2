"""Merging a delivery reads only the buckets that its orders touch."""

from __future__ import annotations

import tempfile

from ordersight.operators import joins
from ordersight.plans import jobs
from ordersight.plans.merge import OrderStore
from ordersight.sources.exports import OrderExports
from ordersight.streaming.changelog import ChangelogTable
from tests.helpers import assert_same_rows


def test_a_small_delivery_reads_few_buckets(spark, data_root, monkeypatch):
    """All but three orders are merged first. The merge of those three opens only their buckets, and the tables still equal a refresh."""
    folder = f"{data_root}/sf0.001"
    x = OrderExports(spark, folder)
    store = OrderStore(spark, tempfile.mkdtemp(prefix="buckets-"), buckets=32)
    store.prepare(x.customers(), x.lines(True), x.payments(True))
    orders = x.orders(stored_order=True)
    late = [r.order_id for r in orders.select("order_id").distinct().orderBy("order_id").limit(3).collect()]
    store.merge(orders.where(~orders.order_id.isin(late)), 0)

    read, look_up = {}, store.look_up

    def watched(name, buckets, before=None):
        found = look_up(name, buckets, before)
        files = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
        assert all("PartitionFilters: [_bucket" in line for line in files)
        read[name] = len(buckets)
        return found

    monkeypatch.setattr(store, "look_up", watched)
    store.merge(orders.where(orders.order_id.isin(late)), 1)
    assert set(read) == {"lines", "payments", "customers", "orders", "person_orders"}
    assert all(buckets <= 3 for buckets in read.values())
    for name in ("raw_orders", "sales_summary", "delivery_performance"):
        want = getattr(jobs, name)(spark, folder)
        got = store.read(name).select(*want.columns)
        if name == "sales_summary":  # the late orders count as stored last, so a person's first record may be another
            got, want = got.drop("customer_id", "region"), want.drop("customer_id", "region")
        assert_same_rows(got, want.columns, want.collect())


def test_changes_of_a_batch(spark):
    """A value that moves to another column counts as a change, a column left out doesn't, and a compaction hides nothing."""
    table = ChangelogTable(tempfile.mkdtemp(prefix="changes-"), ["id"], compact_every=1)
    schema = "id int, a string, b string, inner int"
    table.write(spark.createDataFrame([(1, "x", None, 1), (2, "x", "y", 1), (3, None, None, 1)], schema), 0)
    table.write(spark.createDataFrame([(1, None, "x", 1), (2, "x", "y", 2), (4, None, None, 1)], schema), 1)
    found = {r.id: (r.old is None, r.old == r.new) for r in table.changes(spark, 1, without=["inner"]).collect()}
    assert found == {1: (False, False), 2: (False, True), 3: (False, True), 4: (True, False)}


def test_rows_of_other_keys_are_left_out_before_a_join(spark, monkeypatch):
    rows, keys = spark.range(100).selectExpr("string(id) AS k"), spark.createDataFrame([("3",), ("7",), ("7",), (None,)], "k string")
    assert sorted(r.k for r in joins.only_keys_of(rows, keys, "k").collect()) == ["3", "7"]
    monkeypatch.setattr(joins, "FEW", 1)
    assert joins.only_keys_of(rows, keys, "k").count() == 100
