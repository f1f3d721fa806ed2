"""The refresh job, its sinks and the CSV source."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pandas as pd
import pytest

from ordersight.plans import datasets
from ordersight.plans.sql import load
from ordersight.sources.exports import OrderExports
from ordersight.sources.runs import RunStore
from tests.helpers import  norm_rows


def _rows(df):
    return norm_rows(df.collect())


def test_csv_exports_give_the_same_tables(spark, data_root):
    src = f"{data_root}/odd"
    csv_dir = tempfile.mkdtemp(prefix="csv-")
    for name in ("shop_orders", "shop_customers", "order_lines", "order_payments"):
        pd.read_parquet(os.path.join(src, f"{name}.parquet")).to_csv(os.path.join(csv_dir, f"{name}.csv"), index=False)
    p = OrderExports(spark, src)
    c = OrderExports(spark, csv_dir, fmt="csv")
    assert _rows(datasets.raw_orders(c.orders(), c.customers(), c.lines(True), c.payments(True))) == _rows(
        datasets.raw_orders(p.orders(), p.customers(), p.lines(True), p.payments(True)))
    fc = datasets.order_facts_exact(c.orders(stored_order=True), c.customers(), c.payments())
    fp = datasets.order_facts_exact(p.orders(stored_order=True), p.customers(), p.payments())
    assert _rows(datasets.sales_summary(fc)) == _rows(datasets.sales_summary(fp))


def test_csv_stored_order_across_splits(spark, data_root):
    """A CSV export read in many small splits keeps its rows' stored order."""
    src = f"{data_root}/odd"
    csv_dir = tempfile.mkdtemp(prefix="csv-splits-")
    frame = pd.read_parquet(os.path.join(src, "order_lines.parquet"))
    frame.to_csv(os.path.join(csv_dir, "order_lines.csv"), index=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = OrderExports(spark, csv_dir, fmt="csv").lines(stored_order=True)
        assert lines.rdd.getNumPartitions() > 4
        got = [r.order_id for r in lines.orderBy("_stored_order").select("order_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == frame["order_id"].tolist()


def test_two_runs_that_begin_together_get_different_numbers(spark):
    store = RunStore(spark, tempfile.mkdtemp(prefix="begin-"))
    assert [store.begin(), RunStore(spark, store.path).begin(), store.begin()] == [1, 2, 3]
