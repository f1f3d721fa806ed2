"""Properties every run must keep, whatever the session settings or partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from ordersight.operators.quality import contract_violations
from ordersight.plans import datasets, jobs
from ordersight.sources.exports import OrderExports
from tests.helpers import norm_rows

STABLE = ["raw_orders", "sales_summary", "delivery_performance", "order_delivery_times", "late_update_report",
          "weekday_hour_orders", "top_sales_report", "delivery_scorecard", "stale_shipments"]


@pytest.fixture(scope="module")
def baseline(spark, sf_dir):
    return {name: norm_rows(getattr(jobs, name)(spark, sf_dir).collect()) for name in STABLE}


@pytest.mark.parametrize("conf,value", [
    ("spark.sql.session.timeZone", "America/Sao_Paulo"),
    ("spark.sql.session.timeZone", "Asia/Kolkata"),
    ("spark.sql.ansi.enabled", "false"),
    ("spark.sql.shuffle.partitions", "3"),
    ("spark.sql.adaptive.enabled", "false"),
])
def test_results_do_not_depend_on_session_settings(spark, sf_dir, baseline, conf, value):
    old = spark.conf.get(conf)
    spark.conf.set(conf, value)
    try:
        for name in STABLE:
            assert norm_rows(getattr(jobs, name)(spark, sf_dir).collect()) == baseline[name], name
    finally:
        spark.conf.set(conf, old)


def test_results_do_not_depend_on_input_partitioning(spark, sf_dir, baseline):
    x = OrderExports(spark, sf_dir)
    lines, payments = x.lines(True).repartition(7), x.payments(True).repartition(5)
    raw = datasets.raw_orders(x.orders().repartition(3), x.customers().repartition(4), lines, payments)
    assert norm_rows(raw.collect()) == baseline["raw_orders"]
    facts = datasets.order_facts_exact(x.orders(stored_order=True).repartition(6), x.customers(), x.payments())
    assert norm_rows(datasets.sales_summary(facts).collect()) == baseline["sales_summary"]


def test_raw_orders_is_unique_on_its_key(spark, sf_dir):
    raw = jobs.raw_orders(spark, sf_dir)
    assert raw.count() == raw.select("order_id", "order_item_id", "payment_sequential").distinct().count()


def test_delivery_counts_are_consistent(spark, sf_dir):
    for r in jobs.delivery_performance(spark, sf_dir).collect():
        assert 0 <= r.total_late <= r.delivered_count
        assert r.total_orders > 0 and 0 <= r.percent_pending <= 100 and 0 <= r.percent_late <= 100


def test_contract_violations_counts_bad_values(spark):
    # Made-up rows that break the contract: a NULL, a NaN, an infinite and a negative number.
    contract = [("name", T.StringType(), True), ("share", T.DoubleType(), False), ("orders", T.LongType(), True)]
    rows = spark.createDataFrame(
        [("a", 1.0, 1), (None, float("nan"), -1), ("c", float("inf"), None), ("d", None, -2)],
        "name string, share double, orders long",
    )
    found = {r.column_name: (r.null_violations, r.type_violations) for r in contract_violations(rows, "t", contract).collect()}
    assert found == {"name": (1, 0), "share": (0, 2), "orders": (1, 2)}
