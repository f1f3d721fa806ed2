"""The hand-worked ten-order case, end to end through the registered queries."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ordersight.operators.ranking import page
from ordersight.plans import jobs
from tests.golden import write_golden

T = dt.datetime


@pytest.fixture(scope="module")
def golden_dir():
    return write_golden(tempfile.mkdtemp(prefix="golden-"))


def test_raw_orders_rows(spark, golden_dir):
    raw = jobs.raw_orders(spark, golden_dir)
    assert raw.count() == 13
    o02 = raw.where("order_id = 'o02'").collect()
    assert [r.price for r in o02] == [pytest.approx(41)]
    assert all(r.price is not None and r.payment_value is not None for r in raw.collect())


def test_sales_summary(spark, golden_dir):
    got = {r.customer_unique_id: r for r in jobs.sales_summary(spark, golden_dir).collect()}
    want = {
        "u1": ("c01", "SP", 3, 170.0, T(2018, 2, 1, 12), 170 / 3),
        "u2": ("c04", "SP", 1, 75.0, T(2018, 2, 10), 75.0),
        "u3": ("c05", "RJ", 1, 40.0, T(2018, 2, 20), 40.0),
        "u4": ("c06", "AM", 2, 12.0, T(2018, 4, 1), 6.0),
        "u5": ("c08", None, 1, 0.0, T(2018, 4, 2), 0.0),
        "u6": ("c09", "SP", 1, 75.0, T(2018, 4, 3), 75.0),
    }
    assert set(got) == set(want)
    for k, (cid, region, n, sales, last, avg) in want.items():
        r = got[k]
        assert (r.customer_id, r.region, r.total_orders, r.last_order_date) == (cid, region, n, last)
        assert r.total_sales == pytest.approx(sales) and r.avg_order_value == pytest.approx(avg)


def test_delivery_performance(spark, golden_dir):
    got = {r.region: r for r in jobs.delivery_performance(spark, golden_dir).collect()}
    assert set(got) == {"AM", "RJ", "SP"}
    am, rj, sp = got["AM"], got["RJ"], got["SP"]
    assert (am.total_orders, am.delivered_count, am.pending_count, am.avg_delivery_days, am.total_late) == (2, 0, 1, None, 0)
    assert (am.percent_late, am.percent_pending) == (0.0, 50.0)
    assert (rj.total_orders, rj.delivered_count, rj.pending_count, rj.avg_delivery_days) == (2, 1, 0, -1.0)
    assert (sp.total_orders, sp.delivered_count, sp.pending_count, sp.avg_delivery_days, sp.total_late) == (3, 2, 1, 6.5, 1)
    assert sp.percent_late == 50.0 and sp.percent_pending == pytest.approx(100 / 3)
    for r in got.values():
        assert r.total_late <= r.delivered_count


def test_monthly_trend_counts_payments_per_item(spark, golden_dir):
    got = [(r.time, r.total_sales) for r in jobs.monthly_sales_trend(spark, golden_dir).collect()]
    assert got == [(dt.date(2018, 1, 1), 250.0), (dt.date(2018, 2, 1), 115.0), (dt.date(2018, 4, 1), 105.0)]
    per_order = [(r.time, r.total_sales) for r in jobs.monthly_order_sales(spark, golden_dir).collect()]
    assert per_order == [(dt.date(2018, 1, 1), 150.0), (dt.date(2018, 2, 1), 135.0), (dt.date(2018, 4, 1), 105.0)]


def test_region_share_and_pages(spark, golden_dir):
    share = [(r.region, r.total_sales, round(r.percent, 4)) for r in jobs.region_revenue_share(spark, golden_dir).collect()]
    assert share == [("SP", 320.0, 86.0215), ("RJ", 40.0, 10.7527), ("AM", 12.0, 3.2258)]
    page2 = jobs.sales_summary_page(spark, golden_dir, page=2, page_size=2).collect()
    assert [(r.position, r.customer_unique_id) for r in page2] == [(3, "u6"), (4, "u3")]
    pages = [r.customer_unique_id for p in (1, 2, 3, 4) for r in jobs.sales_summary_page(spark, golden_dir, p, 2).collect()]
    assert pages == ["u1", "u2", "u6", "u3", "u4", "u5"]
    with pytest.raises(ValueError):
        jobs.sales_summary_page(spark, golden_dir, page=0)
    with pytest.raises(ValueError):
        jobs.sales_summary_page(spark, golden_dir, page_size=101)


def test_top_report_and_scorecard(spark, golden_dir):
    top = jobs.top_sales_report(spark, golden_dir).collect()
    assert [r.customer for r in top][:3] == ["u1...", "u2...", "u6..."]
    assert top[0].total_sales == "$170.00" and top[0].avg_order_value == "$56.67"
    assert top[0].last_order_date == "2/1/2018"
    assert [r.region for r in top][-1] == "N/A"
    card = {r.region: r for r in jobs.delivery_scorecard(spark, golden_dir).collect()}
    assert card["SP"].position == 1 and card["SP"].percent_pending == 33.33
    assert card["SP"].late_band == "red" and card["SP"].pending_band == "red"
    assert card["RJ"].avg_delivery_days == -1.0 and card["AM"].avg_delivery_days is None


def test_deep_pages_follow_the_order(spark):
    rows = spark.range(100_020).select((-F.col("id")).alias("key"))
    for number in (1, 10_001, 10_002, 10_003):
        start = 10 * (number - 1)
        found = [tuple(r) for r in page(rows, [F.col("key").desc()], number, 10).collect()]
        assert found == [(n + 1, -n) for n in range(start, min(start + 10, 100_020))]
