"""Estimates stay within their stated error of the exact answers (computed by brute force)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ordersight.functions import times as TM
from ordersight.plans import datasets, estimates, jobs
from ordersight.plans.snapshot import orders_with_region
from ordersight.sources.exports import OrderExports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_buyers_by_region_within_5_percent(spark, folder):
    x = OrderExports(spark, folder)
    exact = {r[0]: r[1] for r in x.customers().where("customer_state IS NOT NULL").groupBy("customer_state")
             .agg(F.count_distinct("customer_unique_id")).collect()}
    got = {r.region: r.buyers_estimate for r in jobs.approx_distinct_buyers_by_region(spark, folder).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n


def test_monthly_distinct_buyers_within_5_percent(spark, folder):
    x = OrderExports(spark, folder)
    facts = datasets.order_facts_exact(x.orders(), x.customers(), x.payments()).where(
        "customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
    exact = {r[0]: r[1] for r in facts.groupBy(TM.month_start("order_purchase_timestamp"))
             .agg(F.count_distinct("customer_unique_id")).collect()}
    got = {r.month: r.buyers_estimate for r in jobs.approx_monthly_distinct_buyers(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_delivery_day_quantiles_within_rank_error(spark, folder):
    x = OrderExports(spark, folder)
    o = orders_with_region(x.orders(), x.customers()).where("region IS NOT NULL")
    days = o.select("region", TM.whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("d"))
    values: dict[str, list[int]] = {}
    for r in days.where("d IS NOT NULL").collect():
        values.setdefault(r.region, []).append(r.d)
    got = {r.region: r for r in jobs.approx_delivery_days_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for region, vs in values.items():
        n = len(vs)
        assert got[region].orders == n
        for q, v in ((0.5, got[region].p50_days), (0.9, got[region].p90_days)):
            assert sum(1 for x_ in vs if x_ < v) <= (q + 0.01) * n
            assert sum(1 for x_ in vs if x_ <= v) >= (q - 0.01) * n


def test_top_sellers_bounds(spark, folder):
    lines = OrderExports(spark, folder).lines()
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r for r in estimates.approx_top_sellers(lines, counters=2000).collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, r in got.items():
        assert abs(r.lines_estimate - exact[seller]) <= 0.001 * n
        assert r.share_estimate == pytest.approx(100 * r.lines_estimate / n)


def test_heavy_hitters_with_tiny_summary_still_bounded(spark, folder):
    lines = OrderExports(spark, folder).lines().repartition(4)
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.lines_estimate for r in estimates.approx_top_sellers(lines, 0.05, counters=50).collect()}
    for seller, c in exact.items():
        if c >= 0.05 * n:
            assert seller in got
    for seller, est in got.items():
        assert exact[seller] - n / 51 <= est <= exact[seller]


def test_sample_is_reproducible_and_within_tolerance(spark, folder):
    x = OrderExports(spark, folder)
    a = jobs.sample_orders_by_region(spark, folder, fraction=0.2, seed=7)
    b = jobs.sample_orders_by_region(spark, folder, fraction=0.2, seed=7)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.repartition(3).collect()))
    assert len({r.order_id for r in rows}) == len(rows)
    population = orders_with_region(x.orders(), x.customers()).where("region IS NOT NULL")
    sizes = {r[0]: r[1] for r in population.groupBy("region").count().collect()}
    kept = {}
    for r in rows:
        kept[r.region] = kept.get(r.region, 0) + 1
    for region, size in sizes.items():
        slack = 4 * math.sqrt(size * 0.2 * 0.8) + 1
        assert abs(kept.get(region, 0) - size * 0.2) <= slack
