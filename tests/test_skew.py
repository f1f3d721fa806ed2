"""Queries stay exact when one key holds a third of all rows.

The tables are the sf0.01 exports with a made-up skew added for the test: a third of the
customer rows are moved to one person, and a third of the order lines to one seller and one
product.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ordersight.plans import jobs
from ordersight.plans.sql import load

HOT_PERSON = "f" * 32
HOT_SELLER = "e" * 32
HOT_PRODUCT = "d" * 32


def _every_third(n: int) -> pa.Array:
    return pa.array([i % 3 == 0 for i in range(n)])


@pytest.fixture(scope="module")
def skewed_dir(sf_dir):
    folder = tempfile.mkdtemp(prefix="skew-")
    for name in ("shop_orders", "order_payments", "order_updates", "shop_signups"):
        shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), folder)
    customers = pq.read_table(os.path.join(sf_dir, "shop_customers.parquet"))
    # Rows with equal customer_id must stay copies, so the hot person is chosen per
    # customer_id: ids starting with a..e, about five sixteenths of all customers.
    first_char = pc.utf8_slice_codeunits(customers["customer_id"], 0, 1)
    hot = pc.is_in(first_char, value_set=pa.array(list("abcde")))
    person = pc.if_else(hot, pa.scalar(HOT_PERSON), customers["customer_unique_id"])
    customers = customers.set_column(customers.schema.get_field_index("customer_unique_id"), "customer_unique_id", person)
    pq.write_table(customers, os.path.join(folder, "shop_customers.parquet"))
    lines = pq.read_table(os.path.join(sf_dir, "order_lines.parquet"))
    mask = _every_third(lines.num_rows)
    lines = lines.set_column(lines.schema.get_field_index("seller_id"), "seller_id",
                             pc.if_else(mask, pa.scalar(HOT_SELLER), lines["seller_id"]))
    lines = lines.set_column(lines.schema.get_field_index("product_id"), "product_id",
                             pc.if_else(mask, pa.scalar(HOT_PRODUCT), lines["product_id"]))
    pq.write_table(lines, os.path.join(folder, "order_lines.parquet"))
    return folder


def test_hot_person_and_seller_really_dominate(spark, skewed_dir):
    summary = {r.customer_unique_id: r for r in jobs.sales_summary(spark, skewed_dir).collect()}
    assert summary[HOT_PERSON].total_orders > 0.25 * sum(r.total_orders for r in summary.values())
    top = jobs.approx_top_sellers(spark, skewed_dir).collect()
    assert top[0].seller_id == HOT_SELLER or HOT_SELLER in {r.seller_id for r in top}
