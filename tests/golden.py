"""A hand-worked case: ten orders whose summaries were derived by hand.

All ids, dates and amounts are made up for the test. Rows cover: two items x two payments,
a person whose first state is NULL, a repeated item key with another price, delivery before
purchase, ties, a 'delivered' order with no date, a bad timestamp, a NULL status, all-NULL
payments, an order with no customer, and lines, payments and a customer with no order.
"""

from __future__ import annotations

import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq

D = decimal.Decimal
MONEY = pa.decimal128(18, 2)

ORDERS = [
    ("o01", "c01", "delivered", "2018-01-05 10:00:00", "2018-01-05 11:00:00", "2018-01-06 09:00:00", "2018-01-10 09:00:00", "2018-01-20 00:00:00"),
    ("o02", "c02", "delivered", "2018-01-31 23:00:00", None, None, "2018-02-10 08:00:00", "2018-02-10 00:00:00"),
    ("o03", "c03", "delivered", "2018-02-01 12:00:00", None, None, "2018-02-01 06:00:00", "2018-02-15 00:00:00"),
    ("o04", "c04", "shipped", "2018-02-10 00:00:00", None, None, None, "2018-03-01 00:00:00"),
    ("o05", "c05", "delivered", "2018-02-20 00:00:00", None, None, None, "2018-03-05 00:00:00"),
    ("o06", "c06", "canceled", "not-a-date", None, None, None, "2018-03-05 00:00:00"),
    ("o07", "c07", None, "2018-04-01 00:00:00", None, None, None, None),
    ("o08", "c08", "delivered", "2018-04-02 00:00:00", None, None, "2018-04-04 00:00:00", "2018-04-09 00:00:00"),
    ("o09", "c09", "canceled", "2018-04-03 00:00:00", None, None, "2018-04-07 00:00:00", "2018-04-07 00:00:00"),
    ("o10", "c10", "invoiced", "2018-04-05 00:00:00", None, None, None, "2018-04-30 00:00:00"),
]
CUSTOMERS = [
    ("c01", "u1", None), ("c02", "u1", "SP"), ("c03", "u1", "RJ"), ("c04", "u2", "SP"), ("c05", "u3", "RJ"),
    ("c06", "u4", "AM"), ("c07", "u4", "AM"), ("c08", "u5", None), ("c09", "u6", "SP"), ("c11", "u7", "MG"),
]
LINES = [
    ("o01", 1, "2018-01-08 00:00:00", "60.00", "5.00"), ("o01", 2, "2018-01-08 00:00:00", "30.00", "5.00"),
    ("o02", 1, None, "41.00", "10.00"), ("o02", 1, None, "40.00", "10.00"), ("o03", 1, None, "20.00", None),
    ("o04", 1, None, "70.00", "5.00"), ("o05", 1, None, "15.00", "5.00"), ("o08", 1, None, "8.00", "2.00"),
    ("o09", 1, None, "70.00", "5.00"), ("o10", 1, None, "25.00", "5.00"), ("o99", 1, None, "999.00", "0.00"),
]
PAYMENTS = [
    ("o01", 1, "70.00"), ("o01", 2, "30.00"), ("o02", 1, "50.00"), ("o03", 1, "20.00"), ("o04", 1, "75.00"),
    ("o05", 1, "20.00"), ("o05", 1, "20.00"), ("o06", 1, "12.00"), ("o08", 1, None), ("o09", 1, "75.00"),
    ("o10", 1, "30.00"), ("o99", 1, "999.00"),
]


def _money(v):
    return None if v is None else D(v)


def write_golden(folder: str) -> str:
    """Write the four exports as parquet files into ``folder`` and return it."""
    names = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
             "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    pq.write_table(pa.table({n: [r[i] for r in ORDERS] for i, n in enumerate(names)}),
                   os.path.join(folder, "shop_orders.parquet"))
    pq.write_table(pa.table({
        "customer_id": [r[0] for r in CUSTOMERS], "customer_unique_id": [r[1] for r in CUSTOMERS],
        "customer_zip_code_prefix": pa.array([None] * len(CUSTOMERS), pa.string()),
        "customer_city": pa.array([None] * len(CUSTOMERS), pa.string()),
        "customer_state": [r[2] for r in CUSTOMERS],
    }), os.path.join(folder, "shop_customers.parquet"))
    pq.write_table(pa.table({
        "order_id": [r[0] for r in LINES], "order_item_id": pa.array([r[1] for r in LINES], pa.int32()),
        "product_id": ["p1"] * len(LINES), "seller_id": ["s1"] * len(LINES),
        "shipping_limit_date": pa.array([r[2] for r in LINES], pa.string()),
        "price": pa.array([_money(r[3]) for r in LINES], MONEY),
        "freight_value": pa.array([_money(r[4]) for r in LINES], MONEY),
    }), os.path.join(folder, "order_lines.parquet"))
    pq.write_table(pa.table({
        "order_id": [r[0] for r in PAYMENTS], "payment_sequential": pa.array([r[1] for r in PAYMENTS], pa.int32()),
        "payment_type": ["card"] * len(PAYMENTS), "payment_installments": pa.array([1] * len(PAYMENTS), pa.int32()),
        "payment_value": pa.array([_money(r[2]) for r in PAYMENTS], MONEY),
    }), os.path.join(folder, "order_payments.parquet"))
    return folder
