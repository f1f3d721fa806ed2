"""Declared input types and the response contracts of the derived tables.

The exports store every value as text except the order lines' and payments' numbers; the
declared types below are applied by column name, never by position, so a reordered or widened
export still reads correctly. Columns not listed are left out unless a reader asks for them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Declared type of every named input column, per export.
ORDERS_COLUMNS = {
    "order_id": T.StringType(),
    "customer_id": T.StringType(),
    "order_status": T.StringType(),
    "order_purchase_timestamp": T.StringType(),
    "order_approved_at": T.StringType(),
    "order_delivered_carrier_date": T.StringType(),
    "order_delivered_customer_date": T.StringType(),
    "order_estimated_delivery_date": T.StringType(),
}
CUSTOMERS_COLUMNS = {
    "customer_id": T.StringType(),
    "customer_unique_id": T.StringType(),
    "customer_zip_code_prefix": T.StringType(),
    "customer_city": T.StringType(),
    "customer_state": T.StringType(),
}
LINES_COLUMNS = {
    "order_id": T.StringType(),
    "order_item_id": T.IntegerType(),
    "product_id": T.StringType(),
    "seller_id": T.StringType(),
    "shipping_limit_date": T.StringType(),
    "price": MONEY,
    "freight_value": MONEY,
}
PAYMENTS_COLUMNS = {
    "order_id": T.StringType(),
    "payment_sequential": T.IntegerType(),
    "payment_type": T.StringType(),
    "payment_installments": T.IntegerType(),
    "payment_value": MONEY,
}
SIGNUPS_COLUMNS = {
    "customer_unique_id": T.StringType(),
    "signup_channel": T.StringType(),
    "signup_device": T.StringType(),
    "signed_up_at": T.StringType(),
}
UPDATES_COLUMNS = {
    "update_id": T.LongType(),
    "order_id": T.StringType(),
    "order_status": T.StringType(),
    "order_delivered_customer_date": T.StringType(),
    "updated_at": T.TimestampType(),
    "received_at": T.TimestampType(),
}

# Time text columns of each export (parsed by functions.times.parse_time).
ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
LINE_TIME_COLUMNS = ["shipping_limit_date"]
UPDATE_TIME_COLUMNS = ["order_delivered_customer_date"]

# Response contracts: field, type, required (never NULL).
SALES_SUMMARY_CONTRACT = [
    ("customer_unique_id", T.StringType(), True),
    ("customer_id", T.StringType(), True),
    ("region", T.StringType(), False),
    ("total_orders", T.LongType(), True),
    ("total_sales", T.DoubleType(), True),
    ("avg_order_value", T.DoubleType(), True),
    ("last_order_date", T.TimestampNTZType(), False),
]
DELIVERY_PERFORMANCE_CONTRACT = [
    ("region", T.StringType(), True),
    ("total_orders", T.LongType(), True),
    ("delivered_count", T.LongType(), True),
    ("pending_count", T.LongType(), True),
    ("avg_delivery_days", T.DoubleType(), False),
    ("total_late", T.LongType(), True),
    ("percent_late", T.DoubleType(), False),
    ("percent_pending", T.DoubleType(), False),
]


def contract_columns(contract) -> list[str]:
    return [name for name, _, _ in contract]
