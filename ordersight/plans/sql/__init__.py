"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file computes one query over the raw export tables registered under their own names
(shop_orders, shop_customers, order_lines, order_payments, order_updates, shop_signups). Stored order is the
scan order, taken with ``row_number() OVER ()``. The test suite runs these in DuckDB and
compares the results with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
