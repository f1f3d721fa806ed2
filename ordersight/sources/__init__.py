"""Reading the order exports and writing the derived tables."""

from ordersight.sources.exports import STORED_ORDER, OrderExports, read_export

__all__ = ["STORED_ORDER", "OrderExports", "read_export"]
