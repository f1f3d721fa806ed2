"""Order analytics on Spark.

Reads a marketplace's order exports (orders, customers, order lines, payments and a
status-change feed), cleans and joins them, and builds the denormalised order table, the
per-person sales summary and per-region delivery performance, plus the dashboard, API and
analysis queries layered on top of them. Everything is a lazy DataFrame plan; the functions
take DataFrames (or an input folder) and return DataFrames.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
