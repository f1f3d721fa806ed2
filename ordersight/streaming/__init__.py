"""Structured Streaming jobs over the status-change feed and the orders export.

Each job reads its input as a file stream, keeps its state in the checkpoint folder it is
given, and writes each micro-batch idempotently, so a job stopped at any point and started
again with the same checkpoint ends with the same tables as one uninterrupted run, and as the
batch queries in ``ordersight.plans.feed``.
"""
