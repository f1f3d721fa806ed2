"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles Greenwald-Khanna
(``percentile_approx``), both built in and merged across tasks by partial aggregation. Spark's
own ``approx_top_k`` may overcount; ``heavy_hitters`` never does. It builds a Misra-Gries summary of at most
``counters`` entries in each partition (``mapInPandas`` over Arrow batches), then adds the
summaries up by key. Each partition's counts undercount by at most its rows / (counters + 1),
so the merged counts undercount by at most N / (counters + 1) and never overcount.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, group_by: list, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*group_by).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, group_by: list, value: str, quantiles: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count ``n`` and ``q{i}`` for each quantile (rank error 1/accuracy)."""
    agg = df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, quantiles, accuracy).alias("_q"))
    return agg.select(*group_by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(quantiles))])


def _misra_gries(counters: int, column: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts(dropna=False)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64")})
    return summarize


def heavy_hitters(df: DataFrame, column: str, min_share: float, counters: int = 2000) -> DataFrame:
    """Items holding at least ``min_share`` of rows, with estimated counts and row total.

    Returns ``item``, ``estimate`` (never above the true count, at most N / (counters + 1)
    below it) and ``rows`` (N, exact). Every item with a true share of at least ``min_share``
    is returned; an item is returned only if its estimate reaches ``min_share`` minus the
    error bound, so items far below the share never appear.
    """
    schema = "item string, count long"
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(counters, column), schema)
    merged = parts.groupBy("item").agg(F.sum("count").alias("estimate"))
    with_total = merged.withColumn("rows", df.agg(F.count(F.lit(1))).scalar())
    floor = F.col("rows") * F.lit(min_share) - F.col("rows") / F.lit(counters + 1)
    return with_total.where(F.col("item").isNotNull() & (F.col("estimate") >= floor)).select(
        "item", F.col("estimate").cast("double").alias("estimate"), "rows")
