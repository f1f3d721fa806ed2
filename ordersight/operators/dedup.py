"""Deduplication operators.

``keep_first`` keeps the earliest row per key by an explicit ordering (usually the stored
order), so the result never depends on how rows were shuffled. ``distinct_copies`` collapses
rows that are whole-row copies; it hash-partitions by a chosen key first so the result arrives
partitioned for the next join on that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_keep_first_rank"


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` (NULL keys equal), the first by ``order``.

    ``cluster_by`` (a prefix of ``keys``) hash-partitions the rows on fewer columns so that a
    following join on those columns needs no further shuffle.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def distinct_copies(df: DataFrame, cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Drop whole-row copies, keeping one of each (NULL equals NULL)."""
    if cluster_by:
        df = df.repartition(*cluster_by)
    return df.distinct()


def one_per_key(df: DataFrame, keys: Sequence[str], cluster_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` where rows with equal keys are copies of each other.

    Unlike ``distinct()`` over whole rows, this lets the optimizer drop every column a later
    step does not read, down to the scan, and it keeps one row per key within each task
    before the shuffle. The result is hash-partitioned by ``cluster_by`` (or ``keys``).
    """
    return keep_first(df, keys, [F.col(k) for k in keys], cluster_by)
