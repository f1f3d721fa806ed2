"""Top-k and paging with a total, stable order.

Ties are always broken by the row key, so a rank is reproducible. Both operators plan as
``TakeOrderedAndProject``: each task keeps only its best ``offset + k`` rows, so no full sort
of the table happens; the cost grows with the page depth, not with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, position: str = "position", offset: int = 0
) -> DataFrame:
    """Rows ``offset + 1 .. offset + k`` of ``df`` in ``order``, numbered from ``offset + 1``."""
    if k < 0 or offset < 0:
        raise ValueError("k and offset must not be negative")
    ranked = df.orderBy(*order)
    if offset:
        ranked = ranked.offset(offset)
    ranked = ranked.limit(k)
    # At most k rows reach this window, so its single partition stays small.
    pos = (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).alias(position)
    return ranked.select(pos, *ranked.columns)


def check_page(page_number: int, page_size: int, max_page_size: int = 100) -> None:
    """Fails unless the page number is 1 or more and the size between 1 and ``max_page_size``."""
    if not isinstance(page_number, int) or page_number < 1:
        raise ValueError(f"page must be an integer of at least 1, got {page_number!r}")
    if not isinstance(page_size, int) or not 1 <= page_size <= max_page_size:
        raise ValueError(f"page_size must be between 1 and {max_page_size}, got {page_size!r}")


def page(
    df: DataFrame, order: Sequence[Column], page_number: int = 1, page_size: int = 10,
    max_page_size: int = 100, position: str = "position",
) -> DataFrame:
    """Page ``page_number`` (from 1) of ``page_size`` rows (1 to ``max_page_size``).

    Every page is the same lazy plan; its cost grows with the page's depth.
    """
    check_page(page_number, page_size, max_page_size)
    return top_k(df, order, page_size, position, offset=(page_number - 1) * page_size)
