"""A distributed global position (1, 2, 3, ...) in a total order.

``row_number()`` over an un-partitioned window moves the whole table into one task. Here the
rows are range-partitioned on the order and sorted within each partition; each row's index in
its partition comes from ``monotonically_increasing_id`` (no further shuffle). The numbered
rows are checkpointed to the shared checkpoint folder so that the per-partition counts and the
rows themselves come from one materialisation, even if range bounds would be re-sampled or an
executor is lost. A count table with one row per partition then turns local indexes into
global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.session import checkpoint_root

_ID = "_position_id"
_PART = "_position_part"
_OFFSET = "_position_offset"
_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_position(
    df: DataFrame, order: Sequence[Column], position: str = "position", partitions: int | None = None
) -> DataFrame:
    """``df`` with ``position`` (long, from 1) following ``order``, which must be total.

    Broadcasting the count table is bounded by the partition count, not the data.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, adaptive execution may merge neighbouring ranges, which keeps
    # them in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    numbered = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn(_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_ID), _SHIFT)
    counts = numbered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(_PART, (F.sum("_n").over(Window.orderBy(_PART)) - F.col("_n")).alias(_OFFSET))
    out = numbered.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    local = F.col(_ID) - F.shiftleft(F.col(_PART), _SHIFT) + F.lit(1)
    return out.select((F.col(_OFFSET) + local).cast("long").alias(position), *df.columns)
