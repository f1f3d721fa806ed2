"""Join helpers.

A left join on a key that may be NULL sends every NULL-key row to one shuffle partition, where
it can never match anything. ``left_join_nonnull`` routes those rows around the join instead,
so a column with many NULLs cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nonnull(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` with SQL equality; NULL keys match nothing.

    Rows whose key is NULL skip the shuffle and get NULL right-side columns. With
    ``null_safe`` a NULL key instead matches the right side's NULL-key rows (the behaviour of
    in-memory data-frame merges), as an equi-join on ``<=>``; all NULL keys then meet in one
    task, so use it only where NULL keys are known to be rare.
    """
    k = F.col(key)
    if null_safe:
        renamed = right.withColumnRenamed(key, "_right_key")
        return left.join(renamed, left[key].eqNullSafe(renamed["_right_key"]), "left").drop("_right_key")
    matched = left.where(k.isNotNull()).join(right, key, "left")
    unmatched = left.where(k.isNull()).select(
        *[F.col(c) for c in left.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key],
    )
    return matched.unionByName(unmatched)


#: Keys that are few enough to be sent to every task: as hashes they take some 20 MB.
FEW = 2_000_000


def only_keys_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``keys``, ahead of a join on it that would shuffle them.

    If ``keys`` has few rows, hashes of its keys are sent to every task; else ``rows`` come back as they are. A row may
    stay because its hash equals another key's, so the join itself must still follow.
    """
    if keys.count() > FEW:
        return rows
    hashes = keys.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("_hash"))
    return rows.join(F.broadcast(hashes), F.xxhash64(F.col(key)) == F.col("_hash"), "left_semi")
