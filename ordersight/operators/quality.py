"""Data-quality checks: column profiles, repeated rows, orphans and contract violations.

Each check is one aggregation pass per table. Per-column counts are computed as one wide
``agg`` and then unpivoted, so a table with many columns is still scanned once. Repeated-row
counts group by the whole row first (partial aggregation collapses copies before the shuffle)
and then by the table key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions import measures as M
from ordersight.functions import times as TM


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows, distinct whole rows, repeated rows, distinct keys, conflicting keys.

    A conflicting key carries rows that are not all identical. NULL equals NULL throughout.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(*key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    out = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
    )
    return out.select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "distinct_keys", "conflicting_keys",
    )


def duplicate_rows_report(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``duplicate_profile`` for each ``name -> (frame, key)``, one row per table."""
    return _union_all(
        duplicate_profile(df, key).select(F.lit(name).alias("table_name"), "*")
        for name, (df, key) in tables.items()
    )


def column_profile(df: DataFrame, time_columns: Sequence[str] = ()) -> DataFrame:
    """Per column: rows, NULLs, unparsable time values (for ``time_columns``) and the table's
    repeated rows, from one aggregation.

    Rows are first grouped whole (partial aggregation folds copies before the shuffle) with
    their copy count; every measure is then a weighted count over those groups, so the table
    is scanned once and no join is needed to attach the repeated-row count.
    """
    copies = "_profile_copies"
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
    weight = F.col(copies)
    aggs = [F.sum(weight).alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
    for c in df.columns:
        aggs.append(F.sum(F.when(F.col(c).isNull(), weight)).alias(f"n::{c}"))
        bad = F.sum(F.when(TM.is_unparsable_time(c), weight)) if c in time_columns else F.lit(0)
        aggs.append(bad.alias(f"u::{c}"))
    wide = whole.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"`n::{c}`"), F.lit(0)).cast("long").alias("null_count"),
                 F.coalesce(F.col(f"`u::{c}`"), F.lit(0)).cast("long").alias("unparsable_count"))
        for c in df.columns
    ])).alias("p")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    return wide.select(rows.alias("row_count"), (rows - F.col("_distinct")).alias("duplicate_rows"), stacked).select(
        "p.column_name", "row_count", "p.null_count", "p.unparsable_count", "duplicate_rows")


def input_quality_report(tables: dict[str, tuple[DataFrame, Sequence[str]]], time_columns: dict[str, Sequence[str]]) -> DataFrame:
    """Per (table, column): rows, NULLs, unparsable time values and the table's repeated rows."""
    return _union_all(
        column_profile(df, time_columns.get(name, ())).select(F.lit(name).alias("table_name"), "*")
        for name, (df, _key) in tables.items()
    )


def orphan_check(rows: DataFrame, key: str, reference: DataFrame, ref_key: str, name: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is NULL or matches no ``reference.ref_key``: one row with
    ``check_name``, their count and their distinct non-NULL keys."""
    ref = reference.select(F.col(ref_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    orphans = rows.select(key).join(ref, key, "left_anti")
    per_key = orphans.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.col(key)).alias("distinct_keys"),
    ).select(F.lit(name).alias("check_name"), "rows", "distinct_keys")


def contract_violations(df: DataFrame, table: str, contract) -> DataFrame:
    """Per contract field: NULLs in required fields, and values that do not fit the type
    (NaN or infinite doubles, negative counts)."""
    aggs = []
    for name, dtype, required in contract:
        nulls = F.count_if(F.col(name).isNull()) if required else F.lit(0).cast("long")
        if isinstance(dtype, T.DoubleType):
            bad = F.count_if(~M.is_finite(name))
        elif isinstance(dtype, T.LongType):
            bad = F.count_if(F.col(name) < 0)
        else:
            bad = F.lit(0).cast("long")
        aggs += [nulls.alias(f"n::{name}"), bad.alias(f"t::{name}")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"`n::{name}`").alias("null_violations"),
                 F.col(f"`t::{name}`").alias("type_violations"))
        for name, _, _ in contract
    ])).alias("p")
    return wide.select(F.lit(table).alias("table_name"), stacked).select(
        "table_name", "p.column_name", "p.null_violations", "p.type_violations")
