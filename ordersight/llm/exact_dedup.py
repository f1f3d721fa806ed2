"""Exact deduplication by a tree of merges over sorted digest runs.

Every input partition is one run: its texts' digests, each with the best row seen for it. Runs
are merged ``fan_in`` at a time, round after round, until one is left. Each merge sorts by digest
and keeps, per digest, the best row and the number of rows. A group of copies therefore shrinks
to one row per run before it travels on, however large it is, and only digests are exchanged,
never texts.

Texts count as equal when they are identical after deleting ASCII white space. SHA-256 decides;
every merge also compares the length and an independent second hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import SPACE, take_rows
from ordersight.session import stored

DIGEST = ["digest", "length", "second_hash"]


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; empty for NULL."""
    return F.coalesce(F.regexp_replace(text, f"[{SPACE}]+", ""), F.lit(""))


def digest_rows(docs: DataFrame) -> DataFrame:
    """One row per document: its digest, the run (input partition) it is in, and what ranks it."""
    return (
        docs.select("doc_id", "text", normalised(F.col("text")).alias("plain"))
        .select(
            "doc_id",
            F.unhex(F.sha2(F.col("plain").cast("binary"), 256)).alias("digest"),
            F.octet_length("plain").alias("length"),
            F.xxhash64("plain").alias("second_hash"),
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def merge_runs(rows: DataFrame, fan_in: int) -> DataFrame:
    """Per digest of ``digest_rows``: ``best`` (the row that stays) and ``group_size``."""
    order = F.struct(
        (-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"
    )
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = rows.groupBy("run", *DIGEST).agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    while runs > 1:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), *DIGEST).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
        runs = -(-runs // fan_in)
    return merged.drop("run")


def find_copies(docs: DataFrame, fan_in: int = 32) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), which row of its group of equal texts stays.

    Of equal texts the one with the most characters stays, then the smallest ``doc_id``. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text without white
    space) and ``text_hash``. A NULL text counts as empty, and empty texts are equal. A NULL id ranks
    last. Of rows repeated in id and text exactly one is ``kept``. An empty table gives no rows.
    """
    rows = stored(digest_rows(docs), "exact-dedup-digests")
    groups = stored(merge_runs(rows, fan_in), "exact-dedup-groups")
    return rows.join(groups, DIGEST).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("group_size").cast("long").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns kept."""
    return take_rows(docs, find_copies(docs).select("doc_id", "text_hash", F.col("kept").cast("int").alias("copies")))
