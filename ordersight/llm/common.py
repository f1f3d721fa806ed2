"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space: what separates words. All other characters, Unicode spaces included, are
#: word characters.
SPACE = r"\x20\x09-\x0D"


def ascii_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text``, split at ASCII white space only (``bytes.split`` does that)."""
    return (text or "").encode("utf-8", "replace").split()


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def table(spark, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def take_rows(docs: DataFrame, decisions: DataFrame, *also: str) -> DataFrame:
    """The rows of ``docs``, each ``copies`` times, with all their columns.

    ``decisions`` has ``doc_id``, ``text_hash`` (``xxhash64`` of the text, which tells apart two texts under one
    id), the columns ``also`` that tell rows apart beyond these, and ``copies``; rows without a decision are left out. Of
    rows that are equal in all that, as many are taken as there are decisions, and the copies are shared out among them.
    Columns of ``docs`` may have any names: they travel inside a struct.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    more = [F.col(name).cast("string") for name in also]
    rows = docs.select(key.alias("_id"), F.xxhash64(F.xxhash64("text"), *more).alias("_hash"), F.struct("*").alias("_row"))
    wanted = (
        decisions.select(key.alias("_id"), F.xxhash64("text_hash", *more).alias("_hash"), "copies")
        .groupBy("_id", "_hash").agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).where("_copies > 0")
    )
    one = Window.partitionBy("_id", "_hash").orderBy("_hash")
    return (
        rows.join(wanted, ["_id", "_hash"])
        .withColumn("_nth", F.row_number().over(one)).where("_nth <= least(_copies, _rows)")
        .select("_row", F.explode(F.sequence(F.lit(1), F.expr("int((_copies + _rows - _nth) div _rows)"))).alias("_copy"))
        .select("_row.*")
    )
