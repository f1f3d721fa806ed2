"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and works on all rows its predecessor kept. ``run`` applies
the stages to the ``documents`` table of a folder and writes every stage's result before the next
one starts, so that a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from ordersight.llm.common import table
from ordersight.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are probably poor or toxic."""
    model = quality.train(docs, jobs.ratings(spark, folder), top=2)
    return quality.keep_good(docs, model, grade=2)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out or repeats documents so that every source has its target share of the words."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of the documents, placed in training sequences."""
    return packing.pack(docs, jobs.vocabulary(), jobs.added_tokens())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
