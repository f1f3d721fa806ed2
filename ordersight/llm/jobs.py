"""The corpus operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import (
    decontamination, exact_dedup, importance, mixing, packing, page_text, quality, secret_examples, secrets, simhash, substring_dedup,
)
from ordersight.llm.common import table
from ordersight.session import stored


def vocabulary(folder: str | None = None) -> str:
    """The byte-level token ranks in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        return file.read()


def added_tokens(folder: str | None = None) -> dict[str, int]:
    """The vocabulary's tokens that are no merges of bytes, with their ids; ``folder`` as for ``vocabulary``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades from the labels: 0 for poor text, 1 for sound but toxic text, 2 for sound and clean text."""
    grade = F.col("quality") + F.col("quality") * (1 - F.col("toxic"))
    return table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, chance of the top grade and selection of every document."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, ratings(spark, folder), top=2)
    return quality.grade_documents(docs, model, grade=2)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_dedup.find_copies(table(spark, folder, "documents")).drop("text_hash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, radius=3)
    return found.drop("text_hash")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, repeats counted."""
    mix = mixing.mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary(), added_tokens(), room=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 50 words that an earlier document has are removed."""
    found = substring_dedup.remove_repeats(table(spark, folder, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of the documents drawn towards the distribution of the benchmark texts, with all documents' weights."""
    found = importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=25, least_words=20)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string of the documents that may be a credential, with the chance that it is one."""
    docs = table(spark, folder, "documents")
    files = docs.select(F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string")).alias("path"), "text")
    dictionary = secrets.frequent_words(files)
    model = secrets.train(secret_examples.made_findings(spark, dictionary), dictionary)
    found = secrets.judge(stored(secrets.find_candidates(files), "secrets-candidates"), model, dictionary)
    return found.select(
        F.regexp_extract("path", r"(\d+)$", 1).cast("long").alias("doc_id"), "place", "part",
        F.length("candidate").alias("length"), F.sha2(F.col("candidate").cast("binary"), 256).alias("candidate_sha256"), "chance", "secret",
    )
