"""Benchmark decontamination: words of training documents that also stand in test items.

A test item's windows are its runs of ``window`` words; a shorter item is one window. All windows form a hash set that is
broadcast. Every document is scanned once, each of its own windows is looked up by hash, and hits are verified word by
word. Hit words can be cut out of the documents, or documents with hits left out.

The set is broadcast in parts of bounded size, with a scan for each part; benchmarks mostly fit in one.
All work is done by built-in column functions. What is shuffled are hits, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.session import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: all ASCII characters but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
#: Distinct test windows broadcast at once; at 10 words each about 100 MB.
SET_SIZE = 500_000
DOCUMENT = ["id", "text_hash"]


def words_of(text: Column) -> Column:
    """The words of ``text`` as they are; none for NULL. Splitting at gaps is several times faster than matching words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def plain_words(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased; none for NULL."""
    return words_of(F.translate(text, CAPITALS, SMALL))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``length``, ``hash``, ``window`` (its words joined by a space) and ``item_id`` of all windows of ``items``."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words")).where("size(words) > 0")
    length = F.least(F.lit(window), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return words.select("item_id", length.alias("length"), F.explode(F.transform(starts, lambda at: F.slice("words", at, length))).alias("found")).select(
        "item_id", "length", F.xxhash64("found").alias("hash"),
        F.array_join("found", " ").alias("window"),
    ).distinct()


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")


def find_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> tuple[DataFrame, DataFrame]:
    """All places in ``docs`` where a window of ``items`` occurs, and the windows of ``items``.

    A place has ``id``, ``text_hash``, ``start`` (of its first word, from 0), ``length`` and ``window``. Rows repeated in
    id and text have their places once.
    """
    windows = stored(item_windows(items, window), "decontamination-windows")
    distinct = windows.select("length", "hash", "window").distinct()
    lengths = [(row.length, row.windows) for row in distinct.groupBy("length").agg(F.count(F.lit(1)).alias("windows")).orderBy("length").collect()]
    texts = docs.select(_id(), F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("words"))
    # One row per word, which exists only inside a task: all that follows it up to the look-up is compiled into one loop.
    places = texts.select(*DOCUMENT, "words", F.posexplode("words").alias("start", "word"))
    found = []
    for length, count in lengths:
        scanned = places.where(F.col("start") <= F.size("words") - length).withColumn(
            "hash", F.xxhash64(F.slice("words", F.col("start") + 1, length)))
        parts = -(-count // SET_SIZE)
        for part in range(parts):
            known = distinct.where((F.col("length") == length) & (F.pmod("hash", F.lit(parts)) == part)).select("hash", "window")
            same = F.array_join(F.slice("words", F.col("start") + 1, length), " ") == F.col("window")
            found.append(scanned.join(F.broadcast(known), "hash").where(same).select(*DOCUMENT, "start", F.lit(length).alias("length"), "window"))
    nothing = texts.where("false").select(*DOCUMENT, F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("window"))
    return stored(reduce(DataFrame.unionByName, found, nothing).distinct(), "decontamination-hits"), windows


def hit_spans(hits: DataFrame) -> DataFrame:
    """``id``, ``text_hash``, ``start`` and ``end`` of the words that each place of ``hits`` covers and no earlier place does."""
    earlier = Window.partitionBy(*DOCUMENT).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    places = hits.select(*DOCUMENT, "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    return (
        places.withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
        .where(F.col("start") < F.col("end"))
    )


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of every row of ``docs`` (``doc_id``, ``text``) also stands in ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside an occurrence of a test window), ``item_ids`` (items with
    such windows, as sorted strings) and ``contaminated``. NULL and empty texts have no words on either side. Items may
    repeat; one without an id marks words but isn't listed. Rows of ``docs`` repeated in id and text get equal results. An
    empty table gives no rows, and without items nothing is contaminated.
    """
    hits, windows = find_hits(docs, items, window)
    words = hit_spans(hits).groupBy(*DOCUMENT).agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"))
    named = (
        hits.select(*DOCUMENT, "window").distinct().join(windows.select("window", "item_id"), "window")
        .groupBy(*DOCUMENT).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    counted = docs.select(
        "doc_id", _id(), F.xxhash64("text").alias("text_hash"),
        F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
    )
    return counted.join(words.join(named, DOCUMENT), DOCUMENT, "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def remove_spans(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with hit words cut out of ``text``, each with the characters between it and the word before; all columns kept."""
    spans = hit_spans(find_hits(docs, items, window)[0]).groupBy(*DOCUMENT).agg(
        F.flatten(F.collect_list(F.sequence(F.col("start"), F.col("end") - 1))).alias("_hit"))
    rows = docs.select(_id(), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")).join(spans, DOCUMENT, "left")
    pieces = F.regexp_extract_all("row.text", F.lit(f"(?:{GAP})?{GAP.replace('[', '[^', 1)}"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "_hit")
    cut = F.concat(F.array_join(F.transform(kept, lambda at: F.get("pieces", at)), ""), F.regexp_extract("row.text", f"({GAP})$", 1))
    text = F.when(F.col("_hit").isNull(), F.col("row.text")).otherwise(cut).alias("text")
    return rows.withColumn("pieces", F.when(F.col("_hit").isNotNull(), pieces)).select(
        *[text if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
