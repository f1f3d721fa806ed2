"""Removes passages that repeat across documents, by super-k-mer partitioning.

A window is ``window`` consecutive words of one document. Every window has a minimiser: the smallest
hash among its short word grams. Consecutive windows mostly share it, so a document falls into few runs, and equal
windows always have equal minimisers. The steps:

1. Every document's runs are noted: start, number of windows, minimiser.
2. A minimiser seen in one document only can't hold a repeated window; its runs go no further.
3. The windows of each other run travel as one packed string of words to the minimiser's bucket. Equal strings
   become one row on the way, with the smallest document id.
4. A bucket's windows are sorted; equal neighbours give each window's first document.
5. A document loses every word that a window covers which an earlier document has too.

Windows are compared word by word, not by hash. A passage that very many documents share puts very many strings into one bucket, as its
surroundings differ. The strings of such a bucket are cut again, by minimisers that avoid word grams common there: windows
that reach into a document's own words part ways, and what is left are pieces of the passage itself, which are equal and merge. If a
bucket is still large, as where a line repeats over and over, its windows travel one by one and are aggregated before and after the shuffle.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm import common
from ordersight.llm.common import ascii_words
from ordersight.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(common)

#: Words in the grams that minimisers are chosen from.
GRAM = 8
#: Distinct strings that one task sorts as a bucket.
BUCKET_STRINGS = 2000
#: Windows that one task sorts as a bucket, about 0.5 KB each.
BUCKET_WINDOWS = 100_000
#: Word grams that the second cut avoids, at most: the most frequent. Others only make buckets larger.
COMMON_GRAMS = 1_000_000
#: Stands for a NULL id: after all others.
LAST = (1 << 63) - 1


def gram_hashes(words: list[bytes], gram: int) -> np.ndarray:
    """A hash of each ``gram`` neighbours in ``words``."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    low = np.zeros(len(words) - gram + 1, np.uint64)
    for k in range(gram):
        low = low * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(low)]
    low ^= low >> np.uint64(29)
    low *= np.uint64(0xBF58476D1CE4E5B9)
    return low ^ (low >> np.uint64(32))


def find_runs(words: list[bytes], window: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and minimiser of each run of windows of ``words`` with one minimiser.

    A gram in ``common`` is only chosen by windows that have no other.
    """
    count = len(words) - window + 1
    if count < 1:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64)
    gram = min(GRAM, window)
    low = gram_hashes(words, gram)
    if common is not None:
        low = (low >> np.uint64(1)) | (np.isin(low, common).astype(np.uint64) << np.uint64(63))
    # The least of each `span` neighbours, by doubling.
    span, width = window - gram + 1, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:count], low[span - width : span - width + count])
    starts = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    return starts.astype(np.int32), np.diff(np.r_[starts, count]).astype(np.int32), low[starts].view(np.int64)


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def note_runs(docs: DataFrame, window: int) -> DataFrame:
    """One row per document with its number of words, their digest and its runs."""
    @F.pandas_udf("n_words long, kept_sha256 string, starts array<int>, sizes array<int>, minimisers array<long>")
    def note(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = ascii_words(text)
            rows.append((len(words), digest(words), *find_runs(words, window)))
        return pd.DataFrame(rows, columns=["n_words", "kept_sha256", "starts", "sizes", "minimisers"])

    return docs.select(*_keys(), note("text").alias("found")).select("id", "text_hash", "found.*")


def _keys():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.xxhash64("text").alias("text_hash")


def pack_strings(carriers: DataFrame, window: int) -> DataFrame:
    """The runs of ``carriers`` (``id``, ``text_hash``, ``text``, ``runs``) as packed strings."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_, text_hash, text, runs in batch[["id", "text_hash", "text", "runs"]].itertuples(index=False):
                words = ascii_words(text)
                yield pd.DataFrame({
                    "id": id_, "text_hash": text_hash, "start": [r["start"] for r in runs], "minimiser": [r["minimiser"] for r in runs],
                    "packed": [b" ".join(words[r["start"] : r["start"] + r["size"] + window - 1]) for r in runs],
                    "windows": [r["size"] for r in runs],
                })

    return carriers.mapInPandas(cut, "id long, text_hash long, start int, minimiser long, packed binary, windows int")


def windows_of(packed: bytes, window: int) -> list[bytes]:
    """The windows of a packed string, each as its words joined by one space."""
    ends = [*np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist(), len(packed)]
    begins = [0, *(e + 1 for e in ends)]
    return [packed[begins[k] : ends[k + window - 1]] for k in range(len(ends) - window + 1)]


def sort_buckets(strings: DataFrame, window: int) -> DataFrame:
    """``string`` and ``firsts`` (first document of each of its windows) for ``strings`` of buckets of bounded size."""
    def firsts(bucket: list[tuple]) -> list[list[int]]:
        found = [[0] * 0 for _ in bucket]
        rows = []
        for k, (_, _, packed, low) in enumerate(bucket):
            pieces = windows_of(packed, window)
            found[k] = [low] * len(pieces)
            rows += [(piece, low, k, at) for at, piece in enumerate(pieces)]
        rows.sort()
        for _, same in groupby(rows, key=lambda row: row[0]):
            same = list(same)
            for _, _, k, at in same:
                found[k][at] = same[0][1]
        return found

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch[["minimiser", "string", "packed", "low"]].itertuples(index=False, name=None))
        out: tuple[list, list] = ([], [])
        held = 0
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            bucket = list(bucket)
            out[0].extend(row[1] for row in bucket)
            found = firsts(bucket)
            out[1].extend(found)
            held += sum(map(len, found))
            if len(out[0]) >= BUCKET_STRINGS or held >= BUCKET_WINDOWS:
                yield pd.DataFrame({"string": out[0], "firsts": out[1]})
                out, held = ([], []), 0
        yield pd.DataFrame({"string": out[0], "firsts": out[1]})

    ordered = strings.repartition("minimiser").sortWithinPartitions("minimiser")
    return ordered.mapInPandas(sort, "string binary, firsts array<long>")


def common_grams(strings: DataFrame, window: int) -> np.ndarray:
    """Hashes of word grams that are in many of ``strings``. Each task reports those that it meets in two strings or more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [np.unique(gram_hashes(packed.split(b" "), min(GRAM, window))) for packed in batch["packed"]]
            found, times = np.unique(np.concatenate(grams), return_counts=True) if grams else (np.zeros(0, np.uint64), np.zeros(0, int))
            yield pd.DataFrame({"gram": found[times > 1].view(np.int64), "times": times[times > 1]})

    found = (
        strings.select("packed").mapInPandas(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
        .where(F.col("times") > BUCKET_STRINGS // 8).orderBy(F.col("times").desc(), "gram").limit(COMMON_GRAMS)
    )
    return found.toPandas()["gram"].to_numpy(np.int64).view(np.uint64)


def divide_buckets(strings: DataFrame, window: int) -> DataFrame:
    """The same as ``sort_buckets`` for buckets of any size: their strings are cut again, avoiding grams common among them."""
    common = strings.sparkSession.sparkContext.broadcast(common_grams(strings, window))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for string, packed, low in batch[["string", "packed", "low"]].itertuples(index=False):
                words = packed.split(b" ")
                for start, size, minimiser in zip(*(x.tolist() for x in find_runs(words, window, common.value))):
                    rows.append((string, start, minimiser, b" ".join(words[start : start + size + window - 1]), size, low))
            yield pd.DataFrame(rows, columns=["whole", "at", "minimiser", "packed", "windows", "low"])

    parts = stored(
        strings.mapInPandas(cut, "whole binary, at int, minimiser long, packed binary, windows int, low long")
        .withColumn("string", F.unhex(F.md5("packed"))),
        "substring-parts",
    )
    merged = stored(
        parts.groupBy("minimiser", "string", "packed").agg(F.min("low").alias("low"), F.first("windows").alias("windows")), "substring-merged")
    small, large = split_buckets(merged)
    firsts = stored(sort_buckets(small, window).unionByName(spread_buckets(large, window)), "substring-part-firsts")
    return (
        parts.select("whole", "at", "string").join(firsts, "string")
        .groupBy("whole").agg(F.sort_array(F.collect_list(F.struct("at", "firsts"))).alias("found"))
        .select(F.col("whole").alias("string"), F.flatten("found.firsts").alias("firsts"))
    )


def split_buckets(strings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``strings`` of buckets that one task can sort, and those of larger ones."""
    sizes = strings.groupBy("minimiser").agg(F.count(F.lit(1)).alias("strings"), F.sum("windows").alias("windows"))
    large = stored(sizes.where((F.col("strings") > BUCKET_STRINGS) | (F.col("windows") > BUCKET_WINDOWS)).select("minimiser"), "substring-large-buckets")
    return strings.join(large, "minimiser", "left_anti"), strings.join(large, "minimiser", "left_semi")


def spread_buckets(strings: DataFrame, window: int) -> DataFrame:
    """The same as ``sort_buckets`` for buckets of any size: each window is a row of its own."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for string, packed, low in batch[["string", "packed", "low"]].itertuples(index=False):
                pieces = windows_of(packed, window)
                yield pd.DataFrame({"string": string, "at": range(len(pieces)), "piece": [hashlib.md5(p).digest() for p in pieces], "low": low})

    windows = stored(strings.mapInPandas(spread, "string binary, at int, piece binary, low long"), "substring-windows")
    lowest = stored(windows.groupBy("piece").agg(F.min("low").alias("first")), "substring-firsts")
    placed = windows.join(lowest, "piece").groupBy("string").agg(F.sort_array(F.collect_list(F.struct("at", "first"))).alias("found"))
    return placed.select("string", F.col("found.first").alias("firsts"))


def repeated_windows(docs: DataFrame, runs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """The documents that share a minimiser, with text, and the starts of their windows that an earlier one has too."""
    each = runs.select("id", "text_hash", F.explode(F.arrays_zip("starts", "sizes", "minimisers")).alias("run")).select(
        "id", "text_hash", F.col("run.starts").alias("start"), F.col("run.sizes").alias("size"), F.col("run.minimisers").alias("minimiser")
    )
    shared = stored(
        each.groupBy("minimiser").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("minimiser"),
        "substring-minimisers",
    )
    # Rows repeated in id and text have the same runs; the set keeps one of each.
    wanted = each.join(shared, "minimiser").groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "size", "minimiser")).alias("runs"))
    carriers = stored(docs.select(*_keys(), "text").join(wanted, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"]), "substring-carriers")
    packed = stored(pack_strings(carriers, window).withColumn("string", F.unhex(F.md5("packed"))), "substring-packed")
    strings = stored(
        packed.groupBy("minimiser", "string", "packed").agg(F.min("id").alias("low"), F.first("windows").alias("windows")), "substring-strings"
    )
    small, large = split_buckets(strings)
    firsts = sort_buckets(small, window).unionByName(divide_buckets(large, window))
    late = F.transform("firsts", lambda first, at: F.when(first < F.col("id"), F.col("start") + at))
    found = (
        packed.select("id", "text_hash", "start", "string").join(stored(firsts, "substring-found"), "string")
        .select("id", "text_hash", F.array_compact(late).alias("late")).where("size(late) > 0")
        .groupBy("id", "text_hash").agg(F.flatten(F.collect_list("late")).alias("late"))
    )
    return carriers.select("id", "text_hash", "text"), found


def covered(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that begins at one of ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.asarray(starts) + window, -1)
    return np.cumsum(steps)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """What is left of every document when passages that an earlier document has too are gone.

    A word goes if a window of ``window`` words covers it whose words also stand in a document with a smaller ``doc_id``
    (a whole number). Words are split at ASCII white space. Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_removed``, ``kept_sha256``
    (of the words kept, joined by one space) and ``kept_text`` (NULL where nothing was removed). A NULL
    text has no words. A NULL id comes after all others. Rows repeated in id and text get equal results. An empty table gives
    no rows.
    """
    runs = stored(note_runs(docs, window), "substring-runs")
    carriers, found = repeated_windows(docs, runs, window)

    @F.pandas_udf("n_removed long, sha string, kept_text string")
    def remove(texts: pd.Series, late: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(texts, late):
            words = ascii_words(text)
            gone = covered(len(words), starts, window)
            kept = [word for word, out in zip(words, gone.tolist()) if not out]
            rows.append((int(gone.sum()), digest(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_removed", "sha", "kept_text"])

    cut = carriers.join(found, ["id", "text_hash"]).select("id", "text_hash", remove("text", "late").alias("cut"))
    return runs.join(cut, ["id", "text_hash"], "left").select(
        F.when(F.col("id") != LAST, F.col("id")).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text_hash", "n_words",
        F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut.sha", "kept_sha256").alias("kept_sha256"), "cut.kept_text",
    )
