"""Resampling documents towards a target distribution, with importance weights from bit-sliced counts.

A document's features are its runs of one and two words, hashed into buckets. A bucket's gain says how much more
frequent it is in the target texts than in the documents. A document's weight is the mean gain over its features, and
those with the highest weight plus Gumbel noise are drawn, which samples without replacement in proportion to the
exponential of the weight.

The sums behind the weights are exact and use whole machine words. A document's counts become bit planes: bit b
of plane i is bit i of the count of bucket b. The gains become planes in two's complement. The ones in the conjunction of count
plane i and gain plane j, times 2 to the power of i + j, add up to the sum of count times gain.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import take_rows
from ordersight.operators.ordering import global_position
from ordersight.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 10_000
#: Documents whose planes are worked on together.
TOGETHER = 64
#: Features whose buckets are held before they are counted.
HELD = 1 << 20
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8: runs of letters a-z (A-Z lower-cased), digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of each word and of each two neighbours joined by a space."""
    singles = list(map(crc32, words))
    # A checksum can be carried on: that of a word, then a space, then the next word.
    pairs = map(crc32, words[1:], map(crc32, [b" "] * len(words), singles))
    return np.array([*singles, *pairs], np.int64) % BUCKETS


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (``text``) lie in each bucket. Every task sends one row for each bucket at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, held, size = np.zeros(BUCKETS, np.int64), [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(feature_buckets(plain_words(text)))
                size += len(held[-1])
                if size >= HELD:
                    total += np.bincount(np.concatenate(held), minlength=BUCKETS)
                    held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "times": total[found]})

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, times in (
        texts.select("text").mapInPandas(count, "bucket int, times long").groupBy("bucket").agg(F.sum("times")).collect()
    ):
        counts[bucket] = times
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in ``target`` over its share in ``documents``, rounded down.

    Every bucket counts one more than it has, so that none has a share of zero.
    """
    s, t = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(documents.tolist(), target.tolist())
    ], np.int64)


def planes(values: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bits of ``values`` (rows of numbers), a plane each: the bits of a row packed into 64-bit words."""
    padded = np.zeros((len(values), -(-values.shape[1] // 64) * 64), np.int64)
    padded[:, : values.shape[1]] = values
    return np.stack([np.packbits((padded >> k & 1).astype(np.uint8), axis=1).view(np.uint64) for k in range(count)])


def gain_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Sum of count times gain for each row of ``counts`` (documents by buckets), from bit planes."""
    bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    gain_planes = planes(gains[None, :], bits)[:, 0]
    total = np.zeros(len(counts), np.int64)
    for i, plane in enumerate(planes(counts, int(counts.max(initial=0)).bit_length()) if counts.any() else ()):
        for j, gain_plane in enumerate(gain_planes):
            ones = np.bitwise_count(plane & gain_plane).sum(axis=1, dtype=np.int64)
            # The highest plane holds the sign and counts as a negative power.
            total += (-ones if j == bits - 1 else ones) << (i + j)
    return total


def noise(name: str) -> int:
    """A thousand times a Gumbel-distributed number, rounded down; the same for the same ``name``."""
    draw = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def weigh(docs: DataFrame, target: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight plus noise) of every row of ``docs``.

    Both tables have ``text``, and all of their texts are counted. NULL and empty texts have no features and weight 0.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_buckets(docs), count_buckets(target)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for start in range(0, len(texts), TOGETHER):
            words = [plain_words(text) for text in texts.iloc[start : start + TOGETHER]]
            found = [feature_buckets(w) for w in words]
            features = np.array([len(f) for f in found], np.int64)
            counts = np.stack([np.bincount(f, minlength=BUCKETS) for f in found])
            weight = gain_sums(counts, gains.value) // np.maximum(features, 1)
            rows.append(pd.DataFrame({"n_words": [len(w) for w in words], "n_features": features, "weight": weight}))
        return pd.concat(rows, ignore_index=True) if rows else pd.DataFrame({"n_words": [], "n_features": [], "weight": []})

    @F.pandas_udf("long")
    def drawn_noise(ids: pd.Series) -> pd.Series:
        return pd.Series([noise(f"{seed}:{'' if i is None else i}") for i in ids], dtype="int64")

    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), weights("text").alias("found"),
        drawn_noise(F.col("doc_id").cast("string")).alias("noise"),
    ).select("doc_id", "text_hash", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The rows that ``weigh`` returns, with ``rank``: 1, 2, 3, ... for the drawn documents, NULL for all others.

    Of the documents with ``least_words`` words or more, ``percent`` per cent (rounded down) are drawn, those with the highest
    score first, ties by smaller ``doc_id``. Rows repeated in id and text are drawn one by one; a NULL id comes after
    all others of its score. Without target texts the documents least typical of the whole are preferred. An empty table gives no rows.
    """
    weighed = stored(weigh(docs, target, seed), "importance-weights")
    able = F.col("n_words") >= least_words
    ranked = global_position(
        weighed.where(able), [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("text_hash")], "rank")
    drawn = weighed.where(able).count() * percent // 100
    return weighed.where(~able).withColumn("rank", F.lit(None).cast("long")).unionByName(
        ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))


def take_sample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns."""
    drawn = resample(docs, target, percent, least_words, seed).where("rank is not null")
    return take_rows(docs, drawn.select("doc_id", "text_hash", F.lit(1).alias("copies")))
