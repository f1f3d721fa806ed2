"""Document quality by ordinal cumulative-link regression on graded ratings.

Ratings are grades 0, 1, 2, ... from worst to best. One set of weights over hashed text features
gives each document a score; ordered thresholds cut the score into grades: the chance of a grade
above k is the logistic function of score minus threshold k. From it follow the expected grade
and the tail probability by which documents are selected.

The model is fitted on a sample of rated documents of bounded size. Every document is scored on
its whole text.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Number of hashed features.
BUCKETS = 1 << 18


def _share(name: str, part: int, whole: int) -> str:
    """A feature that says in which tenth ``part`` / ``whole`` lies."""
    return f"\0{name} {10 * part // max(1, whole)}"


def features(text: str | None) -> list[str]:
    """The distinct features of ``text``: its words, the marks they end in, and the shape of the text."""
    words = (text or "").split()
    counts = Counter(words)
    shape = [
        _share("distinct", len(counts), len(words)),
        _share("most frequent", max(counts.values(), default=0), len(words)),
        _share("repeats", sum(map(str.__eq__, words, words[1:])), len(words)),
        _share("capitals", sum(n for w, n in counts.items() if w.isupper()), len(words)),
        _share("marks", sum(n for w, n in counts.items() if not w[-1].isalnum()), len(words)),
    ]
    plain = {w.lower().strip(".,;:!?\"'()") for w in counts}
    # Shape features stand among hundreds of words; several copies give them a voice.
    marks = {"\0ends " + w[-3:] for w in counts if not w[-2:].isalnum()}
    return [*plain, *marks, *(s + c for s in shape for c in "abcdefgh")]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


@dataclass(frozen=True)
class GradeModel:
    """``weights`` per feature bucket and ascending ``thresholds``, one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """The chance of a grade above 0, above 1, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit(
    rows: list[np.ndarray], grades: np.ndarray, top: int, steps: int = 200, rate: float = 0.3, decay: float = 1e-5
) -> GradeModel:
    """The cumulative-link model of ``grades`` (0 to ``top``) given the feature buckets of each row, by Adam.

    Without rows every document is held to be of the top grade.
    """
    if not rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.full(top, -50.0))
    flat, length = np.concatenate(rows), np.array([len(r) for r in rows])
    used, flat = np.unique(flat, return_inverse=True)
    starts, scale = np.r_[0, np.cumsum(length)[:-1]], 1 / np.sqrt(length)
    spread = np.repeat(np.arange(len(rows)), length)
    # Parameters: weights, the first threshold, and the logarithms of the gaps to the others.
    value = np.r_[np.zeros(len(used)), -1.0, np.zeros(top - 1)]
    mean, square = np.zeros_like(value), np.zeros_like(value)
    edge = np.arange(len(rows))

    def thresholds(v: np.ndarray) -> np.ndarray:
        return v[len(used)] + np.r_[0, np.cumsum(np.exp(v[len(used) + 1 :]))]

    for step in range(1, steps + 1):
        score = np.add.reduceat(value[flat], starts) * scale
        cuts = np.r_[-np.inf, thresholds(value), np.inf]
        above = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -50, 50)))
        above[:, 0], above[:, -1] = 1, 0
        low, high = above[edge, grades], above[edge, grades + 1]
        chance = np.maximum(low - high, 1e-9)
        d_low, d_high = -low * (1 - low) / chance, high * (1 - high) / chance
        d_cut = np.zeros(len(cuts))
        np.add.at(d_cut, grades, -d_low)
        np.add.at(d_cut, grades + 1, -d_high)
        d_cut = d_cut[1:-1]
        slope = np.r_[
            np.bincount(flat, ((d_low + d_high) * scale)[spread], len(used)),
            d_cut.sum(), np.cumsum(d_cut[::-1])[::-1][1:] * np.exp(value[len(used) + 1 :]),
        ] / len(rows)
        slope[: len(used)] += decay * value[: len(used)]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = value[: len(used)]
    return GradeModel(weights, thresholds(value))


def buckets(text: str | None) -> np.ndarray:
    return np.array([bucket(f) for f in features(text)], np.int32)


def train(docs: DataFrame, ratings: DataFrame, top: int, rows: int = 8000) -> GradeModel:
    """A model fitted on at most ``rows`` documents with a grade in ``ratings`` (``doc_id``, ``grade`` from 0 to ``top``).

    The sample follows a hash of the ids, so reruns fit the same model. Ratings with a NULL are passed over.
    """
    sample = (
        ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)
    )

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(buckets, na_action=None)

    # The sample has a fixed bound, so each task can hold its ids.
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = rated.select("doc_id", "grade", hashed("text").alias("buckets")).toPandas()
    found = found.sort_values(["doc_id", "grade"], kind="stable")
    return fit(found["buckets"].tolist(), found["grade"].to_numpy(int), top)


def _graded(docs: DataFrame, model: GradeModel, grade: int) -> DataFrame:
    """Every row of ``docs`` as ``row`` beside ``found``: ``expected_grade`` and ``chance`` (of ``grade`` or better)."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @F.pandas_udf("expected_grade double, chance double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        model = GradeModel(*shared.value)
        found = [buckets(text) for text in texts]
        scores = np.array([model.weights[b].sum(dtype=float) / np.sqrt(len(b)) for b in found])
        tails = model.tails(scores)
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "chance": tails[:, grade - 1]})

    return docs.select(F.struct("*").alias("row"), judge("text").alias("found"))


def grade_documents(docs: DataFrame, model: GradeModel, grade: int, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``chance`` (that the grade is ``grade`` or better) and ``kept`` of every row.

    A document is kept if that chance is ``least`` or more. A NULL text counts as empty and is graded like
    any other; repeated rows get equal results; an empty table gives no rows.
    """
    return _graded(docs, model, grade).select(
        "row.doc_id", "found.expected_grade", "found.chance", (F.col("found.chance") >= least).alias("kept")
    )


def keep_good(docs: DataFrame, model: GradeModel, grade: int, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``grade_documents`` keeps, with all their columns."""
    return _graded(docs, model, grade).where(F.col("found.chance") >= least).select("row.*")
