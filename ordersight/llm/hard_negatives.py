"""Hard negatives for contrastive training, found with angular triangle filtering.

For an anchor and one of its positives (a near row of the same label), hard negatives are rows of other labels whose
inner product with the anchor is a little below the positive's.

Every row stores its angles to a few reference directions. By the triangle inequality for angles, the angle between two rows is at
least the difference of their angles to a reference and at most their sum. Rows lie sorted in tiles of similar
angles, so a tile's angles and norms bound its rows' inner products with an anchor. Exact integer products are only worked out where
those bounds, widened for rounding, overlap what is still looked for.

The anchors pass in blocks of bounded size: each is broadcast to a scan over all rows. Every task returns its own best
rows, a few for each anchor, and these are merged. The time grows with the number of anchors times that of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Reference directions.
REFERENCES = 16
#: Anchors broadcast at once.
ANCHORS = 8192
#: Rows in a tile, and anchors compared with it at once.
TILE = 512
#: Share of the norms' product by which rounding may shift a bound.
SLACK = 1e-5
#: Longer vectors could have products that don't fit into 64 bits.
LONGEST = 2.0**31
#: Up to here doubles hold every whole number.
EXACT = 2.0**53
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_numbers(vectors: list, width: int) -> np.ndarray:
    """Each component times 256, rounded down, as doubles; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.floor(256 * out)


def angles(numbers: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each row to each of the ``references`` (of length 1); a right angle for a row of zeros."""
    norms = np.maximum(np.linalg.norm(numbers, axis=1), 1e-300)
    return np.arccos(np.clip(numbers @ references.T / norms[:, None], -1, 1))


@dataclass
class Rows:
    """Some rows: ids, labels, whole numbers, norms, and angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def part(self, chosen: slice | np.ndarray) -> Rows:
        return Rows(*(value[chosen] for value in vars(self).values()))

    def products(self, other: Rows) -> np.ndarray:
        """The inner products with the rows of ``other``, exactly."""
        exact = self.norms.max(initial=0) * other.norms.max(initial=0) < EXACT
        a, b = (self.numbers, other.numbers) if exact else (self.numbers.astype(np.int64), other.numbers.astype(np.int64))
        return (a @ b.T).astype(np.int64)

    def bounds(self, tile: Rows) -> tuple[np.ndarray, np.ndarray]:
        """For each row, limits of its inner products with all rows of ``tile``."""
        low, high = tile.angles.min(axis=0), tile.angles.max(axis=0)
        near = np.maximum(np.maximum(low - self.angles, self.angles - high), 0).max(axis=1)
        far = np.minimum(np.minimum(self.angles + high, 2 * np.pi - self.angles - low), np.pi).min(axis=1)
        short, long = tile.norms.min(), tile.norms.max()
        least, most = np.cos(far), np.cos(near)
        slack = 1 + SLACK * long * self.norms
        return (
            self.norms * least * np.where(least > 0, short, long) - slack,
            self.norms * most * np.where(most > 0, long, short) + slack,
        )


def read_rows(batch: pd.DataFrame, width: int) -> Rows:
    numbers = whole_numbers(batch["vector"].tolist(), width)
    found = np.stack(batch["angles"].to_numpy()).astype(float) if len(batch) else np.zeros((0, REFERENCES))
    return Rows(batch["id"].to_numpy(np.int64), batch["label"].to_numpy(np.int64), numbers, np.linalg.norm(numbers, axis=1), found)


class Leaders:
    """The ``most`` best rows of each group: those with the highest scores, of equal ones with the smallest ids."""

    def __init__(self, groups: int, most: int):
        self.scores = np.full((groups, most), LEAST)
        self.ids = np.full((groups, most), MOST)

    def worst(self) -> np.ndarray:
        """The score that a further row needs in each group."""
        return self.scores[:, -1]

    def add(self, group: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        touched = np.unique(group)
        most = self.scores.shape[1]
        group = np.r_[np.repeat(touched, most), group]
        score, id_ = np.r_[self.scores[touched].ravel(), score], np.r_[self.ids[touched].ravel(), id_]
        order = np.lexsort((id_, ~score, group))  # the complement orders like the negative, without its overflow
        group, score, id_ = group[order], score[order], id_[order]
        # A repeated row stands beside its copy.
        new = np.r_[True, (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (id_[1:] != id_[:-1])]
        group, score, id_ = group[new], score[new], id_[new]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        leads = place < most
        self.scores[touched], self.ids[touched] = LEAST, MOST
        self.scores[group[leads], place[leads]] = score[leads]
        self.ids[group[leads], place[leads]] = id_[leads]

    def rows(self) -> pd.DataFrame:
        group, place = np.nonzero(self.scores != LEAST)
        return pd.DataFrame({"group": group, "id": self.ids[group, place], "score": self.scores[group, place]})


def store_rows(vectors: DataFrame, anchors: Column) -> tuple[DataFrame, int]:
    """The usable rows as ``id``, ``label``, ``vector``, ``anchor`` and ``angles``, sorted by angle, and the greatest number of components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + F.pow(256 * x.cast("double"), F.lit(2.0))))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and vector is not null").where(finite).where(length < LONGEST)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    # The references have a fixed number, whatever the size of the table.
    chosen = rows.select("vector").orderBy(F.xxhash64("id", "vector")).limit(REFERENCES).toPandas()["vector"].tolist()
    references = np.zeros((REFERENCES, width))
    references[: len(chosen)] = whole_numbers(chosen, width)
    references /= np.maximum(np.linalg.norm(references, axis=1), 1e-300)[:, None]

    @F.pandas_udf("array<float>")
    def measure(values: pd.Series) -> pd.Series:
        return pd.Series(list(angles(whole_numbers(values.tolist(), width), references).astype(np.float32)))

    nearest = F.array_position("angles", F.array_min("angles"))
    placed = (
        rows.withColumn("angles", measure("vector")).withColumns({"nearest": nearest, "angle": F.array_min("angles")})
        .repartitionByRange("nearest", "angle", "id").sortWithinPartitions("nearest", "angle", "id")
    )
    return stored(placed.drop("nearest", "angle"), "negatives-rows"), width


def best_rows(rows: DataFrame, width: int, anchors: Rows, windows: np.ndarray, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows for each of ``windows``: anchor (its place in ``anchors``), least and greatest score.

    Rows have the anchor's label, or another one if not ``same``; the anchor itself is none of them. Returns ``group`` (the window's
    place), ``id`` and ``score``.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, windows = shared.value
        of, least, greatest = windows.T
        leaders = Leaders(len(windows), most)
        for batch in batches:
            found = read_rows(batch, width)
            for start in range(0, len(found.ids), TILE):
                tile = found.part(slice(start, start + TILE))
                low, high = anchors.bounds(tile)
                open_ = np.flatnonzero((high[of] >= np.maximum(least, leaders.worst())) & (low[of] <= greatest))
                for at in range(0, len(open_), TILE):
                    part = open_[at : at + TILE]
                    near, which = np.unique(of[part], return_inverse=True)
                    scores = anchors.part(near).products(tile)[which]
                    wanted = (scores >= np.maximum(least, leaders.worst())[part, None]) & (scores <= greatest[part, None])
                    wanted &= (anchors.labels[of[part], None] == tile.labels) == same
                    wanted &= anchors.ids[of[part], None] != tile.ids
                    group, row = np.nonzero(wanted)
                    if len(group):
                        leaders.add(part[group], scores[group, row], tile.ids[row])
        yield leaders.rows()

    found = rows.select("id", "label", "vector", "angles").mapInPandas(scan, "group long, id long, score long").distinct()
    order = Window.partitionBy("group").orderBy(F.col("score").desc(), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on it. A score is the inner product of two
    vectors with each component times 256, rounded down. An anchor's positives are the ``positives`` other rows of its label with the highest scores. A positive's
    negatives are the ``negatives`` highest of the rows with another label whose score is between ``least`` and ``most`` per cent of
    the positive's. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a NULL id, label, vector or
    component take no part, nor do those with a component that is not finite, or so long that scores would not fit into 64 bits. A shorter vector counts as
    if it ended in zeros. Repeated rows count once; an anchor's rows under its own id are not its
    positives or negatives. Without rows, anchors or positives there are no results.
    """
    rows, width = store_rows(vectors, anchors)
    wanted = rows.where("anchor").dropDuplicates(["id", "label", "vector"])
    blocks = -(-wanted.count() // ANCHORS)
    results = []
    for block in range(blocks):
        # An even share of the anchors, as their ids are hashed.
        held = wanted.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == block).drop("anchor").toPandas()
        if held.empty:
            continue
        group = read_rows(held, width)
        everything = np.stack([np.arange(len(held)), np.full(len(held), LEAST), np.full(len(held), MOST)], axis=1)
        near = best_rows(rows, width, group, everything, True, positives).toPandas().sort_values(["group", "place"])
        if near.empty:
            continue
        scores = near["score"].tolist()
        windows = np.array([
            (at, -(-least * score // 100), most * score // 100) for at, score in zip(near["group"].tolist(), scores)
        ], np.int64)
        pairs = rows.sparkSession.createDataFrame(pd.DataFrame({
            "group": np.arange(len(near)), "anchor_id": group.ids[near["group"]], "positive_id": near["id"].to_numpy(), "positive_score": scores,
        }))
        hard = best_rows(rows, width, group, windows, False, negatives)
        results.append(stored(hard.join(pairs, "group").select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ), "negatives-found"))
    nothing = rows.where("false").select(
        F.col("id").alias("anchor_id"), F.col("id").alias("positive_id"), F.lit(0).alias("rank"), F.col("id").alias("negative_id"),
        F.col("id").alias("positive_score"), F.col("id").alias("negative_score"))
    return reduce(DataFrame.unionByName, results, nothing)
