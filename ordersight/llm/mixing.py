"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words. A document of a source is then taken target / size
times on average: the whole part of that ratio is certain, the fractional part is a probability. The
cube method turns probabilities into yes or no such that the words and the number of documents
taken stay what the probabilities promise. It changes three undecided documents at a time along
the one direction in which neither total moves, until a probability reaches 0 or 1.

Spark deals the documents of a source into blocks. Each block leaves two undecided
documents or so; these meet in fewer blocks in the next round, until one block per source remains. Its last few
documents are decided by landing, which brings the source's words as near to its target as it can.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import take_rows, word_count
from ordersight.operators.ordering import global_position
from ordersight.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Documents decided in one block.
BLOCK = 4096
#: Probabilities nearer than this to 0 or 1 are decided.
TINY = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` for the sources of ``sizes`` (``source``, ``size``).

    The sources, ordered by code point with NULL last, have the ``weights``, repeated as often as needed.
    ``share`` times all sizes is dealt out by weight. No target exceeds ``most`` times its source's size; the
    excess goes to the other sources by weight until none is above.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most, or the targets can't be met")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing-sources")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("position") - 1, len(weights)) + 1).cast("int"))
    ranked = stored(
        global_position(totals, [F.col("source").asc_nulls_last()])
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("ceiling")),
        "mixing-weights",
    )
    # The level is what one unit of weight gets. Raising it can only bring more sources to their ceilings.
    level, goal = 0.0, share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = F.col("weight") * level >= F.col("ceiling")
        fixed, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("ceiling"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        following = (goal - (fixed or 0.0)) / open_weight if open_weight else level
        if following <= level:
            break
        level = following
    return ranked.select("source", "source_size", F.least("ceiling", F.col("weight") * level).alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """``chance`` moved to 0 or 1 for all but two documents, keeping its sum and its sum weighted by ``size``.

    ``luck`` holds a random number between 0 and 1 for each move, two for each document at most.
    """
    chance, size, luck = chance.tolist(), size.tolist(), luck.tolist()
    held: list[int] = []
    for new in range(len(chance)):
        held.append(new)
        while len(held) >= 3:
            a, b, c = held[-3:]
            # At right angles to both (size a, size b, size c) and (1, 1, 1).
            way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(way):
                way = (1.0, -1.0, 0.0)
            up = min((1 - chance[k]) / w if w > 0 else -chance[k] / w for k, w in zip((a, b, c), way) if w)
            down = min(chance[k] / w if w > 0 else (chance[k] - 1) / w for k, w in zip((a, b, c), way) if w)
            step = up if luck.pop() * (up + down) < down else -down
            for k, w in zip((a, b, c), way):
                chance[k] = min(1.0, max(0.0, chance[k] + step * w))
                if not TINY < chance[k] < 1 - TINY:
                    chance[k] = float(round(chance[k]))
                    held.remove(k)
    return np.array(chance)


def landing(chance: np.ndarray, size: np.ndarray, promised: float) -> np.ndarray:
    """The undecided documents of ``chance`` rounded, and what brings the words taken nearest to ``promised`` changed:
    single documents from the largest down, then the best pair, as long as that helps."""
    taken = np.round(chance)
    excess = float(taken @ size) - promised
    for k in np.argsort(-size, kind="stable"):
        change = size[k] * (1 - 2 * taken[k])
        if abs(excess + change) < abs(excess):
            taken[k] = 1 - taken[k]
            excess += change
    while len(size) > 1:
        change = size * (1 - 2 * taken)
        order = np.argsort(change)
        at = np.searchsorted(change[order], -(excess + change))
        pairs = [(k, order[np.clip(at + step, 0, len(size) - 1)]) for k in [np.arange(len(size))] for step in (-1, 0)]
        first, second = map(np.concatenate, zip(*pairs))
        left = np.where(first == second, np.inf, np.abs(excess + change[first] + change[second]))
        best = left.argmin()
        if not left[best] < abs(excess):
            break
        excess += change[first[best]] + change[second[best]]
        taken[[first[best], second[best]]] = 1 - taken[[first[best], second[best]]]
    return taken


def decide(chances: DataFrame, seed: int, block: int = BLOCK) -> DataFrame:
    """``chances`` (``row``, ``text_hash``, ``source``, ``size``, ``chance`` and more) with every ``chance`` turned into 0 or 1.

    Per source, the sum of the chances and their sum weighted by ``size`` stay as they are, but for the landing.
    """
    decided, last = [], False
    while not last:
        counts = chances.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
        counts = counts.withColumnRenamed("source", "of")
        last = (counts.agg(F.max("blocks")).first()[0] or 0) <= 1

        def decide_block(rows: pd.DataFrame, land: bool = last) -> pd.DataFrame:
            rows = rows.sort_values(["size", "row", "text_hash"], ascending=False, kind="stable", ignore_index=True)
            size, before = rows["size"].to_numpy(float), rows["chance"].to_numpy(float)
            # The draw depends on the block's documents and the seed alone, so reruns agree.
            names = "\n".join(rows["row"].fillna("")).encode()
            luck = np.random.default_rng(xxhash.xxh64_intdigest(names, seed)).random(2 * len(rows) + 8)
            chance = flight(before, size, luck)
            return rows.assign(chance=landing(chance, size, float(before @ size)) if land else chance)

        done = stored(
            chances.join(counts, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("block", F.pmod(F.xxhash64("row", "text_hash", F.lit(seed)), "blocks"))
            .groupBy("source", "block").applyInPandas(
                lambda rows: decide_block(rows.drop(columns=["of", "blocks", "block"])), chances.schema
            ),
            "mixing-decided",
        )
        sure = (F.col("chance") == 0) | (F.col("chance") == 1)
        decided.append(done.where(sure))
        chances = done.where(~sure)
    return reduce(DataFrame.unionByName, decided)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 7
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Targets are those of ``source_targets``; a size is a number of words. Returns ``doc_id``, ``text_hash``,
    ``source``, ``size``, ``source_size``, ``target``, ``copies`` (0 to ``most``) and ``taken`` (words, repeats counted).
    A NULL text has size 0, and documents without words are taken once. A NULL source is a source. Repeated rows are drawn for
    one by one. Reruns over the same rows give the same mix. An empty table gives no rows.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("string").alias("row"), F.xxhash64("text").alias("text_hash"),
            F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        ),
        "mixing-sizes",
    )
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    # A source without words has no ratio; its documents are taken once.
    ratio = F.when(F.col("size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(1.0)
    planned = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("whole", F.floor(ratio + TINY)).withColumn("chance", F.greatest(F.lit(0.0), ratio - F.col("whole")))
    )
    open_chance = F.col("chance") > TINY
    drawn = decide(planned.where(open_chance), seed)
    copies = F.col("whole") + F.col("chance").cast("long")
    return drawn.unionByName(planned.where(~open_chance)).select(
        F.col("row").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text_hash", "source", "size",
        "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once or repeated; all columns kept."""
    return take_rows(docs, mix_sources(docs), "source")
