"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits; a bit is 1 if it is set in more than half of the hashes of the
document's word shingles. Two fingerprints that differ in few bits link their documents.

Distinct fingerprints are gathered into tiles of equal population counts (ones in each of two, four or
eight equal sections). Fingerprints within ``radius`` bits of each other have counts that differ by no
more than ``radius`` in total, so only such pairs of tiles are compared; within a pair numpy compares
all with all by exclusive-or and bit count. No link is lost and no bucket is capped. Each pair of tiles returns
a spanning forest of its links, not the links, so a large group of near copies stays small.

The work grows with the square of the number of distinct fingerprints, divided by what the tile
filter saves: about 4 with two sections, 20 with four, 500 with eight. More sections mean more and smaller
tiles, so larger tables get more of them. Each pair of tiles is one row of work, spread over the cluster.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm import common
from ordersight.llm.common import ascii_words, take_rows
from ordersight.llm.graph import connected_components
from ordersight.session import stored

# Tasks get these functions by value: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(common)

SEED = 42
#: Fingerprints in a tile, about; 8 bytes each.
TILE = 16_384
#: Sections for tables of up to so many distinct fingerprints; eight beyond.
SECTIONS = {1 << 18: 2, 1 << 24: 4}
#: Comparisons done at once, small enough for a processor's cache.
BLOCK = 1 << 17


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of ``text``: A-Z lower-cased, shingles of ``shingle`` words with repeats. A shorter
    text is one shingle; a text without words has fingerprint 0."""
    words = ascii_words(text)
    if not words:
        return 0
    words = b" ".join(words).lower().split(b" ")
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (signed long) of every row."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("fingerprint"))


def make_tiles(fingerprints: DataFrame, sections: int) -> DataFrame:
    """Tiles of the distinct ``fingerprints``: ``ones`` (of each section, in a byte each), ``part``, ``members``."""
    width = 64 // sections

    def count(section: int) -> Column:
        bits = F.shiftrightunsigned("fingerprint", width * section).bitwiseAND(F.lit((1 << width) - 1))
        return F.shiftleft(F.bit_count(bits).cast("long"), 8 * section)

    counted = fingerprints.select("fingerprint", reduce(Column.__add__, map(count, range(sections))).alias("ones"))
    sizes = counted.groupBy("ones").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    return (
        counted.join(sizes, "ones")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("ones", "part").agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("tile", F.concat_ws("-", "ones", "part"))
    )


def count_steps(sections: int, radius: int) -> list[int]:
    """What leads from one tile's ``ones`` to those that differ by ``radius`` in total at most, one of each two directions."""
    steps = {0: 0}  # with the total difference that each stands for
    for section in range(sections):
        steps = {
            step + (change << 8 * section): used + abs(change)
            for step, used in steps.items() for change in range(used - radius, radius - used + 1)
        }
    return sorted(step for step in steps if step >= 0)


def tile_pairs(tiles: DataFrame, sections: int, radius: int) -> DataFrame:
    """The pairs (``tile``, ``other``) whose population counts differ by ``radius`` at most, each once."""
    steps = F.lit(count_steps(sections, radius)).cast("array<long>")
    near = tiles.select("tile", "part", "ones", F.explode(steps).alias("step")).select(
        "tile", "part", (F.col("ones") + F.col("step")).alias("ones"), (F.col("step") == 0).alias("same")
    )
    others = tiles.select("ones", F.col("tile").alias("other"), F.col("part").alias("other_part"))
    return near.join(others, "ones").where("not same or part <= other_part").select("tile", "other")


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same nodes as the edges ``a``-``b``, one at most for each node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while (differ := root[a] != root[b]).any():
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all pairs, one from each side, that differ in ``radius`` bits or fewer."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held, rows = 0, max(1, BLOCK // max(1, len(right)))
    # Of a negative number numpy counts the bits of the absolute value, so the bits are compared unsigned.
    right_bits = right.view(np.uint64)
    for start in range(0, len(left), rows):
        part = left[start : start + rows]
        i, j = np.nonzero(np.bitwise_count(part.view(np.uint64)[:, None] ^ right_bits[None, :]) <= radius)
        found.append((part[i], right[j]))
        held += len(i)
        if held > 8 * BLOCK:
            found = [spanning_forest(*map(np.concatenate, zip(*found)))]
            held = 0
    return spanning_forest(*map(np.concatenate, zip(*found))) if found else (left[:0], right[:0])


def find_links(fingerprints: DataFrame, radius: int, sections: int | None = None) -> DataFrame:
    """Edges (``a``, ``b``) that connect all ``fingerprints`` linked within ``radius`` bits.

    ``sections`` (2, 4 or 8; by default according to the number of fingerprints) changes the cost, never the links.
    """
    distinct = stored(fingerprints.select("fingerprint").distinct(), "simhash-distinct")
    if sections is None:
        number = distinct.count()
        sections = next((few for most, few in SECTIONS.items() if number <= most), 8)
    tiles = stored(make_tiles(distinct, sections), "simhash-tiles")
    work = (
        tile_pairs(tiles, sections, radius)
        .join(tiles.select("tile", "members"), "tile")
        .join(tiles.select(F.col("tile").alias("other"), F.col("members").alias("others")), "other")
        .select("members", "others")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = map(np.concatenate, zip(*(
                close_pairs(left, right, radius) for left, right in zip(batch["members"], batch["others"])
            )))
            yield pd.DataFrame({"a": a, "b": b})

    return work.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of ``radius`` bits or
    fewer, the document itself included. NULL and empty texts have fingerprint 0 and link like any other.
    Rows with a NULL id take part and get the component's smallest id that is not NULL. An empty table gives no rows.
    """
    prints = stored(add_fingerprints(docs, shingle), "simhash-fingerprints")
    groups = connected_components(find_links(prints, radius))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    known = stored(
        firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")),
        "simhash-groups",
    )
    lowest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    members = stored(known.join(lowest, "root").select("fingerprint", "component_id"), "simhash-members")
    return prints.join(members, "fingerprint").select(
        "doc_id", "text_hash", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row left of each component, that with the smallest ``doc_id``; all columns kept.

    A component whose rows all have a NULL id keeps one row for each distinct text.
    """
    found = near_duplicates(docs, shingle, radius)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_hash").distinct()
    return take_rows(docs, kept.withColumn("copies", F.lit(1)))
