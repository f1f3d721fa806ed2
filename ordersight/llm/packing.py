"""Packing tokenised documents into training sequences, best fit decreasing.

Documents become token ids with an end mark. One that is longer than a window is first cut into full
windows and a rest. The pieces of a block are then placed from the longest to the shortest, each into
the open window whose free room is the tightest fit. A segment tree indexed by free room finds that window in a
few steps. Blocks are formed inside a task, so token ids are never shuffled, and memory is bounded by
the block and the longest document.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as ``PATTERN`` knows it, more of it than text has.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: The token that ends every document.
END = np.array([1], "<u4").tobytes()
#: Tokens packed together, about.
BLOCK_TOKENS = 8_000_000


def encoding(ranks: str, added: dict[str, int]) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file's text (a token in base64 and its id on every line) and the ``added`` tokens."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=added
    )


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The token ids of ``text``; added tokens count wherever it holds them.

    ``PATTERN`` matches a run of white space up to its last character if text follows, and notes a place to go back to at every
    step. A very long run would exhaust those, so it is cut out and merged as the one piece it is.
    """
    found, text = [], text or ""
    while long := LONG_GAP.search(text):
        last = long.end() - (long.end() < len(text))
        found += [encoding.encode_to_numpy(text[: long.start()], allowed_special="all"), encoding._encode_single_piece(text[long.start() : last])]
        text = text[last:]
    return np.concatenate([*found, encoding.encode_to_numpy(text, allowed_special="all")]).astype("<u4")


class OpenWindows:
    """Windows with free room, in a segment tree whose leaves are the amounts of free room."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]
        self.filled = [False] * (2 * self.leaves)

    def add(self, window: int, free: int) -> None:
        self.windows[free].append(window)
        at = self.leaves + free
        while at and not self.filled[at]:
            self.filled[at] = True
            at //= 2

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Takes out a window with the least free room that is ``need`` or more: its number and room."""
        at = self.leaves + need
        while not self.filled[at]:
            while at & 1:  # a right child: nothing larger below this parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.filled[2 * at])
        free = at - self.leaves
        window = self.windows[free].pop()
        if not self.windows[free]:
            self.filled[at] = False
            while at > 1 and not (self.filled[at] or self.filled[at ^ 1]):
                at //= 2
                self.filled[at] = False
        return window, free


def best_fit(lengths: list[int], room: int) -> tuple[list[int], list[int], int]:
    """A window and an offset in it for each of ``lengths`` (each ``room`` at most), and the number of windows."""
    opened, count = OpenWindows(room), 0
    window, offset = [0] * len(lengths), [0] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = opened.tightest(lengths[k])
        if found is None:
            found, count = (count, room), count + 1
        window[k], free = found
        offset[k] = room - free
        if free > lengths[k]:
            opened.add(window[k], free - lengths[k])
    return window, offset, count


def pack(docs: DataFrame, ranks: str, added: dict[str, int], room: int = 2048) -> DataFrame:
    """The tokens of ``docs`` (``doc_id``, ``text``) in sequences of at most ``room`` tokens, one row per piece.

    ``ranks`` is the text of a rank file (see ``encoding``). ``added`` has the ids of strings that are one token wherever
    a text holds them, such as ``<|endoftext|>``. Returns ``doc_id``, ``start`` (tokens of
    the document before the piece), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0). Every document ends with token 1; a NULL or empty text is that token
    alone. Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = docs.schema["doc_id"].dataType

    def place(pieces: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        rows = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
        window, offset, count = best_fit(rows["length"].tolist(), room)
        return rows.assign(sequence_id=np.array(window, np.int64) + first, offset=offset), first + count

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoding(shared.value, added)
        following = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(tokens, text).tobytes() + END
                total = len(ids) // 4
                pieces += [
                    (doc_id, at, min(room, total - at), ids[4 * at : 4 * (at + room)], total)
                    for at in range(0, total, room)
                ]
                held += total
                if held >= BLOCK_TOKENS:
                    rows, following = place(pieces, following)
                    yield rows
                    pieces, held = [], 0
        if pieces:
            yield place(pieces, following)[0]

    schema = T.StructType([
        T.StructField("doc_id", T.StringType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    packed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(pack_partition, schema)
    return packed.withColumn("doc_id", F.col("doc_id").cast(key))
