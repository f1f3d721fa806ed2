"""Document fingerprints by winnowing.

Every gram of ``gram`` consecutive characters is hashed. Of each ``window`` consecutive hashes the smallest is
selected, of equal ones the rightmost, with its position. Two texts that share a passage of ``gram + window - 1``
characters or more are sure to share a selected hash; matches shorter than ``gram`` characters are never reported.
Characters serve texts of a few words and texts without spaces as well as long prose.

All work is done by built-in column functions on one row at a time; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A gram's key holds 32 bits of its hash above its place counted down from here, so that the least key is the
#: smallest hash and of equal ones the rightmost.
LAST = (1 << 31) - 1
#: Bytes of a character in UTF-32, where any character is found without reading those before it.
WIDTH = 4
#: Windows worked on at once, so that a very long text needs little memory beyond its own.
BLOCK = 1 << 14


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def window_minima(keys: Column, window: int) -> Column:
    """The least of every ``window`` consecutive ``keys``; of all, if there are fewer."""
    def fold(minima: Column, step: int) -> Column:
        return let(minima, lambda m: F.zip_with(m, F.slice(m, F.lit(1 + step), F.size(m)), lambda a, b: F.least(a, b)))

    def minima(keys: Column) -> Column:
        found, span = keys, 1
        while span < window:  # each pass nearly doubles the span that a minimum covers
            step = min(span, window - span)
            found, span = fold(found, step), span + step
        return F.slice(found, F.lit(1), F.greatest(F.size(keys) - (window - 1), F.lit(1)))

    return let(keys, minima)


def winnow(text: Column, gram: int = 8, window: int = 16) -> Column:
    """The selected hashes of ``text``: an array of structs ``hash`` and ``position`` (of the gram's first character).

    A text shorter than ``gram`` characters is one gram, one with fewer grams than ``window`` is one window. NULL
    counts as empty; an empty text has no hashes.
    """
    def key(data: Column, at: Column) -> Column:
        hashed = F.xxhash64(F.substring(data, at, F.lit(WIDTH * gram)))
        return F.shiftleft(hashed, 32).bitwiseOR(F.lit(LAST) - at)

    def select(data: Column) -> Column:
        last_gram = F.greatest(F.length(data) - (WIDTH * gram - 1), F.lit(1))
        last_window = F.greatest(last_gram - WIDTH * (window - 1), F.lit(1))

        def block(first: Column) -> Column:
            end = F.least(first + WIDTH * (BLOCK + window - 2), last_gram)
            keys = F.transform(F.sequence(first, end, F.lit(WIDTH)), lambda at: key(data, at))
            return F.array_distinct(window_minima(keys, window))

        blocks = F.transform(F.sequence(F.lit(1), last_window, F.lit(WIDTH * BLOCK)), block)
        return F.transform(F.array_distinct(F.flatten(blocks)), lambda k: F.struct(
            F.shiftright(k, 32).cast("int").alias("hash"),
            F.shiftright(F.lit(LAST - 1) - k.bitwiseAND(F.lit(LAST)), 2).cast("int").alias("position"),
        ))

    nothing = F.array().cast("array<struct<hash:int,position:int>>")
    data = F.encode(F.coalesce(text, F.lit("")), "UTF-32")
    return let(data, lambda d: F.when(F.length(d) == 0, nothing).otherwise(select(d)))


def winnow_edited(selected: Column, text: Column, same: Column, gram: int = 8, window: int = 16) -> Column:
    """``winnow(text)`` for a ``text`` whose first ``same`` characters are those of one with the hashes ``selected``.

    Only windows that reach the changed part are worked out, and the last one before it. What that one selects is also
    where the old hashes end, as later windows never select earlier grams.
    """
    start = F.greatest(same - (gram + window - 1), F.lit(0))

    def join(tail: Column) -> Column:
        moved = F.transform(tail, lambda x: F.struct(x["hash"].alias("hash"), (x["position"] + start).cast("int").alias("position")))
        return let(moved, lambda new: F.concat(
            F.filter(selected, lambda x: (start > 0) & (x["position"] < F.get(new, F.lit(0))["position"])), new))

    return let(winnow(F.substring(text, start + 1, F.length(text)), gram, window), join)


def as_text(selected: Column) -> Column:
    """``selected`` as text: hash (hex digits), colon and position of each, joined by commas."""
    def one(x: Column) -> Column:
        digits = F.lower(F.hex(x["hash"].cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))
        return F.concat(F.lpad(digits, 8, "0"), F.lit(":"), x["position"].cast("string"))

    return F.array_join(F.transform(selected, one), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes in ``a`` or ``b`` (arrays of hashes) that are in both; 1 if neither has any."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def fingerprint_documents(docs: DataFrame, gram: int = 8, window: int = 16) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``selected`` (see ``winnow``) of every row of ``docs`` (``doc_id``, ``text``).

    Equal texts have equal fingerprints. Repeated rows give equal rows; an empty table gives none.
    """
    return docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        winnow(F.col("text"), gram, window).alias("selected"),
    )
