"""Licence of every file, from its text or from the nearest directory above it.

Lines, paragraphs (a header's too, whatever its comment signs) and whole licence files are compared with licence templates by
the cosine of sparse TF-IDF vectors. A template that names a version only fits a text that names the same. What a text says it is
*not* under doesn't count. Inverse document frequencies come from the templates; a word in no template weighs as much as the rarest. A file
without a licence notice takes the licence of the nearest directory at or above its own that holds a licence file.

The templates are a short list, so their words and weights are broadcast. Only passages that have one of a
template's key words are compared: without any of those the cosine can't reach the threshold. They must also speak of a licence or
a permission, as all notices do.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import license_notices
from ordersight.session import stored

TEMPLATES = license_notices.all_notices()
#: What is no part of a word: words are letters and digits, with single dots, pluses and hyphens between them. It stands for one
#: character at a time, as Java's patterns run out of stack on long repeated groups.
GAP = r"[^a-z0-9.+-]|(?<![a-z0-9])[.+-]|[.+-](?![a-z0-9])"
#: Words that say nothing about a text; vectors leave them out.
STOP_WORDS = tuple("a an and any are as at by for from in is it of on or that the this to under use with without".split())
#: 2.0 is version 2.
ZERO = r"(?<=[0-9])\.0(?!\.?[0-9])"
#: A licence that is ruled out, up to the end of the clause.
DENIED = r"(?i)\b(?:not|never|no longer)\s+(?:[a-z]+\s+)?(?:[a-z]+\s+)?(?:under|covered\s+by|subject\s+to)\b[^.;,]*"
#: Between paragraphs lies a line with at most comment signs.
BLANK = r"\R[\s#*/;%-]*\R"
#: A notice names a licence, gives permission or gives up rights. Other passages are none, however alike their words.
NOTICE = r"(?i)licen[sc]|redistribut|hereby|public domain|cc0"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"


def template_weights(templates: Sequence[tuple[str, str]]) -> tuple[list[dict[str, float]], dict[str, float]]:
    """The unit vector of each template and the inverse document frequency of each word."""
    words = [[w for w in re.split(GAP, re.sub(ZERO, "", text.lower())) if w and w not in STOP_WORDS] for _, text in templates]
    frequency = {w: math.log((1 + len(words)) / (1 + sum(w in other for other in words))) + 1 for w in set(sum(words, []))}
    vectors = []
    for found in words:
        vector = {w: found.count(w) * frequency[w] for w in sorted(set(found))}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        vectors.append({w: x / norm for w, x in vector.items()})
    return vectors, frequency


def key_words(vectors: list[dict[str, float]], threshold: float) -> list[str]:
    """Words of which a passage must have one for a cosine of ``threshold`` with any template.

    Long words come first, as they are rare, and numbers last.
    """
    keys = set()
    for vector in vectors:
        rest = dict(vector)
        for word in sorted(vector, key=lambda w: (w[0].isdigit(), -len(w), w)):
            if math.sqrt(sum(x * x for x in rest.values())) < threshold:
                break
            keys.add(word)
            del rest[word]
    return sorted(keys)


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of ``rows``, which travel in the plan."""
    names = [column.split()[0] for column in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def stated_licenses(files: DataFrame, templates: Sequence[tuple[str, str]], threshold: float, notice: str) -> DataFrame:
    """``path``, ``license`` and ``likeness`` of the files whose text has a passage like a template."""
    spark = files.sparkSession
    vectors, frequency = template_weights(templates)
    weights = _rows(spark, [(n, w, x, int(w[0].isdigit())) for n, v in enumerate(vectors) for w, x in v.items()], "template int, word string, weight double, number int")
    names = _rows(spark, [(n, name, sum(w[0].isdigit() for w in vectors[n])) for n, (name, _) in enumerate(templates)], "template int, license string, numbers int")
    known = _rows(spark, sorted(frequency.items()), "word string, frequency double")
    keys = r"(?i)\b(" + "|".join(map(re.escape, key_words(vectors, threshold))) + r")\b"

    lines, paragraphs = F.split("text", r"\R"), F.split("text", BLANK)
    # The whole comes first, so that it is known by its place.
    whole = F.when(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE), F.col("text")).otherwise("")
    passages = (
        files.where(F.col("text").rlike(notice)).where(F.col("text").rlike(keys))
        .select("path", F.posexplode(F.array_union(F.array(whole), F.array_union(lines, paragraphs))).alias("at", "passage"))
        .where(F.col("passage").rlike(notice)).where(F.col("passage").rlike(keys))
        .select("path", "at", F.explode(F.split(F.regexp_replace(F.lower(F.regexp_replace("passage", DENIED, " ")), ZERO, ""), GAP)).alias("word"))
        .where(F.col("word") != "").where(~F.col("word").isin(*STOP_WORDS))
        .groupBy("path", "at", "word").agg(F.count(F.lit(1)).alias("times"))
        .join(F.broadcast(known), "word", "left")
        .withColumn("size", F.col("times") * F.coalesce("frequency", F.lit(max(frequency.values()))))
    )
    passages = stored(passages.select("path", "at", "word", "size"), "license-passages")
    norms = passages.groupBy("path", "at").agg(F.sqrt(F.sum(F.col("size") * F.col("size"))).alias("norm"))
    return (
        passages.join(F.broadcast(weights), "word")
        .groupBy("path", "at", "template").agg(F.sum(F.col("size") * F.col("weight")).alias("product"), F.sum("number").alias("found"))
        .join(norms, ["path", "at"]).withColumn("likeness", F.round(F.col("product") / F.col("norm"), 9))
        .where(F.col("likeness") >= threshold)
        .join(F.broadcast(names), "template").where("found = numbers")
        .groupBy("path").agg(F.max(F.struct((F.col("at") == 0).alias("whole"), "likeness", "license")).alias("best"))
        .select("path", "best.license", "best.likeness")
    )


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def find_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.7, notice: str = NOTICE
) -> DataFrame:
    """``path``, ``license``, ``likeness`` and ``inherited_from`` of every row of ``files`` (``path``, ``text``).

    Only passages in which the pattern ``notice`` is found count. ``likeness`` is the cosine of the best passage, or of the whole text of a licence file that is like a template; of equally good templates the last by name counts. A licence from the text wins over an inherited
    one. ``inherited_from`` is the directory whose licence file (LICENSE, COPYING or NOTICE with a notice in it) applies,
    empty for the root. All three are NULL if there is no licence. A NULL text has none; a NULL path inherits nothing
    and, as it names no file, states nothing. Rows repeated in path share what any of them states. An empty table gives no rows.
    """
    stated = stored(stated_licenses(files, templates, threshold, notice), "license-stated")
    holders = (
        stated.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE))
        .groupBy(_directory(F.col("path")).alias("above"))
        .agg(F.max(F.struct("likeness", "license"))["license"].alias("above_license"))
    )
    # Directories, not files, look for their nearest ancestor, so a directory of many files asks once.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        files.select(_directory(F.col("path")).alias("directory")).where("directory is not null").distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(holders, "above")
        .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "above_license")).alias("nearest"))
    )
    found = (
        files.select("path", _directory(F.col("path")).alias("directory")).join(stated, "path", "left")
        .join(stored(nearest, "license-directories"), "directory", "left")
    )
    own = F.col("license").isNotNull()
    return found.select(
        "path", F.coalesce("license", "nearest.above_license").alias("license"), "likeness",
        F.when(~own, F.col("nearest.above")).alias("inherited_from"),
    )
