"""Secret scan: strings that may be credentials, sifted by a random forest.

A candidate is a run of 16 or more letters, digits and ``+/_=-`` in a text, or any value of 4 or more characters that is given under a
credential's name, as in ``password: hunter2``. One word can hold many, as compact JSON does. Most are no secrets: checksums, numbers, ordinary words. The forest tells them apart by the candidate's length, how often it changes between
letters, capitals and digits, how much of it dictionary words cover, the prefix by which some services mark their keys, the path of the
file, the neighbouring words and the names just before it. It learns from labelled findings. The dictionary is
the corpus's own most frequent words, counted over all texts.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import SPACE
from ordersight.session import new_run_dir, stored

LONG = r"[A-Za-z0-9+/_=-]{16,}"
#: A credential's name with what stands between it and the value: a sign, "is", or only a space if the value has a digit.
NAMED = (
    r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|(?<![a-z])key|api_?key|bearer|authorization)"
    r"(?:[\"'\]]{0,2}\s{0,3}(?:=>|[:=>])\s{0,3}|\sis\s|\s(?=\S{0,20}[0-9]))[\"']?"
)
#: Put into the text before each value that has such a name.
MARK = "\u0001"
CANDIDATE = rf"(?<={MARK})[^\s\"'<>,;&]{{3,}}[^\s\"'<>,;&.)\]}}]|{LONG}"
#: How keys of well-known services begin.
ISSUED = r"^(AKIA|ASIA|AIza|eyJ|gh[opsur]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abprs]-)"
#: Characters before a candidate in which names are looked for. Longer neighbouring words stand as hashes.
REACH = 40
NUMBERS = ["length", "digits", "changes", "covered"]


def find_candidates(files: DataFrame) -> DataFrame:
    """``path``, ``place`` (number of the word), ``part`` (number in the word), ``candidate`` and ``context`` of all candidates.

    ``files`` has ``path`` and ``text``. ``context`` has marked neighbours, names and path parts. A NULL text has no candidates.
    Repeated rows give repeated findings.
    """
    words = F.split(F.regexp_replace("text", NAMED, f"$0{MARK}"), f"[{SPACE}]+")

    def short(word: Column) -> Column:
        word = F.lower(F.translate(word, MARK, ""))
        return F.when(F.length(word) <= REACH, word).otherwise(F.hex(F.xxhash64(word)))

    def near(i: Column) -> Column:
        sides = [(F.get(F.col("words"), i + step), f"{step}:") for step in (-3, -2, -1, 1)]
        return F.array_compact(F.array(*(F.concat(F.lit(mark), short(word)) for word, mark in sides)))

    def said(i: Column) -> Column:
        return F.concat_ws(" ", *(F.right(F.get(F.col("words"), i + step), F.lit(REACH)) for step in (-2, -1)))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get(F.col("words"), i).rlike(CANDIDATE))
    parts = F.transform(F.split(F.coalesce("path", F.lit("")), "/"), lambda part: F.concat(F.lit("path:"), part))
    # Beside each candidate stand the text between it and the one before, and that one; the last gap has no candidate.
    found = F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))
    pieces = F.arrays_zip(
        found.alias("candidate"), F.split("word", CANDIDATE).alias("gap"), F.concat(F.array("said"), found).alias("before")
    )
    before = F.right(F.concat_ws(" ", "piece.before", "piece.gap", F.regexp_extract("piece.candidate", "^([A-Za-z_-]+)=", 1)), F.lit(REACH))
    names = F.transform(F.regexp_extract_all(F.lower(before), F.lit("[a-z]+"), F.lit(0)), lambda name: F.concat(F.lit("name:"), name))
    issued = F.array(F.concat(F.lit("issued:"), F.regexp_extract("piece.candidate", ISSUED, 1)))
    return (
        files.where(F.col("text").rlike(f"{LONG}|{NAMED}")).select("path", words.alias("words"))
        .select("path", F.explode(F.transform(places, lambda i: F.struct(
            i.alias("place"), F.get(F.col("words"), i).alias("word"), near(i).alias("near"), said(i).alias("said"),
        ))).alias("found"))
        .select("path", "found.*")
        .select("path", "place", "near", F.posexplode(pieces).alias("part", "piece")).where("piece.candidate is not null")
        .select("path", "place", "part", "piece.candidate", F.concat("near", names, issued, parts).alias("context"))
    )


def frequent_words(files: DataFrame, count: int = 300) -> list[str]:
    """The ``count`` most frequent words of three letters or more in all texts."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\b\p{L}{3,}\b"), F.lit(0))
    found = files.select(F.explode(words).alias("word")).groupBy("word").count()
    return [row.word for row in found.orderBy(F.desc("count"), "word").limit(count).collect()]


def add_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the numbers in ``NUMBERS``."""
    length = F.length("candidate")
    known = "|".join(re.escape(w) for w in sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
    return findings.withColumns({
        "length": length.cast("double"),
        "digits": F.regexp_count("candidate", F.lit("[0-9]")) / length,
        "changes": F.regexp_count("candidate", F.lit(changes)) / length,
        "covered": 1 - F.length(F.regexp_replace(F.lower("candidate"), known, "")) / length,
    })


def train(labelled: DataFrame, dictionary: list[str], rows: int = 20_000, seed: int = 7) -> PipelineModel | None:
    """A forest fitted on at most ``rows`` findings of ``labelled`` (as from ``find_candidates``, with a boolean ``secret``).

    The sample follows a hash of the findings. Findings with a NULL label are passed over. Without findings of both
    labels there is nothing to learn and no forest.
    """
    sample = labelled.where("secret is not null").orderBy(F.xxhash64("path", "place", "part", "candidate", "context")).limit(rows)
    sample = stored(add_features(sample, dictionary).withColumn("label", F.col("secret").cast("double")), "secrets-labelled")
    if sample.select("label").distinct().count() < 2:
        return None
    model = Pipeline(stages=[
        HashingTF(inputCol="context", outputCol="hashed", numFeatures=1024, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "hashed"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="0.3", seed=seed),
    ]).fit(sample)
    # A fitted forest holds on to its session, which can't be sent to executors once it has observed a query. One read from disk doesn't.
    path = f"{new_run_dir(labelled.sparkSession, 'secrets-model')}/model"
    model.write().save(path)
    return PipelineModel.load(path)


def judge(findings: DataFrame, model: PipelineModel | None, dictionary: list[str], least: float = 0.5) -> DataFrame:
    """``path``, ``place``, ``part``, ``candidate``, ``chance`` and ``secret`` of all ``findings``; none gives no rows.

    Without a ``model`` nothing is known of them: ``chance`` and ``secret`` are NULL.
    """
    if model is None:
        unknown = F.lit(None).cast("double").alias("chance"), F.lit(None).cast("boolean").alias("secret")
        return findings.select("path", "place", "part", "candidate", *unknown)
    scored = model.transform(add_features(findings, dictionary))
    chance = vector_to_array("probability")[1]
    return scored.select("path", "place", "part", "candidate", chance.alias("chance"), (chance >= least).alias("secret"))
