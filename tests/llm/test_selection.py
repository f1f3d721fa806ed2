"""Importance resampling, decontamination and hard negatives against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.llm import decontamination, hard_negatives, importance

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
UPPER = {b: a for a, b in LOWER.items()}
PICK = np.random.default_rng(5)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def prose(count: int) -> str:
    return " ".join(PICK.choice(["Alpha", "beta,", "gamma-", "délta", "É", "é", "x1", "(y)"], count))


PASSAGE = prose(30) + " end"
ITEMS = [(1, PASSAGE), (2, f"{PASSAGE} more"), (30, "Rare Term"), (4, None), (5, " - "), (None, "lonely"), (1, PASSAGE)]
# The column names clash with those that the operators use themselves.
SCHEMA = "doc_id long, text string, id string, start int, weight string"
DOCS = [(n, text, "x", 1, None) for n, text in enumerate([
    prose(200), f"Intro. {PASSAGE.translate(UPPER)} outro", f"{PASSAGE} {PASSAGE}", "a rare--term; and RARE, term!", "", None, "lonely", prose(5000), "x" * 50_000,
    *(prose(n) for n in range(15, 40)), "same words " * 12, "same words " * 12,
])] + [(0, "twice", "y", 2, "w"), (0, "twice", "y", 2, "w"), (None, prose(40), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def buckets(text: str | None) -> list[int]:
    found = words(text)
    return [crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def test_resampling(docs, items):
    s, t = (Counter(b for row in rows for b in buckets(row[1])) for rows in (DOCS, ITEMS))
    whole = lambda counts: sum(counts.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * whole(s) / ((s[b] + 1) * whole(t)))) for b in s}
    expected = []
    for doc_id, text, *_ in DOCS:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        expected.append((doc_id, len(words(text)), len(found), weight, score))
    got = importance.resample(docs, items).drop("text_hash").collect()
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r)[:5] for r in got) == order(expected)
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = sorted((r.rank, r.doc_id) for r in got if r.rank)
    assert drawn == [(n, r[0]) for n, r in enumerate(able[: len(able) // 4], 1)] and len(drawn) > 5
    sample = importance.take_sample(docs, items)
    assert sample.columns == docs.columns and sorted(str(r.doc_id) for r in sample.collect()) == sorted(str(i) for _, i in drawn)
    assert importance.resample(docs.where("false"), items).count() == 0
    assert importance.resample(docs, items.where("false")).count() == len(DOCS)


def test_bit_planes_add_up_exactly():
    counts = PICK.integers(0, 3, (5, importance.BUCKETS)) ** 9
    gains = PICK.integers(-9000, 9000, importance.BUCKETS)
    assert importance.gain_sums(counts, gains).tolist() == (counts @ gains).tolist()
    assert importance.gain_sums(0 * counts, gains).tolist() == [0] * 5


@pytest.mark.parametrize("set_size", [7, 500_000])  # many broadcasts; one
def test_decontamination(docs, items, set_size, monkeypatch):
    monkeypatch.setattr(decontamination, "SET_SIZE", set_size)
    windows: dict[tuple, set] = {}
    for item_id, text in ITEMS:
        found = words(text)
        size = min(10, len(found))
        for at in range(len(found) - size + 1) if found else ():
            windows.setdefault(tuple(found[at : at + size]), set()).add(item_id)
    expected = []
    for doc_id, text, *_ in DOCS:
        found, hit, named = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if (of := windows.get(tuple(found[at : at + size]))) is not None:
                    hit.update(range(at, at + size))
                    named |= {str(i) for i in of if i is not None}
        expected.append((doc_id, len(found), len(hit), sorted(named), bool(hit)))
    got = decontamination.find_contamination(docs, items)
    assert sorted((tuple(r) for r in got.drop("text_hash").collect()), key=str) == sorted(expected, key=str)
    assert sum(r[4] for r in expected) >= 4
    assert decontamination.find_contamination(docs.where("false"), items).count() == 0
    assert decontamination.find_contamination(docs, items.where("false")).where("contaminated").count() == 0


def test_cut_out_passages_are_gone(docs, items):
    cut = decontamination.remove_spans(docs, items)
    assert cut.columns == docs.columns and cut.count() == len(DOCS)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1] == "Intro outro" and texts[2] == "" and texts[3] == "a; and!" and texts[4] == "" and texts[5] is None
    assert texts[0] in (DOCS[0][1], "twice") and texts[8] == "x" * 50_000
    assert decontamination.find_contamination(cut, items).where("n_hit > 0").count() == 0


def brute_negatives(rows: list[tuple]) -> list[tuple]:
    usable = [(i, lab, np.floor(256 * np.array(v, float)).astype(int)) for i, lab, v in dict.fromkeys(
        (i, lab, tuple(v)) for i, lab, v in rows if None not in (i, lab, v) and all(x is not None and math.isfinite(x) for x in v))]
    out = []
    for anchor, label, a in usable:
        if anchor % 5:
            continue
        others = sorted((-int(a @ v), i, lab) for i, lab, v in usable if i != anchor)
        for score, positive, _ in [o for o in others if o[2] == label][:5]:
            hard = [o for o in others if o[2] != label and -50 * score <= -100 * o[0] <= -95 * score][:3]
            out += [(anchor, positive, n, o[1], -score, -o[0]) for n, o in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [3, 8192])  # several blocks of anchors; one
def test_hard_negatives(spark, at_once, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", at_once)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 8))
    rows = [(n, n % 4, (centres[n % 6] + 0.4 * pick.normal(size=8)).tolist()) for n in range(160)]
    rows += [(200 + n, n % 2, rows[0][2]) for n in range(40)]  # many equal vectors: ties go by id
    rows += [rows[0], rows[7], (301, None, rows[1][2]), (302, 1, None), (None, 1, rows[1][2]), (303, 1, [float("nan")] * 8), (305, 1, [float("inf")] * 8),
             (310, 2, [None] + [1.0] * 7), (315, 2, [0.0] * 8), (320, 1, [3e4] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x")).repartition(5)
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 5 == 0)
    expected = brute_negatives(rows)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 100
    assert hard_negatives.mine_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine_negatives(table, F.lit(False)).count() == 0


def test_tiles_that_cannot_matter_are_skipped():
    """Bounds hold for every row, and exclude tiles on the far side."""
    pick = np.random.default_rng(1)
    numbers = np.floor(256 * np.concatenate([pick.normal(size=(50, 6)) * 0.1 + sign for sign in (1, -1)]))
    references = np.eye(6)
    make = lambda n: hard_negatives.Rows(np.arange(len(n)), np.zeros(len(n)), n, np.linalg.norm(n, axis=1), hard_negatives.angles(n, references))
    near, far = make(numbers[:50]), make(numbers[50:])
    for tile in (near, far):
        low, high = near.bounds(tile)
        products = near.products(tile)
        assert (low[:, None] <= products).all() and (products <= high[:, None]).all()
    assert near.bounds(far)[1].max() < near.products(near).min()
