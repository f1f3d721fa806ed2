"""The corpus operators against brute-force versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from ordersight.llm import (
    common, exact_dedup, graph, jobs, licenses, mixing, packing, page_text, quality, secrets, simhash, substring_dedup, winnowing,
)

SCHEMA = "doc_id long, text string, source string, _id string, kept int"
#: Words to build texts from.
WORDS = [f"w{n}" for n in range(400)]


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


PASSAGE = prose(99, 70)
# Made-up documents: copies that differ in white space, near copies, a shared passage, empty and NULL values, a repeated row, a long text.
ROWS = [
    (1, prose(1, 120), "a", "x", 1), (2, prose(1, 120).replace(" ", "  "), "a", "x", 1), (3, prose(1, 120), "b", None, None),
    (4, prose(2, 300), "b", "x", 1), (5, prose(2, 300) + " end", None, "x", 1), (6, f"{prose(3, 40)} {PASSAGE} {prose(4, 40)}", "a", "x", 1),
    (7, f"{prose(5, 10)}\n{PASSAGE}\t{prose(6, 90)}", "b", "x", 1), (8, "", "a", "x", 1), (9, None, None, "x", 1), (10, " \n ", "a", "x", 1),
    (None, prose(7, 60), "a", "x", 1), (11, "one", "b", "x", 1), (12, prose(8, 20_000), "a", "x", 1),
    (13, "né à la mode", "b", "x", 1), (13, "né à la mode", "b", "x", 1), (14, "so " * 400, "b", "x", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        return file.read()


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_dedup(docs, nothing):
    found = exact_dedup.find_copies(docs, fan_in=2).collect()
    assert len(found) == len(ROWS)
    texts = {i: t or "" for i, t, *_ in ROWS}
    for row in found:
        group = [(i, t or "") for i, t, *_ in ROWS if plain(t) == plain(texts[row.doc_id])]
        best = min(group, key=lambda x: (-len(x[1]), x[0] is None, x[0]))[0]
        assert (row.keep_id, row.group_size) == (best, len(group))
        assert row.text_sha256 == hashlib.sha256(plain(texts[row.doc_id]).encode()).hexdigest()
    assert sum(row.kept for row in found) == len({plain(t) for _, t, *_ in ROWS})
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len({plain(t) for _, t, *_ in ROWS})
    assert exact_dedup.find_copies(nothing).count() == exact_dedup.drop_copies(nothing).count() == 0


def test_connected_components(spark):
    edges = [(n, n + 1) for n in range(0, 40)] + [(60, 50), (50, 60), (50, 70), (80, 80)] + [(100, n) for n in range(101, 160)]
    found = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{n: 0 for n in range(41)}, 50: 50, 60: 50, 70: 50, **{n: 100 for n in range(100, 160)}}


def slow_simhash(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


def test_simhash_near_duplicates(docs, nothing):
    found = simhash.near_duplicates(docs).collect()
    prints = {i: slow_simhash(t) for i, t, *_ in ROWS}
    near = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3} for i in prints}
    for row in found:
        reached = {row.doc_id}
        while (more := set().union(*(near[i] for i in reached))) != reached:
            reached = more
        assert int(row.fingerprint, 16) == prints[row.doc_id]
        assert row.component_id == min((i for i in reached if i is not None), default=None)
    assert len(found) == len(ROWS)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len({(row.component_id, row.component_id is None) for row in found})
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("sections", [2, 4, 8])
def test_links_for_any_number_of_sections(spark, sections, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)  # tiles of the same counts in several parts
    draw = np.random.default_rng(8)
    base = [int(x) for x in draw.integers(0, 1 << 63, 40)]
    flips = [sum(1 << int(b) for b in draw.choice(64, n, replace=False)) for n in (1, 2, 3, 4, 5)]
    prints = sorted({x ^ f for x in base for f in (0, *flips)} | {0, 1, 3, 7, 15, (1 << 64) - 1, (1 << 64) - 8} | {1 << b for b in range(60, 64)})
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    links = simhash.find_links(spark.createDataFrame(signed, "fingerprint long"), 3, sections)
    found = graph.connected_components(links).toPandas().set_index("node")["root"].to_dict()
    group = {x: x for x in prints}
    for x in prints:
        for y in prints:
            if (x ^ y).bit_count() <= 3 and group[x] != group[y]:
                old = group[y]
                group = {z: group[x] if g == old else g for z, g in group.items()}
    expected, seen = {}, {}
    for x, (s,) in zip(prints, signed):
        expected.setdefault(group[x], set()).add(s)
        seen.setdefault(found.get(s, s), set()).add(s)
    assert sorted(map(sorted, seen.values())) == sorted(map(sorted, expected.values())) and len(seen) < len(prints)


def test_taken_rows_keep_their_own_columns(spark):
    rows = [(1, "a b", "x", 1), (1, "a b", "y", 2), (None, "c", None, 3), (None, "c", None, 3), (2, None, "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies int")
    decisions = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", F.expr("case source when 'x' then 2 when 'y' then 0 else 1 end").alias("copies"))
    taken = common.take_rows(docs, decisions, "source")
    assert taken.columns == docs.columns
    assert sorted(map(str, map(tuple, taken.collect()))) == sorted(map(str, [rows[0]] * 2 + rows[2:4] + [rows[4]] * 2))


def test_close_pairs_keeps_all_links():
    draw = np.random.default_rng(5)
    base = draw.integers(-(1 << 62), 1 << 62, 30)
    all_ = np.concatenate([base ^ (np.int64(1) << draw.integers(0, 60, 30)) for _ in range(12)])
    a, b = simhash.close_pairs(all_, all_, 3)
    assert len(a) < len(all_)
    near = np.bitwise_count(all_[:, None] ^ all_[None, :]) <= 3
    label, again = {x: x for x in all_.tolist()}, True
    while again:
        again = False
        for x, y in zip(a.tolist(), b.tolist()):
            low = min(label[x], label[y])
            again |= label[x] != low or label[y] != low
            label[x] = label[y] = low
    assert all(label[all_[i]] == label[all_[j]] for i, j in zip(*np.nonzero(near)))


def test_close_pairs_counts_the_highest_bit():
    flips = [(63,), (63, 5), (63, 0), (63, 62, 1), (63, 40, 20), (63, 9, 8, 7), (5, 6, 7), (63, 62, 61, 60)]
    for base in (0, 0x0123456789ABCDEF, 0xFEDCBA9876543210, (1 << 64) - 1):
        for other in (base ^ sum(1 << bit for bit in bits) for bits in flips):
            left, right = (np.array([x], np.uint64).view(np.int64) for x in (base, other))
            assert len(simhash.close_pairs(left, right, 3)[0]) == ((base ^ other).bit_count() <= 3)


@pytest.mark.parametrize("strings", [0, 2000])  # all buckets spread over tasks; all sorted in one
def test_substring_dedup(docs, nothing, strings, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_STRINGS", strings)
    window, first = 50, {}
    texts = sorted(((i, (t or "").encode().split()) for i, t, *_ in ROWS), key=lambda x: (x[0] is None, x[0]))
    for i, words in texts:
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), i)
    expected = {}
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] != i:
                gone.update(range(at, at + window))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    found = substring_dedup.remove_repeats(docs, window).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 300
    assert substring_dedup.remove_repeats(nothing, window).count() == 0


def test_no_task_sorts_many_windows_of_a_repeated_line(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", 1000, raising=False)
    sort, largest = substring_dedup.sort_buckets, []

    def watched(strings, window):
        sizes = {}
        for row in strings.collect():
            sizes[row.minimiser] = sizes.get(row.minimiser, 0) + len(substring_dedup.windows_of(row.packed, window))
        largest.append(max(sizes.values(), default=0))
        return sort(strings, window)

    monkeypatch.setattr(substring_dedup, "sort_buckets", watched)
    rows = [(n, "the same line " * (400 - n)) for n in range(6)] + [(n, prose(n, 60)) for n in (10, 10, 11)] + [(12, prose(10, 60))]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_words - r.n_removed for r in found} == {0: 1200, **dict.fromkeys(range(1, 6), 0), 10: 60, 11: 60, 12: 0}
    assert 0 < largest[0] <= 1000


def test_packing_is_a_round_trip(docs, nothing, ranks):
    pieces = packing.pack(docs, ranks, jobs.added_tokens(), room=256).orderBy("doc_id", "start").collect()
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text, *_ in ROWS:
        own = [p for p in pieces if p.doc_id == i]
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        copies = sum(row[0] == i for row in ROWS)
        assert b"".join(p.ids for p in own[::copies]) == np.array(ids, "<u4").tobytes()
        assert all(p.doc_tokens == len(ids) and p.length == len(p.ids) // 4 for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 256
    assert packing.pack(nothing, ranks, jobs.added_tokens()).count() == 0


def test_added_tokens_inside_texts(spark, ranks):
    mark = "<|endoftext|>"
    texts = [mark, f"one{mark}two", f"one  {mark}  two\n{mark}{mark} ", f"it's {mark[:-1]} {mark.upper()} 'll{mark}'ll"]
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in packing.pack(docs, ranks, jobs.added_tokens()).collect()}
    assert found == {n: encoder.encode(t, add_special_tokens=False).ids + [1] for n, t in enumerate(texts)}
    assert found[0] == [50256, 1]


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(3).integers(1, 101, 400).tolist()
    window, _, count = packing.best_fit(lengths, 100)
    free, expected = [], {}
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fits = [w for w, room in enumerate(free) if room >= lengths[k]]
        best = min(fits, key=lambda w: free[w], default=None)
        if best is None:
            free.append(100)
            best = len(free) - 1
        free[best] -= lengths[k]
        expected.setdefault(best, []).append(lengths[k])
    assert count == len(free)
    assert sorted(sum(n for n, w in zip(lengths, window) if w == k) for k in range(count)) == sorted(100 - f for f in free)


def test_mixing(docs, nothing, spark):
    many = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 97 + 1).cast("int")).alias("text"),
    )
    found = mixing.mix_sources(many, (5, 2, 1)).toPandas()
    assert found.taken.le(2 * found["size"]).all() and len(found) == 9000
    sources = found.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (sources.taken - sources.target).abs().max() <= 2
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    again = mixing.mix_sources(many.repartition(7), (5, 2, 1)).toPandas()
    assert found.set_index("doc_id").taken.sort_index().equals(again.set_index("doc_id").taken.sort_index())
    odd = mixing.mix_sources(docs)
    assert odd.count() == len(ROWS)
    assert mixing.take_mix(docs).count() == odd.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(nothing).count() == 0


def test_flight_keeps_both_totals():
    draw = np.random.default_rng(1)
    chance, size = draw.random(500), draw.integers(1, 900, 500).astype(float)
    moved = mixing.flight(chance, size, draw.random(1010))
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(chance.sum()) and moved @ size == pytest.approx(chance @ size)


def test_quality_model_on_held_out_texts(spark, data_root, docs, nothing):
    texts, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    grades = labels.select("doc_id", (F.col("quality") + F.col("quality") * (1 - F.col("toxic"))).alias("grade"))
    held_out = F.col("doc_id") % 3 == 0
    model = quality.train(texts, grades.where(~held_out), top=2)
    assert (np.diff(model.thresholds) > 0).all()
    found = quality.grade_documents(texts, model, grade=2).join(grades.where(held_out), "doc_id").toPandas()
    assert found[found.grade == 2].kept.mean() > 0.97 and found[found.grade == 0].kept.mean() < 0.1
    assert quality.grade_documents(docs, model, 2).count() == len(ROWS)
    assert quality.keep_good(docs, model, 2).columns == docs.columns
    assert quality.keep_good(nothing, model, 2).count() == 0
    unrated = quality.train(texts, grades.where("false"), top=2)
    assert quality.keep_good(docs, unrated, 2).count() == len(ROWS)


def slow_winnow(text, gram=8, window=16):
    text = text or ""
    hashes = [xxhash.xxh64_intdigest(text[i : i + gram].encode("utf-32-be"), 42) for i in range(max(1, len(text) - gram + 1)) if text]
    signed = [(h & 0xFFFFFFFF) - ((h & 0x80000000) << 1) for h in hashes]
    windows = [range(i, min(i + window, len(signed))) for i in range(max(1, len(signed) - window + 1)) if signed]
    return [(signed[p], p) for p in sorted({min(w, key=lambda k: (signed[k], -k)) for w in windows})]


def test_winnowing(docs, nothing):
    assert [
        [(s.hash, s.position) for s in r.selected]
        for r in winnowing.fingerprint_documents(docs.coalesce(1).orderBy("doc_id", "text")).collect()
    ] == [slow_winnow(t) for _, t, *_ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0], r[1]))]
    assert winnowing.fingerprint_documents(nothing).count() == 0


def test_edited_texts_are_winnowed_from_the_change_on(spark):
    old = prose(11, 40)
    rows = [(t, t[:n] + end, n) for t in (old, "so " * 30, "ab", "") for n in (0, 2, 22, 23, 24, 60, len(t)) if n <= len(t) for end in ("", "so so new " * 4)]
    edited = winnowing.winnow_edited(winnowing.winnow(F.col("a")), F.col("b"), F.col("same"))
    for row in spark.createDataFrame(rows, "a string, b string, same int").select("b", edited.alias("found")).collect():
        assert [tuple(s) for s in row.found] == slow_winnow(row.b)


def test_winnowing_grades_texts_of_few_words_and_without_spaces(spark):
    pairs = [
        ("the quick brown fox jumps over lazy dogs", "the quick brown fox jumps over cats at noon"),
        ("今天天气很好我们一起去公园散步然后回家吃饭看书睡觉明天再去爬山", "今天天气很好我们一起去公园散步然后回家吃饭看书睡觉因为外面下雨了"),
        ("for(i=0;i<n;i++){total+=price[i]*count[i]}", "for(i=0;i<n;i++){total+=price[i];seen.add(i)}"),
    ]
    a, b = (winnowing.winnow(F.col(side))["hash"] for side in "ab")
    found = spark.createDataFrame(pairs, "a string, b string").select(winnowing.likeness(a, b).alias("near")).collect()
    assert all(0 < r.near < 1 for r in found)


def test_page_text(spark):
    # Made-up pages of one site: the same unmarked box on each, and an article that quotes the same sentence.
    page = "<html><body><div><p>Shop now &amp; save</p></div><div id=b{n}><h2>Title {n}</h2><p>Own <b>t</b>ext {n}<br>more<p>last {n}</div>"
    rows = [(n, f"https://site.example/{n}", page.format(n=n)) for n in range(8)]
    article = "<nav>menu</nav><article><h1>Head</h1><p>Quote  me\n&eacute;</p><section class='comments'>first!</section></article><footer>f</footer>"
    rows += [(n, f"https://other.example/{n}", article) for n in range(10, 18)]
    rows += [(20, None, None), (21, "", ""), (22, "x", "<p>a<script>var t = '</p>'</script><style>p{}</style>b"), (22, "x", "<p>a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.page_id, r.text) for r in page_text.extract_text(pages).collect()}
    assert found == {
        *((n, f"Title {n} Own text {n} more last {n}") for n in range(8)), *((n, "Head Quote me é") for n in range(10, 18)),
        (20, ""), (21, ""), (22, "a b"), (22, "a"),
    }
    assert page_text.extract_text(pages.where("false")).count() == 0


def test_copies_of_an_article_keep_their_text(spark):
    # Made-up pages: one article under eight addresses, with and without a marked article, among others with the same box.
    page = "<html><body><div>Shop now</div>{}</body></html>"
    bodies = {"a": "<article><div><p>Long read</p></div></article>", "b": "<div><p>Long read</p></div>"}
    rows = [(f"{site}{n}", f"https://{site}.example/1?view={n}", page.format(body)) for site, body in bodies.items() for n in range(8)]
    rows += [(f"{site}x{n}", f"https://{site}.example/x{n}", page.format(f"<div><p>Other {n}</p></div>")) for site in bodies for n in range(8)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert found == {r[0]: f"Other {r[0][2:]}" if "x" in r[0] else "Long read" for r in rows}


def test_titles_are_not_layout_names():
    html = (
        '<article><h2 id="related-work">Related work</h2><p class="notice">one</p><section id="social-history"><h2>2. Social <i>history</i></h2>two'
        '</section><div id="comments"><h2>3 Comments</h2>first!</div><div class="share">tell</div><section id="advertising"><h3>Advertising</h3>three</section></article>'
    )
    assert page_text.assemble(*page_text.Page(html).pieces(), set()) == "Related work one 2. Social history two Advertising three"


def test_licenses(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Copyright someone\nReleased under the MIT License.\n"), ("a/b/x.py", "no notice"), ("a/b/LICENSE.txt", "nothing here"),
        ("a/c/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("a/c/COPYING", "This work is licensed under the\nGNU General Public License, version 3."),
        ("a/c/d/z", None), ("top", "text"), (None, "Released under the MIT License."), ("ab/x", ""),
    ], "path string, text string")
    found = {r.path: (r.license, r.inherited_from) for r in licenses.find_licenses(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/LICENSE.txt": ("MIT", "a"), "a/c/y.py": ("Apache-2.0", None),
        "a/c/COPYING": ("GPL-3.0", None), "a/c/d/z": ("GPL-3.0", "a/c"), "top": (None, None), None: (None, None), "ab/x": (None, None),
    }
    assert licenses.find_licenses(files.where("false")).count() == 0


def test_secrets_on_held_out_findings(spark):
    # Made-up credentials and checksums: hex digests in assignments and after "commit".
    hexes = [hashlib.sha1(str(n).encode()).hexdigest() for n in range(400)]
    texts = [(f"src/f{n}", f'some words token = "{h}" more words' if n % 2 else f"some words at commit {h} more words") for n, h in enumerate(hexes)]
    files = spark.createDataFrame([*texts, ("e", None), ("f", "")], "path string, text string")
    findings = secrets.find_candidates(files).withColumn("secret", F.array_contains("context", "-2:token"))
    assert findings.count() == 400
    words = secrets.frequent_words(files, 5)
    model = secrets.train(findings.where("path < 'src/f3'"), words)
    judged = secrets.judge(findings.drop("secret").where("path >= 'src/f3'"), model, words)
    wrong = judged.join(findings.select("path", F.col("secret").alias("truth")), "path").where("secret != truth")
    assert wrong.count() == 0
    assert secrets.judge(findings.where("false"), model, words).count() == 0


def test_every_candidate_of_a_word_is_found(spark):
    # Made-up key and checksums without a space between them.
    values = [hashlib.sha1(str(n).encode()).hexdigest() for n in range(3)]
    text = 'x {"sum":"%s","api_key":"%s"},"%s" y' % tuple(values)
    found = secrets.find_candidates(spark.createDataFrame([("a", text)], "path string, text string")).orderBy("part").collect()
    assert [(r.place, r.part, r.candidate) for r in found] == [(1, n, v) for n, v in enumerate(values)]
    assert "name:key" in found[1].context and "name:key" not in found[0].context


def test_secrets_without_labels_are_unknown(spark):
    files = spark.createDataFrame([("a", "commit " + "0a" * 20)], "path string, text string")
    findings = secrets.find_candidates(files)
    for labelled in (findings.withColumn("secret", F.lit(None).cast("boolean")), findings.withColumn("secret", F.lit(False))):
        model = secrets.train(labelled, ["commit"])
        assert [(r.chance, r.secret) for r in secrets.judge(findings, model, ["commit"]).collect()] == [(None, None)]


def test_rank_file_has_bytes_and_ids(ranks):
    first = ranks.splitlines()[0].split()
    assert base64.b64decode(first[0]) and first[1].isdigit()
