"""Single texts that are made up to be hard: each must get its right result and end no job."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
import tokenizers

from ordersight.llm import jobs, licenses, packing, page_text


def main_text(html: str | None) -> str:
    return page_text.assemble(*page_text.Page(html).pieces(), set())


@pytest.mark.parametrize("html,text", [
    ("<p>x <![foo bar[x]]>y</p>", "x y"), ("<p>a</p><!--b", "a"), ("<p>a<!-->b</p>", "ab"), ("<p>a < b", "a < b"), (None, ""),
    ('<article><div class="social-science">body</div></article>', "body"),
    ('<div class="search-results">found</div><div class="ad-free">free</div>', "found free"),
    ('<div class="site-footer">f</div><div class="cookie-banner wide">c</div><div id="comments">k</div>text', "text"),
])
def test_page_text_of_odd_markup(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html,length", [
    ("<b>x" * 20_000, 20_000), ("<div>x" * 20_000, 39_999), ('<a b="x ' * 20_000, 0), ("<li>x" * 20_000, 39_999),
    ("<p>" + "<b>x" * 10_000 + "<div>y" * 10_000, 30_000), ("<!--" * 20_000, 0), ("<" * 20_000, 20_000),
])
def test_pages_that_never_close_their_elements(html, length):
    started = time.monotonic()
    assert len(main_text(html)) == length
    assert time.monotonic() - started < 10


def test_token_ids_around_very_long_white_space():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(vocabulary)
    encoding = packing.encoding(jobs.vocabulary(), jobs.added_tokens())
    for text in (" " * 1_200_000, "a" + " " * 1_200_000 + "b c", "x\n" + "\n" * 20_000 + "  y<|endoftext|>" + "\t" * 15_000, "", "a  b   "):
        assert np.array_equal(packing.encode(encoding, text), reference.encode(text, add_special_tokens=False).ids)


def test_licence_scan_survives_endless_numbers(spark):
    numbers = "-".join(f"{n}.{n}" for n in range(9000))
    files = spark.createDataFrame([("a/x", f"licence {numbers}"), ("a/y", "Released under the MIT License. " + "-" * 9000)], "path string, text string")
    found = {r.path: r.license for r in licenses.find_licenses(files).collect()}
    assert found == {"a/x": None, "a/y": "MIT"}
