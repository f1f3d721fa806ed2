"""Main text of web pages by site template removal.

A site repeats its menus, banners, boxes and footers on page after page. Every element subtree of a
page is hashed (tags, classes and text), Spark counts on how many pages of its host each subtree
occurs, and subtrees that recur on many pages are deleted. Pages count once if the text around the subtree is the same, so that
copies of one article do not make a template of it. Two things are settled within the page:
elements that say by tag, role or class that they are not content go even on a host with few pages, and where a
page marks its article, text outside it goes. Headings, paragraphs and other running text inside an article
are never deleted for recurring, as articles do quote the same sentences.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Running text, which stays inside an article however often it recurs.
PROSE = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li ul ol dl dt dd table tbody thead tr td th figure figcaption".split())
#: Headings and paragraphs: what they are called says nothing about whether they are content.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: The page itself and its main part, which are never a template.
FRAME = frozenset("html body main article".split())
#: Elements that hold no content.
FURNITURE = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: Words that, as a whole role, class or id, name something other than content.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo banner navigation nav navbar menu breadcrumb breadcrumbs sidebar "
    "complementary contentinfo footer cookie cookies consent notice notification popup modal overlay newsletter subscribe signup "
    "login search share sharing social related recommended comment comments disqus respond pagination pager".split()
)
#: Words that may stand beside those above, as in ``site-footer`` or ``cookie-banner-wrapper``. With any other word a name may well be one
#: of content: ``social-science``, ``search-results``, ``ad-free``.
BESIDE = frozenset(
    "site page main global top bottom left right bar box block area section wrapper container inner outer widget panel list item items "
    "links link buttons button icons form input field content header title image slot unit".split()
)
#: An open element (key) that ends when one of the others begins.
ENDS = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
#: Elements that an unclosed element inside them can't reach beyond.
WALLS = frozenset("ul ol dl table td th div section article main body aside nav header footer form blockquote".split())


COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
#: What an open element that begins or ends others has to be; see ``Page.handle_starttag``.
STOPS = WALLS | frozenset(ENDS)


def names_layout(names: str) -> bool:
    """Whether one of ``names`` (separated by spaces) consists of listed words, and has one of ``NAMES``."""
    return any(
        (words := set(re.findall(r"[a-z]+", name))) and words & NAMES and words <= NAMES | BESIDE for name in names.split()
    )


class Element:
    __slots__ = (
        "tag", "parent", "depth", "stop", "heading", "content", "in_article", "running", "names", "id", "title", "hidden", "parts", "hash",
        "weight", "node",
    )

    def __init__(self, tag: str, attributes: dict, parent: Element | None):
        names = " ".join(filter(None, map(attributes.get, ("role", "class", "id")))).lower()
        outer = parent.in_article if parent else False
        self.tag, self.parent, self.hash, self.weight, self.node = tag, parent, 0, 0, -1
        self.depth = parent.depth + 1 if parent else 0
        # The nearest open element, this one included, that a start tag may end or that it can't reach beyond.
        self.stop = self if tag in STOPS or not parent else parent.stop
        # The heading whose line this element is in.
        self.heading = self if tag in HEADINGS else parent.heading if parent and tag in INLINE else None
        self.in_article = outer or tag in ("article", "main")
        self.running = tag in RUNNING or (parent is not None and parent.running and tag in INLINE)
        self.names = " ".join(filter(None, map(attributes.get, ("role", "class")))).lower()
        self.id, self.title = (attributes.get("id") or "").lower(), []
        self.hidden = "hidden" in attributes or tag in FURNITURE or (tag == "header" and not outer)
        self.content = True
        self.parts = [tag, names]

    def id_from_title(self) -> bool:
        """Whether the id repeats the element's first heading, as in ``<section id="related-work"><h2>Related work``.

        An id of listed words only, such as ``comments``, mostly names a part of the layout. Only inside an article
        does it count as a title, if it is all of the heading.
        """
        words, title = re.findall(r"[^\W_]+", self.id), re.findall(r"[^\W_]+", " ".join(self.title).lower())
        return set(words) <= set(title) and (not NAMES.issuperset(words) or (self.in_article and words == title))

    def settle(self) -> None:
        """Sets ``content`` once the whole element and its parent are known."""
        self.content = self.parent.content and not self.hidden
        if self.content and not self.running and self.tag not in FRAME and (self.names or self.id):
            self.content = not names_layout(self.names) and (not names_layout(self.id) or self.id_from_title())

    def removable(self) -> bool:
        """Whether the element goes if it recurs on the site."""
        return self.tag not in FRAME and self.tag not in (PROSE if self.in_article else INLINE)


def signed(value: int) -> int:
    """The lower 64 bits of ``value`` as a signed number."""
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


class Page(HTMLParser):
    """The elements of a page with a hash of each subtree, and its texts in page order.

    ``texts`` holds an element and a text, or None and a space where a block begins or ends.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.texts: list[tuple[Element | None, str]] = []
        self.open = [Element("", {}, None)]
        self.open_tags: Counter[str] = Counter()
        self.feed(html or "")
        # A comment or tag that never ends reaches to the end of the page.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        self.close()
        self.leave(1)
        for element in self.elements:  # parents come first
            element.settle()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A declaration such as ``<![if gte mso 9]>`` is a comment in HTML, whatever it holds."""
        return self.parse_bogus_comment(i)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """The end of the comment that begins at ``i``, or -1 if it has none; ``<!-->`` is a whole one."""
        found = COMMENT.match(self.rawdata, i)
        return found.end() if found else -1

    def leave(self, depth: int) -> None:
        """Ends the open elements from ``depth`` on."""
        while len(self.open) > depth:
            done = self.open.pop()
            self.open_tags[done.tag] -= 1
            done.hash = xxhash.xxh64_intdigest("\0".join(done.parts).encode("utf-8", "replace")) - (1 << 63)
            if done.tag in HEADINGS:
                done.title = "".join(done.title).split()
            done.parts = []
            self.open[-1].parts.append(str(done.hash))
            if done.title and not self.open[-1].title:
                self.open[-1].title = done.title

    def handle_starttag(self, tag: str, attrs: list) -> None:
        # Only elements of a few kinds lie on this way, so it stays short however many others are open.
        element = self.open[-1].stop
        while element.parent:
            if tag in ENDS.get(element.tag, ()):
                self.leave(element.depth)
                break
            if element.tag in WALLS:
                break
            element = element.parent.stop
        if tag not in INLINE:
            self.texts.append((None, " "))
        if tag not in VOID:
            self.open.append(Element(tag, dict(attrs), self.open[-1]))
            self.open_tags[tag] += 1
            self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((None, " "))
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self.leave(len(self.open) - 1)
            self.leave(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(" ".join(data.split()))
        self.texts.append((self.open[-1], data))
        if self.open[-1].heading:
            self.open[-1].heading.title.append(data)

    def subtrees(self) -> tuple[list[int], list[int], int]:
        """The distinct hashes of the elements that go if they recur, a hash of the text around each, and one of all text.

        Only content counts as text. The hashes of texts add up, so that the text around an element is a difference.
        """
        for e, text in self.texts:
            if e is not None and e.content and (words := text.split()):
                e.weight += xxhash.xxh64_intdigest(" ".join(words).encode("utf-8", "replace"))
        for e in reversed(self.elements):
            e.parent.weight += e.weight
        whole = self.open[0].weight
        around = {e.hash: whole - e.weight for e in self.elements if e.removable()}
        return list(around), [signed(rest) for rest in around.values()], signed(whole)

    def pieces(self) -> tuple[list[str], list[int], list[int], list[int]]:
        """The texts of the article, or of the page if it marks none, and the elements around them that may turn out to be templates.

        Returns the texts, the element of each (its place in the following lists, or -1), and each element's hash and parent.
        """
        has_article = any(e.in_article and e.content for e in self.elements)
        hashes, parents = [], []
        for e in self.elements:  # parents come first
            if e.content and (e.in_article or not has_article):
                e.node = e.parent.node
                if e.removable():
                    hashes.append(e.hash)
                    parents.append(e.node)
                    e.node = len(hashes) - 1
        texts, at, gap = [], [], ""
        for e, text in self.texts:
            if e is None:
                gap = " "
            elif e.parent and e.content and (e.in_article or not has_article) or not (e.parent or has_article):
                if at and at[-1] == e.node:
                    texts[-1].append(gap + text)
                else:
                    texts.append([gap + text])
                    at.append(e.node)
                gap = ""
        return [re.sub(r"\s+", " ", "".join(t)) for t in texts], at, hashes, parents


def assemble(texts: list[str], at: list[int], hashes: list[int], parents: list[int], templates: set[int]) -> str:
    """The ``pieces`` of a page that lie in none of the ``templates``."""
    gone: list[bool] = []
    for hash_, parent in zip(hashes, parents):
        gone.append(hash_ in templates or (parent >= 0 and gone[parent]))
    return " ".join("".join(" " if node >= 0 and gone[node] else text for text, node in zip(texts, at)).split())


def count_templates(pages: DataFrame, least_pages: int, least_share: float) -> DataFrame:
    """``id``, ``html_hash`` and ``templates`` of the pages with text in subtrees that recur on their host.

    ``pages`` has ``id``, ``html_hash``, ``host``, ``subtrees``, ``around`` and ``whole`` (see ``Page.subtrees``), and ``hashes`` (see ``Page.pieces``). A subtree recurs if it is on
    ``least_pages`` pages of the host or more, and on a share of ``least_share`` of them or more. Pages with the same text
    around the subtree count as one, and so do pages with the same text in the host's number of pages.
    """
    each = pages.where("host != ''").select("id", "html_hash", "host", F.explode(F.arrays_zip("subtrees", "around")).alias("one")).select(
        "id", "html_hash", "host", F.col("one.subtrees").alias("subtree"), F.col("one.around").alias("around")
    )
    sizes = pages.select("host", "whole").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    # Most subtrees are on few pages; a plain count sorts them out before the texts around them are told apart.
    frequent = each.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least_pages)
    recurring = (
        each.join(stored(frequent.select("host", "subtree"), "page-frequent"), ["host", "subtree"])
        .select("host", "subtree", "around").distinct()
        .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least_pages)
        .join(sizes, "host").where(F.col("found") >= least_share * F.col("pages")).select("host", "subtree")
    )
    return (
        pages.select("id", "html_hash", "host", F.explode(F.array_distinct("hashes")).alias("subtree"))
        .join(stored(recurring, "page-templates"), ["host", "subtree"])
        .groupBy("id", "html_hash").agg(F.collect_set("subtree").alias("templates"))
    )


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.01) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded. White space within a block becomes one space, and blocks are joined by one space. NULL
    or empty html gives an empty text. A page without a host in its URL has no site whose templates could be removed.
    Rows repeated in all three columns give equal rows. An empty table gives no rows.
    """
    keys = [F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("id"), F.xxhash64("url", "html").alias("html_hash")]
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))

    @F.pandas_udf(
        "subtrees array<long>, around array<long>, whole long, texts array<string>, at array<int>, hashes array<long>, parents array<int>")
    def parse(html: pd.Series) -> pd.DataFrame:
        rows = [(*page.subtrees(), *page.pieces()) for page in map(Page, html)]
        return pd.DataFrame(rows, columns=["subtrees", "around", "whole", "texts", "at", "hashes", "parents"])

    @F.pandas_udf("string")
    def main_text(found: pd.DataFrame, templates: pd.Series) -> pd.Series:
        columns = (found[name] for name in ("texts", "at", "hashes", "parents"))
        return pd.Series([assemble(*row, set(() if row_templates is None else row_templates)) for *row, row_templates in zip(*columns, templates)])

    # Each page is parsed once. From here on its text travels, not its html.
    parsed = stored(
        pages.select("page_id", "url", *keys, host.alias("host"), parse("html").alias("found")).select("page_id", "url", "id", "html_hash", "host", "found.*"),
        "page-parts",
    )
    templates = stored(count_templates(parsed, least_pages, least_share).dropDuplicates(["id", "html_hash"]), "page-recurring")
    return parsed.join(templates, ["id", "html_hash"], "left").select(
        "page_id", "url", main_text(F.struct("texts", "at", "hashes", "parents"), "templates").alias("text"))
