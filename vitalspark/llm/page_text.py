"""Main text of web pages, by deducing the template that the pages of a host share.

Every element of a page is a token, named by its path, and so is every text outside the
marked article.  Tokens that occur equally often on each page of a host have the same
occurrence vector and form an equivalence class.  Classes nest as their elements do.  A
text in the class of an element around it is part of the template; what is left are
slots, filled anew on every page.  Slots of menus, notices and the like are told by their
markup and their share of link text, and the remaining ones are read out.

An occurrence vector is kept as one hash, so a host with very many pages is never
gathered anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.session import cut_lineage, fresh_path
from vitalspark.tables import load

#: Elements that end the text before them; all others are part of a line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody
td tfoot th thead tr ul""".split())
#: Elements whose content is not text of the page.
UNSEEN = frozenset("""audio button canvas datalist head iframe noscript object script select style svg template textarea title
video""".split())
ASIDE = frozenset("aside dialog footer menu nav search".split())
#: Words in class names, ids and roles of what surrounds an article.
ASIDE_WORDS = frozenset("""ad ads adsense advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent
cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice pager pagination popup promo
promoted related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
HEADER_WORDS = frozenset({"header", "masthead"})
#: A class such as "with-sidebar" tells what an element has, not what it is.
HAVING = frozenset({"has", "with", "no", "without"})
#: A comment, a declaration, or a tag whose quoted attributes may hold any sign.
MARKUP = re.compile(r"""<(?:!--(?:.*?--!?>|.*)|[!?][^>]*>?
    |(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>[^>"']*+(?:"[^"]*"[^>"']*+|'[^']*'[^>"']*+)*+(?=>)|[^>]*)>?|/[^>]*>?)""",
                    re.DOTALL | re.IGNORECASE | re.VERBOSE)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']*)))?""")
ENDLESS_NUMBER = re.compile(r"&#[0-9]{4000,};?")
#: Up to their end tags, these hold plain characters instead of markup.
RAW = frozenset("iframe noscript script style textarea title".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: An end tag may be left out before another element of its kind, within the element named last.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}

LEFT_OUT, PLAIN, IN_MAIN, IN_ARTICLE = -1, 0, 1, 2
ROOT = 0
#: Text counts as part of a template from this many pages on.
LEAST_PAGES = 3
#: Tokens on a smaller share of a host's pages are judged on the page alone, which bounds the template's size.
LEAST_SHARE = 0.02
MAX_KNOWN = 100_000
#: Elements nested deeper count as part of the one at this depth, much as in browsers.
MAX_DEPTH = 256


class Element(NamedTuple):
    tag: str
    path: tuple[int, ...]
    level: int
    #: For a form: a list that receives an entry if the form turns out to wrap the whole page.
    form: list | None


class Block(NamedTuple):
    """A line of text with its element; ``linked`` of its characters are links."""

    path: tuple[int, ...]
    level: int
    text: str
    linked: int


class Naming(NamedTuple):
    """What a start tag says about its element, wherever it stands."""

    key: int
    aside: bool
    header: bool
    level: int


def name_element(around: int, tag: str, written: str) -> Naming:
    """Judge an element by its tag and the attributes ``written`` in it; ``around`` is the key of the element around it."""
    attributes = {name.lower(): decoded(double or single or bare) for name, double, single, bare in ATTRIBUTE.findall(written)}
    role = attributes.get("role", "")
    named = " ".join((attributes.get("class", ""), attributes.get("id", ""), role))
    words = {word.lower() for word in NAME_WORD.findall(named)}
    if words & HAVING or tag in ("html", "body"):
        words = set()
    marked = (IN_ARTICLE if tag == "article" or role == "article" or attributes.get("itemprop") == "articleBody"
              else IN_MAIN if tag == "main" or role == "main" else PLAIN)
    # Digits in names number the articles of a site.
    return Naming(xxhash.xxh3_64_intdigest(repr((around, tag, re.sub(r"\d+", "", named)))) >> 1,
                  tag in UNSEEN or tag in ASIDE or bool(words & ASIDE_WORDS) or "hidden" in attributes,
                  tag == "header" or bool(words & HEADER_WORDS), marked)


class PageReader:
    """Reads pages into blocks.  Unclosed and stray tags are treated as browsers do in common cases."""

    def __init__(self):
        self.names: dict[tuple[int, str, str], Naming] = {}

    def read(self, html: str | None) -> list[Block]:
        """The texts of a page in order; those in a form are left out unless it wraps the article."""
        self.open = [Element("", (ROOT,), PLAIN, None)]
        self.found: list[tuple[Element, str, int]] = []
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        html, at = html or "", 0
        while markup := MARKUP.search(html, at):
            if markup.start() > at:
                self.add_text(html[at:markup.start()])
            at, tag = markup.end(), markup["tag"]
            if tag is None:
                continue
            tag = tag.lower()
            if markup["end"]:
                self.end_tag(tag)
                continue
            self.start_tag(tag, markup["attributes"])
            if tag in RAW:
                # Such an element holds no markup; what it holds is not read.
                close = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = close.start() if close else len(html)
        self.add_text(html[at:])
        self.end_block()
        return [Block(element.path, LEFT_OUT if element.form == [] else element.level, text, linked) for element, text, linked in self.found]

    def add_text(self, text: str) -> None:
        if self.open[-1].tag not in UNSEEN:
            self.parts.append(decoded(text) if "&" in text else text)
            if self.in_link:
                self.linked += len(text)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.found.append((self.open[-1], text, self.linked))
        self.parts, self.linked, self.in_link = [], 0, False

    def close_to(self, place: int) -> None:
        if any(element.tag in BLOCKS for element in self.open[place:]):
            self.end_block()
        del self.open[place:]

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCKS:
            self.end_block()
            if self.open[-1].tag == "p":
                self.open.pop()
            if tag in SIBLINGS:
                self.end_sibling(*SIBLINGS[tag])
            if tag != "hr":
                self.open.append(self.describe(tag, attributes))
        elif tag in UNSEEN:
            self.open.append(self.describe(tag, attributes))

    def end_sibling(self, kinds: set[str], around: set[str]) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in around:
                break
            if self.open[place].tag in kinds:
                self.close_to(place)
                break

    def describe(self, tag: str, attributes: str) -> Element:
        """The element with its path and level; both follow from those of the element around it."""
        around = self.open[-1]
        written = (around.path[-1], tag, attributes)
        naming = self.names.get(written)
        if naming is None:
            if len(self.names) > MAX_KNOWN:
                self.names.clear()
            naming = self.names[written] = name_element(*written)
        form = [] if tag == "form" else around.form
        if tag in ("article", "main", "h1") and form is not None:
            form.append(tag)
        if naming.aside or around.level == LEFT_OUT or naming.header and around.level == PLAIN:
            level = LEFT_OUT
        else:
            level = max(around.level, naming.level)
        return Element(tag, (*around.path, naming.key) if len(around.path) < MAX_DEPTH else around.path, level, form)

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS or tag in UNSEEN:
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place].tag == tag:
                    self.close_to(place)
                    break


def decoded(text: str) -> str:
    """The text with its character references decoded."""
    try:
        return unescape(text)
    except ValueError:  # Python refuses to read numbers of thousands of digits; no character has one
        return unescape(ENDLESS_NUMBER.sub("\ufffd", text))


def text_key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def tokens(pages: DataFrame) -> DataFrame:
    """How often each token occurs on a page of (host, page, html): paths of elements with text, and plain texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = PageReader()
        for batch in batches:
            rows = []
            for host, page, html in zip(batch["host"], batch["page"], batch["html"]):
                blocks = reader.read(html)
                elements = Counter({(ROOT,): 1})
                sizes, linked, levels = Counter(), Counter(), {(ROOT,): PLAIN}
                for block in blocks:
                    for end in range(2, len(block.path)):
                        elements[block.path[:end]] = max(elements[block.path[:end]], 1)
                    elements[block.path] += 1
                    levels[block.path] = max(levels.get(block.path, LEFT_OUT), block.level)
                    sizes[block.path] += len(block.text)
                    linked[block.path] += block.linked
                rows += [(host, page, path, None, times, levels.get(path), sizes[path], linked[path]) for path, times in elements.items()]
                texts = Counter((block.path, text_key(block.text)) for block in blocks if block.level == PLAIN)
                rows += [(host, page, path, text, times, None, 0, 0) for (path, text), times in texts.items()]
            columns = dict(zip(("host", "page", "path", "text", "times", "level", "chars", "linked"), zip(*rows) if rows else ((),) * 8))
            # Given a type of their own, columns with missing numbers are not turned into floating point.
            yield pd.DataFrame(columns | {"text": pd.array(columns["text"], "Int64"), "level": pd.array(columns["level"], "Int32")})

    return pages.mapInPandas(run, "host string, page bigint, path array<bigint>, text bigint, times int, level int, chars bigint, linked bigint")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The template of each host: (host, places, fixed).

    ``places`` tells the level of each path that holds text, ``fixed`` lists the texts
    that belong to the template.
    """
    counted = cut_lineage(tokens(pages).groupBy("host", "path", "text").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count(F.lit(1)).alias("pages"),
        F.max("level").alias("level"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")))
    all_pages = counted.where((F.size("path") == 1) & F.col("text").isNull()).select("host", F.col("pages").alias("of"))
    frequent = counted.join(all_pages, "host").where(F.col("pages") >= LEAST_SHARE * F.col("of"))
    elements, texts = frequent.where("text is null"), frequent.where(f"text is not null and pages >= {LEAST_PAGES}")

    # A class is valid for a text if it holds an element around the text, so that both nest.
    around = texts.select("host", "vector", "text", F.explode("path").alias("place"), "path")
    fixed = (around.join(elements.select("host", "vector", F.element_at("path", -1).alias("place")), ["host", "vector", "place"], "left_semi")
             .groupBy("host").agg(F.collect_set("text").alias("fixed")))
    mostly_links = (F.col("level") == PLAIN) & (2 * F.col("linked") > F.col("chars"))
    place = F.struct(F.element_at("path", -1).alias("path"), F.when(mostly_links, LEFT_OUT).otherwise(F.col("level")).alias("level"))
    return (elements.where("chars > 0").groupBy("host").agg(F.collect_list(place).alias("places"))
            .join(fixed, "host", "left"))


def main_text(blocks: list[Block], levels: dict[int, int], fixed: set[int]) -> str:
    """The texts in the slots of the article, or else in the best slots that the page has."""
    kept = []
    for block in blocks:
        level = levels.get(block.path[-1])
        if level is None:
            level = LEFT_OUT if block.level == PLAIN and 2 * block.linked > len(block.text) else block.level
        if level > LEFT_OUT and not (level == PLAIN and text_key(block.text) in fixed):
            kept.append((level, block.text))
    best = max((level for level, _ in kept), default=PLAIN)
    return "\n".join(text for level, text in kept if level == best)


def host_of(url: Column) -> Column:
    """The host in lower case; NULL if the URL names none."""
    return F.nullif(F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: (page_id, url, text, n_chars).

    ``pages`` has (page_id, url, html) and may have further columns, which are not read.
    Each block of text is one line, with single spaces; ``n_chars`` counts code points.
    NULL and empty pages have an empty text.  A page without a host, and a structure that
    is rare on its host, are judged by the page alone.  Rows that repeat are all returned,
    very long pages are read whole, and an empty table gives no rows.
    """
    whole = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    path = fresh_path(pages.sparkSession, "page_templates")
    deduce_templates(whole.where("host is not null").select("host", F.xxhash64("page_id", "url").alias("page"), "html")).write.parquet(path)
    # Read back, the table has a known size, by which Spark decides whether to broadcast it.
    templates = pages.sparkSession.read.parquet(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = PageReader()
        known: dict[str | None, tuple[dict[int, int], set[int]]] = {}
        for batch in batches:
            texts = []
            for host, html, places, fixed in zip(batch["host"], batch["html"], batch["places"], batch["fixed"]):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = ({p["path"]: p["level"] for p in places} if places is not None else {}, set(fixed if fixed is not None else ()))
                texts.append(main_text(reader.read(html), *known[host]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(text) for text in texts]})

    return whole.join(templates, "host", "left").mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(load(spark, tables_dir, "pages", ["page_id", "url", "html"]))
