"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams tags and text. Every block of text becomes
a line with its number of tags; the ratio of characters to tags, smoothed with a
Gaussian over the neighbouring lines, separates content from link lists. Lines
above the threshold mark their region of the page, and the whole region is kept,
short paragraphs included, with the regions beside it unless they are mostly links.
Elements that name themselves as something else
(menus, adverts, forms, comments ...) never count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.session import ship_package, table_path

SMOOTHING = 1.5  # standard deviation of the Gaussian, in lines

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = set("head script style noscript template iframe object svg math canvas audio video select textarea button "
              "form fieldset dialog nav aside footer".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table tbody td tfoot "
             "th thead tr ul".split())
REGIONS = set("article body div main section td".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in class, id or role that mark an element as something other than the article.
OTHER = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
                   r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|"
                   r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
# Those of them in which an <article> is a comment or an advert.
NO_ARTICLE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|promo|related|replies|sponsor\w*)(?:$|[\s_-])", re.I)
# Names that tell what stands beside the text, as in "content with-sidebar".
LAYOUT = re.compile(r"\S*(?<![^\s_-])(?:with|without|has|no)[_-]\S*", re.I)

# What blog software writes on a post: its topics, and whether it takes comments.
TOPIC = re.compile(r"(?<!\S)(?:(?:category|tag)-\S+|\S+-(?:open|closed))(?!\S)", re.I)
POST = re.compile(r"(?<!\S)(?:post|hentry|type-post)(?!\S)", re.I)


@dataclass
class Line:
    region: int
    linked: int = 0
    parts: list[str] = field(default_factory=list)
    tags: int = 0


class PageReader(HTMLParser):
    """Collects the lines of a page from parser events."""

    def __init__(self, forms: bool = False):
        super().__init__(convert_charrefs=True)
        self.no_text = NO_TEXT - {"form"} if forms else NO_TEXT
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, region, whether its text counts, whether an article in it does
        self.links = 0  # open <a> tags
        self.lines = [Line(0)]
        self.around, self.articles = [0], set()  # the region around each region; those of articles
        self.spare: set[int] = set()  # articles in marked wrappers, which give way to longer ones elsewhere

    def now(self) -> tuple[int, bool, bool]:
        return self.open[-1][1:] if self.open else (0, True, True)

    def close_from(self, at: int) -> None:
        self.links -= sum(name == "a" for name, *_ in self.open[at:])
        del self.open[at:]

    def new_line(self) -> None:
        self.lines.append(Line(self.now()[0]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSED_BY_NEXT or tag in BLOCKS:
            ends = CLOSED_BY_NEXT.get(tag, {"p"})
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ends:
                    self.close_from(at)
                    break
                if self.open[at][0] in BLOCKS:
                    break
        region, counts, welcome = self.now()
        names = LAYOUT.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        if tag in ("article", "main") or POST.search(names):
            names = TOPIC.sub("", names)
        spare = False
        article = region in self.articles
        if tag in ("article", "main") and not OTHER.search(names):
            # An article starts afresh even in a form or a marked wrapper, or if a menu before it was never closed.
            spare = not counts and any(name == "form" or not own and name in ("div", "section") for name, _, own, _ in self.open)
            counts = counts or welcome
        elif tag in self.no_text or tag == "header" and not article or tag not in ("html", "body", "h1") and OTHER.search(names):
            counts = False
            welcome = welcome and tag not in ("aside", "dialog") and not (tag in ("div", "section", "article") and NO_ARTICLE.search(names))
        if tag in REGIONS and (spare or not article):
            self.around.append(region)
            region = len(self.around) - 1
            if tag in ("article", "main"):
                self.articles.add(region)
                if spare:
                    self.spare.add(region)
        if tag not in VOID:
            self.open.append((tag, region, counts, welcome))
            self.links += tag == "a"
        if tag in BLOCKS:
            self.new_line()
        self.lines[-1].tags += 1
        if tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_from(at)
                break
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                break
        if tag in BLOCKS:
            self.new_line()

    def handle_data(self, data: str) -> None:
        if self.now()[1]:
            self.lines[-1].parts.append(data)
            if self.links:
                self.lines[-1].linked += len(data.strip())


def content_regions(lines: list[Line], lengths: np.ndarray, articles: set[int], around: list[int]) -> set[int]:
    """Regions with a line whose smoothed text-to-tag ratio passes the threshold.

    Without an article, all regions in the same container belong to them, and what
    these hold, unless it is mostly links.
    """
    ratio = lengths / np.maximum(1, [line.tags for line in lines])
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    chosen = {line.region for line, s in zip(lines, smooth) if s >= min(smooth.std(), smooth.max())}
    if chosen & articles:
        return chosen & articles
    size, linked = np.zeros(len(around)), np.zeros(len(around))
    for line, length in zip(lines, lengths):
        size[line.region] += length
        linked[line.region] += line.linked
    containers, kept = {around[region] for region in chosen}, set(chosen)
    for region in range(len(around)):  # a container comes before what it holds
        beside = region in containers or around[region] in containers or around[region] in kept
        if beside and 2 * linked[region] <= size[region]:
            kept.add(region)
    return kept


def main_text(html: str | None) -> str:
    """The text blocks of a page's article, one a line; empty if there is none."""
    for forms in (False, True):  # a page without text outside its forms may be wrapped in one
        reader = PageReader(forms)
        reader.feed(html or "")
        reader.close()
        lines = [(line, text) for line in reader.lines if (text := " ".join("".join(line.parts).split()))]
        if lines or not re.search(r"<body[^>]*>\s*<form\b", html or "", re.I):
            break
    if reader.spare:
        size = lambda regions: sum(len(text) for line, text in lines if line.region in regions)
        if size(reader.articles - reader.spare) >= size(reader.spare):
            lines = [(line, text) for line, text in lines if line.region not in reader.spare]
    if not lines:
        return ""
    kept = content_regions([line for line, _ in lines], np.array([len(text) for _, text in lines]), reader.articles, reader.around)
    return "\n".join(text for line, text in lines if line.region in kept)


def extract_text(html: str | Column, spark: SparkSession) -> Column:
    """Main text of an html column; null and empty pages give an empty text."""
    ship_package(spark)

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return text(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all `pages`: page_id, url, text and its length in characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return (pages.select("page_id", "url", extract_text("html", spark).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
