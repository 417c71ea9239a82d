"""The main text of web pages, found by tag-path ratios.

Text nodes of a page are grouped by the path of tags that leads to them. Content paths carry long
texts with punctuation, menus and notices short ones without. Each path's mean text length and
mean punctuation are fused into one score, smoothed over the page, and held against a threshold
from the page itself. The part of the page that holds the nodes above it is its main text. Forms and
elements named like a sidebar or an advertisement score low, and are left out unless they hold content.
Inside an article, names that prose may have too, as a section about sharing, lower no score: there the
text's own path decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellscope.llm.tables import read
from cellscope.llm.words import pieces

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
NEVER = set("script style noscript template head title nav aside footer button select textarea option iframe object svg canvas dialog menu".split())
SECTIONS = set("html body main article section div td center".split())
# Words in class, id or role that mark what often surrounds an article, and how much less it scores.
PENALTY = 0.01
AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
# Of these, the ones that a section of an article may be named for.
TOPICS = re.compile(r"menu|shar(?:e|ing)|social|toolbar|widget", re.I)
HEADING = re.compile(r"/h[1-6](?:/|$)")
PUNCTUATION = re.compile(r"[.,;:!?…。，、]")


class Page(HTMLParser):
    """Collects a page's text blocks: each with its text, its path, the open sections around it and the
    open elements that look like surroundings. ``topics`` are the latter whose names prose may have too."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, number, whether its text counts, whether it looks like surroundings
        self.blocks: list[tuple[str, str, tuple[int, ...], tuple[int, ...]]] = []
        self.articles: set[int] = set()
        self.topics: set[int] = set()
        self.text: list[str] = []
        self.count = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            path = "/".join(tag for tag, *_ in self.open if tag not in INLINE)
            sections = tuple(n for tag, n, *_ in self.open if tag in SECTIONS)
            self.blocks.append((text, path, sections, tuple(n for _, n, _, around in self.open if around)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_block()
            self.close_implied(tag)
        if tag in VOID:
            return
        # A header inside an article holds its title; one outside belongs to the site.
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs) or tag == "header" and not any(t in ("article", "main") for t, *_ in self.open)
        shown = (not self.open or self.open[-1][2]) and tag not in NEVER and not hidden
        words = [] if tag in ("html", "body", "article", "main") else [m.strip(" _-") for m in AROUND.findall(names)]
        around = tag == "form" or bool(words)
        self.count += 1
        if words and tag != "form" and all(map(TOPICS.fullmatch, words)) and any(t in ("article", "main") for t, *_ in self.open):
            self.topics.add(self.count)
        if tag in ("article", "main"):
            self.articles.add(self.count)
        self.open.append((tag, self.count, shown, around))

    def close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a list item, cell or row the one before it."""
        ends = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}.get(tag, set()) | {"p"}
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ends:
                del self.open[i:]
            elif self.open[i][0] not in INLINE:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][2]:
            self.text.append(data)


def path_scores(blocks: list[tuple[str, str, tuple[int, ...], tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray]:
    """Score of each block: its path's mean length times its mean punctuation. Then the same, smoothed
    over the neighbouring blocks."""
    paths = defaultdict(list)
    for text, path, *_ in blocks:
        paths[path].append((len(text), 1 + len(PUNCTUATION.findall(text))))
    fused = {path: np.mean(values, 0).prod() for path, values in paths.items()}
    score = np.array([fused[path] for _, path, *_ in blocks])
    return score, np.convolve(np.pad(score, 1, "edge"), [0.25, 0.5, 0.25], "valid")


def above_threshold(score: np.ndarray) -> np.ndarray:
    return score >= min(score.mean(), score.max() / 2)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    own, score = path_scores(page.blocks)
    # What holds an article, or most of the page's text, does not surround it. Text inside an article
    # counts tenfold, so that a notice longer than a short article stays outside.
    weight: dict[int, int] = defaultdict(int)
    total, wraps = 0, set()
    for text, _, sections, around in page.blocks:
        article = min(page.articles.intersection(sections), default=0)
        size = len(text) * (10 if article else 1)
        total += size
        for n in around:
            weight[n] += size
        wraps.update(n for n in around if n < article)
    wraps.update(n for n, w in weight.items() if 2 * w > total)
    around = [set(marks) - wraps for *_, marks in page.blocks]
    score = np.where([bool(marks & page.topics) for marks in around], np.minimum(own, score), score)
    content = above_threshold(score * PENALTY ** np.array([len(marks - page.topics) for marks in around]))
    kept = set().union(*(marks for marks, chosen in zip(around, content) if chosen))
    # The innermost section with all of the content, or the article around it with its title.
    shared = set.intersection(*(set(sections) for (_, _, sections, _), chosen in zip(page.blocks, content) if chosen))
    articles = shared & page.articles
    inner = max(articles or shared, default=None)
    lines, begun = [], False
    for (text, path, sections, _), marks in zip(page.blocks, around):
        inside = inner is None or inner in sections
        begun = begun or inside
        # Headings between the outermost article or main element and this one are its titles too.
        title = not begun and HEADING.search(path) and page.articles.intersection(sections) and page.articles.intersection(sections) <= articles
        if (inside or title) and marks <= kept:
            lines.append(text)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of every page's ``html``.

    A null or empty page has an empty text; repeated rows give repeated results; an empty table
    gives an empty one."""

    def run(batches):
        for batch in pieces(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read(spark, root, "pages")).selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
