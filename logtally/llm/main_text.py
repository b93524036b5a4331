"""Main text of web pages: the best-scoring run of words and tags, found in one linear scan.

Words score above zero and tags below, by how much more often they stand inside the
marked article of labelled pages than outside it. The contiguous run with the largest sum
is the content region. Elements that are never article text (menus, forms, notices,
adverts, comments, code) count nothing and are left out of the region.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Elements whose content is not read as article text.
OUTSIDE = frozenset("head script style noscript template iframe object svg canvas nav footer aside form button "
                    "select textarea dialog menu".split())
#: Words in class, id and role values that mark such content.
OUTSIDE_NAMES = frozenset("ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice "
                          "alert popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead "
                          "comment comments disqus share sharing social related newsletter subscribe widget "
                          "complementary contentinfo".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol optgroup option p pre "
                   "section summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = frozenset(("article", "main"))
CLOSED_BY_NEXT = {"p": BLOCKS, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}
#: Words that make a name say what a layout has or lacks, as in has-sidebar, not what the element is.
LAYOUT_FLAGS = frozenset("has no with without".split())
WORD = "#word"


def outside_words(name: str) -> set[str]:
    """The words of a class, id or role that mark left-out content."""
    words = set(re.split(r"[^a-z]+", name))
    return set() if words & LAYOUT_FLAGS else words & OUTSIDE_NAMES


class PageReader(HTMLParser):
    """Blocks of a page's text, and its words and tags in order.

    ``tokens`` holds (name, block number or -1, inside an article); words of left-out
    elements are not among them.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list[str]] = [[]]
        self.tokens: list[tuple[str, int, bool]] = []
        self.containers: list[str] = []
        self.left_out: str | None = None
        self.depth = 0
        self.feed(html)
        self.close()

    def _break(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._break()
        if self.left_out:
            if tag in CONTAINERS and self.left_out != "template" or tag == "body":
                self.left_out = None
            elif self.depth == 1 and tag in CLOSED_BY_NEXT.get(self.left_out, ()):
                self.left_out = None
            else:
                self.depth += tag == self.left_out
                return
        names = {n for key, value in attrs if key in ("class", "id", "role") and value
                 for name in value.lower().split() for n in outside_words(name)}
        header = tag == "header" and not self.containers
        if tag not in VOID and tag not in ("html", "body") and (
                tag in OUTSIDE or header or (names and tag not in CONTAINERS)):
            self.left_out, self.depth = tag, 1
            return
        if tag in CONTAINERS:
            self.containers.append(tag)
        self.tokens.append((tag, -1, bool(self.containers)))
        if tag in ("br", "td", "th"):
            self.blocks[-1].append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._break()
        if self.left_out:
            self.depth -= tag == self.left_out
            if not self.depth:
                self.left_out = None
            return
        if tag in self.containers:
            while self.containers.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.blocks[-1].append(data)
            self.tokens += [(WORD, len(self.blocks) - 1, bool(self.containers))] * len(data.split())


class TokenWeights:
    """Scores of words (above zero) and tags (below zero)."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    @classmethod
    def fit(cls, pages: DataFrame, sample: int = 5_000) -> TokenWeights:
        """Learn from at most about ``sample`` pages of ``pages`` (html) that mark their article."""
        marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select(F.col("html").cast("string"))
        part = marked.sample(min(1.0, sample / max(1, marked.count())), seed=13)
        counts = (part.mapInArrow(_count_tokens, "name string, inside boolean, n bigint")
                  .groupBy("name", "inside").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(400).collect())
        seen = Counter({(r["name"], r["inside"]): r["n"] for r in counts})
        total = {side: sum(n for (_, s), n in seen.items() if s == side) for side in (True, False)}
        weights = {name: math.log((seen[name, True] + 1) / (total[True] + 2)) - math.log(
            (seen[name, False] + 1) / (total[False] + 2)) for name, _ in seen}
        weights = {name: min(max(w, -8.0), -0.1) for name, w in weights.items() if name != WORD} | {
            WORD: max(weights.get(WORD, 0.0), 0.2)}
        return cls(weights)

    def region(self, tokens: list[tuple[str, int, bool]]) -> tuple[int, int]:
        """Bounds of the run of ``tokens`` with the largest sum; empty where no word is.

        Where the page marks its article, words outside count against a run and tags inside
        cost nothing, so that the whole article is the best run.
        """
        marked = any(name == WORD and inside for name, _, inside in tokens)
        word = self.weights.get(WORD, 0.2)
        best, bounds, total, start = 0.0, (0, 0), 0.0, 0
        for i, (name, _, inside) in enumerate(tokens):
            if name == WORD:
                score = word if inside or not marked else -word
            else:
                score = 0.0 if inside else self.weights.get(name, -1.0)
            if total <= 0:
                total, start = 0.0, i
            total += score
            if total > best:
                best, bounds = total, (start, i + 1)
        return bounds


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for html in batch.column(0).to_pylist():
            counts.update((name, inside) for name, _, inside in PageReader(html).tokens)
    yield pa.record_batch([pa.array([n for n, _ in counts], pa.string()), pa.array([i for _, i in counts], pa.bool_()),
                           pa.array(list(counts.values()), pa.int64())], names=["name", "inside", "n"])


def main_text(html: str | None, weights: TokenWeights) -> str:
    """The page's main text: blocks in page order, an empty line between them."""
    page = PageReader(html or "")
    begin, end = weights.region(page.tokens)
    kept = {block for _, block, _ in page.tokens[begin:end] if block >= 0}
    blocks = (" ".join("".join(page.blocks[b]).split()) for b in sorted(kept))
    return "\n\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, weights: TokenWeights | None = None) -> DataFrame:
    """The main text of each of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page, or one without article text, has an empty text. Character
    references are decoded and white space within a block becomes one space. Rows are
    neither merged nor dropped.
    """
    weights = weights or TokenWeights.fit(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(html, weights) for html in part.column(2).to_pylist()]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                       pa.array([len(t) for t in texts], pa.int64())],
                                      names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")) \
        .mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
