"""Main text of web pages from text-to-tag ratios.

The standard library's streaming parser turns a page into lines, one for each block-level
element, and each line has a ratio of text to tags.  The ratios are smoothed with a
Gaussian and split into two clusters; lines in the upper one are content.  An article or main
element that holds content is kept whole, with its short paragraphs, sections and table cells.
So is, for content outside of these, the nearest element around all of it, unless its share of
content is below half of the articles' best.  Elements that are navigation, adverts, notices,
forms or comments by their tag, role, class or id never give lines.  Names that an article may
give to parts of its own, such as ``related`` or ``search``, count only outside articles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quizlens.llm.tables import read_text_table

# Elements that start a new line of text.
BLOCKS = set("address article blockquote body caption center dd details dialog div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that may hold a whole text.
CONTAINERS = {"article", "main", "section", "div", "body", "td"}
# Elements that never hold main text.
ASIDE = set("aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Words in a class, id or role that mark an element as something else than main text.
ASIDE_NAMES = set(
    "ad ads adsense advert advertisement advertising breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer gdpr masthead menu "
    "nav navbar newsletter notice notices pagination promo promoted sidebar signup sponsored subscribe".split()
)
# More such words, which an article can also use for parts of its own; they count outside articles only.
DOUBTFUL_NAMES = set(
    "alert banner complementary modal navigation popup promotion related search share sharing social sponsor toolbar widget".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that end an open element whose end tag may be left out: which elements, and the
# elements around them beyond which none is looked for.
_LISTS = (BLOCKS | ASIDE) - {"address", "div", "p"}
_GROUPS = {"tbody", "tfoot", "thead"}
ENDS = {
    "li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, _LISTS), "dd": ({"dt", "dd"}, _LISTS),
    "option": ({"option"}, {"datalist", "optgroup", "select"}), "optgroup": ({"optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(_GROUPS, (_GROUPS, {"table"})),
}
# Start tags that end an open paragraph, and the elements that keep one outside open.
AFTER_PARAGRAPH = (BLOCKS | {"aside", "footer", "form", "header", "menu", "nav"}) - _GROUPS - {"body", "caption", "html", "td", "th", "tr"}
AROUND_PARAGRAPH = {"button", "caption", "object", "svg", "table", "td", "template", "th"}
# What a page's head may hold; anything else ends it.
IN_HEAD = set("base link meta noscript script style template title".split())
SPREAD = 1.0


class PageLines(HTMLParser):
    """Collects (text, tags, container) for each line of a page.

    ``containers`` has the next outer container of each, itself for the page (0), and the
    outermost article or main element it is in, else 0.  Outer ones come first.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, container, whether it is aside
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag is
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.containers = [(0, 0)]
        self.tags = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
        self.text, self.tags = [], 0

    def _is_aside(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        in_article = self.places["article"] or self.places["main"]
        if tag in ASIDE:
            return not (tag == "header" and in_article)
        if tag in ("html", "body", "article", "main"):
            return False
        # the id of a heading is often made from its words
        naming = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        names = set(re.split(r"[\s_-]+", " ".join(value or "" for name, value in attributes if name in naming).lower()))
        marked = names & ASIDE_NAMES or (not in_article and names & DOUBTFUL_NAMES)
        return bool(marked) or any(name == "hidden" for name, _ in attributes)

    def _end_element(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open element of these tags, unless one of ``within`` is open inside it."""
        at = max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)
        if at < 0 or any(self.places[tag] and self.places[tag][-1] > at for tag in within):
            return
        self._end_line()
        for tag, _, _ in self.open[at:]:
            self.places[tag].pop()
        del self.open[at:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._end_element({"head"})
        if tag in ENDS:
            self._end_element(*ENDS[tag])
        if tag in AFTER_PARAGRAPH:
            self._end_element({"p"}, AROUND_PARAGRAPH)
        inside = self.open[-1][2] if self.open else False
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            self.tags += not inside
            return
        aside = inside or self._is_aside(tag, attributes)
        if tag in BLOCKS or aside:
            self._end_line()
        self.tags += not aside
        if tag in BLOCKS or aside:
            container = self.open[-1][1] if self.open else 0
            if tag in CONTAINERS and not aside:
                own = len(self.containers)
                self.containers.append((container, self.containers[container][1] or (own if tag in ("article", "main") else 0)))
                container = own
            self.places[tag].append(len(self.open))
            self.open.append((tag, container, aside))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end_element({tag})

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def smoothed(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian smoothing that does not fade at the ends."""
    reach = int(3 * spread)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    around = lambda x: np.convolve(x, kernel)[reach : reach + len(x)]
    return around(ratios) / around(np.ones(len(ratios)))


def threshold(values: np.ndarray) -> float:
    """The middle between two clusters of values (two-means)."""
    low, high = values.min(), values.max()
    for _ in range(20):
        middle = (low + high) / 2
        upper = values >= middle
        if upper.all():
            break
        low, high = values[~upper].mean(), values[upper].mean()
    return (low + high) / 2


def regions(places: np.ndarray, content: np.ndarray, containers: list[tuple[int, int]]) -> np.ndarray:
    """The region of each line: its article or main element, 0 around all other content, -1 outside.

    A container with a single line says nothing about the lines that belong to it, so the
    next one around it counts.
    """
    outer, articles = np.array(containers).T
    region = articles[places]
    other = region == 0
    lines = np.bincount(places[other], minlength=len(outer))
    found = np.bincount(places[other & content], minlength=len(outer))
    for own in range(len(outer) - 1, 0, -1):
        lines[outer[own]] += lines[own]
        found[outer[own]] += found[own]
    around = np.flatnonzero((found == found[0]) & (lines > 1)).max(initial=0)
    inside = np.arange(len(outer)) == around
    for own in range(around + 1, len(outer)):
        inside[own] = inside[outer[own]]
    return np.where(other & ~inside[places], -1, region)


def main_text(html: str) -> str:
    """The main text of one page: its lines in page order, joined by one space."""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"[/!?a-zA-Z]", html[last + 1 : last + 2]):
        html = html[:last]  # a tag that breaks off with the page
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    texts, tags, places = zip(*page.lines)
    lengths = np.array([len(t) for t in texts], float)
    ratios = smoothed(np.log1p(lengths / np.maximum(tags, 1)))
    content = ratios >= threshold(ratios)
    names, region = np.unique(regions(np.array(places), content, page.containers), return_inverse=True)
    share = np.bincount(region, lengths * content) / np.bincount(region, lengths)
    kept = (share > 0) & ((names > 0) | (share >= share.max() / 2))
    return " ".join(text for text, keep in zip(texts, kept[region]) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of pages (page_id, url, html): page_id, url, text and n_chars, a row per page.

    Whole pages are read.  A null or empty page, or one without content, has an empty text.
    Markup that breaks off or is not closed ends with the page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extract_text(read_text_table(spark, data_dir, "pages"))
