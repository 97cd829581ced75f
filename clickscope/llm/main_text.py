"""Main text of web pages, by a graphical model over the tree of page elements.

Every block element is content or not. How likely it is depends on its tag, its
names, its text and its parent: messages pass from the leaves to the top and
back (sum-product), which gives each element's exact probability given the whole
page. The weights are learned from labelled pages by the same message passing.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickscope.llm.arrow import text_pieces
from clickscope.llm.labelled_pages import labelled_pages

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
UNSEEN = set("head title script style noscript template select button textarea svg iframe object audio video canvas".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Without an end tag these hide what follows in their parent; the other unseen elements then hide nothing.
NEED_NO_END = set("head title script style textarea iframe".split())
# An element of the key's kind ends at the start of one of the values' kinds, without an end tag.
ENDS_AT = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}
SCOPES = {"ul", "ol", "dl", "table", "menu"}
TOP = {"html", "body"}


class PageTree(HTMLParser):
    """The block elements of a page, each after its parent, and its blocks of text in page order.

    Text that stands directly in the body has no block element of its own, so each run of it counts as one.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents: list[int] = []
        self.features: list[list[str]] = []
        self.marks: list[str | None] = []
        self.texts: list[tuple[int, str]] = []
        self._linked: dict[int, int] = defaultdict(int)
        self._length: dict[int, int] = defaultdict(int)
        self._open: list[tuple[str, int]] = []
        self._unseen: list[str] = []  # the outermost open unseen element, and the open elements in it
        self._ends = Counter(tag.lower() for tag in re.findall(r"</([a-zA-Z]+)", html))  # end tags still to come
        self._in_link = False
        self._in_links = 0
        self._body_mark: str | None = None
        self._parts: list[str] = []
        self._add("body", [])
        self.feed(html)
        self.close()
        self._end_text()
        for node, features in enumerate(self.features):
            length = self._length[node]
            features.append(f"text:{min(length, 1000).bit_length()}")
            if length and 2 * self._linked[node] > length:
                features.append("links")

    def _add(self, tag: str, attributes: list) -> None:
        parent = self._open[-1][1] if self._open else -1
        values = dict(attributes)
        names = re.findall("[a-z]+", " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower())
        self._open.append((tag, len(self.parents)))
        self.parents.append(parent)
        around = self._open[-2][0] if len(self._open) > 1 else ""
        self.features.append([f"tag:{tag}", f"tag:{around}>{tag}", *(f"name:{name}" for name in names)])
        self.marks.append(values.get("data-main"))

    def _end_text(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts = []
        if text:
            if len(self._open) == 1:
                self._add("text", [("data-main", self._body_mark)])
                node = self._open.pop()[1]
            else:
                node = self._open[-1][1]
            self.texts.append((node, text))
            self._length[node] += len(text)
            self._linked[node] += self._in_links
        self._in_links = 0

    def _close(self, tags: set[str], stop: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``stop`` lies further in."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                del self._open[depth:]
                return
            if self._open[depth][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unseen == ["head"] and tag not in IN_HEAD:
            self._unseen.clear()
        if tag in UNSEEN:
            if tag in NEED_NO_END or self._ends[tag] > 0:
                self._unseen.append(tag)
        elif tag == "body":
            self._unseen.clear()
            self._body_mark = dict(attrs).get("data-main")
        elif self._unseen:
            if tag in BLOCKS:
                self._unseen.append(tag)
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = True
        elif tag in BLOCKS - TOP:
            self._end_text()
            self._close({"p"}, BLOCKS - {"p"})
            self._close({k for k, ends in ENDS_AT.items() if tag in ends}, SCOPES)
            if tag != "hr":
                self._add(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._ends[tag] -= 1
        if tag in self._unseen:
            del self._unseen[len(self._unseen) - 1 - self._unseen[::-1].index(tag) :]
            return
        if self._unseen:
            if tag not in TOP and all(tag != name for name, _ in self._open[1:]):
                return
            self._unseen.clear()  # an element around them ends
        if tag == "a":
            self._in_link = False
        elif tag in BLOCKS - TOP:
            self._end_text()
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if self._unseen == ["head"] and data.strip():
            self._unseen.clear()
        if not self._unseen:
            self._parts.append(data)
            if self._in_link:
                self._in_links += len(data.strip())


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class ContentModel:
    """Weights of element features, and of content and other elements inside each other."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.inside = [[0.0, 0.0], [0.0, 0.0]]  # [parent is content][element is content]

    def marginals(self, tree: PageTree) -> tuple[list[float], list[list[list[float]]]]:
        """The probability that each element is content, and of each pair (parent, element).

        Elements directly in the page's body have no parent in the model: the
        body holds articles and their surroundings alike. A page of nothing but
        text is all content.
        """
        count = len(tree.parents)
        own = [[0.0, sum(map(self.weights.__getitem__, f))] for f in tree.features]
        up = [[0.0, 0.0] for _ in range(count)]  # from an element to its parent
        for i in range(count - 1, 0, -1):
            parent = tree.parents[i]
            if parent > 0:
                for a in (0, 1):
                    up[i][a] = _log_sum(own[i][0] + self.inside[a][0], own[i][1] + self.inside[a][1])
                    own[parent][a] += up[i][a]
        belief, pairs = [0.0] * count, [[[0.0, 0.0], [0.0, 0.0]] for _ in range(count)]
        if all(features[0] == "tag:text" for features in tree.features[1:]):
            return [1.0] * count, pairs
        total = own  # becomes what the whole page says about an element
        for i in range(1, count):
            parent = tree.parents[i]
            if parent > 0:
                rest = [total[parent][a] - up[i][a] for a in (0, 1)]
                joint = [[rest[a] + self.inside[a][b] + own[i][b] for b in (0, 1)] for a in (0, 1)]
                whole = _log_sum(_log_sum(*joint[0]), _log_sum(*joint[1]))
                pairs[i] = [[math.exp(j - whole) for j in row] for row in joint]
                total[i] = [_log_sum(joint[0][b], joint[1][b]) for b in (0, 1)]
            belief[i] = 1 / (1 + math.exp(min(total[i][0] - total[i][1], 700.0)))
        return belief, pairs

    def extract(self, html: str) -> str:
        """The page's main text: its content blocks in page order, with an empty line between them."""
        tree = PageTree(html)
        belief, _ = self.marginals(tree)
        return "\n\n".join(text for node, text in tree.texts if belief[node] > 0.5)


def train(pages: list[str], epochs: int = 15, rate: float = 0.3) -> ContentModel:
    """Raise the likelihood of the labels (``data-main``), page by page.

    The gradient of a weight is how often it holds in the labels less how often
    the model expects it to.
    """
    model = ContentModel()
    trees = [PageTree(page) for page in pages]
    for epoch in range(epochs):
        step = rate / (1 + epoch / 3)
        for tree in trees:
            labels = [0]
            for parent, mark in zip(tree.parents[1:], tree.marks[1:]):
                labels.append(int(mark) if mark is not None else labels[parent])
            belief, pairs = model.marginals(tree)
            for i in range(1, len(labels)):
                for name in tree.features[i]:
                    model.weights[name] += step * (labels[i] - belief[i] - 0.001 * model.weights[name])
                if tree.parents[i] > 0:
                    for a in (0, 1):
                        for b in (0, 1):
                            seen = labels[tree.parents[i]] == a and labels[i] == b
                            model.inside[a][b] += step * 0.1 * (seen - pairs[i][a][b])
    return model


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add ``text`` (empty if there is none) and ``n_chars`` to ``page_id`` and ``url``. A null page is empty."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_pieces(batch, "html"):
                texts = [model.extract(html or "") for html in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_pydict(
                    {
                        "page_id": rows.column("page_id"),
                        "url": rows.column("url"),
                        "text": pa.array(texts, pa.string()),
                        "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                    }
                )

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, by a model trained on the labelled pages."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"), train(labelled_pages()))
