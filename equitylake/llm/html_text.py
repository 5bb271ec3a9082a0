"""Visible text of web pages, laid out as a reader sees it.

A page is parsed into nested elements, with missing end tags implied. Elements that a browser
doesn't show give no text. Blocks start lines of their own, headings and paragraphs stand apart,
list items carry their bullet or number, and table cells are padded into aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import text_or_empty

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: Parts of drawings and formulas that describe or define and aren't shown in place.
UNSEEN_IN = {"svg": frozenset("desc metadata defs symbol".split()), "math": frozenset(("annotation", "annotation-xml"))}
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("title meta link base style script noscript template noframes basefont bgsound".split())
#: Blocks set off by an empty line, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset(
    "html body div section article header footer main nav aside address form fieldset legend li dt dd tr caption figcaption details summary center option hr".split()
)
#: Elements that a start tag closes if one is open, and the elements that search stops at.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}), "tfoot": ({"tbody", "thead"}, {"table"}), "body": ({"head"}, set()),
}
CLOSES_PARAGRAPH = BLOCKS - {"html", "body", "option", "tr", "legend", "summary", "caption"}
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Tables inside this many others are set as plain blocks.
DEEPEST_TABLE = 8
#: The most columns and rows that HTML lets a cell cover.
WIDEST = {"colspan": 1000, "rowspan": 65534}


class _Flow:
    """Text of one column: lines are collapsed and blocks separated as asked."""

    def __init__(self):
        self.parts, self.breaks, self.space = [], 0, False

    def add(self, text: str, keep: bool = False) -> None:
        body = text if keep else " ".join(text.split())
        if not body:
            self.space |= bool(text)
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.space or text[0].isspace()) and not keep:
            self.parts.append(" ")
        self.parts.append(body)
        self.breaks, self.space = 0, text[-1].isspace() and not keep

    def line(self, least: int) -> None:
        self.breaks = max(self.breaks, least)

    def text(self) -> str:
        return "".join(self.parts)


class _Cell(NamedTuple):
    text: str
    columns: int
    rows: int


class _Element:
    __slots__ = ("tag", "hidden", "flow", "rows", "number", "span")

    def __init__(self, tag: str, hidden: bool):
        self.tag, self.hidden, self.flow, self.rows, self.number, self.span = tag, hidden, None, None, None, (1, 1)


def _span(given: dict, name: str) -> int:
    """How many columns or rows a cell covers; a ``rowspan`` of 0 covers all that follow."""
    value = given.get(name) or ""
    size = int(value) if re.fullmatch("[0-9]{1,9}", value) else 1
    return min(size or (1 if name == "colspan" else WIDEST[name]), WIDEST[name])


def _placed(rows: list[list[_Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells as (first column, column after the last, lines). A cell takes the next column
    that no cell from a row above reaches into. Columns in which no cell starts are left out."""
    above: list[tuple[int, int, int]] = []
    placed = []
    for i, row in enumerate(rows):
        reaching, above = sorted(cell for cell in above if cell[2] > i), []
        for start, end, last in reaching:
            if above and above[-1][1:] == (start, last):
                start = above.pop()[0]
            above.append((start, end, last))
        column, k, line = 0, 0, []
        for cell in row:
            while k < len(above) and above[k][0] <= column:
                column, k = max(column, above[k][1]), k + 1
            line.append((column, column + cell.columns, cell.text.split("\n")))
            if cell.rows > 1:
                above.append((column, column + cell.columns, min(i + cell.rows, len(rows))))
            column += cell.columns
        placed.append(line)
    starts = sorted({start for line in placed for start, _, _ in line})
    return [[(bisect_left(starts, start), bisect_left(starts, end), lines) for start, end, lines in line] for line in placed]


def _aligned(rows: list[list[_Cell]]) -> str:
    """Rows of cells as lines with two spaces between columns; tall cells take several lines, and
    merged cells the room of all their columns. Rows without text are left out."""
    placed = _placed(rows)
    widths = [0] * max((end for row in placed for _, end, _ in row), default=0)
    for start, end, lines in sorted((cell for row in placed for cell in row), key=lambda cell: cell[1] - cell[0]):
        room = sum(widths[start:end]) + 2 * (end - start - 1)
        widths[end - 1] += max(0, max(map(len, lines)) - room)
    left = list(accumulate((width + 2 for width in widths), initial=0))
    out = []
    for row in placed:
        if not any(lines != [""] for _, _, lines in row):
            continue
        for k in range(max(len(lines) for _, _, lines in row)):
            parts, at = [], 0
            for start, _, lines in row:
                if k < len(lines) and lines[k]:
                    parts += [" " * (left[start] - at), lines[k]]
                    at = left[start] + len(lines[k])
            out.append("".join(parts).rstrip())
    return "\n".join(out)


class PageRenderer(HTMLParser):
    """Builds the open elements as tags arrive and writes each text where it belongs."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.flows, self.open, self.lists, self.tables, self.pre = [_Flow()], [], [], 0, 0
        self.counts: dict[str, int] = {}

    @property
    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1].hidden

    def _leave_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self._end(self.open.pop())

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in CLOSES_PARAGRAPH and self.counts.get("p"):
            self._close({"p"}, {"td", "th", "table", "li"})
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        given = dict(attrs)
        hidden = self.hidden or tag in UNSEEN or self._describes(tag) or "hidden" in given or bool(HIDING_STYLE.search(given.get("style") or ""))
        flow = self.flows[-1]
        if not hidden:
            if tag == "br":
                flow.breaks += 1
            elif tag == "text" and self.counts.get("svg"):
                flow.space = True
            elif tag in BLOCKS:
                flow.line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.counts.get("li")) else 1)
        if tag in VOID:
            return
        element = _Element(tag, hidden)
        self.open.append(element)
        self.counts[tag] = self.counts.get(tag, 0) + 1
        if tag in ("ul", "ol"):
            self.lists.append(element)
        if hidden:
            return
        if tag == "ol":
            start = given.get("start") or ""
            element.number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        elif tag == "li":
            self._bullet()
        elif tag == "table" and self.tables < DEEPEST_TABLE:
            element.rows, self.tables = [], self.tables + 1
        elif tag in ("tr", "td", "th") and (table := self._table()):
            if tag == "tr" or not table.rows:
                table.rows.append([])
            if tag != "tr":
                element.flow, element.span = _Flow(), (_span(given, "colspan"), _span(given, "rowspan"))
                self.flows.append(element.flow)
        elif tag == "pre":
            self.pre += 1

    def _describes(self, tag: str) -> bool:
        return any(tag in tags and self.counts.get(outer) for outer, tags in UNSEEN_IN.items())

    def _table(self) -> _Element | None:
        return next((e for e in reversed(self.open) if e.rows is not None), None) if self.tables else None

    def _bullet(self) -> None:
        mark = "- "
        if self.lists and self.lists[-1].number is not None:
            mark, self.lists[-1].number = f"{self.lists[-1].number}. ", self.lists[-1].number + 1
        self.flows[-1].add("  " * max(0, len(self.lists) - 1) + mark, keep=True)

    def handle_endtag(self, tag):
        if self.counts.get(tag):
            self._close({tag}, set() if tag in ("table", "body", "html") else {"td", "th"} - {tag})

    def _close(self, tags: set[str], until: set[str]) -> None:
        """End the innermost open element of ``tags`` and all within it, unless one of ``until`` is nearer."""
        if not any(self.counts.get(t) for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._end(self.open.pop())
                return
            if self.open[i].tag in until:
                return

    def _end(self, element: _Element) -> None:
        self.counts[element.tag] -= 1
        if element.tag in ("ul", "ol"):
            self.lists.pop()
        if element.hidden:
            return
        if element.flow:
            self.flows.pop()
            table = self._table()
            (table.rows[-1] if table else []).append(_Cell(element.flow.text(), *element.span))
        elif element.rows is not None:
            self.tables -= 1
            self.flows[-1].add(_aligned(element.rows), keep=True)
        elif element.tag == "pre":
            self.pre -= 1
        elif element.tag == "text" and self.counts.get("svg"):
            self.flows[-1].space = True
        if element.tag in BLOCKS:
            self.flows[-1].line(2 if element.tag in SPACED and not (element.tag in ("ul", "ol") and self.counts.get("li")) else 1)

    def handle_data(self, data):
        if data.strip():
            self._leave_head()
        if not self.hidden:
            self.flows[-1].add(data, keep=bool(self.pre) and bool(data.strip()))

    def result(self) -> str:
        self.close()
        while self.open:
            self._end(self.open.pop())
        return self.flows[0].text()


def page_text(html: str) -> str:
    renderer = PageRenderer()
    renderer.feed(html)
    return renderer.result()


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the visible text, and ``n_chars``; existing columns of these names are replaced.

    Null and empty pages give empty text. Text without any tag is a paragraph.
    """

    @F.pandas_udf("string")
    def render(html: pd.Series) -> pd.Series:
        return pd.Series([page_text(h) for h in html], dtype="object")

    return pages.withColumn("text", render(text_or_empty(html_col))).withColumn("n_chars", F.length("text"))
