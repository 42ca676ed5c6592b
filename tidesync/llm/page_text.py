"""The visible text of web pages, laid out as a browser would space it.

A builder follows the page's tags with a stack of open elements: it closes what HTML lets authors
leave open, knows which elements are not shown, and writes text into the innermost flow. Blocks
begin on lines of their own, paragraphs keep a blank line between them, list items get markers
and indents, and table cells are padded to line up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_SHOWN = frozenset("head script style template noscript title datalist iframe object "
                      "defs desc metadata symbol annotation annotation-xml".split())  # the last six: parts of drawings and formulas
#: What a head may hold; any other tag, and text that is not blank, ends a head left open.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: Blank lines before and after each block element.
BLOCKS = {**dict.fromkeys("html body address article aside details dd div dl dt fieldset figcaption figure footer form "
                          "header legend li main nav option section summary tbody tfoot thead tr caption center text".split(), 0),
          **dict.fromkeys("blockquote h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split(), 1)}
#: Elements that a start tag ends if they are still open, and the elements beyond which it does not look.
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"})),
    "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, {"html"}),
}
_ENDS_P = frozenset(BLOCKS) - {"option", "tr", "tbody", "thead", "tfoot", "caption", "html", "body", "text"}
_WIDEST = 60  # cells beyond this many characters don't widen their column
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: A comment, a tag with its attributes, other markup, or text. An open quote or comment runs to the page's end.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)
    |(?P<text><?[^<]+|<)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_USED = re.compile("hidden|style|colspan|rowspan|start|value", re.I)
#: Elements whose content is no markup, with what ends it.
_RAW = {t: re.compile(f"</{t}(?=[\\s/>])|\\Z", re.I) for t in ("script", "style", "title", "textarea", "iframe")}


class Flow:
    """Lines of text with collapsed white space, margins and hanging indents."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.margin = 0
        self.space = False
        self.indents: list[str] = []
        self.marker = ""

    def add(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.split("\n")
            self._put(first)
            for line in rest:
                self.end_line()
                self.lines.append("") if not line and self.lines else self._put(line)
            return
        words = text.split()
        if not words:
            self.space |= bool(text) and bool(self.parts)
            return
        glue = " " if self.parts and (self.space or text[0].isspace()) else ""
        self._put(glue + " ".join(words))
        self.space = text[-1].isspace()

    def _put(self, text: str) -> None:
        if not text:
            return
        if not self.parts:
            if self.lines:
                self.lines += [""] * self.margin
            self.margin = 0
            indent = "".join(self.indents)
            self.parts.append(indent[: len(indent) - len(self.marker)] + self.marker)
            self.marker = ""
        self.parts.append(text)

    def end_line(self, margin: int = 0) -> None:
        if self.parts:
            self.lines.append("".join(self.parts).rstrip())
            self.parts, self.margin = [], 0
        self.space, self.margin = False, max(self.margin, margin)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


class Element:
    """An open element: ``hidden`` ones have no place on the page, those not ``seen`` have one without text."""

    __slots__ = ("tag", "hidden", "seen", "as_is", "flow", "rows", "number", "span", "depth")

    def __init__(self, tag: str, hidden: bool, seen: bool, as_is: bool, flow: Flow):
        self.tag, self.hidden, self.seen, self.as_is, self.flow = tag, hidden, seen, as_is, flow
        self.rows: list[list[tuple[str, int, int]]] | None = None
        self.number = 0
        self.span = self.depth = 1


def whole_number(text: str | None, default: int, least: int = -10**9, most: int = 10**9) -> int:
    """The number an attribute states, kept within limits; ``default`` if it states none."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})(?![0-9])", text or "")
    return min(max(int(found[1]), least), most) if found else default


def fill_spans(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int]]]:
    """Rows of (text, columns) from cells of (text, columns, rows), empty where a cell from above reaches down."""
    out = []
    reaching: dict[int, tuple[int, int]] = {}  # first column: columns taken, and the row where they are free again
    for number, row in enumerate(rows):
        at, filled = 0, []
        for text, span, depth in row:
            while (above := reaching.get(at)) and above[1] > number:
                filled.append(("", above[0]))
                at += above[0]
            filled.append((text, span))
            if depth > 1:
                reaching[at] = span, number + depth
            at += span
        out.append(filled)
    return out


def align(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Lines of a table whose cells (text and columns taken) are padded to their column's width.

    Lines of more than 60 characters are kept whole, but don't widen the column for the other rows.
    """
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for text, span in row:
            if span == 1:
                widths[at] = max([widths.get(at, 0), *(len(x) for x in text.split("\n") if len(x) <= _WIDEST)])
            at += span
    out = []
    for row in rows:
        cells = [text.split("\n") for text, _ in row]
        for k in range(max(map(len, cells), default=0)):
            line, at = [], 0
            for (_, span), own in zip(row, cells):
                width = sum(widths.get(i, 0) for i in range(at, at + span)) + 2 * (span - 1)
                line.append((own[k] if k < len(own) else "").ljust(width))
                at += span
            out.append("  ".join(line).rstrip())
    return out


class PageText:
    """Builds the text of one page; call ``read`` with the HTML, then ``result``."""

    def __init__(self) -> None:
        self.open = [Element("", False, True, False, Flow())]
        self.counts: dict[str, int] = {}  # open elements by tag, so that most searches need no walk

    def _find(self, tags: set[str] | frozenset[str], beyond: set[str]) -> int:
        """Place of the outermost open element among ``tags`` above the nearest one of ``beyond``; 0 if none."""
        found = 0
        if any(self.counts.get(t) for t in tags):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in beyond:
                    break
                if self.open[i].tag in tags:
                    found = i
        return found

    def read(self, html: str) -> None:
        at, end = 0, len(html)
        while at < end:
            token = _TOKEN.match(html, at)
            at = token.end()
            if text := token["text"]:
                self.data(unescape(text) if "&" in text else text)
            elif tag := token["tag"]:
                tag = tag.lower()
                if token["end"]:
                    self.end(tag)
                    continue
                own = token["attributes"]
                if own.endswith("/") and (tag in ("svg", "math") or self.counts.get("svg") or self.counts.get("math")):
                    continue  # in drawings and formulas, such a tag is a whole, empty element
                self.start(tag, {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(own)}
                           if own and _USED.search(own) else {})
                if tag in _RAW:
                    upto = _RAW[tag].search(html, at).start()
                    if tag == "textarea":
                        self.data(unescape(html[at:upto]))
                    at = upto

    def start(self, tag: str, own: dict[str, str]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in _IMPLIED and (at := self._find(*_IMPLIED[tag])):
            self._close(at)
        if tag in _ENDS_P and (at := self._find({"p"}, {"td", "th", "table", "button"})):
            self._close(at)
        if tag in ("td", "th") and self.counts.get("table") and not self._find({"tr"}, {"table"}):
            self.start("tr", {})
        top = self.open[-1]
        style = own.get("style", "")
        hidden = top.hidden or tag in NOT_SHOWN or "hidden" in own or bool(_NO_DISPLAY.search(style))
        visibility = _VISIBILITY.search(style)
        seen = visibility[1].lower() == "visible" if visibility else top.seen
        if top.tag == "mfrac":
            top.number += 1
            if top.number == 2:
                self.data("/")
        if tag == "br" and not hidden:
            top.flow.end_line() if top.flow.parts else top.flow.end_line(1)
        elif tag in BLOCKS and not hidden:
            top.flow.end_line(BLOCKS[tag] if not (tag in ("ul", "ol") and self.counts.get("li")) else 0)
        if tag in VOID:
            return
        new = Element(tag, hidden, seen, top.as_is or tag in ("pre", "textarea"), top.flow)
        if not hidden:
            if tag == "table":
                new.rows = []
            elif tag == "tr" and (table := self._table()):
                table.rows.append([])
            elif tag in ("td", "th") and self._table():
                new.flow = Flow()
                new.span = whole_number(own.get("colspan"), 1, 1, 1000)
                new.depth = whole_number(own.get("rowspan"), 1, 0, 65534) or 65534  # 0: down to the last row
            elif tag == "li":
                parent = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), top)
                parent.number = whole_number(own.get("value"), parent.number + 1)
                new.flow.marker = f"{parent.number}. " if parent.tag == "ol" else "- "
                new.flow.indents.append(" " * len(new.flow.marker))
            elif tag == "ol":
                new.number = whole_number(own.get("start"), 1) - 1
            elif tag in ("blockquote", "dd"):
                new.flow.indents.append("  ")
        self.open.append(new)
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if tag == "p" and not self.counts.get("p"):
            self.open[-1].flow.end_line(1)
        if not self.counts.get(tag):
            return
        beyond = {"table"} if tag != "table" else set()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close(i)
                break
            if self.open[i].tag in beyond:
                break

    def data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._close(len(self.open) - 1)
        top = self.open[-1]
        if not top.hidden and top.seen and not (top.tag in ("table", "tr", "tbody", "thead", "tfoot") and data.isspace()):
            top.flow.add(data, top.as_is)

    def _table(self) -> Element | None:
        return next((e for e in reversed(self.open) if e.tag == "table" and e.rows is not None), None)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            done = self.open.pop()
            self.counts[done.tag] -= 1
            if done.hidden:
                continue
            if done.tag in ("td", "th") and (table := self._table()):
                table.rows[-1].append((done.flow.text(), done.span, done.depth))
            elif done.rows is not None:
                done.flow.end_line()  # text between the cells stands before the table
                for line in align(fill_spans(done.rows)):
                    done.flow._put(line)
                    done.flow.end_line()
            elif done.tag in ("li", "blockquote", "dd"):
                done.flow.end_line()
                done.flow.indents.pop()
                done.flow.marker = ""
            if done.tag in BLOCKS:
                done.flow.end_line(BLOCKS[done.tag] if not (done.tag in ("ul", "ol") and self.counts.get("li")) else 0)

    def result(self) -> str:
        self._close(1)
        return self.open[0].flow.text().strip("\n")


def page_text(html: str | None) -> str:
    """All visible text of a page; empty for NULL."""
    page = PageText()
    page.read(html or "")
    return page.result()


def extract_text(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """The visible text of every page: ``page_id`` and ``text``, one row per input row.

    NULL and empty pages give an empty text; broken markup is read the way the open elements
    suggest and never fails. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(h) for h in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])
    return pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(html).cast("string").alias("html")) \
        .mapInArrow(run, "page_id long, text string")
