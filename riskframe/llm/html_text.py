"""Visible text of web pages, laid out roughly as a browser shows it.

A page is read into a tree, adding the end tags that HTML lets authors leave out. Then all text
that is not hidden is written: blocks on lines of their own, paragraphs and headings apart, list
items with their marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "svg", "datalist", "audio", "video", "canvas"}
SPACED_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED_BLOCKS | {
    "address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer", "form",
    "header", "html", "legend", "li", "main", "nav", "option", "section", "summary", "tbody", "td", "tfoot", "th", "thead", "tr",
}
#: Elements that a start tag ends, and the elements beyond which it ends nothing.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "thead": ({"tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
#: Elements that may stand in a head; any other start tag ends it.
HEAD_CONTENT = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Elements that "/>" ends; HTML's own elements stay open.
FOREIGN = {"svg", "math"}
#: Cells longer than this are not padded, and make no other cell of their column wider.
LONGEST_PADDED = 60
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)


@dataclass
class Element:
    """`hidden` holds for all that is inside; `visible` until an element inside says otherwise (None: nothing said)."""

    tag: str
    hidden: bool = False
    visible: bool | None = None
    start: int = 1
    children: list[Element | str] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Build a tree of elements and text from tags in any state."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self._path = [self.root]
        self._places: dict[str, list[int]] = defaultdict(list)  # depths of the open elements of each tag

    def _innermost(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element with one of these tags, or 0."""
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=0)

    def _open(self, element: Element) -> None:
        self._path[-1].children.append(element)
        if element.tag not in VOID:
            self._places[element.tag].append(len(self._path))
            self._path.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self._path) > depth:
            self._places[self._path.pop().tag].pop()

    def _close(self, tags: set[str], within: set[str]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(within):
            self._close_from(depth)

    def _leave_head(self) -> None:
        if self._path[-1].tag == "head":
            self._close_from(len(self._path) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self._leave_head()
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        values = dict(attrs)
        if tag in {"td", "th"} and self._innermost({"table"}) > self._innermost({"tr"}):
            self._open(Element("tr"))
        style = values.get("style") or ""
        hidden = tag in HIDDEN or "hidden" in values or bool(_NO_DISPLAY.search(style))
        said = _VISIBILITY.search(style)
        start = values.get("start") or ""
        first = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        self._open(Element(tag, hidden, said and said[1].lower() == "visible", first))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN:
            self._close_from(len(self._path) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"table"} if tag not in {"table", "html", "body"} else set())

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\f\r"):
            self._leave_head()
        self._path[-1].children.append(data)


class Page:
    """Lines of text being written; blanks run together except in preformatted text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []

    def text(self, data: str) -> None:
        self._line.append(data)

    def end_line(self, preformatted: bool = False) -> None:
        line = "".join(self._line)
        self._line = []
        if preformatted:
            self.lines += line.strip("\n").split("\n")
        elif line := " ".join(line.split()):
            self.lines.append(line)

    def gap(self) -> None:
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def finished(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _table_lines(rows: list[list[str]]) -> list[str]:
    """Cells of one line each, in columns as wide as their widest cell of at most LONGEST_PADDED."""
    widths = [max((len(row[i]) for row in rows if i < len(row) and len(row[i]) <= LONGEST_PADDED), default=0) for i in range(max(map(len, rows), default=0))]
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip() for row in rows if any(row)]


def render(root: Element) -> str:
    """Write a tree's visible text. It keeps its own stack, so depth of nesting does not matter."""
    page = Page()
    # Each entry: element, its children that are left, the page it writes to, and list or table state.
    stack: list[tuple[Element, Iterator[Element | str], Page, dict]] = [(root, iter(root.children), page, {})]
    while stack:
        element, children, out, state = stack[-1]
        child = next(children, None)
        if isinstance(child, str):
            if state.get("visible", True):
                out.text(child)
            continue
        if child is None:
            stack.pop()
            _leave(element, out, state, stack)
            continue
        if child.hidden:
            continue
        if child.tag == "br":
            out.end_line("pre" in state)
            continue
        own = {k: v for k, v in state.items() if k in {"table", "pre", "visible"}}
        if child.visible is not None:
            own["visible"] = child.visible
        target = out
        if child.tag in BLOCKS:
            out.end_line("pre" in state)
            if child.tag in SPACED_BLOCKS and "item" not in state:
                out.gap()
        if child.tag in {"ul", "ol"}:
            own["next"] = [child.start if child.tag == "ol" else None]
        elif child.tag == "li":
            number = state.get("next", [None])
            own["mark"] = "- " if number[0] is None else f"{number[0]}. "
            number[0] = None if number[0] is None else number[0] + 1
            own["item"], target = True, Page()
        elif child.tag == "table":
            own["table"] = []
        elif child.tag == "tr" and "table" in state:
            state["table"].append([])
        elif child.tag in {"td", "th"} and state.get("table"):
            own, target = {"cell": state["table"][-1], "visible": own.get("visible", True)}, Page()
        elif child.tag == "pre":
            own["pre"] = True
        stack.append((child, iter(child.children), target, own))
    return "\n".join(page.finished())


def _leave(element: Element, out: Page, state: dict, stack: list) -> None:
    """Finish an element: hand what it gathered to the page around it."""
    if not stack:
        return
    around = stack[-1][2]
    if "cell" in state and element.tag in {"td", "th"}:
        state["cell"].append(" ".join(line for line in out.finished() if line))
    elif element.tag == "li":
        lines = out.finished()
        indent = " " * len(state["mark"])
        around.lines += [(indent if i else state["mark"]) + line if line else "" for i, line in enumerate(lines)]
    elif element.tag == "table":
        out.end_line()
        out.lines += _table_lines(state["table"])
    elif element.tag in BLOCKS:
        out.end_line(element.tag == "pre" or "pre" in state)
    if element.tag in SPACED_BLOCKS and "item" not in stack[-1][3]:
        around.gap()


def visible_text(html: str | None) -> str:
    """Text of a page; null and empty pages have none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Replace `html` by the visible text of each page, in `column`; all other columns stay."""
    others = [c for c in pages.columns if c not in {"html", column}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array([visible_text(html.as_py()) for html in part.column("html")], pa.string())
                yield pa.record_batch([*(part.column(c) for c in others), texts], names=[*others, column])

    return pages.select(*others, "html").mapInArrow(run, T.StructType([*(pages.schema[c] for c in others), T.StructField(column, T.StringType())]))
