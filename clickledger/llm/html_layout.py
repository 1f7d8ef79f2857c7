"""All visible text of web pages, laid out as a browser would stack it.

A small tree builder closes the tags that HTML leaves implied, visibility rules skip what a reader
would not see, and a renderer writes blocks on lines of their own, list items with their marks and
table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
ATTRIBUTES = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+(?=>)")  # a quote counts after an equals sign only
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
SPACES = re.compile(r"[ \t\n\r\f]+")
SPAN = re.compile(r"\s*(\d{1,9})")
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "title", "datalist", "svg", "audio", "video", "object"}
PARAGRAPH = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}
BLOCK = PARAGRAPH | {"html", "body", "div", "section", "article", "aside", "header", "footer", "main", "nav", "form", "fieldset",
                     "address", "li", "dt", "dd", "tr", "thead", "tbody", "tfoot", "caption", "figcaption", "details", "summary", "hr"}
# A tag that starts closes these open ones, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
        "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select"})}
# What each part of a table may stand in; other open elements end before it.
ROWS = {"table", "thead", "tbody", "tfoot"}
PARTS = {"caption": {"table"}, "colgroup": {"table"}, "col": {"table", "colgroup"}, "thead": {"table"}, "tbody": {"table"},
         "tfoot": {"table"}, "tr": ROWS, "td": ROWS | {"tr"}, "th": ROWS | {"tr"}}
NO_CELL = ROWS | {"tr", "colgroup"}
WIDEST = 60  # characters up to which a column follows its widest cell
FARTHEST = 240  # spaces between two cells of a row
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that one cell may span in HTML
# All that may stand in a head; anything else ends it.
IN_HEAD = {"html", "head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}


@dataclass
class Node:
    """An element with its child elements and texts, in order."""

    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)
    lines: list[str] = field(default_factory=list)  # of a table, once it is laid out


class Tags:
    """Finds the tags of a page in one pass, also where they never close."""

    def __init__(self, page: str):
        self.page, self.last, self.quotes = page, page.rfind(">"), True

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """Start, end, whether it closes an element, name and attributes of the next tag; comments have no name."""
        while tag := TAG.search(self.page, at):
            at = tag.end()
            if tag[0] == "<!--":
                end = self.page.find("-->", at)
                return tag.start(), end + 3 if end >= 0 else len(self.page), False, "", ""
            if at > self.last:
                continue
            found = ATTRIBUTES.match(self.page, at) if self.quotes else None
            # Where quotes leave no end to a tag, they are damaged: from there on each tag ends at the next bracket.
            self.quotes = found is not None
            end = found.end() if found else self.page.index(">", at)
            return tag.start(), end + 1, bool(tag[1]), (tag[2] or "").lower(), self.page[at:end]
        return None


def build(page: str) -> Node:
    """The element tree of a page; unknown end tags are ignored, open elements end with their parent."""
    stack, at, tags = [Node("html")], 0, Tags(page)
    is_open: Counter[str] = Counter()

    def close(tags: set[str], within: set[str]) -> None:
        if not any(is_open[t] for t in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in within:
                return
            if stack[depth].tag in tags:
                is_open.subtract(n.tag for n in stack[depth:])
                del stack[depth:]
                return

    def put(child: Node | str) -> None:
        if stack[-1].tag == "head" and (SPACES.sub("", child) if isinstance(child, str) else child.tag not in IN_HEAD):
            close({"head"}, set())
        if is_open["table"] and stack[-1].tag in NO_CELL and (
                SPACES.sub("", child) if isinstance(child, str) else child.tag not in PARTS.keys() | {"script", "style", "template"}):
            # Content outside the cells goes in front of the table, which is the last child of its parent so far.
            depth = next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == "table")
            stack[depth - 1].children.insert(-1, child)
        else:
            stack[-1].children.append(child)

    while tag := tags.after(at):
        start, end, closes, name, attributes = tag
        if start > at:
            put(html.unescape(page[at:start]))
        at = end
        if not name:
            continue
        if closes:
            close({name}, {"table"} - {name} if name not in ("table", "body", "html") else set())
            continue
        if name in BLOCK:
            close({"p"}, {"table", "button"})
        if name in ENDS:
            close(*ENDS[name])
        if is_open["table"] and name == "table" and stack[-1].tag in NO_CELL:
            close({"table"}, set())
        elif is_open["table"] and name in PARTS:
            while stack[-1].tag not in PARTS[name]:
                is_open[stack.pop().tag] -= 1
            if name in ("td", "th") and stack[-1].tag != "tr":
                row = Node("tr")
                put(row)
                stack.append(row)
                is_open["tr"] += 1
        node = Node(name, attributes)
        put(node)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            inside = page[at:end.start() if end else len(page)]
            node.children.append(html.unescape(inside) if name == "textarea" else inside)
            at = end.end() if end else len(page)
        elif name not in VOID and not attributes.endswith("/"):
            stack.append(node)
            is_open[name] += 1
    put(html.unescape(page[at:]))
    return stack[0]


def attributes_of(node: Node) -> dict[str, str]:
    """Names and values; a name without a value has an empty one."""
    return {m[0].lower(): m[1] or m[2] or m[3] for m in ATTRIBUTE.findall(node.attributes)}


def visible(node: Node) -> bool:
    """False for elements that a browser does not show."""
    if node.tag in UNSEEN:
        return False
    if not node.attributes.strip():
        return True
    named = attributes_of(node)
    return not ("hidden" in named or HIDING.search(named.get("style", "")) or node.tag == "input")


class Page:
    """Collects lines; an empty one separates paragraphs."""

    def __init__(self):
        self.lines, self.line = [], []
        self.mark = ""  # of a list item whose text has not begun
        self.written: Node | None = None  # the open element whose text stays as it is written
        self.before = 0  # lines in front of that element

    def end_line(self, paragraph: bool = False) -> None:
        """Finish the current line, and the paragraph."""
        text = "".join(self.line)
        text = text.rstrip() if self.written else SPACES.sub(" ", text).strip(" ")
        self.line = []
        if text:
            self.lines.append(self.mark + text)
            self.mark = ""
        if paragraph and self.lines and self.lines[-1]:
            self.lines.append("")

    def break_line(self) -> None:
        """Start a new line; text kept as written also keeps its empty lines."""
        count = len(self.lines)
        self.end_line()
        if self.written and self.before < count == len(self.lines):
            self.lines.append("")

    def end_mark(self) -> None:
        """Put the mark of an item without text on a line of its own."""
        if self.mark:
            self.lines.append(self.mark.rstrip())
            self.mark = ""

    def end_written(self) -> None:
        """Finish text kept as written, without the empty lines at its end."""
        self.end_line()
        while len(self.lines) > self.before and not self.lines[-1]:
            self.lines.pop()
        self.written = None

    def text(self) -> str:
        """All lines, without empty ones at the end."""
        self.end_line()
        self.end_mark()
        return "\n".join(self.lines).rstrip("\n")


def spans(cell: Node) -> tuple[int, int]:
    """Columns and rows that a cell takes."""
    if "span" not in cell.attributes.lower():
        return 1, 1
    named = attributes_of(cell)
    columns, rows = (int(m[1]) if (m := SPAN.match(named.get(k, ""))) else 1 for k in ("colspan", "rowspan"))
    return min(columns or 1, MOST_COLUMNS), min(rows or MOST_ROWS, MOST_ROWS)


def table(node: Node) -> list[str]:
    """Lines of a table's rows, with cells below each other where they share a column.

    A column is as wide as its widest cell of up to ``WIDEST`` characters; longer cells push on the rest of their row.
    """
    rows: list[list[tuple[int, int, str]]] = []  # first column, columns and text of each cell
    lines, todo = [], [node]
    taken: dict[int, tuple[int, int]] = {}  # by first column: the column after a cell of an earlier row, and its last row
    while todo:
        part = todo.pop()
        if part.tag == "tr":
            row, at = [], 0
            for cell in part.children:
                if not isinstance(cell, Node) or not visible(cell):
                    continue
                while at in taken and taken[at][1] >= len(rows):
                    at = taken[at][0]
                wide, high = spans(cell)
                row.append((at, wide, " ".join(render(cell).split())))
                if high > 1 and at < MOST_COLUMNS:
                    taken[at] = at + wide, len(rows) + high - 1
                at += wide
            rows.append(row)
        elif part.tag == "caption":
            lines.append(" ".join(render(part).split()))
        else:
            if part.tag in ("thead", "tbody", "tfoot"):
                taken.clear()
            todo += [c for c in reversed(part.children) if isinstance(c, Node) and visible(c)]
    widths: dict[int, int] = {}  # of the columns in which a cell begins
    for row in rows:
        for at, wide, text in row:
            widths[at] = max(widths.get(at, 0), len(text) if wide == 1 and len(text) <= WIDEST else 0)
    starts, left = {}, 0
    for at in sorted(widths):
        starts[at], left = left, left + widths[at] + 2
    for row in rows:
        line, size = [], 0
        for at, _, text in row:
            if text:
                gap = min(max(starts[at] - size, 2 if size else 0), FARTHEST)
                line += [" " * gap, text]
                size += gap + len(text)
        lines.append("".join(line))
    return lines


def lay_out(root: Node) -> str:
    """The visible text of a page.  Inner tables come first, so that tables may be nested to any depth."""
    todo, tables = [root], []
    while todo:
        node = todo.pop()
        if node.tag == "table":
            tables.append(node)
        todo += [c for c in node.children if isinstance(c, Node)]
    for node in reversed(tables):
        node.lines = table(node)
    return render(root)


def render(root: Node) -> str:
    """The visible text below a node whose inner tables are laid out.  Elements may be nested to any depth."""
    page, todo = Page(), [(root, "open", "")]
    while todo:
        node, step, mark = todo.pop()
        if isinstance(node, str):
            first, *others = node.split("\n") if page.written else [node]
            page.line.append(first)
            for line in others:
                page.break_line()
                page.line.append(line)
            continue
        block, paragraph = node.tag in BLOCK, node.tag in PARAGRAPH and mark != "nested"
        if step == "close":
            if node is page.written:
                page.end_written()
            page.end_line(paragraph)
            if node.tag == "li":
                page.end_mark()
            continue
        if not visible(node):
            continue
        if node.tag == "br":
            page.break_line()
            continue
        if block and node is not root:
            page.end_line(paragraph)
            todo.append((node, "close", mark))
        if node.tag == "table" and node is not root:
            page.end_mark()
            page.lines += node.lines
            continue
        if node.tag == "li":
            page.mark += f"{mark or '-'} "
        elif node.tag == "pre" and not page.written:
            page.written, page.before = node, len(page.lines)
        number, inside = 0, []
        for child in node.children:
            mark_of = ""
            if isinstance(child, Node) and child.tag == "li" and node.tag == "ol":
                number += 1
                mark_of = f"{number}."
            elif isinstance(child, Node) and child.tag in ("ul", "ol") and node.tag == "li":
                mark_of = "nested"
            inside.append((child, "open", mark_of))
        todo += reversed(inside)
    return page.text()


def visible_text(page: Column) -> Column:
    """The visible text of each page; empty for a null or empty one."""
    @F.pandas_udf("string")
    def laid_out(pages: pd.Series) -> pd.Series:
        return pd.Series([lay_out(build(p)) if p else "" for p in pages], dtype=object)
    return laid_out(page)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``."""
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
