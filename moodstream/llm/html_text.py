"""The visible text of web pages, laid out as a reader would see it.

A small tree builder follows the tags with HTML's rules for tags that may be left out, and hides
what a browser hides.  Blocks start on lines of their own, paragraphs have a blank line between
them, list items keep their marks and indentation, and table columns are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from moodstream.llm.arrays import byte_slices

_MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"  # comments
    r"|<[!?][^>]*>?"  # doctype, processing instructions
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+)>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)")
_SPACES = re.compile(r"[ \t\n\r\f]+")

_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_HIDDEN = {"head", "script", "style", "template", "title", "iframe", "noembed", "noframes", "noscript", "datalist", "audio", "video", "canvas", "object", "rp"}
#: Parts of drawings and formulas that are not drawn.
_NOT_DRAWN = {"desc", "metadata", "defs", "symbol", "clippath", "mask", "pattern", "marker", "annotation", "annotation-xml"}
#: Inputs that don't show their value as text.
_NO_TEXT = {"hidden", "password", "checkbox", "radio", "file", "range", "color", "image"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}
_BLOCKS = _PARAGRAPHS | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dt", "fieldset",
    "figcaption", "footer", "form", "header", "hgroup", "html", "legend", "li", "main", "menu", "nav", "search", "section", "summary",
}

#: A start tag closes these open elements, up to the nearest of the second set.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, {"ruby"})),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
    "body": ({"head"}, set()),
}
_TABLE_PARTS = {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
#: Where only parts of a table may stand, and what else may.
_TABLE_CONTEXT = {"table", "colgroup", "thead", "tbody", "tfoot", "tr"}
_IN_TABLE = _TABLE_PARTS - {"table"} | {"colgroup", "col", "form", "script", "style", "template"}
_IN_HEAD = {"base", "link", "meta", "title", "noscript", "noframes", "style", "script", "template"}
_SCOPES = {"table", "td", "th", "caption", "html", "body"}


@dataclass
class Element:
    """An open or finished element; children are elements and strings."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)

    def _styles(self) -> dict[str, str]:
        style = self.attributes.get("style")
        return dict(_STYLE.findall(style.lower())) if style else {}

    def hidden(self) -> bool:
        """Whether the element and all in it take no part in the layout."""
        given, display = self.attributes, self._styles().get("display")
        if self.name in _HIDDEN or (self.name == "dialog" and "open" not in given):
            return True
        return display == "none" if display else "hidden" in given

    def visible(self, around: bool) -> bool:
        """Whether its text is drawn, given whether that of the element around it is; unlike hidden(), parts may differ."""
        visibility = self._styles().get("visibility", "inherit")
        return around if visibility in ("inherit", "unset") else visibility not in ("hidden", "collapse")

    def shown(self) -> list:
        """Its children; of closed details only the summary."""
        if self.name != "details" or "open" in self.attributes:
            return self.children
        return [x for x in self.children if isinstance(x, Element) and x.name == "summary"][:1]

    def span(self, name: str) -> int:
        """Number of rows or columns that a cell takes."""
        given = self.attributes.get(name, "")
        return max(1, int(given)) if re.fullmatch(r"\d{1,5}", given, re.ASCII) else 1


def parse_html(html: str) -> Element:
    """The tree of a page.  Unclosed and stray tags are handled as browsers do in the common cases."""
    page = Element("html")
    open_elements, open_names, at = [page], Counter(), 0

    def close(names: set[str], within: set[str], nearest: bool = False) -> None:
        """Closes the outermost (or nearest) of these elements that is open inside the nearest scope."""
        if not any(open_names[x] for x in names):
            return
        found = 0
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i].name in names:
                found = i
                if nearest:
                    break
            elif open_elements[i].name in within:
                break
        if found:
            open_names.subtract(x.name for x in open_elements[found:])
            del open_elements[found:]

    def add(child: Element | str) -> None:
        """Puts a child into the innermost open element; what cannot stand in a table goes before it."""
        stray = child.strip(" \t\n\r\f") if isinstance(child, str) else child.name not in _IN_TABLE
        if stray and open_elements[-1].name == "head" and (isinstance(child, str) or child.name not in _IN_HEAD):
            close({"head"}, set())
        i = len(open_elements) - 1
        if stray and open_elements[i].name in _TABLE_CONTEXT:
            while i and open_elements[i].name in _TABLE_CONTEXT - {"table"}:
                i -= 1
            if i and open_elements[i].name == "table":
                open_elements[i - 1].children.insert(-1, child)  # an open table is its parent's last child
                return
        open_elements[-1].children.append(child)

    while at < len(html):
        tag = _MARKUP.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            add(unescape(text))
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            if name == "p" and not open_names["p"]:
                add(Element("p"))  # browsers make an empty paragraph of it
            close({name}, ({"table"} if name in _TABLE_PARTS else _SCOPES) - {name}, nearest=True)
            continue
        if name in _CLOSES:
            close(*_CLOSES[name])
        if name in _BLOCKS:
            close({"p", "head"}, _SCOPES)
        if name == "table" and open_elements[-1].name in _TABLE_CONTEXT:
            close({"table"}, set(), nearest=True)
        if name in _IN_TABLE & (_TABLE_PARTS | {"colgroup"}) and open_names["table"]:
            while open_elements[-1].name not in _TABLE_PARTS:  # stray content ends where the table goes on
                open_names[open_elements.pop().name] -= 1
        if name in ("td", "th") and open_elements[-1].name in _TABLE_PARTS - {"tr"}:
            row = Element("tr")
            open_elements[-1].children.append(row)
            open_elements.append(row)
            open_names["tr"] += 1
        attributes = {k.lower(): unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(tag["rest"])} if tag["rest"].strip(" /\n\t\r") else {}
        drawn = open_names["svg"] or open_names["math"]
        if drawn and name in _NOT_DRAWN:
            attributes["hidden"] = ""
        element = Element(name, attributes)
        in_table = name == "form" and open_elements[-1].name in _TABLE_CONTEXT
        add(element)
        if name in _RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at)
            text = html[at : end.start() if end else len(html)]
            element.children.append(unescape(text).removeprefix("\n") if name == "textarea" else text)
            at = end.end() if end else len(html)
            at = html.find(">", at) + 1 or len(html)
        elif name not in _VOID and not in_table and not ((drawn or name in ("svg", "math")) and tag["rest"].endswith("/")):
            open_elements.append(element)
            open_names[name] += 1
            at += name == "pre" and html.startswith("\n", at)
    return page


class _Lines:
    """Text under layout: lines, with runs of white space as one space and blank lines only where asked for."""

    def __init__(self):
        self.lines: list[str] = []
        self._line: list[str] = []
        self._blank = self._space = False

    def text(self, text: str, as_is: bool = False) -> None:
        if as_is:
            first, *rest = text.split("\n")
            self._line.append(first)
            for line in rest:
                self.end_line(even_empty=True)
                self._line.append(line)
            return
        words = _SPACES.sub(" ", text)
        if words.strip(" "):
            if (self._space or words[0] == " ") and self._line:
                self._line.append(" ")
            self._line.append(words.strip(" "))
            self._space = words[-1] == " "
        else:
            self._space |= bool(words)

    def end_line(self, even_empty: bool = False) -> None:
        line = "".join(self._line).rstrip()
        if line or even_empty:
            if self._blank and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self._blank = False
        self._line, self._space = [], False

    def blank_line(self) -> None:
        self.end_line()
        self._blank = True

    def add(self, lines: list[str]) -> None:
        self.end_line()
        for line in lines:
            self._line = [line]
            self.end_line(even_empty=True)


def _descendants(table: Element, wanted: set[str], through: set[str]) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and not child.hidden():
            if child.name in wanted:
                yield child
            elif child.name in through:
                yield from _descendants(child, wanted, through)


def _table(table: Element, depth: int, visible: bool) -> list[str]:
    """Rows as lines; cells of a column start at the same place, and further lines of a cell stand under its first.

    Cells may take several rows or columns.  A table with paragraphs in its cells lays out a page, so its cells follow each other.
    """
    visible = table.visible(visible)
    lines: list[str] = []
    for caption in _descendants(table, {"caption"}, set()):
        lines += render(caption, depth, visible)
    rows: list[list[tuple[int, int, list[str]]]] = []  # first column, column after the last, text
    found = [*_descendants(table, {"tr"}, {"thead", "tbody", "tfoot"})]
    taken: list[tuple[int, int, int]] = []  # columns that cells from above take, and the row in which those end
    for number, row in enumerate(found):
        taken = [x for x in taken if x[2] > number]
        cells, at, i, longer = [], 0, 0, []
        for cell in _descendants(row, {"td", "th"}, set()):
            while i < len(taken) and taken[i][0] <= at:
                at, i = max(at, taken[i][1]), i + 1
            end = at + min(cell.span("colspan"), 1000)  # browsers don't let cells take more
            cells.append((at, end, render(cell, depth, row.visible(visible))))
            if cell.span("rowspan") > 1:
                longer.append((at, end, min(number + cell.span("rowspan"), len(found))))
            at = end
        rows.append(cells)
        if longer:
            both, taken = sorted(taken + longer), []
            for x in both:
                if taken and taken[-1][1:] == (x[0], x[2]):
                    x = (taken.pop()[0], *x[1:])
                taken.append(x)
    if any("" in text[1:-1] for row in rows for _, _, text in row):
        return lines + [line for row in rows for _, _, text in row for line in text]
    starts: dict[int, int] = {}  # where the text of a column begins; columns in which no cell begins take no room
    columns = sorted({at for row in rows for at, _, _ in row})
    ending: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        for i, (at, end, text) in enumerate(row):
            if i + 1 < len(row):
                following = columns[bisect_left(columns, end)]
                ending.setdefault(following, []).append((at, max(map(len, text), default=0)))
    for before, column in zip([None, *columns], columns):
        after = [starts[at] + width + 2 for at, width in ending.get(column, [])]
        starts[column] = max([0 if before is None else starts[before] + 2, *after])
    for row in rows:
        for i in range(max([1, *(len(text) for _, _, text in row)])):
            line = ""
            for at, _, text in row:
                if i < len(text):
                    line = line.ljust(starts[at]) + text[i]
            lines.append(line.rstrip())
    return lines


def _options(select: Element) -> list[str]:
    """The options that a closed menu (the chosen one) or an open list (all) shows."""
    options = [*_descendants(select, {"option"}, {"optgroup"})]
    size = select.attributes.get("size", "")
    if "multiple" not in select.attributes and not (re.fullmatch(r"\d{1,9}", size, re.ASCII) and int(size) > 1):
        chosen = [x for x in options if "selected" in x.attributes][-1:]
        options = chosen or [x for x in options if "disabled" not in x.attributes][:1]
    return [x.attributes.get("label") or " ".join(render(x)) for x in options]


def _list(items: Element, depth: int, visible: bool) -> Iterator[str]:
    """List items with their marks; further lines of an item stand under its text."""
    visible = items.visible(visible)
    start = items.attributes.get("start", "1")
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start, re.ASCII) else 1
    for child in items.children:
        if isinstance(child, Element) and child.name == "li" and not child.hidden():
            mark = f"{number}. " if items.name == "ol" else "- "
            number += 1
            text = render(child, depth, visible)
            if not child.visible(visible):
                yield from text
                continue
            first, *rest = text or [""]
            yield (mark + first).rstrip()
            yield from ((" " * len(mark) + line).rstrip() for line in rest)
        else:
            yield from render(Element("div", {}, [child]), depth, visible)


def render(element: Element, depth: int = 0, visible: bool = True) -> list[str]:
    """The visible lines of an element; lists and tables nested deeper than 50 levels become plain blocks."""
    out = _Lines()
    waiting: list = [(element.children, 0, element.name == "pre", element.visible(visible), None)]
    while waiting:  # not recursive, as pages may nest thousands of tags
        children, i, as_is, visible, after = waiting.pop()
        if i == len(children):
            if after:
                after()
            continue
        waiting.append((children, i + 1, as_is, visible, after))
        child = children[i]
        if isinstance(child, str):
            if visible:
                out.text(child, as_is)
            continue
        if child.hidden():
            continue
        drawn = child.visible(visible)
        if child.name in ("img", "input", "select") and not drawn:
            continue
        if child.name == "br":
            out.end_line(even_empty=True)
        elif child.name == "img":
            out.text(child.attributes.get("alt", ""))
        elif child.name == "input":
            if child.attributes.get("type", "").lower() not in _NO_TEXT:
                out.text(child.attributes.get("value") or child.attributes.get("placeholder", ""))
        elif child.name == "select":
            for i, option in enumerate(_options(child)):
                if i:
                    out.end_line()
                out.text(option)
        elif depth < 50 and child.name in ("table", "ul", "ol", "menu", "dir"):
            nested = child.name != "table" and element.name == "li"
            edge = out.end_line if nested else out.blank_line
            edge()
            out.add(_table(child, depth + 1, visible) if child.name == "table" else [*_list(child, depth + 1, visible)])
            edge()
        else:
            edge = out.blank_line if child.name in _PARAGRAPHS else out.end_line if child.name in _BLOCKS or child.name in ("hr", "text") else None
            if edge:
                edge()
            waiting.append((child.shown(), 0, as_is or child.name in ("pre", "textarea"), drawn, edge))
    out.end_line()
    return out.lines


def page_text(html: str | None) -> str | None:
    """The visible text of a page; null stays null."""
    return None if html is None else "\n".join(render(parse_html(html))).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of each page, one row per input row.

    ``text`` is null where ``html`` is null and empty where a page shows no text.  Broken markup never
    fails.  Other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "html"):
            texts = pa.array([page_text(x) for x in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
