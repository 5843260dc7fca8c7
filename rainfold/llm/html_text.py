"""Visible text of web pages, laid out as lines.

A tree builder closes what the markup leaves open and drops what a browser
would not show.  The layout keeps paragraphs apart, marks list items and lines
up table cells.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.S)
SPACE = re.compile(r"[ \t\n\f\r]+")
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?")
NOT_STYLE = re.compile(r"/\*.*?(?:\*/|\Z)|\"[^\"]*\"|'[^']*'|\([^()]*\)", re.S)
DECLARED = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?\s*(?=;|$)", re.I)
STYLE_SHEET = re.compile(r"<!--.*?(?:-->|\Z)|<style(?:\s[^<>]*+)?>(.*?)(?:</style|\Z)", re.I | re.S)
NOT_RULES = re.compile(r"/\*.*?(?:\*/|\Z)|@[^{};@]*+(?:;|\{(?:[^{}]++|\{[^{}]*+\})*+\})", re.S)
SELECTOR = re.compile(r"[a-z][a-z0-9]*|(?:[a-z][a-z0-9]*)?[.#][\w-]+", re.I)
OPTION = re.compile(r"<!--.*?(?:-->|\Z)|<option(?=[\s/>])((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|(</?select[\s/>])", re.I | re.S)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
"""Elements without content."""
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
"""Elements whose content is text up to their own end tag."""
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes object audio video canvas svg "
                   "datalist select".split())
"""Elements that show no text of the page, but for labels in a drawing and chosen options."""
UNSEEN_IN_SVG = frozenset("defs desc metadata symbol clippath mask pattern".split())
"""Parts of a drawing that are not drawn where they stand."""
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
"""Blocks with an empty line on either side."""
BLOCK = SPACED | frozenset("html body div section article aside header footer nav main address form fieldset details "
                           "summary figcaption center li dt dd tr caption legend".split())
"""Elements that begin and end a line."""
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
        "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
        "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
"""By start tag: the open elements that it ends, and those beyond which it ends none."""
HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
"""Elements that may stand in a head; any other one ends it, as text does."""
P_SCOPE = {"td", "th", "caption", "table", "button", "object"}


def attribute_values(attributes: str | None) -> dict[str, str]:
    """Values by lower-case name; of a repeated attribute the first one counts."""
    values: dict[str, str] = {}
    for name, *quoted in ATTRIBUTE.findall(attributes or ""):
        values.setdefault(name.lower(), unescape("".join(quoted)))
    return values


def displayed(declarations: str, usual: bool | None = None) -> bool | None:
    """Whether CSS declarations show an element; ``usual`` if they don't say."""
    declared = DECLARED.findall(NOT_STYLE.sub("", declarations))
    style = {name.lower(): value.lower() for name, value, _ in sorted(declared, key=lambda d: bool(d[2]))}
    if style.get("visibility") == "hidden":
        return False
    return style["display"] != "none" if "display" in style else usual


def style_rules(html: str) -> dict[str, bool]:
    """By selector, whether the page's own style sheets show such elements.

    Selectors are one tag, class, id, or tag with a class or id; others and rules
    for some media only are left out.
    """
    rules: dict[str, bool] = {}
    if "<style" not in html and "<STYLE" not in html:
        return rules
    for sheet in STYLE_SHEET.findall(html):
        for rule in NOT_RULES.sub("", sheet).split("}"):
            selectors, _, declarations = rule.rpartition("{")
            if (shown := displayed(declarations)) is not None:
                for selector in map(str.strip, selectors.split(",")):
                    if SELECTOR.fullmatch(selector):
                        tag, mark, name = re.fullmatch(r"([^.#]*)([.#]?)(.*)", selector).groups()
                        rules[tag.lower() + mark + name] = shown
    return rules


def is_hidden(attributes: str | None, tag: str = "", rules: dict[str, bool] | None = None) -> bool:
    """Whether an element is hidden by its own style, else by the closest style rule, else by its ``hidden`` attribute."""
    lower = (attributes or "").lower()
    if not rules and not ("hidden" in lower or "style" in lower):
        return False
    values = attribute_values(attributes)
    shown = "hidden" not in values
    if rules:
        ids, classes = [f"#{values['id']}"] if "id" in values else [], [f".{c}" for c in values.get("class", "").split()]
        close_last = [tag, *classes, *(tag + c for c in classes), *ids, *(tag + i for i in ids)]
        shown = next((rules[selector] for selector in reversed(close_last) if selector in rules), shown)
    return not displayed(values.get("style", ""), shown)


def chosen_options(html: str, at: int, attributes: str | None) -> set[int]:
    """Where the options start that a ``select`` shows: all of a list, else the last selected or first usable one."""
    options = []
    for option in OPTION.finditer(html, at):
        if option.group(2):
            break
        if option.group(1) is not None:
            options.append((option.start(), attribute_values(option.group(1))))
    values = attribute_values(attributes)
    if "multiple" in values or values.get("size", "1").strip() not in ("", "0", "1"):
        return {start for start, _ in options}
    selected = [start for start, own in options if "selected" in own]
    return set(selected[-1:] or [start for start, own in options if "disabled" not in own][:1])


def cell_span(attributes: str | None) -> str:
    """Columns and rows that a table cell covers, as ``columns rows``."""
    values = attribute_values(attributes) if "span" in (attributes or "").lower() else {}
    spans = [re.match(r"\s*(\d{1,5})", values.get(name, "")) for name in ("colspan", "rowspan")]
    return " ".join(str(min(max(int(span[1]), 1), 1000)) if span else "1" for span in spans)


def tree_events(html: str) -> Iterator[tuple[str, str]]:
    """The visible document in order: ``("text", text)``, and ``("start", tag)`` always matched by ``("end", tag)``.

    ``("span", "columns rows")`` comes before the start of a table cell.
    """
    rules, options = style_rules(html), set()
    opened: list[tuple[str, int]] = []
    now_open: Counter[str] = Counter()
    unseen = 0

    def close(tags: set[str], scope: set[str]) -> Iterator[tuple[str, str]]:
        nonlocal unseen
        if not any(now_open[tag] for tag in tags):
            return
        at = next(i for i in range(len(opened) - 1, -1, -1) if opened[i][0] in tags or opened[i][0] in scope)
        for _ in range(len(opened) - at if opened[at][0] in tags else 0):
            tag, hid = opened.pop()
            now_open[tag] -= 1
            if not unseen:
                yield "end", tag
            unseen -= hid

    at, size = 0, len(html)
    while at < size:
        found = MARKUP.search(html, at)
        text = html[at:found.start() if found else size]
        if opened and opened[-1][0] == "head" and text.strip(" \t\n\f\r"):
            yield from close({"head"}, set())
        if text and not unseen:
            yield "text", unescape(text)
        if not found:
            break
        at = found.end()
        slash, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if slash and tag != "br":
            yield from close({tag}, P_SCOPE - {tag} if tag not in ("table", "tr", "tbody", "body", "html") else set())
            continue
        if opened and opened[-1][0] == "head" and tag not in HEAD:
            yield from close({"head"}, set())
        if tag in ENDS:
            yield from close(*ENDS[tag])
        elif tag in BLOCK:
            yield from close({"p"}, P_SCOPE)
        in_drawing = now_open["svg"] > now_open["text"] + now_open["foreignobject"]
        hid = int(tag in UNSEEN or (in_drawing and tag in UNSEEN_IN_SVG) or is_hidden(attributes, tag, rules))
        if tag == "select":
            options = chosen_options(html, at, attributes)
        closed = (in_drawing or tag == "svg") and (attributes or "").endswith("/")
        if tag in VOID or closed:
            if not (unseen or hid):
                yield "start", tag
                yield "end", tag
            continue
        if (in_drawing and tag in ("text", "foreignobject")) or (now_open["select"] and found.start() in options):
            hid -= 1
        unseen += hid
        opened.append((tag, hid))
        now_open[tag] += 1
        if not unseen:
            if tag in ("td", "th"):
                yield "span", cell_span(attributes)
            yield "start", tag
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, at)
            if not unseen:
                yield "text", unescape(html[at:end.start() if end else size])
            at = end.start() if end else size
    while opened:
        yield from close({opened[-1][0]}, set())


class Flow:
    """Lines of text in the making: of the page, or of one table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent = self.marker = ""
        self.gap = False

    def text(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *others = text.split("\n")
            self.put(first)
            for other in others:
                self.end_line(keep=True)
                self.put(other)
        else:
            text = SPACE.sub(" ", text)
            self.put(text.lstrip(" ") if not self.line or self.line[-1].endswith(" ") else text)

    def put(self, text: str) -> None:
        if text:
            if not self.line:
                if self.gap and self.lines:
                    self.lines.append("")
                self.gap = False
                self.line.append(self.indent + self.marker)
                self.indent, self.marker = self.indent + " " * len(self.marker), ""
            self.line.append(text)

    def end_line(self, spaced: bool = False, keep: bool = False) -> None:
        if self.line or keep:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.gap |= spaced

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


Cell = tuple[str, int, int]
"""Text, columns and rows of a table cell."""


def placed(rows: list[list[Cell]]) -> Iterator[list[tuple[str, int, int]]]:
    """Rows of (text, first column, columns), with empty cells where one of a row above reaches down."""
    covered: dict[int, tuple[int, int]] = {}
    for row in rows:
        line, column = [], 0
        below = {at: (columns, left - 1) for at, (columns, left) in covered.items() if left > 1}
        for text, columns, down in [*row, ("", 0, 0)]:
            while column in covered:
                line.append(("", column, covered[column][0]))
                column += covered[column][0]
            if columns:
                line.append((text, column, columns))
                if down > 1:
                    below[column] = columns, down - 1
                column += columns
        covered = below
        yield line


def table_lines(rows: list[list[Cell]], widest: int = 40) -> Iterator[str]:
    """Rows with cells lined up; cells of over ``widest`` characters don't widen their column.

    A table with a longer line in a cell of several lines serves the page's
    layout: its cells follow each other.
    """
    if any("\n" in text and max(map(len, text.split("\n"))) > widest for row in rows for text, _, _ in row):
        yield from (line for row in rows for text, _, _ in row for line in text.split("\n"))
        return
    grid = [[(part, column, columns) for part, (_, column, columns) in zip(parts, row)] for row in placed(rows)
            for parts in zip_longest(*(text.split("\n") for text, _, _ in row), fillvalue="")]
    widths: dict[int, int] = {}
    for line in grid:
        for text, column, columns in line:
            if columns == 1:
                widths[column] = max(widths.get(column, 0), len(text) if len(text) <= widest else 0)
    for line in grid:
        spans = [[widths[at] for at in range(column, column + columns) if at in widths] for _, column, columns in line]
        yield "  ".join(text.ljust(sum(span) + 2 * max(len(span) - 1, 0)) for (text, _, _), span in zip(line, spans)).rstrip(" ")


def visible_text(html: str | None) -> str:
    """All text that a page shows, in its order; null and empty pages show none."""
    flow, outer = Flow(), []
    tables: list[list[list[Cell]]] = []
    spans: list[tuple[int, int]] = []
    lists: list[tuple[int | None, str]] = []
    as_is = 0
    for kind, value in tree_events(html or ""):
        if kind == "text":
            flow.text(value, as_is > 0)
        elif kind == "span":
            columns, down = value.split(" ")
            spans.append((int(columns), int(down)))
        elif value in ("text", "option"):
            flow.text(" ", False)
        elif value == "br":
            if kind == "start":
                flow.end_line(keep=True)
        elif value in ("td", "th") and tables:
            if kind == "start":
                outer.append(flow)
                flow = Flow()
            else:
                cell, flow = flow.result(), outer.pop()
                tables[-1] = tables[-1] or [[]]
                tables[-1][-1].append((cell, *spans.pop()))
        elif value in BLOCK:
            flow.end_line(spaced=value in SPACED and not (value in ("ul", "ol") and len(lists) > (kind == "end")))
            if value == "table":
                if kind == "start":
                    tables.append([])
                else:
                    for line in table_lines([row for row in tables.pop() if row]):
                        flow.put(line)
                        flow.end_line()
                    flow.gap = True
            elif value == "tr" and kind == "start" and tables:
                tables[-1].append([])
            elif value in ("ul", "ol"):
                if kind == "start":
                    lists.append((1 if value == "ol" else None, flow.indent))
                else:
                    flow.indent = lists.pop()[1]
                    flow.marker = ""
            elif value == "li":
                number, indent = lists[-1] if lists else (None, "")
                flow.indent, flow.marker = indent, ""
                if kind == "start":
                    flow.marker = "- " if number is None else f"{number}. "
                    if number is not None:
                        lists[-1] = number + 1, indent
            elif value == "pre":
                as_is += 1 if kind == "start" else -1
    return flow.result()


def with_visible_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the visible text of ``html`` as column ``name`` (replaced if present)."""

    @F.arrow_udf("string")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([visible_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn(name, render(F.col(html)))
