"""Visible text of web pages, laid out as a reader sees it.

A page is read into a tree.  Tags that authors leave out are implied: a block ends an
open paragraph, a list item the item before it, a cell or row the one before it.  The
tree is then rendered without what is hidden: blocks stand apart, list items get their
mark, the cells of a table's column start at the same place and keep their lines.
Formulas are written in one line, labels of drawings each in a line of its own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.session import ship_package
from ledger_audit.sources.tables import read_table

_PARTS = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^<]++|<""", re.S)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

# Elements without content, elements whose content is no markup, and elements that readers don't see.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style template noscript iframe noembed noframes title datalist object audio video canvas".split())
# The same within drawings and formulas.
UNSEEN_WITHIN = {"svg": set("desc metadata defs symbol clippath mask pattern marker".split()), "math": {"annotation", "annotation-xml"}}
# What stands between the parts of a formula.
JOINTS = {"mfrac": "/", "msup": "^", "msub": "_", "msubsup": "_^", "mover": "^", "munder": "_", "munderover": "_^"}
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
 h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table caption tr ul text foreignobject mtr""".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
# An element that starts ends these open ones, but none beyond the named borders.
_ROW_PARTS = {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (_ROW_PARTS, {"table"}), "th": (_ROW_PARTS, {"table"}), "tr": ({"tr", *_ROW_PARTS}, {"table"}),
    **dict.fromkeys(_SECTIONS, ({"tr", *_ROW_PARTS, *_SECTIONS, "caption", "colgroup"}, {"table"})),
    "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, {"html"}),
}
CLOSE_PARAGRAPH = BLOCKS - {"body", "html", "caption", "tr", "option", "legend", "summary", "text", "foreignobject", "mtr"}


@dataclass
class Node:
    tag: str
    hidden: bool = False
    children: list[Node | str] = field(default_factory=list)


def build_tree(page: str) -> Node:
    """Tree of a page; unknown and unmatched end tags are ignored, open elements end with the page."""
    root = Node("html")
    stack, depth = [root], {"html": 1}
    at = 0

    def close(until: int) -> None:
        while len(stack) > until:
            depth[stack.pop().tag] -= 1

    def end_open(tags: set[str], borders: set[str]) -> None:
        if any(depth.get(t) for t in tags):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in borders:
                    return
                if stack[k].tag in tags:
                    close(k)
                    if not any(depth.get(t) for t in tags):
                        return

    while part := _PARTS.match(page, at):
        at, tag = part.end(), part[2]
        if tag is None:
            text = part[0]
            if not text.startswith(("<!", "<?")):
                stack[-1].children.append(html.unescape(text) if "&" in text else text)
            continue
        tag = tag.lower()
        if part[1]:
            if depth.get(tag) and tag != "html":
                close(next(k for k in range(len(stack) - 1, -1, -1) if stack[k].tag == tag))
            elif tag == "br":
                stack[-1].children.append(Node("br"))
            continue
        if tag == "html":
            continue
        if tag in CLOSE_PARAGRAPH and depth.get("p"):
            end_open({"p"}, {"button", "td", "th", "table"})
        if depth.get("head") and tag not in VOID | RAW | {"head", "template", "noscript"}:
            end_open({"head"}, set())
        if tag in ENDS:
            end_open(*ENDS[tag])
        within = [outer for outer in UNSEEN_WITHIN if depth.get(outer)]
        node = Node(tag, _is_hidden(tag, part[3]) or any(tag in UNSEEN_WITHIN[outer] for outer in within))
        stack[-1].children.append(node)
        if (within or tag in UNSEEN_WITHIN) and part[3].endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
            if tag == "textarea":
                node.children.append(html.unescape(page[part.end() : at]))
        if tag not in VOID:
            stack.append(node)
            depth[tag] = depth.get(tag, 0) + 1
    return root


def _is_hidden(tag: str, attributes: str) -> bool:
    if tag in UNSEEN:
        return True
    if not attributes or not re.search("hidden|none|collapse", attributes, re.I):
        return False
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    return "hidden" in found or bool(_HIDDEN_STYLE.search(found.get("style", ""))) or (
        tag == "input" and found.get("type", "").lower() == "hidden")


class Layout:
    """Collects lines; white space runs collapse, and blocks ask for the breaks between them."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def write(self, text: str, exact: bool = False) -> None:
        words = text if exact else " ".join(text.split())
        if not words:
            self.space |= bool(text)
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.space or (not exact and text[0].isspace())):
            self.parts.append(" ")
        self.breaks, self.space = 0, not exact and text[-1].isspace()
        self.parts.append(words)

    def wait(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def text(self) -> str:
        return "".join(self.parts)


def _align(rows: list[list[list[str]]]) -> str:
    """Cells of a row two blanks apart, each column as wide as its widest line; a row is as high as its highest cell."""
    widths: dict[int, int] = {}
    for row in rows:
        for k, cell in enumerate(row[:-1]):
            widths[k] = max(widths.get(k, 0), *map(len, cell), 0)
    lines = []
    for row in rows:
        for parts in zip_longest(*row, fillvalue=""):
            last = max((k for k, part in enumerate(parts) if part), default=-1)
            lines.append("  ".join([part.ljust(widths[k]) for k, part in enumerate(parts[:last])] + [*parts[last : last + 1]]).rstrip())
    return "\n".join(lines)


def _formula(node: Node) -> list[Node | str]:
    """Parts of a formula's element with the signs between them; parts of several terms in brackets."""

    def grouped(part: Node) -> list[Node | str]:
        several = part.tag == "mrow" and sum(isinstance(c, Node) for c in part.children) > 1
        return ["(", part, ")"] if several else [part]

    parts = [c for c in node.children if isinstance(c, Node)]
    if node.tag == "msqrt":
        return ["√", *(["(", *parts, ")"] if len(parts) > 1 else [x for p in parts for x in grouped(p)])]
    if node.tag == "mroot":
        return [*parts[1:], "√", *(x for p in parts[:1] for x in grouped(p))]
    out: list[Node | str] = []
    joints = JOINTS.get(node.tag, " " * len(parts))
    for part, joint in zip_longest(parts, joints[: max(0, len(parts) - 1)], fillvalue=""):
        out += [*(grouped(part) if node.tag != "mtr" else [part]), joint]
    return out


def render(root: Node) -> str:
    """Visible text of a tree, by a walk with a stack of its own: nesting may be as deep as the page likes."""
    layouts, tables, lists = [Layout()], [], []
    work: list[tuple[Node | str, bool, bool]] = [(root, True, False)]
    while work:
        node, enter, exact = work.pop()
        out = layouts[-1]
        if isinstance(node, str):
            out.write(node, exact)
            continue
        tag = node.tag
        nested = tag in ("ul", "ol") and len(lists) > (0 if enter else 1)
        gap = 2 if tag in APART and not nested else 1
        if enter:
            if node.hidden:
                continue
            if tag == "br":
                out.breaks, out.space = out.breaks + 1, False
                continue
            if tag in BLOCKS:
                out.wait(gap)
            if tag in ("ul", "ol"):
                lists.append([tag, 0])
            elif tag == "li":
                if lists:
                    lists[-1][1] += 1
                mark = f"{lists[-1][1]}." if lists and lists[-1][0] == "ol" else "-"
                out.write("  " * max(0, len(lists) - 1) + mark, exact=True)
                out.space = True
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in _ROW_PARTS and tables:
                layouts.append(Layout())
            work.append((node, False, exact))
            children = _formula(node) if tag in JOINTS or tag in ("mtr", "msqrt", "mroot") else node.children
            work += [(child, True, exact or tag == "pre") for child in reversed(children)]
            continue
        if tag in ("ul", "ol"):
            lists.pop()
        elif tag in _ROW_PARTS and tables:
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append([line.expandtabs().rstrip() for line in layouts.pop().text().strip("\r\n").splitlines()])
        elif tag == "table":
            out.write(_align([row for row in tables.pop() if any(row)]), exact=True)
        if tag in BLOCKS:
            out.wait(gap)
    return layouts[0].text()


def visible_text(page: Column) -> Column:
    """Text of each page; null for null, empty for a page that shows none."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if p is None else render(build_tree(p)) for p in batch.to_pylist()], pa.string())

    return text(page)


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    ship_package(spark)
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
