"""Text of web pages, laid out as a browser would show it.

A page becomes a tree, with the tags that authors may leave out supplied, and
the tree becomes text: hidden parts vanish, blocks stand on lines of their
own, list items get marks, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("area base datalist head iframe link meta noembed noframes noscript object param script style svg template title".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
PARAGRAPHS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html legend li main menu nav option section summary tbody tfoot thead tr".split()
)
#: A start tag ends these open elements, unless one of the second set is nearer.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
} | {x: ({"tr", "td", "th", "tbody", "thead", "tfoot", "caption"}, {"table"}) for x in ("tbody", "thead", "tfoot")}
#: What may stand in a page's head; anything else ends it.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Parts of a table that rows and cells belong to.
TABLE_PARTS = frozenset("table tbody thead tfoot tr".split())
#: An end tag does not reach beyond these.
SCOPE = frozenset({"table", "td", "th", "caption"})

#: Elements that always make a node.
LAID_OUT = BLOCKS | HIDDEN | RAW | SCOPE | frozenset(IMPLIED_END) | {"br"}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""")
#: Style declarations that take an element away, and those that say whether its
#: text is seen.
GONE = re.compile(r"(?i)(?:^|;)\s*display\s*:\s*none")
VISIBILITY = re.compile(r"(?i)(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)")
NUMBER = re.compile(r"\s*(-?\d{1,9})")
#: The most columns a cell can span.
WIDEST_SPAN = 1000
#: Signs within rendered text: line break, block edge, blank line, kept space.
BREAK, EDGE, GAP, KEEP = "\x1c", "\x1d", "\x1e", "\x1f"
CONTROL = str.maketrans("", "", BREAK + EDGE + GAP + KEEP)
EDGES = re.compile(f"[ \t\n\f\r]*([{BREAK}{EDGE}{GAP}])[ \t\n\f\r{BREAK}{EDGE}{GAP}]*")
#: Columns are padded up to this width; longer cells run over.
WIDEST = 60


def attributes_of(tag: str) -> dict[str, str]:
    """Names and values of the attributes in a start tag; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def number_in(attributes: dict[str, str], name: str, default: int) -> int:
    found = NUMBER.match(attributes.get(name, ""))
    return int(found[1]) if found else default


def visibility(tag: str) -> str:
    """What the attributes in a start tag do to an element: ``gone`` with all it
    holds, ``hidden`` or ``visible`` text, or nothing."""
    if "hidden" not in (low := tag.lower()) and "style" not in low:
        return ""
    attributes = attributes_of(tag)
    style = attributes.get("style", "")
    if "hidden" in attributes or GONE.search(style):
        return "gone"
    found = VISIBILITY.findall(style)
    return "" if not found else "visible" if found[-1].lower() == "visible" else "hidden"


def parse(html: str) -> list[tuple[str, str, int, list, str]]:
    """Nodes (tag, attributes, parent, children, visibility) in order of
    appearance. Children are texts or numbers of nodes; node 0 is the page.

    Elements that neither lay out nor hide anything, such as links and fonts,
    make no nodes: their text goes straight to the block around them.
    """
    nodes: list = [("", "", -1, [], "visible")]
    path, at = [0], 0
    #: Places in the path of the open elements of each tag.
    places: defaultdict[str, list[int]] = defaultdict(list)

    def leave(depth: int) -> None:
        while len(path) > depth:
            places[nodes[path.pop()][0]].pop()

    def close(ends: set | frozenset, stops: set | frozenset) -> None:
        nearest = max((places[tag][-1] for tag in stops if places[tag]), default=0)
        for tag in ends:
            while places[tag] and places[tag][-1] > nearest:
                leave(places[tag][-1])
                if len(ends) == 1:
                    return

    def add_text(text: str) -> None:
        if nodes[path[-1]][0] == "head" and not text.isspace():
            leave(len(path) - 1)
        nodes[path[-1]][3].append(text)

    while found := TAG.search(html, at):
        if found.start() > at:
            add_text(html[at : found.start()])
        at = found.end()
        if not (tag := (found[2] or "").lower()):
            continue
        if found[1]:
            close({tag}, frozenset() if tag in SCOPE else SCOPE)
            continue
        if nodes[path[-1]][0] == "head" and tag not in HEAD_CONTENT:
            leave(len(path) - 1)
        own = visibility(found[3]) if found[3] else ""
        if not own and not places[tag] and tag not in LAID_OUT:
            continue
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        elif tag in BLOCKS and nodes[path[-1]][0] == "p":
            leave(len(path) - 1)
        nodes[path[-1]][3].append(len(nodes))
        nodes.append((tag, found[3], path[-1], [], own or (nodes[path[-1]][4] if nodes[path[-1]][4] != "gone" else "visible")))
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>|\\Z", re.I).search(html, at)
            nodes[-1][3].append(html[at : end.start()])
            at = end.end()
        elif tag not in VOID:
            places[tag].append(len(path))
            path.append(len(nodes) - 1)
    if at < len(html):
        add_text(html[at:])
    return nodes


def _lines(text: str) -> list[str]:
    """Rendered text as lines, runs of white space as one space."""
    text = EDGES.sub(lambda m: "\n\n" if GAP in m[0] else "\n" * max(1, m[0].count(BREAK)), re.sub("[ \t\n\f\r]+", " ", text)).strip(" \n")
    return [line.strip(" ") for line in text.split("\n")]


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells (text, columns, rows spanned) as aligned lines. A cell that
    spans rows keeps its columns free in those below."""
    taken: dict[int, int] = {}
    grid = []
    for row in rows:
        line: list[str] = []
        for text, columns, spanned in row:
            while taken.get(len(line), 0):
                line.append("")
            if spanned != 1:
                taken |= {len(line) + i: spanned if spanned > 0 else len(rows) for i in range(columns)}
            line += [text, *[""] * (columns - 1)]
        grid.append(line)
        taken = {column: left - 1 for column, left in taken.items() if left > 1}
    widths: list[int] = []
    for line in grid:
        widths += [0] * (len(line) - len(widths))
        for i, cell in enumerate(line):
            widths[i] = max(widths[i], min(WIDEST, len(cell)))
    lines = ("  ".join(cell.ljust(widths[i]) for i, cell in enumerate(line)).rstrip() for line in grid)
    return BREAK.join(line.replace(" ", KEEP) for line in lines)


def _joined(parts: list) -> str:
    """The text of nested lists of texts, in order, at any depth."""
    texts, open_lists = [], [iter(parts)]
    while open_lists:
        for part in open_lists[-1]:
            if isinstance(part, str):
                texts.append(part)
            else:
                open_lists.append(iter(part))
                break
        else:
            open_lists.pop()
    return "".join(texts)


def render(html: str | None) -> str:
    """All visible text of a page; empty for null.

    Blocks hand their text up as nested lists, so each text is joined once
    however deep it stands; only list items and cells lay out their own.
    """
    nodes = parse((html or "").translate(CONTROL))
    shown: list = [""] * len(nodes)
    cells: dict[int, list] = {}
    for i in range(len(nodes) - 1, -1, -1):  # children come before parents
        tag, given, parent, children, seen = nodes[i]
        if tag in HIDDEN or seen == "gone":
            cells.pop(i, None)
            for x in children:
                if isinstance(x, int):
                    shown[x] = ""
            continue
        if tag == "br":
            shown[i] = BREAK
            continue
        attributes = attributes_of(given) if given and tag in ("ol", "td", "th") else {}
        parts, number = [], number_in(attributes, "start", 1) - 1
        for x in children:
            if isinstance(x, int):
                text, shown[x] = shown[x], ""
                if nodes[x][0] == "li" and text:
                    number = number_in(attributes_of(nodes[x][1]), "value", number + 1) if nodes[x][1] else number + 1
                    mark = f"{number}. " if tag == "ol" else "- "
                    text = EDGE + (mark + text).replace(BREAK, BREAK + KEEP * len(mark)) + EDGE
                parts.append(text)
            elif seen == "visible":
                text = unescape(x).translate(CONTROL) if "&" in x else x
                parts.append(text.replace(" ", KEEP).replace("\n", BREAK) if tag in ("pre", "textarea", "xmp") else text)
        if i in cells and tag not in ("tr", "tbody", "thead", "tfoot"):
            parts += [GAP, _table(cells.pop(i)[::-1]), GAP]
        if tag in ("td", "th") and nodes[parent][0] in TABLE_PARTS:
            text = " ".join(filter(None, _lines(_joined(parts)))).replace(KEEP, " ")
            columns = min(max(number_in(attributes, "colspan", 1), 1), WIDEST_SPAN)
            cells.setdefault(parent, []).append((text, columns, number_in(attributes, "rowspan", 1)))
            continue
        if tag in ("tr", "tbody", "thead", "tfoot") and i in cells:
            own = cells.pop(i)
            cells.setdefault(parent, []).extend([own[::-1]] if tag == "tr" else own)
        if tag == "li":
            shown[i] = BREAK.join(line.replace(" ", KEEP) for line in _lines(_joined(parts)) if line)
            continue
        edge = GAP if tag in PARAGRAPHS else EDGE if tag in BLOCKS else ""
        shown[i] = [edge, *parts, edge]
    return "\n".join(_lines(_joined(shown[:1]))).replace(KEEP, " ").strip("\n")


def visible_text(html: Column) -> Column:
    """``render`` as a column expression."""

    @F.pandas_udf("string")
    def apply(pages: pd.Series) -> pd.Series:
        return pages.map(render)

    return apply(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """page_id, url and visible text of every page. Repeated rows stay."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
