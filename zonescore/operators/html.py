"""Lenient HTML reading for landed pages, run inside Spark tasks.

Each page is parsed once, in the Python worker of the task that holds it,
with the standard library's tolerant ``html.parser``: end tags that a page may
leave out are implied, stray ones are ignored, entities are decoded, and
comments, scripts and styles contribute no text. An element's text is all
of its descendant text joined with spaces, with white space collapsed.

The parse emits, per page, only what the extraction jobs need: the page
text, its tables (headers and cell rows) and its listing cards. Everything
after that runs as Spark expressions.

The module registers itself to be pickled by value, so Python workers need
no installed copy of this package.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements with no content and no end tag.
VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen",
    "link", "menuitem", "meta", "param", "source", "track", "wbr",
}
# Elements whose content is not page text.
NO_TEXT_TAGS = {"script", "style", "template"}
# Nearest ancestors that make up a listing card around a link.
CARD_TAGS = {"article", "li", "div", "section"}

_CELLS, _SECTIONS = {"td", "th"}, {"thead", "tbody", "tfoot"}
# A start tag ends open elements of these kinds, looking no further up than the given ones.
IMPLIED_ENDS = {
    "td": (_CELLS, {"table", "tr"}),
    "th": (_CELLS, {"table", "tr"}),
    "tr": (_CELLS | {"tr"}, {"table"}),
    **{tag: (_CELLS | _SECTIONS | {"tr"}, {"table"}) for tag in _SECTIONS},
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select"}),
    "p": ({"p"}, {"table", "td", "th", "li", "dd", "button", "div", "section", "article"}),
}

#: Bytes of page text that are parsed before their results are handed on.
PIECE_BYTES = 1 << 20

_WS = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.in_text = False

    def end_implied(self, tag):
        closed, limits = IMPLIED_ENDS.get(tag, ((), ()))
        outermost = None
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in closed:
                outermost = i
            elif self.stack[i].tag in limits:
                break
        if outermost is not None:
            del self.stack[outermost:]

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        self.end_implied(tag)
        values: dict[str, str] = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        node = Node(tag, values, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1].tag in NO_TEXT_TAGS:
            return
        children = self.stack[-1].children
        if self.in_text:
            # The parser hands over text around a bare "<" in pieces.
            children[-1] += data
        else:
            children.append(data)
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def clean(text: str) -> str:
    return _WS.sub(" ", text).strip()


def iter_nodes(node: Node) -> Iterator[Node]:
    """Descendant elements in document order."""
    stack = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while stack:
        current = stack.pop()
        yield current
        stack.extend(reversed([c for c in current.children if isinstance(c, Node)]))


def text_of(node: Node) -> str:
    parts: list[str] = []
    stack = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item.tag not in NO_TEXT_TAGS:
            stack.extend(reversed(item.children))
    return clean(" ".join(parts))


def tables(root: Node) -> list[dict]:
    """Every table in document order, nested ones included, with headers and rows."""
    out = []
    for table_no, table in enumerate(n for n in iter_nodes(root) if n.tag == "table"):
        descendants = list(iter_nodes(table))
        headers = [text_of(n).lower() for n in descendants if n.tag == "th"]
        rows = []
        for tr in (n for n in descendants if n.tag == "tr"):
            rows.append([text_of(n) for n in iter_nodes(tr) if n.tag == "td"])
        out.append({"table_no": table_no, "headers": headers, "rows": rows})
    return out


def _qualifies(href: str, profile: str, host: str) -> bool:
    if not href:
        return False
    if profile == "A":
        return "pdpid" in href or "project" in href
    return href.startswith("/") or host in href


def _card_around(link: Node) -> Node:
    """The nearest element around a link that can be a card, else the one that holds the link."""
    element = link.parent
    while element.parent is not None and element.tag not in CARD_TAGS:
        element = element.parent
    return element if element.tag in CARD_TAGS else link.parent


def cards(root: Node, profile: str, prefix: int, heading_tags: set[str], host: str) -> list[dict]:
    """Listing cards around qualifying links; of cards that begin with the same text, the first."""
    links = (n for n in iter_nodes(root) if n.tag == "a" and _qualifies(n.attrs.get("href", ""), profile, host))
    # Each element once, however many links it holds.
    elements = {id(element): element for element in map(_card_around, links)}
    by_start: dict[str, tuple[Node, str]] = {}
    for element in elements.values():
        text = text_of(element)
        by_start.setdefault(text[:prefix], (element, text))
    by_start.pop("", None)
    out = []
    for card_no, (element, text) in enumerate(by_start.values()):
        inside = list(iter_nodes(element))
        headings = [text_of(n) for n in inside if n.tag in heading_tags]
        out.append(
            {
                "card_no": card_no,
                "text": text,
                "headings": [h for h in headings if h],
                "link_texts": [text_of(n) for n in inside if n.tag == "a"],
            }
        )
    return out


class _TextRuns(HTMLParser):
    """Collects the text between each two tags or comments."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.runs = [""]

    def handle_starttag(self, tag, attrs):
        self.runs.append("")

    def handle_endtag(self, tag):
        self.runs.append("")

    def handle_comment(self, data):
        self.runs.append("")

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.runs[-1] += data


def text_runs(html: str) -> list[str]:
    """The page's texts between tags, cleaned, without empty ones, scripts and styles."""
    reader = _TextRuns()
    reader.feed(html)
    reader.close()
    return [text for text in map(clean, reader.runs) if text]


def in_pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``PIECE_BYTES`` of text in ``column``, or a single longer row.

    A parsed page takes many times its text, so a worker should hold few of them, however many pages arrive at once.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = size = 0
        for row, more in enumerate(sizes.tolist()):
            if size + more > PIECE_BYTES and row > start:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += more
        yield batch.slice(start)


def text_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A ``mapInArrow`` function from (url, html) to (url, lines)."""
    for batch in in_pieces(batches, "html"):
        lines = [text_runs(html or "") for html in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.list_(pa.string()))], names=["url", "lines"])


TABLES_TYPE = pa.list_(
    pa.struct(
        [
            ("table_no", pa.int32()),
            ("headers", pa.list_(pa.string())),
            ("rows", pa.list_(pa.list_(pa.string()))),
        ]
    )
)
CARDS_TYPE = pa.list_(
    pa.struct(
        [
            ("card_no", pa.int32()),
            ("text", pa.string()),
            ("headings", pa.list_(pa.string())),
            ("link_texts", pa.list_(pa.string())),
        ]
    )
)

PARSED_DDL = (
    "page_text string, "
    "tables array<struct<table_no: int, headers: array<string>, rows: array<array<string>>>>, "
    "cards array<struct<card_no: int, text: string, headings: array<string>, link_texts: array<string>>>"
)


def parse_batches(profiles: dict[str, dict]):
    """A ``mapInArrow`` function that replaces each row's ``html`` by what the jobs need.

    Every other input column passes through. ``profiles`` maps a source kind
    to how its pages are read: ``{"tables": True}`` for table pages, or a card
    profile with ``profile``, ``prefix``, ``headings`` and ``host``.
    """

    def run(batches):
        for batch in in_pieces(batches, "html"):
            names = batch.schema.names
            kinds = batch.column(names.index("source_kind")).to_pylist()
            pages = batch.column(names.index("html")).to_pylist()
            page_texts, page_tables, page_cards = [], [], []
            for kind, html in zip(kinds, pages):
                spec = profiles.get(kind) or {}
                root = parse(html or "")
                if spec.get("tables"):
                    page_texts.append(None)
                    page_tables.append(tables(root))
                    page_cards.append(None)
                elif spec:
                    page_texts.append(text_of(root))
                    page_tables.append(None)
                    page_cards.append(
                        cards(root, spec["profile"], spec["prefix"], set(spec["headings"]), spec["host"])
                    )
                else:
                    page_texts.append(None)
                    page_tables.append(None)
                    page_cards.append(None)
            keep = [n for n in names if n != "html"]
            arrays = [batch.column(names.index(n)) for n in keep] + [
                pa.array(page_texts, pa.string()),
                pa.array(page_tables, TABLES_TYPE),
                pa.array(page_cards, CARDS_TYPE),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["page_text", "tables", "cards"])

    return run
