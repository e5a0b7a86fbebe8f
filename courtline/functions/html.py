"""Lenient HTML reading for stored pages, as one Arrow-batched pass.

A page is reduced to generic structure that later steps query with native column
functions: its text nodes, the texts of its bold elements, and every table as a list
of rows (cell texts, links of the row, links of each cell). This is the only Python
stage of page extraction; it runs inside ``mapInArrow`` on whole Arrow batches, so
Spark partitions the pages and the per-page work stays a small helper.

Reading rules: tag names ignore case; character entities are decoded; unclosed ``td``,
``th`` and ``tr`` close implicitly at the next cell or row, a new block closes an open
``p``, and any end tag closes the elements opened inside it; script, style and
comment content is not text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements that never have content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text.
NON_TEXT_TAGS = frozenset(("script", "style"))
# Elements that their end tag closes from any depth, and those it closes within one table.
OUTER_TAGS = frozenset(("table", "body", "html"))
TABLE_PARTS = frozenset(("td", "th", "tr", "thead", "tbody", "tfoot", "caption"))
# Start tags that close an open paragraph.
CLOSES_P = frozenset("p div table h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote form hr section article "
                     "header footer nav aside address fieldset".split())

PAGE_STRUCTURE_DDL = (
    "text string, lines string, bold array<string>, "
    "tables array<array<struct<cells:array<string>, links:array<string>, cell_links:array<array<string>>>>>"
)


# Stands between the texts of a page while it is read; no UTF-8 text holds this byte.
BETWEEN = b"\xff"


class _Parts:
    """Where the texts, links and table rows of each part of some pages begin and end.

    The parts are kept in flat arrays in the order they begin. So a long page takes a few times
    the memory of its markup, where a tree of its elements would take over twenty times as much.
    """

    def __init__(self):
        self.text = bytearray()  # every text is followed by BETWEEN
        self.links, self.link_ends = bytearray(), array("i", [0])
        # For each part its owner, then the numbers of text bytes, links and rows at its begin and at its end.
        self.spans = {part: array("i") for part in ("page", "b", "table", "tr", "cell")}

    def _place(self) -> tuple[int, int, int]:
        return len(self.text), len(self.link_ends) - 1, len(self.spans["tr"]) // 7

    def begin(self, part: str, owner: int) -> tuple[str, int]:
        spans = self.spans[part]
        spans.extend((owner, *self._place(), 0, 0, 0))
        return part, len(spans) // 7 - 1

    def end(self, part: str, number: int) -> None:
        self.spans[part][7 * number + 4:7 * number + 7] = array("i", self._place())

    def add_text(self, text: str) -> None:
        self.text += text.encode() + BETWEEN

    def add_link(self, href: str) -> None:
        self.links += href.encode()
        self.link_ends.append(len(self.links))

    def columns(self) -> dict[str, pa.Array]:
        """The structure columns, one row per page."""
        pages, bold, tables, rows, cells = (np.frombuffer(s, np.int32).reshape(-1, 7) for s in self.spans.values())
        if (np.diff(cells[:, 0]) < 0).any():  # a table inside a cell begins its cells before the row goes on
            cells = cells[np.argsort(cells[:, 0], kind="stable")]
        links = pa.StringArray.from_buffers(len(self.link_ends) - 1, pa.py_buffer(self.link_ends), pa.py_buffer(self.links))
        row = pa.StructArray.from_arrays([
            _owned(_texts(self.text, cells), cells, len(rows)), _lists(links, rows[:, 2], rows[:, 5]),
            _owned(_lists(links, cells[:, 2], cells[:, 5]), cells, len(rows))], names=["cells", "links", "cell_links"])
        return {"text": _texts(self.text, pages), "lines": _texts(self.text, pages, b"\n"),
                "bold": _owned(_texts(self.text, bold), bold, len(pages)),
                "tables": _owned(_lists(row, tables[:, 3], tables[:, 6]), tables, len(pages))}


def _offsets(sizes: np.ndarray) -> np.ndarray:
    """Where values of these sizes begin when they follow one another, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, dtype=np.int32, out=offsets[1:])
    if offsets[-1] != sizes.sum(dtype=np.int64):
        raise OverflowError("the tables of these pages repeat more than 2 GB of text or rows")
    return offsets


def _texts(joined: bytearray, spans: np.ndarray, separator: bytes = b" ") -> pa.Array:
    """The text of every part, with the separator between its texts."""
    begins, ends = spans[:, 1].copy(), np.maximum(spans[:, 4] - 1, spans[:, 1])
    data, source = bytearray(), memoryview(joined)
    for begin, end in zip(memoryview(begins), memoryview(ends)):
        data += bytes(source[begin:end]).replace(BETWEEN, separator)
    return pa.StringArray.from_buffers(len(spans), pa.py_buffer(_offsets(ends - begins)), pa.py_buffer(data))


def _lists(values: pa.Array, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Lists of the values from each begin to its end; they may overlap."""
    sizes = ends - begins
    offsets = _offsets(sizes)
    shifts = begins - offsets[:-1]
    if shifts[sizes > 0].any():
        values = values.take(pa.array(np.arange(offsets[-1], dtype=np.int32) + np.repeat(shifts, sizes)))
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _owned(values: pa.Array, spans: np.ndarray, owners: int) -> pa.Array:
    """One list per owner with the values of its parts, which come in the order of their owners."""
    offsets = np.searchsorted(spans[:, 0], np.arange(owners + 1, dtype=np.int32))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class _PageReader(HTMLParser):
    """Reads one page into ``parts``, closing elements as the reading rules say."""

    def __init__(self, parts: _Parts, page: int):
        super().__init__(convert_charrefs=True)
        self.parts = parts
        self.page = page
        self.tags = ["#root"]
        self.open: list[tuple[str, int] | None] = [parts.begin("page", 0)]  # the part that each open element is
        self.texts: list[str] = []  # of the text node being read

    def _end_text(self) -> None:
        if self.texts:
            text = "".join(self.texts).strip()
            self.texts.clear()
            if text:
                self.parts.add_text(text)

    def _close_through(self, index: int) -> None:
        self._end_text()
        for part in filter(None, self.open[index:]):
            self.parts.end(*part)
        del self.tags[index:], self.open[index:]

    def _part(self, tag: str) -> tuple[str, int] | None:
        """Begin the part that an element is, if it is one; only cells right inside a row count."""
        if tag in ("td", "th"):
            return self.parts.begin("cell", self.open[-1][1]) if self.tags[-1] == "tr" else None
        return self.parts.begin(tag, self.page) if tag in ("b", "table", "tr") else None

    def _find_open(self, tags, stop=()) -> int:
        for i in range(len(self.tags) - 1, 0, -1):
            t = self.tags[i]
            if t in tags:
                return i
            if t in stop:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            i = self._find_open(("td", "th"), stop=("tr", "table"))
            if i > 0:
                self._close_through(i)
        elif tag == "tr":
            i = self._find_open(("tr",), stop=("table",))
            if i > 0:
                self._close_through(i)
        if tag in CLOSES_P:
            i = self._find_open(("p",), stop=("td", "th", "table", "body"))
            if i > 0:
                self._close_through(i)
        self._end_text()
        if tag == "a" and "href" in (named := dict(attrs)):
            self.parts.add_link(named["href"] or "")
        if tag not in VOID_TAGS:
            self.open.append(self._part(tag))
            self.tags.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close_through(len(self.tags) - 1)

    def handle_endtag(self, tag):
        # A stray end tag closes nothing outside its own cell or table.
        stop = () if tag in OUTER_TAGS else ("table",) if tag in TABLE_PARTS else ("td", "th", "table")
        i = self._find_open((tag,), stop=stop)
        if i > 0:
            self._close_through(i)

    def handle_data(self, data):
        if self.tags[-1] not in NON_TEXT_TAGS:
            self.texts.append(data)  # the parser hands over "5<6" in three parts

    def parse_marked_section(self, i, report=1):
        """Read a malformed ``<![...`` as a comment, as browsers do, where the parser would give up."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_comment(self, data):
        self._end_text()  # separates the texts around it

    def close(self):
        super().close()
        self._close_through(0)


def _read_parts(pages: Iterable[str | None]) -> _Parts:
    """The parts of every page; no markup is held any more when they are returned."""
    parts = _Parts()
    for number, html in enumerate(pages):
        reader = _PageReader(parts, number)
        reader.feed(html or "")
        reader.close()
    return parts


def read_pages(pages: Iterable[str | None]) -> dict[str, pa.Array]:
    """Text, newline-joined lines, bold texts and tables of every page, as columns."""
    return _read_parts(pages).columns()


def read_page(html: str | None) -> dict:
    """Text, newline-joined lines, bold texts and tables of one page."""
    return {name: column[0].as_py() for name, column in read_pages([html]).items()}


# Markup that is read at once, in bytes. The structure of a page takes a few times the memory of its markup.
LOT_BYTES = 1 << 20


def in_lots(batch: pa.RecordBatch, html_column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most about LOT_BYTES of markup, or one longer page, each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(html_column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    borders = [0, *(np.flatnonzero(np.diff(ends // LOT_BYTES)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(borders, borders[1:]))


def read_pages_arrow(batches: Iterator[pa.RecordBatch], html_column: str = "html") -> Iterator[pa.RecordBatch]:
    """mapInArrow body: replace the html column by the page structure columns, a lot of pages at a time.

    Spark's worker holds each batch until it is given another one. So an empty batch follows each lot, and
    the structure of a long page is gone before the next page is read.
    """
    def structure(lot: pa.RecordBatch) -> pa.RecordBatch:
        kept = {name: lot.column(name) for name in lot.schema.names if name != html_column}
        return pa.RecordBatch.from_pydict(kept | read_pages(page.as_py() for page in lot.column(html_column)))

    for batch in batches:
        for lot in in_lots(batch, html_column):
            yield structure(lot)
            yield structure(pa.RecordBatch.from_pylist([], schema=lot.schema))
