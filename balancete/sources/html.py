"""Element extraction from stored HTML pages, run on executors.

One ``mapInPandas`` pass parses each page with the standard library's HTML
tokenizer and emits flat arrays: the texts of ``<td>`` cells, ``<h3>``
headings and ``<a>`` anchors (with their ``href``), the modified-time cells of
directory listings, and the header and data rows of the page's first table.
All selection by position or marker (the second cell, the 13th anchor, the
entries between two anchors) is then done with Spark's array functions.

Text content follows the HTML5 tree: text inside ``<script>``/``<style>`` and
comments is not markup, nested tags contribute their text, character
references are decoded, and white space is kept as written. Cells and
anchors left open are closed the way an HTML5 parser closes them (a new cell
or row closes the open cell, a new anchor closes the open anchor), and cells
count only inside tables, each table having its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with the tasks so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_ELEMENTS = T.StructType([
    T.StructField("td_texts", T.ArrayType(T.StringType())),
    T.StructField("h3_texts", T.ArrayType(T.StringType())),
    T.StructField("a_texts", T.ArrayType(T.StringType())),
    T.StructField("a_hrefs", T.ArrayType(T.StringType())),
    T.StructField("lastmod_texts", T.ArrayType(T.StringType())),
    T.StructField("table_header", T.ArrayType(T.StringType())),
    T.StructField("table_rows", T.ArrayType(T.ArrayType(T.StringType()))),
])

_CELL_TAGS = ("td", "th")
_LASTMOD_CLASS = "indexcollastmod"


@dataclass
@dataclass
class _Capture:
    """An open element whose text is being collected."""

    tag: str
    slot: int
    parts: list[str] = field(default_factory=list)
    lastmod: int | None = None


@dataclass
class _Table:
    """An open table: how deep its first open element lies, and the cells of its open row."""

    depth: int
    first: bool
    row: list[tuple[str, str]] | None = None


class PageElements(HTMLParser):
    """Collects element texts of one page in document order.

    Open elements form a stack and so do open tables. Cells belong to the innermost open table, and a start or end tag of a
    cell, row or table only closes what lies inside that table: a nested table leaves the cell around it open, whose
    text goes on behind it. Cell and row tags outside any table are ignored, as HTML5 ignores them; their text stays.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.td, self.h3, self.a, self.href, self.lastmod = [], [], [], [], []
        self.header, self.rows = [], []
        self._open: list[_Capture] = []
        self._tables: list[_Table] = []
        self._first_seen = False

    def _close_from(self, position: int) -> None:
        """Close the open elements from ``position`` of the stack on, the innermost first."""
        while len(self._open) > position:
            self._finish(self._open.pop())

    def _finish(self, element: _Capture) -> None:
        text = "".join(element.parts)
        if element.tag != "th":
            {"td": self.td, "h3": self.h3, "a": self.a}[element.tag][element.slot] = text
        if element.lastmod is not None:
            self.lastmod[element.lastmod] = text
        if element.tag in _CELL_TAGS and self._tables[-1].row is not None:
            self._tables[-1].row.append((element.tag, text))

    def _inner(self) -> int:
        """Where the innermost table's elements begin in the stack."""
        return self._tables[-1].depth if self._tables else 0

    def _close_one(self, tag: str) -> None:
        """Close the innermost open ``tag`` inside the innermost cell or outside all; what it holds stays open."""
        for i in range(len(self._open) - 1, self._inner() - 1, -1):
            if self._open[i].tag == tag:
                self._finish(self._open.pop(i))
                return
            if self._open[i].tag in _CELL_TAGS:
                return

    def _end_row(self) -> None:
        self._close_from(self._inner())
        table = self._tables[-1]
        if table.row and table.first:
            if any(kind == "td" for kind, _ in table.row):
                self.rows.append([text for _, text in table.row])
            elif not self.header:
                self.header = [text for _, text in table.row]
        table.row = None

    def _start_element(self, tag: str, texts: list) -> _Capture:
        texts.append(None)
        self._open.append(_Capture(tag, len(texts) - 1))
        return self._open[-1]

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self._tables and not (len(self._open) > self._inner()):
                self._end_table()  # a table between the cells of another one ends it
            self._tables.append(_Table(len(self._open), not self._first_seen))
            self._first_seen = True
        elif tag == "tr" and self._tables:
            self._end_row()
            self._tables[-1].row = []
        elif tag in _CELL_TAGS and self._tables:
            self._close_from(self._inner())
            if self._tables[-1].row is None:
                self._tables[-1].row = []
            if tag == "th":
                self._open.append(_Capture("th", -1))
                return
            cell = self._start_element("td", self.td)
            if _LASTMOD_CLASS in (dict(attrs).get("class") or "").split():
                self.lastmod.append(None)
                cell.lastmod = len(self.lastmod) - 1
        elif tag == "h3":
            self._close_one("h3")
            self._start_element("h3", self.h3)
        elif tag == "a":
            self._close_one("a")
            self.href.append(dict(attrs).get("href"))
            self._start_element("a", self.a)

    def handle_startendtag(self, tag, attrs):
        """HTML ignores the slash of ``<td/>``: the element stays open."""
        self.handle_starttag(tag, attrs)

    def _end_table(self) -> None:
        self._end_row()
        self._tables.pop()

    def handle_endtag(self, tag):
        if tag in ("h3", "a"):
            self._close_one(tag)
        elif not self._tables:
            return
        elif tag == "table":
            self._end_table()
        elif tag == "tr":
            self._end_row()
        elif tag in _CELL_TAGS and any(e.tag == tag for e in self._open[self._inner():]):
            self._close_from(self._inner())

    def handle_data(self, data):
        for element in self._open:
            element.parts.append(data)

    def finish(self) -> dict:
        self.close()
        while self._tables:
            self._end_table()
        self._close_from(0)
        return {
            "td_texts": self.td, "h3_texts": self.h3, "a_texts": self.a, "a_hrefs": self.href,
            "lastmod_texts": self.lastmod, "table_header": self.header, "table_rows": self.rows,
        }


_EMPTY = {name: None for name in PAGE_ELEMENTS.fieldNames()}


def page_elements(html: str | None) -> dict:
    """Element arrays of one page; all null when the page is null."""
    if html is None:
        return dict(_EMPTY)
    parser = PageElements()
    parser.feed(html)
    return parser.finish()


def _extract_batches(batches: Iterator[pd.DataFrame], html_col: str, keep: list[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [page_elements(h) for h in batch[html_col]]
        out = batch[keep].reset_index(drop=True)
        for name in PAGE_ELEMENTS.fieldNames():
            out[name] = [p[name] for p in parsed]
        yield out


def extract_elements(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the element arrays of PAGE_ELEMENTS to every page row (the html column is dropped)."""
    keep = [c for c in pages.columns if c != html_col]
    fields = [f for f in pages.schema.fields if f.name != html_col]
    schema = T.StructType(fields + list(PAGE_ELEMENTS.fields))
    return pages.mapInPandas(lambda it: _extract_batches(it, html_col, keep), schema)
