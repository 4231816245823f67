"""HTML pages to table rows.

Pages are landed documents (one row per fetched page).  Each page is parsed
inside a Python worker with the standard library's forgiving
``html.parser`` (unclosed ``<br>`` and stray tags do not fail a page); the
job itself is a ``mapInPandas`` over the pages table, so it scales with the
number of pages and never gathers them.

For every ``<table>`` in document order the parser records its position, id,
classes and the nearest preceding h2/h3/h4 heading, and for every row that
belongs to the table (the first ``<tbody>`` if there is one, else the table
itself; rows of nested tables belong to the nested table) its cells.

Cell text comes in two forms:
* ``cells``: every text piece stripped of white space and joined without a
  separator (as a browser "text content, stripped pieces" view gives);
* ``cells_text``: the raw text with inner spaces kept, stripped at the ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

TABLE_ROW_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("table_pos", IntegerType()),
    StructField("table_id", StringType()),
    StructField("classes", ArrayType(StringType())),
    StructField("heading", StringType()),
    StructField("row_pos", IntegerType()),
    StructField("cells", ArrayType(StringType())),
    StructField("cells_text", ArrayType(StringType())),
    StructField("header_text", ArrayType(StringType())),
    StructField("is_header", BooleanType()),
])

_HEADINGS = {"h2", "h3", "h4"}
_VOID = {"br", "img", "hr", "meta", "link", "input", "wbr", "col", "area", "base", "source"}


class _Table:
    __slots__ = ("pos", "table_id", "classes", "heading", "rows", "in_tbody", "first_tbody_seen",
                 "in_first_tbody", "current_row", "cell")

    def __init__(self, pos, table_id, classes, heading):
        self.pos, self.table_id, self.classes, self.heading = pos, table_id, classes, heading
        self.rows: list[tuple[list[str], list[str]]] = []
        self.in_tbody: list[bool] = []
        self.first_tbody_seen = False
        self.in_first_tbody = False
        self.current_row = None
        self.cell: list[str] | None = None

    def own_rows(self) -> list[tuple[list[str], list[str]]]:
        # A table's rows are those inside its first tbody when it has one.
        if not self.first_tbody_seen:
            return self.rows
        return [r for r, inside in zip(self.rows, self.in_tbody) if inside]

    def close_cell(self):
        if self.cell is not None and self.current_row is not None:
            self.current_row[0].append("".join(p.strip() for p in self.cell))
            self.current_row[1].append("".join(self.cell).strip())
        self.cell = None


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.stack: list[_Table] = []
        self.heading_parts: list[str] | None = None
        self.last_heading: str | None = None

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag in _HEADINGS:
            self.heading_parts = []
        elif tag == "table":
            a = dict(attrs)
            classes = (a.get("class") or "").split()
            t = _Table(len(self.tables) + 1, a.get("id"), classes, self.last_heading)
            self.tables.append(t)
            self.stack.append(t)
        elif self.stack:
            t = self.stack[-1]
            if tag == "tbody":
                if not t.first_tbody_seen:
                    t.first_tbody_seen = True
                    t.in_first_tbody = True
            elif tag == "tr":
                t.close_cell()
                t.current_row = ([], [])
                t.rows.append(t.current_row)
                t.in_tbody.append(t.in_first_tbody)
            elif tag in ("td", "th"):
                t.close_cell()
                if t.current_row is not None:
                    t.cell = []

    def handle_startendtag(self, tag, attrs):
        if tag.lower() not in _VOID:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        tag = tag.lower()
        if tag in _HEADINGS and self.heading_parts is not None:
            self.last_heading = "".join(p.strip() for p in self.heading_parts)
            self.heading_parts = None
        elif tag == "table" and self.stack:
            t = self.stack.pop()
            t.close_cell()
        elif self.stack:
            t = self.stack[-1]
            if tag == "tbody" and t.in_first_tbody:
                t.close_cell()
                t.in_first_tbody = False
            elif tag in ("td", "th"):
                t.close_cell()
            elif tag == "tr":
                t.close_cell()
                t.current_row = None

    def handle_data(self, data):
        if self.heading_parts is not None:
            self.heading_parts.append(data)
        if self.stack and self.stack[-1].cell is not None:
            self.stack[-1].cell.append(data)

    def finish(self):
        while self.stack:
            self.stack.pop().close_cell()


def page_table_rows(page_id: int, html: str) -> list[tuple]:
    """All table rows of one page; a page that cannot be read gives none."""
    parser = _TableParser()
    try:
        parser.feed(html or "")
        parser.close()
    except Exception:
        return []
    parser.finish()
    out = []
    for t in parser.tables:
        for i, (cells, text) in enumerate(t.own_rows(), start=1):
            first, header = t.rows[0]
            out.append((page_id, t.pos, t.table_id, t.classes, t.heading, i, cells, text, header, cells is first))
    return out


def _rows_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in TABLE_ROW_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            rows.extend(page_table_rows(int(page_id), html))
        yield pd.DataFrame(rows, columns=cols)


def html_table_rows(pages: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per table row of every page: page_id, table_pos, table_id,
    classes, heading, row_pos, cells (plus, when asked, cells_text,
    header_text, the table's very first row wherever it stands, and is_header
    on that row)."""
    rows = pages.select("page_id", "html").mapInPandas(_rows_of_batches, TABLE_ROW_SCHEMA)
    return rows if keep_text else rows.drop("cells_text", "header_text", "is_header")
