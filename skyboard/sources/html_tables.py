"""Table rows from stored web pages.

Spark has no HTML reader, so each page is parsed on the executors with the
standard library's ``html.parser`` inside ``mapInPandas``: pages stay
distributed and are handed to Python in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLE_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


class _TableRows(HTMLParser):
    """Collects the ``td`` texts of every row of tables carrying a class word."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.tables: list[dict] = []
        self.matched = 0
        self.rows: list[tuple[int, int, list[str]]] = []

    def _top(self):
        return self.tables[-1] if self.tables else None

    def _close_cell(self, table):
        if table is not None and table["cell"] is not None:
            table["row"].append("".join(table["cell"]))
            table["cell"] = None
        if table is not None:
            table["in_th"] = False

    def _close_row(self, table):
        self._close_cell(table)
        if table is not None and table["row"] is not None:
            if table["no"] is not None:
                self.rows.append((table["no"], table["row_no"], table["row"]))
            table["row"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            classes = (dict(attrs).get("class") or "").split()
            number = None
            if self.css_class in classes:
                number = self.matched
                self.matched += 1
            self.tables.append({"no": number, "row_no": -1, "row": None, "cell": None, "in_th": False})
            return
        table = self._top()
        if table is None:
            return
        if tag == "tr":
            self._close_row(table)
            table["row_no"] += 1
            table["row"] = []
        elif tag in ("td", "th"):
            self._close_cell(table)
            if table["row"] is None:
                table["row_no"] += 1
                table["row"] = []
            if tag == "td":
                table["cell"] = []
            else:
                table["in_th"] = True

    def handle_endtag(self, tag):
        table = self._top()
        if table is None:
            return
        if tag == "table":
            self._close_row(table)
            self.tables.pop()
        elif tag == "tr":
            self._close_row(table)
        elif tag in ("td", "th"):
            self._close_cell(table)

    def handle_data(self, data):
        table = self._top()
        if table is not None and table["cell"] is not None:
            table["cell"].append(data.strip())


def page_table_rows(html: str | None, css_class: str = "wikitable") -> list[tuple[int, int, list[str]]]:
    """(table_no, row_no, cells) of every row of the matching tables of one page."""
    if not html:
        return []
    parser = _TableRows(css_class)
    parser.feed(html)
    parser.close()
    while parser.tables:
        parser._close_row(parser.tables[-1])
        parser.tables.pop()
    return parser.rows


def extract_html_tables(pages: DataFrame, css_class: str = "wikitable", min_cells: int = 4) -> DataFrame:
    """Rows of every ``css_class`` table: first row skipped, at least ``min_cells`` cells.

    ``pages`` has ``page_id`` and ``html``; the result has one row per kept
    (page_id, table_no, row_no) with the row's cell texts.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, html in zip(batch["page_id"], batch["html"]):
                for table_no, row_no, cells in page_table_rows(html, css_class):
                    if row_no >= 1 and len(cells) >= min_cells:
                        out.append((int(page_id), table_no, row_no, cells))
            yield pd.DataFrame(out, columns=["page_id", "table_no", "row_no", "cells"])

    return pages.select("page_id", "html").mapInPandas(parse, TABLE_ROWS)
