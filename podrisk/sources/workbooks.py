"""Decoding of delivered valuation workbooks (``.xlsx`` as base64 text) into sheet rows.

A workbook is a zip archive of XML parts, which no Spark expression reads, so
each one is decoded in Python where its row lies. Batches hold few workbooks,
and one that cannot be read gives a row with the reason instead of stopping the job.
"""

from __future__ import annotations

import base64
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame

HEADER_ROW = 7
LAST_COLUMN = 33  # AG
TICKER_HEADER = "Ticker"

DECODED = ("file_id bigint, row_no bigint, ticker string, "
           "cells array<struct<header:string,value:double>>, error string")

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _text(node) -> str:
    """The text of a string item, its rich-text runs joined; phonetic hints are not part of it."""
    own = [t.text or "" for t in node.findall(f"{_MAIN}t")]
    return "".join(own + [t.text or "" for t in node.findall(f"{_MAIN}r/{_MAIN}t")])


def _first_sheet(book: zipfile.ZipFile) -> str:
    """The part that holds the first worksheet in workbook order."""
    sheets = ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet")
    links = {r.get("Id"): r for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    # Chart sheets stand in the same list.
    parts = [links[s.get(_LINK)] for s in sheets]
    target = [p.get("Target") for p in parts if p.get("Type").endswith("/worksheet")][0]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _column(reference: str) -> int:
    """The column number of a cell reference: A is 1."""
    number = 0
    for letter in re.match("[A-Z]+", reference).group():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _value(cell, strings: list[str]) -> str | float | None:
    """What a cell holds: a number, or text for all else; None when blank."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        text = cell.find(f"{_MAIN}is")
        return None if text is None else _text(text) or None
    stored = cell.findtext(f"{_MAIN}v")
    if not stored:
        return None
    if kind == "s":
        return strings[int(stored)] or None
    return float(stored) if kind == "n" else stored


def sheet_cells(content: str) -> dict[int, dict[int, str | float]]:
    """Filled cells of the first worksheet, by row and column number, up to the last column read."""
    with zipfile.ZipFile(io.BytesIO(base64.b64decode(content or ""))) as book:
        strings = []
        if "xl/sharedStrings.xml" in book.namelist():
            items = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            strings = [_text(item) for item in items.findall(f"{_MAIN}si")]
        sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    rows: dict[int, dict[int, str | float]] = {}
    row_no = 0
    for row in sheet.iter(f"{_MAIN}row"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        for cell in row.findall(f"{_MAIN}c"):
            column = _column(cell.get("r")) if cell.get("r") else column + 1
            value = _value(cell, strings)
            if value is not None and column <= LAST_COLUMN:
                rows.setdefault(row_no, {})[column] = value
    return rows


def _as_text(value: str | float | None) -> str | None:
    return f"{value:.15g}" if isinstance(value, float) else value


def sheet_rows(content: str) -> Iterator[tuple[int, str | None, list[dict]]]:
    """``(row_no, ticker, cells)`` of every row below the header, empty ones in between included."""
    rows = sheet_cells(content)
    ticker_column, headers, seen = None, [], {}
    for column, name in sorted(rows.get(HEADER_ROW, {}).items()):
        name = _as_text(name)
        repeat = seen[name] = seen.get(name, -1) + 1
        if name == TICKER_HEADER and not repeat:
            ticker_column = column
        else:
            headers.append((column, f"{name}.{repeat}" if repeat else name))
    for row_no in range(HEADER_ROW + 1, max(rows, default=0) + 1):
        row = rows.get(row_no, {})
        values = [(name, row.get(column)) for column, name in headers]
        cells = [{"header": name, "value": v if isinstance(v, float) else None} for name, v in values]
        yield row_no - HEADER_ROW - 1, _as_text(row.get(ticker_column)), cells


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["file_id", "row_no", "ticker", "cells", "error"]
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            try:
                rows = [(file_id, *row, None) for row in sheet_rows(content)]
            # A damaged or encrypted file can fail in any way, and must not stop the others.
            except Exception as e:
                rows = [(file_id, None, None, None, f"{type(e).__name__}: {e}")]
            yield pd.DataFrame(rows, columns=names).astype({"row_no": "Int64"})


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows of all workbooks, and one row with ``error`` for each that cannot be read.

    ``files`` has ``file_id, content``. A workbook with nothing below its header yields no row.
    """
    return files.select("file_id", "content").mapInPandas(_decode, DECODED)
