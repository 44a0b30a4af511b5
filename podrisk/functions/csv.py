"""CSV text as columns: cells of a line and numbers, without knowing the number of columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell after its comma: quoted, with doubled quotes inside, or plain up to the next comma.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def csv_lines(content: Column) -> Column:
    """The lines of a CSV file, ended by LF or CRLF."""
    return F.split(content, r"\r?\n", -1)


def csv_cells(line: Column) -> Column:
    """The cells of a CSV line as an array; an empty cell is null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)

    def unquoted(cell: Column) -> Column:
        inner = F.replace(F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        text = F.when(cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1), inner).otherwise(cell)
        return F.when(text != "", text)

    return F.transform(raw, unquoted)


def number(text: Column) -> Column:
    """A decimal number written in ``text``, else null."""
    return F.when(text.rlike(_NUMBER), F.btrim(text).try_cast("double"))
