"""Text normalisation of hierarchy parts and sheet headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Empty text and the literal 'nan' become null; everything else is kept as is."""
    return F.when(~c.isin("", "nan"), c)


def clean_part(c: Column, trim: bool = True) -> Column:
    """A hierarchy part as stored: trimmed of spaces (unless ``trim`` is off), blanks as null."""
    return blank_to_null(F.btrim(c, F.lit(" ")) if trim else c)


def hierarchy_path(*parts: Column) -> Column:
    """Parts joined by one space, null parts skipped; '' when all are null."""
    return F.concat_ws(" ", *parts)


def hierarchy_level(pod: Column, book: Column, underlier: Column, strategy: Column,
                    ticker: Column) -> Column:
    """'leaf' with a ticker, 'subtotal' with the four upper parts and no ticker, else 'upper'."""
    return (
        F.when(ticker.isNotNull(), F.lit("leaf"))
        .when(pod.isNotNull() & book.isNotNull() & underlier.isNotNull() & strategy.isNotNull(),
              F.lit("subtotal"))
        .otherwise(F.lit("upper"))
    )


def clean_header(c: Column) -> Column:
    """Strip surrounding white space (spaces, tabs, newlines), then newlines become spaces."""
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(stripped, "\n", " ")
