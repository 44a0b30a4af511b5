"""Date parsing from file paths, names and folders.

All parsers are null-on-failure (``try_to_date``), so a malformed path never
aborts a job; callers route the null rows to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_eight_digits(path: Column) -> Column:
    """The first run of eight consecutive digits in ``path`` (first 8 of a longer run), else null."""
    digits = F.regexp_extract(path, r"(\d{8})", 1)
    return F.when(digits != "", digits)


def ddmmyyyy_date(text: Column) -> Column:
    """``text`` read as an exact ``ddMMyyyy`` calendar date, else null."""
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "ddMMyyyy"))


def date_from_filename(file_name: Column) -> Column:
    """Date written in a file name: the text after the last ' - ' up to the next '.'.

    Without ' - ' the whole name up to its first '.' is used.
    """
    after_sep = F.substring_index(file_name, " - ", -1)
    date_text = F.substring_index(after_sep, ".", 1)
    return ddmmyyyy_date(date_text)


def date_from_dir_parts(path: Column) -> Column:
    """Date from the year, month and day folders just above a file's own folder.

    Unpadded month and day folders are accepted. Null when there are fewer than
    four folders, a part is not an integer or the date does not exist.
    """
    parts = F.split(path, "/", -1)
    n_dirs = F.size(parts) - 1

    def at(offset: int) -> Column:
        # offset counts from the end of the folder list; -1 is the file's own folder
        return F.get(parts, n_dirs + offset).try_cast("int")

    year, month, day = at(-4), at(-3), at(-2)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(
        (n_dirs >= 4) & year.isNotNull() & month.isNotNull() & day.isNotNull()
        & year.between(1, 9999) & month.between(1, 12) & day.between(1, 31),
        F.try_to_date(text, "yyyy-MM-dd"),
    )
