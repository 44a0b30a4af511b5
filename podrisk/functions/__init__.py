"""Column expressions shared by the operators; all run JVM-side."""

from podrisk.functions.dates import (
    date_from_dir_parts,
    date_from_filename,
    ddmmyyyy_date,
    first_eight_digits,
)
from podrisk.functions.text import (
    blank_to_null,
    clean_header,
    clean_part,
    hierarchy_level,
    hierarchy_path,
)
from podrisk.functions.exact import exact, to_double

__all__ = [
    "blank_to_null",
    "clean_header",
    "clean_part",
    "date_from_dir_parts",
    "date_from_filename",
    "ddmmyyyy_date",
    "exact",
    "first_eight_digits",
    "hierarchy_level",
    "hierarchy_path",
    "to_double",
]
