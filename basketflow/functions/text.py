"""Text normalisation of invoice line fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Every Unicode white-space character: ASCII controls \t \n \v \f \r, the
# separators U+001C..U+001F, NEXT LINE U+0085 and all of category Z
# (space, no-break space, en/em spaces, line and paragraph separators ...).
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+"


def clean_text(col: Column | str) -> Column:
    """Collapse white-space runs to one space, trim, upper-case; NULL becomes ''.

    ``upper`` applies full Unicode case mapping, so ``ß`` becomes ``SS``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.upper(F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))), F.lit(""))


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces only (tabs and other blanks stay)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)
