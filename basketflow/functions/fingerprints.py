"""Line fingerprints: the clean-line ``row_hash`` and the raw-row digest."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from basketflow.functions.text import trim_spaces
from basketflow.functions.timecalc import time_text


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def price_text(col: Column | str) -> Column:
    """Plain decimal text without trailing zeros, keeping one decimal: 3.0, 2.95, 0.001."""
    s = _c(col).cast("string")
    stripped = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", ".0")


def _text_or_empty(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def line_text(
    invoiceno: Column, stockcode: Column, description: Column, quantity: Column,
    invoicedate: Column, unitprice: Column, customerid: Column, country: Column,
    separator: str = "|", time_chars: int = 16,
) -> Column:
    """The eight line fields joined by ``separator``; NULL fields become ''."""
    parts = [
        _text_or_empty(invoiceno),
        _text_or_empty(stockcode),
        _text_or_empty(description),
        _text_or_empty(quantity),
        F.coalesce(time_text(invoicedate, time_chars), F.lit("")),
        F.coalesce(price_text(unitprice), F.lit("")),
        _text_or_empty(customerid),
        _text_or_empty(country),
    ]
    return F.concat_ws(separator, *parts)


def line_hash(cols: dict[str, Column], separator: str = "|") -> Column:
    """Lower-hex MD5 of a line's cleaned fields, time cut to the minute.

    ``separator=""`` reproduces the legacy separator-free fingerprint, under which
    invoice ``12`` + product ``3`` and invoice ``1`` + product ``23`` collide.
    """
    return F.md5(line_text(**cols, separator=separator))


def raw_row_digest(prefix: str = "") -> Column:
    """Lower-hex MD5 of a raw row: texts trimmed of spaces, time to the second, '||' joins.

    Used by the history fingerprint and the per-day digests; unlike ``row_hash``
    the texts are not re-cased and every raw copy counts.
    """
    def p(name: str) -> Column:
        return F.col(prefix + name)

    text = line_text(
        trim_spaces(p("invoiceno")), trim_spaces(p("stockcode")), trim_spaces(p("description")),
        p("quantity"), p("invoicedate"), p("unitprice"), p("customerid"), trim_spaces(p("country")),
        separator="||", time_chars=19,
    )
    return F.md5(text)


def hex_slice_value(digest: Column | str, start: int, length: int = 15) -> Column:
    """Unsigned integer value of ``length`` hex characters from 1-based ``start``, as decimal(38,0)."""
    return F.conv(F.substring(_c(digest), start, length), 16, 10).cast("decimal(38,0)")
