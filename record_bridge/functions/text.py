"""Column functions for raw text: integer reading, trimming, key normal forms, globs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as C's isspace() knows it: space, tab, line feed,
# carriage return, vertical tab and form feed.
ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: Column | str) -> Column:
    """Strip ASCII white space from both ends; other Unicode spaces are kept."""
    return F.btrim(_col(c), F.lit(ASCII_WHITE_SPACE))


def parse_int32(c: Column | str) -> Column:
    """Read text as a 32-bit integer, or null.

    After trimming ASCII white space, an optional sign followed by ASCII decimal
    digits whose value fits in 32 bits gives that value. Anything else gives
    null: empty text, decimals such as ``12.0``, exponents, letters, full-width
    digits, non-breaking spaces, and values out of range.
    """
    t = trim_ascii(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def ascii_upper(c: Column | str) -> Column:
    """Upper-case ASCII letters only; other letters are left as they are."""
    return F.translate(_col(c), _ASCII_LOWER, _ASCII_UPPER)


def code_normal_form(c: Column | str) -> Column:
    """Normal form of a branch code for near-miss reports.

    Trims ASCII white space, upper-cases ASCII letters and removes leading
    zeros, keeping a single ``0`` when nothing else would remain.
    """
    return F.regexp_replace(ascii_upper(trim_ascii(c)), r"(?s)^0+(?=.)", "")


def glob_to_like(pattern: str, escape: str = "\\") -> str:
    """Turn a key glob, where only ``*`` is special, into a SQL LIKE pattern.

    Literal ``%``, ``_`` and the escape character are escaped so that they
    match only themselves. LIKE with a literal prefix is pushed down to
    Parquet as a starts-with filter.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch in ("%", "_", escape):
            out.append(escape + ch)
        else:
            out.append(ch)
    return "".join(out)


def key_matches(c: Column | str, pattern: str) -> Column:
    """True where the whole key matches the glob; case-sensitive, ``*`` is any run."""
    if pattern == "*":
        return F.lit(True)
    return _col(c).like(glob_to_like(pattern))
