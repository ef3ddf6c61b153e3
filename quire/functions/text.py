"""String column expressions shared by the normalisers.

Spark's ``trim`` removes only the space character, while book data is padded
with tabs, newlines, no-break and ideographic spaces.  ``strip`` removes the
same characters as Python's ``str.strip()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters removed by trimming, in code point order: the
# characters with the Unicode White_Space property plus the four information
# separators U+001C..U+001F (exactly Python's str.isspace set).
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class body.
WHITE_SPACE_CLASS = "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITE_SPACE)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE``)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def trim_to_null(col: Column) -> Column:
    """Trim; an empty result becomes null."""
    return F.nullif(strip(col), F.lit(""))


def single_spaced(col: Column) -> Column:
    """Trim and replace each inner run of white space by one space."""
    return strip(F.regexp_replace(col, f"[{WHITE_SPACE_CLASS}]+", " "))


def contains_pattern(col: Column, pattern: str) -> Column:
    """Case-insensitive regular-expression search with Unicode case folding.

    A null value never matches.  An invalid pattern fails the query.
    """
    return F.coalesce(col.rlike("(?iU)" + pattern), F.lit(False))
