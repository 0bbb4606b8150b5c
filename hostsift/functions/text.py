"""Whitespace handling and the noise-line test.

Feed files come from many tools and editors, so lines carry tabs, no-break spaces, ideographic
spaces and CR endings.  Stripping uses the full Unicode whitespace set (what Python's
``str.strip`` removes), applied with Spark's ``btrim`` so it stays a linear, JVM-side
operation however long the line is.  A byte-order mark is not whitespace and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Unicode treats as whitespace: the C0 controls TAB..CR and FS..US, SPACE,
# NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class.
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Lines starting with these characters are comments or section headers in hosts and Adblock files.
COMMENT_MARKERS = ("#", "!", "[")

# Loopback entries that hosts files carry for the machine itself.  The test is a literal,
# case-sensitive prefix with exactly one space, so a tab after the address does not match.
LOCALHOST_PREFIXES = (
    "127.0.0.1 localhost",
    "::1 localhost",
    "0.0.0.0 localhost",
    "::1 ip6-localhost",
    "::1 ip6-loopback",
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE_CHARS))


def is_noise(stripped: Column) -> Column:
    """True for a stripped line that cannot carry a domain: blank, comment or localhost entry."""
    cond = stripped == F.lit("")
    for marker in COMMENT_MARKERS + LOCALHOST_PREFIXES:
        cond = cond | stripped.startswith(marker)
    return cond


def has_whitespace(col: Column) -> Column:
    return col.rlike(WHITESPACE_CLASS)
