"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a label: the Unicode White_Space set of the Basic
# Multilingual Plane plus the information separators U+001C..U+001F (the characters for
# which Python's ``str.isspace`` is true).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Unicode general category C (control, format, unassigned, private use, surrogate),
# except tab, which is kept.
_CATEGORY_C_EXCEPT_TAB = r"[\p{C}&&[^\t]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE_CHARS``); inner text is kept."""
    return F.btrim(_col(col), F.lit(WHITESPACE_CHARS))


def sanitize_text(col: Column | str) -> Column:
    """Make a value safe for a quoted delimited load.

    A double quote becomes a single quote, CR and LF each become one space, every other
    character of Unicode category C except tab is removed, and outer white space is
    stripped. NULL stays NULL. The transformation is idempotent.
    """
    c = F.translate(_col(col), '"\r\n', "'  ")
    c = F.regexp_replace(c, _CATEGORY_C_EXCEPT_TAB, "")
    return strip_ws(c)
