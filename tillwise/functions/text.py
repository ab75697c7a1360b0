"""Whitespace handling shared by every text rule.

Applicants type tabs, no-break spaces, ideographic spaces and stray control
separators. Spark's ``trim`` removes only ASCII spaces, so the rules here use
one explicit character class: the characters Python's ``str.isspace`` treats
as whitespace (tab, line feed, vertical tab, form feed, carriage return, the
four information separators, space, next line, no-break space, ogham space,
the en-quad to hair-space block, line and paragraph separators, narrow
no-break space, medium mathematical space and ideographic space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, written as a regex character class (Java and RE2 syntax).
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def collapse_ws(col: Column) -> Column:
    """Strip, then turn every inner whitespace run into one ASCII space."""
    return F.regexp_replace(strip_ws(col), rf"{WHITESPACE_CLASS}+", " ")
