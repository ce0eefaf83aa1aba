"""Column expressions for the shop's text rules, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's database compares text ignoring case and accents while spaces
# and punctuation count; Spark's ICU collation with the same behaviour.
SHOP_COLLATION = "UNICODE_CI_AI"

# Java regex: the whole string is Unicode white space (the White_Space
# property: spaces, tabs, line breaks, no-break spaces; not zero-width ones).
_ALL_WHITE = r"(?U)^\s*$"
_EDGE_WHITE = r"(?U)^\s+|\s+$"


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def shop_text(col: Column | str) -> Column:
    """The value under the shop's comparison rule (case and accents ignored)."""
    return F.collate(F.col(col) if isinstance(col, str) else col, SHOP_COLLATION)


def is_blank(col: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(_ALL_WHITE)


def strip_white(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITE, "")


def as_text(col: Column | str) -> Column:
    """Render a value as canonical text (decimal digits for numbers)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def key_text(*cols: str) -> Column:
    """Key value as text; composite parts joined by a comma, NULL if a part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts) if len(parts) > 1 else parts[0]
