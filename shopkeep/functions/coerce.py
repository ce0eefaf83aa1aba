"""Converting quoted text into the declared column types.

A value that cannot be converted is a violation, never a silent NULL:
the converted column is NULL exactly when the input is NULL or bad, and
``bad`` tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_bigint(text: Column) -> tuple[Column, Column]:
    """Optional minus sign and digits after trimming spaces; anything else is bad."""
    t = F.trim(text)
    ok = t.rlike(_INTEGER)
    value = F.when(ok, t.try_cast("bigint"))
    return value, text.isNotNull() & value.isNull()


def to_decimal(text: Column, precision: int = 11, scale: int = 2) -> tuple[Column, Column]:
    """Round half away from zero to ``scale`` places; too many digits is bad."""
    t = F.trim(text)
    ok = t.rlike(_DECIMAL)
    # One digit past the last decides the rounding; cutting the others keeps the cast from rounding first.
    cut = F.regexp_replace(t, rf"(\.[0-9]{{{scale + 1}}})[0-9]+$", "$1")
    wide = F.when(ok, cut.try_cast(f"decimal(38,{scale + 1})"))
    value = F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
    return value, text.isNotNull() & value.isNull()


def to_date(text: Column) -> tuple[Column, Column]:
    """An existing calendar date written YYYY-MM-DD; anything else is bad."""
    t = F.trim(text)
    value = F.when(t.rlike(_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    return value, text.isNotNull() & value.isNull()


CONVERTERS = {"bigint": to_bigint, "decimal(11,2)": to_decimal, "date": to_date}
