"""Set operations with the shop's text comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.functions.text import shop_text


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` and ``b`` stacked by position without duplicates; names come from ``a``.

    NULLs compare equal and text compares ignoring case and accents, so each
    class of equal rows comes back once, spelled as its smallest member (a
    repeatable choice). Partial aggregation removes repeats inside each task
    before the shuffle.
    """
    stacked = a.union(b.toDF(*a.columns))
    keys = [
        shop_text(c).alias(f"_k{i}") if isinstance(f.dataType, T.StringType) else F.col(c).alias(f"_k{i}")
        for i, (c, f) in enumerate(zip(a.columns, a.schema.fields))
    ]
    if not any(isinstance(f.dataType, T.StringType) for f in a.schema.fields):
        return stacked.distinct()
    return stacked.groupBy(*keys).agg(F.min(F.struct(*a.columns)).alias("_row")).select("_row.*")
