"""Running totals over keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier_total(rows: DataFrame, keys: list[str], order: list[str], value: str, piece: Column) -> DataFrame:
    """Add ``earlier``: the sum of ``value`` over the rows with the same ``keys`` that come before in ``order``.

    ``piece`` cuts a key's rows into consecutive stretches, such as the months of
    a time. Only the sum of each stretch meets those of the others, so the rows
    of a frequent key are spread over tasks. ``rows`` are read twice and should
    be stored; their keys must not be NULL.
    """
    cut = rows.withColumn("_piece", piece)
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(*keys, "_piece").agg(F.sum(value).alias("_sum"))
    carried = sums.select(*keys, "_piece", F.sum("_sum").over(before).alias("_carried"))
    within = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce("_carried", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return (
        cut.withColumn("_within", F.sum(value).over(within))
        .join(carried, [*keys, "_piece"])
        .select(*rows.columns, earlier.alias("earlier"))
    )
