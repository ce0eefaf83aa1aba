"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, docs: DataFrame, rows: int, each: str | None = None) -> DataFrame:
    """Join at most ``rows`` rows of ``labelled`` to ``docs`` by ``doc_id``, picked by a hash of the id.

    With ``each``, a column with few values, so many rows are picked for every value. Only the picked ids and labels are broadcast; ``rows`` bounds their size.
    """
    known, order = labelled.filter("doc_id is not null"), (F.xxhash64("doc_id"), "doc_id")
    if each:
        rank = F.row_number().over(Window.partitionBy(each).orderBy(*order))
        picked = known.withColumn("rank", rank).filter(F.col("rank") <= rows).drop("rank")
    else:
        picked = known.orderBy(*order).limit(rows)
    return docs.join(F.broadcast(picked), "doc_id")
