"""Raw batches of quoted values: converting them to the declared types.

Every value that cannot be converted is kept with its raw text in a side
table, so nothing is lost silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.functions.coerce import CONVERTERS
from shopkeep.schema import TABLES


def coerce_table(raw: DataFrame, table: str) -> DataFrame:
    """Convert the text columns of ``raw`` to ``table``'s declared types.

    Returns one row per converted value: ``column_name``, ``value`` (the
    converted value as canonical text, NULL for NULL or bad input),
    ``raw`` and ``bad``, plus the row's converted ``row_id``.
    """
    spec = TABLES[table]
    converted = {}
    for f in raw.schema.fields:
        declared = spec.column(f.name).dtype
        if isinstance(f.dataType, T.StringType) and declared in CONVERTERS:
            converted[f.name] = CONVERTERS[declared](F.col(f.name))
    key = spec.key[0]
    row_id = converted[key][0] if key in converted else F.col(key).cast("bigint")
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                value.cast("string").alias("value"),
                F.col(name).alias("raw"),
                bad.alias("bad"),
            )
            for name, (value, bad) in converted.items()
        ]
    )
    return raw.select(row_id.alias("row_id"), F.explode(cells).alias("c")).select(
        "row_id", "c.column_name", "c.value", "c.raw", "c.bad"
    )


def coerce_long(batches: dict[str, DataFrame], rejects: str) -> DataFrame:
    """Convert several raw tables; write unconvertible values with their raw text to ``rejects``.

    Returns ``table_name, row_id, column_name, value`` for every converted value.
    """
    parts = [
        coerce_table(df, table).withColumn("table_name", F.lit(table)) for table, df in batches.items()
    ]
    cells = reduce(lambda a, b: a.unionByName(b), parts)
    cells.filter("bad").select("table_name", "row_id", "column_name", "raw").write.mode("error").parquet(rejects)
    return cells.select("table_name", "row_id", "column_name", "value")
