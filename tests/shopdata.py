"""Building small shop folders for tests: every table present, typed as declared."""

from __future__ import annotations

import datetime
import decimal
import os

from shopkeep.schema import TABLES

T0 = datetime.datetime(2024, 1, 1)


def _default(name: str, column: str):
    c = TABLES[name].column(column)
    if column in ("created_at", "updated_at"):
        return T0
    if c.dtype == "decimal(11,2)":
        return None
    return None


def write_shop(spark, folder: str, **tables: list[dict]) -> str:
    """Write each table of the shop to ``folder``; rows are dicts, missing columns take defaults."""
    for name, spec in TABLES.items():
        rows = tables.get(name, [])
        values = []
        for r in rows:
            row = []
            for c in spec.columns:
                v = r.get(c.name, _default(name, c.name))
                if c.dtype == "decimal(11,2)" and v is not None:
                    v = decimal.Decimal(str(v))
                row.append(v)
            values.append(tuple(row))
        spark.createDataFrame(values, spec.schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
