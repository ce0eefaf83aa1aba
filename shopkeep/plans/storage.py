"""Storing the shop's tables: publishing typed tables, clustered copies, idempotent and restartable loads."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.schema import TABLES
from shopkeep.session import ensure_database, fresh_folder
from shopkeep.sources import batches
from shopkeep.sources.tables import Shop

LOAD_BATCHES = 8  # id ranges a restartable purchase load is split into


def publish_tables(
    spark: SparkSession, inputs: dict[str, DataFrame], database: str, location: str
) -> DataFrame:
    """Create or replace one typed, commented table per input in ``database``.

    Rows are stored exactly as given (nothing checked, dropped or merged),
    cast to the declared types; every column stays nullable and carries its
    comment. Each run writes a new version folder under ``location``/<table>
    and points the catalog table at it, so rerunning replaces the table's
    contents without touching earlier files. Returns ``table_name,
    row_count, column_count``.
    """
    ensure_database(spark, database)
    parts = []
    for name, df in inputs.items():
        spec = TABLES[name]
        typed = df.select(
            *[F.col(c.name).cast(c.spark_type).alias(c.name, metadata={"comment": c.comment}) for c in spec.columns]
        )
        version = f"{location}/{name}/v={uuid.uuid4().hex}"
        typed.write.mode("error").parquet(version)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(
            f"{database}.{name}", path=version, source="parquet", schema=spec.schema, description=spec.comment
        )
        stored = spark.table(f"{database}.{name}")
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(stored.columns)).cast("int").alias("column_count"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish_shop_tables(
    spark: SparkSession, folder: str, database: str = "shop", location: str | None = None
) -> DataFrame:
    """Publish the twelve shop tables as typed, commented catalog tables."""
    shop = Shop(spark, folder)
    location = location or fresh_folder(spark, "publish_shop_tables")
    return publish_tables(spark, {n: shop.table(n) for n in TABLES}, database, location)


def write_clustered_purchases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store purchases range-clustered and sorted by customer; return the rows read back.

    The purchase id breaks ties in the range key, so the hot customer's rows
    spread over several files instead of one task.
    """
    out = out or fresh_folder(spark, "write_clustered_purchases")
    batches.write_clustered(Shop(spark, folder).purchases, ["user_id"], out, tie_break=["id"])
    return spark.read.parquet(out)


def incremental_purchase_append(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append purchases twice to an empty table; ids already stored are skipped, so the rerun adds nothing."""
    out = out or fresh_folder(spark, "incremental_purchase_append")
    purchases = Shop(spark, folder).purchases
    batches.append_new_ids(purchases, out, "id")
    batches.append_new_ids(purchases, out, "id")
    return spark.read.parquet(out).select(*purchases.columns)


def restart_interrupted_load(
    spark: SparkSession, folder: str, out: str | None = None, parts: int = LOAD_BATCHES
) -> DataFrame:
    """Load purchases in id-range batches, resumable after a stop; return the stored table."""
    out = out or fresh_folder(spark, "restart_interrupted_load")
    return batches.restartable_load(Shop(spark, folder).purchases, out, "id", parts)

# Oracle SQL (DuckDB, tables as views under their names) for the stored results.

STORED_PURCHASES_SQL = """
SELECT id, user_id, pickup_point_id, product_id FROM purchases
"""

DISTINCT_PURCHASES_SQL = """
SELECT DISTINCT id, user_id, pickup_point_id, product_id FROM purchases
"""
