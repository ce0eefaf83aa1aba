"""Merging customer accounts that belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopkeep.functions.text import shop_text
from shopkeep.operators.changes import redirect_references
from shopkeep.operators.graph import connected_components
from shopkeep.schema import LINKS
from shopkeep.session import fresh_folder, stored
from shopkeep.sources.tables import Shop


def shared_value_links(users: DataFrame, column: str) -> DataFrame:
    """Link every id with the smallest id that shares its value in ``column``: ``src``, ``dst``.

    One link per id and value, however many ids share it. Only values that
    several ids hold are joined back, so that a hot one can be split over tasks.
    """
    held = users.select("id", F.col(column).alias("value")).filter("value is not null")
    compared = shop_text if isinstance(held.schema["value"].dataType, StringType) else F.col
    # The value is stored as written, since files don't keep how text is compared.
    shared = (
        held.groupBy(compared("value").alias("compared"))
        .agg(F.min("value").alias("shared"), F.min("id").alias("dst"), F.max("id").alias("largest"))
        .filter("dst < largest")
        .select("shared", "dst")
    )
    both = held.join(stored(shared, "shared-values"), compared("value") == compared("shared"))
    return both.filter("id <> dst").select(F.col("id").alias("src"), "dst")


def accounts_to_merge(users: DataFrame) -> DataFrame:
    """``old`` and ``new`` ids of accounts that share an email or phone, directly or through others; the smallest id stays.

    Emails compare the shop's way. Rows without an id above 0 link nothing.
    """
    named = users.filter("id > 0")
    links = shared_value_links(named, "email").unionByName(shared_value_links(named, "phone"))
    groups = connected_components(users.sparkSession, links)
    return groups.filter("node <> component").select(F.col("node").alias("old"), F.col("component").alias("new"))


def merge_customer_accounts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge accounts sharing an email or phone and carry everything that refers to them over.

    Writes the customers that stay and the six tables that refer to customers
    under ``out``. Returns each merged ``user_id``, the ``kept_id`` it went into
    and ``moved_rows``, the rows that referred to it.
    """
    shop = Shop(spark, folder)
    out = out or fresh_folder(spark, "merge-customer-accounts")
    merged = stored(accounts_to_merge(shop.users), "merged-accounts")
    links = [link for link in LINKS if link.parent_table == "users"]
    tables = {link.child_table: shop.table(link.child_table) for link in links}
    for name, rows in redirect_references(tables, links, merged).items():
        rows.write.parquet(f"{out}/{name}")
    gone = merged.select(F.col("old").alias("id"))
    shop.users.join(gone, "id", "left_anti").select(shop.users.columns).write.parquet(f"{out}/users")
    referring = reduce(
        DataFrame.unionByName, [tables[link.child_table].select(F.col(link.child_column).alias("old")) for link in links]
    )
    counts = referring.groupBy("old").agg(F.count("*").alias("moved_rows"))
    return merged.join(counts, "old", "left").select(
        F.col("old").alias("user_id"), F.col("new").alias("kept_id"), F.coalesce("moved_rows", F.lit(0)).alias("moved_rows")
    )
