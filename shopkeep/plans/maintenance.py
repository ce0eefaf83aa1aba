"""Maintenance jobs: cascading deletes, key changes, price corrections and id assignment.

Each job writes the new contents of every table it changes to a fresh
folder under the shared checkpoint area (or ``out`` when given) and
returns a small report or the changed table read back from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.operators import changes
from shopkeep.schema import AS_WRITTEN_ORDER_LINKS, LINKS, PRICE_CAP
from shopkeep.session import fresh_folder
from shopkeep.sources.batches import read_high_water, store_with_high_water
from shopkeep.sources.tables import Shop

UPDATE_TIME = "2025-01-01 00:00:00"  # the batch time of the shop's correction runs
KEY_OFFSET = 1_000_000_000_000  # added to renumbered ids, far above every live id


def _tables(shop: Shop, names: list[str]) -> dict[str, DataFrame]:
    return {n: shop.table(n) for n in names}


def cascade_delete_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Remove soft-deleted customers and everything that depends on them."""
    shop = Shop(spark, folder)
    names = ["users", "bank_cards", "waiting_list", "shop_orders", "orders_products", "reviews",
             "purchases", "users_purchases"]
    deleted = (
        shop.users.filter(F.col("is_deleted") == F.lit(True)).filter(F.col("id").isNotNull())
        .select(F.col("id").alias("_del")).distinct().withColumn("_d", F.lit(True))
    )
    users = shop.users.join(deleted, shop.users.id == deleted._del, "left").drop("_del")
    tables = _tables(shop, names)
    tables["users"] = users
    outcome = changes.cascade_delete(tables, LINKS, "users", F.col("_d"))
    outcome["users"] = outcome["users"].drop("_d")
    return changes.write_outcome(outcome, out or fresh_folder(spark, "cascade_delete_users"), _tables(shop, names))


def cascade_delete_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Remove products filed under no existing section, and everything depending on them."""
    shop = Shop(spark, folder)
    names = ["products", "waiting_list", "reviews", "purchases", "users_purchases",
             "storehouses_products", "orders_products"]
    sections = shop.catalogs.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("catalog_id"), F.lit(True).alias("_known")
    ).distinct()
    products = shop.products.join(sections, "catalog_id", "left").select(
        *shop.products.columns, "_known"
    )
    tables = _tables(shop, names)
    tables["products"] = products
    outcome = changes.cascade_delete(tables, LINKS, "products", F.col("_known").isNull())
    outcome["products"] = outcome["products"].drop("_known")
    return changes.write_outcome(outcome, out or fresh_folder(spark, "cascade_delete_products"), _tables(shop, names))


def cascade_delete_pickup_points(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Remove pickup points without a phone, their purchases and those purchases' links."""
    shop = Shop(spark, folder)
    tables = _tables(shop, ["pickup_points", "purchases", "users_purchases"])
    outcome = changes.cascade_delete(tables, LINKS, "pickup_points", F.col("phone").isNull())
    return changes.write_outcome(outcome, out or fresh_folder(spark, "cascade_delete_pickup_points"), tables)


def cascade_delete_as_written(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delete soft-deleted customers' orders, following the order-line link as the schema writes it.

    Order lines point at the customer column of orders, so removing one of a
    customer's orders removes every line whose order_id equals that
    customer's id, unless another remaining order still holds that id.
    """
    shop = Shop(spark, folder)
    deleted = (
        shop.users.filter((F.col("is_deleted") == F.lit(True)) & F.col("id").isNotNull())
        .select(F.col("id").alias("user_id"), F.lit(True).alias("_d")).distinct()
    )
    orders = shop.shop_orders.join(deleted, "user_id", "left").select(*shop.shop_orders.columns, "_d")
    tables = {"shop_orders": orders, "orders_products": shop.orders_products}
    outcome = changes.cascade_delete(tables, AS_WRITTEN_ORDER_LINKS, "shop_orders", F.col("_d"))
    outcome["shop_orders"] = outcome["shop_orders"].drop("_d")
    inputs = {"shop_orders": shop.shop_orders, "orders_products": shop.orders_products}
    return changes.write_outcome(outcome, out or fresh_folder(spark, "cascade_delete_as_written"), inputs)


def renumber(
    spark: SparkSession, folder: str, parent: str, children: list[str], low: int, high: int,
    offset: int, out: str,
) -> dict[str, str]:
    """Move the parent ids ``low``..``high`` up by ``offset`` and carry them to every reference.

    Writes every changed table to ``out``/<table> and returns their folders.
    """
    shop = Shop(spark, folder)
    parent_df = shop.table(parent)
    key_map = (
        parent_df.filter(F.col("id").between(low, high))
        .select(F.col("id").alias("old"))
        .distinct()
        .withColumn("new", F.col("old") + F.lit(offset))
    )
    tables = _tables(shop, [parent, *children])
    changed = changes.cascade_update(tables, LINKS, parent, "id", key_map)
    paths = {}
    for name, df in changed.items():
        paths[name] = f"{out}/{name}"
        df.write.mode("error").parquet(paths[name])
    return paths


def cascade_update_user_keys(
    spark: SparkSession, folder: str, low: int = 1, high: int = 30, offset: int = KEY_OFFSET, out: str | None = None
) -> DataFrame:
    """Renumber customers 1 to 30 everywhere; returns purchases after the change."""
    out = out or fresh_folder(spark, "cascade_update_user_keys")
    paths = renumber(
        spark, folder, "users",
        ["bank_cards", "waiting_list", "shop_orders", "reviews", "purchases", "users_purchases"],
        low, high, offset, out,
    )
    return spark.read.parquet(paths["purchases"]).select("id", "user_id", "pickup_point_id", "product_id")


def cascade_update_product_keys(
    spark: SparkSession, folder: str, low: int = 1, high: int = 30, offset: int = KEY_OFFSET, out: str | None = None
) -> DataFrame:
    """Renumber products 1 to 30 everywhere; returns order lines after the change."""
    out = out or fresh_folder(spark, "cascade_update_product_keys")
    paths = renumber(
        spark, folder, "products",
        ["waiting_list", "reviews", "purchases", "storehouses_products", "orders_products"],
        low, high, offset, out,
    )
    return spark.read.parquet(paths["orders_products"]).select("id", "order_id", "product_id", "total")


def capped_prices(products: DataFrame, now: str = UPDATE_TIME, cap: str = PRICE_CAP) -> DataFrame:
    """Every product with its price lowered to the cap, stamped only where the price changes."""
    limit = F.lit(cap).cast("decimal(11,2)")
    proposed = products.withColumn("_price", F.when(F.col("price") > limit, limit).otherwise(F.col("price")))
    return changes.stamp_changes(proposed, {"price": "_price"}, now)


def apply_price_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lower prices above 30000.00 to 30000.00, write the new product table, report id, price, stamp."""
    out = out or fresh_folder(spark, "apply_price_updates")
    capped_prices(Shop(spark, folder).products).write.mode("error").parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/products").select("id", "price", "updated_at")


def assign_missing_ids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Give customers without an id new ids above every explicit id; keep the high-water mark.

    The batch goes into an empty customer table (high-water mark 0). The
    table and its new high-water mark (the largest id now stored) are
    written side by side under ``out``.
    """
    out = out or fresh_folder(spark, "assign_missing_ids")
    users = Shop(spark, folder).users
    numbered = changes.assign_ids(users, "id", high_water=read_high_water(spark, f"{out}/users")).checkpoint()
    store_with_high_water(numbered.drop("assigned"), f"{out}/users", "id")
    return numbered.select("id", "email", "phone", "assigned")

# Oracle SQL (DuckDB, tables as views under their names) stating what the price correction returns.

APPLY_PRICE_UPDATES_SQL = """
SELECT id, CASE WHEN price > 30000.00 THEN 30000.00 ELSE price END AS price,
       CASE WHEN price > 30000.00 THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at
FROM products
"""
