"""Warehouse stock reports and the waiting list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.plans.customers import active_customer_ids
from shopkeep.sources.tables import Shop


def product_stock(stock: DataFrame) -> DataFrame:
    """Per stocked product: total units (NULL ignored, every row counting) and stocked warehouses."""
    return stock.groupBy("product_id").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total_stock"),
        F.countDistinct(F.when(F.col("value") > 0, F.col("storehouse_id"))).alias("storehouses_with_stock"),
    )


def stock_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Total stock and number of stocking warehouses for every product."""
    shop = Shop(spark, folder)
    ids = shop.products.filter(F.col("id").isNotNull()).select(F.col("id").alias("product_id")).distinct()
    joined = ids.join(product_stock(shop.storehouses_products), "product_id", "left")
    total = F.coalesce("total_stock", F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        total.alias("total_stock"),
        F.coalesce("storehouses_with_stock", F.lit(0)).alias("storehouses_with_stock"),
        (total > 0).alias("in_stock"),
    )


def stock_per_storehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Products held, units held and empty stock rows per warehouse."""
    shop = Shop(spark, folder)
    return (
        shop.storehouses_products.filter(F.col("storehouse_id").isNotNull())
        .groupBy("storehouse_id")
        .agg(
            F.countDistinct(F.when(F.col("value") > 0, F.col("product_id"))).alias("products"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("units"),
            F.sum((F.col("value") == 0).cast("bigint")).alias("empty_rows"),
        )
        .select("storehouse_id", "products", "units", F.coalesce("empty_rows", F.lit(0)).alias("empty_rows"))
    )


def restock_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting customers (existing, not deleted) whose product is now in stock.

    Stock is summed only for awaited products: the stock rows are cut by a
    semi-join on the waiting list's product ids first.
    """
    shop = Shop(spark, folder)
    waiting = shop.waiting_list.select("user_id", "product_id").distinct()
    awaited = shop.storehouses_products.join(waiting.select("product_id"), "product_id", "left_semi")
    stocked = product_stock(awaited).filter(F.col("total_stock") > 0)
    return (
        waiting
        .join(active_customer_ids(shop.users), "user_id", "left_semi")
        .join(stocked.select("product_id", "total_stock"), "product_id")
        .select("user_id", "product_id", "total_stock")
    )


def waiting_demand_out_of_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Awaited products that no warehouse holds, with the number of waiting customers."""
    shop = Shop(spark, folder)
    demand = shop.waiting_list.groupBy("product_id").agg(
        F.countDistinct("user_id").alias("waiting_customers")
    )
    awaited = shop.storehouses_products.join(demand.select("product_id"), "product_id", "left_semi")
    stock = product_stock(awaited).select(
        "product_id", "total_stock", F.lit(True).alias("has_stock_rows")
    )
    return (
        demand.join(stock, "product_id", "left")
        .filter(F.col("total_stock").isNull() | (F.col("total_stock") == 0))
        .select(
            "product_id",
            "waiting_customers",
            F.coalesce("has_stock_rows", F.lit(False)).alias("has_stock_rows"),
        )
    )

def waitlist_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per awaited product: waiting customers, how many of them bought it, and the share.

    Purchases are cut to the waiting (customer, product) pairs by a
    semi-join before anything is counted, so the purchase table is only
    filtered, never aggregated whole.
    """
    shop = Shop(spark, folder)
    waiting = shop.waiting_list.select("user_id", "product_id").distinct()
    bought = (
        shop.purchases.select("user_id", "product_id")
        .join(waiting, ["user_id", "product_id"], "left_semi")
        .distinct()
        .withColumn("bought", F.lit(1))
    )
    return (
        waiting.join(bought, ["user_id", "product_id"], "left")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("waiting_customers"), F.count("bought").alias("buyers"))
        .withColumn("conversion", (F.col("buyers") / F.col("waiting_customers")).cast("double"))
    )


# Oracle SQL (DuckDB, tables as views under their names) stating what each report returns.

STOCK_BY_PRODUCT_SQL = """
SELECT p.id AS product_id, CAST(coalesce(sum(s.value), 0) AS BIGINT) AS total_stock,
       count(DISTINCT CASE WHEN s.value > 0 THEN s.storehouse_id END) AS storehouses_with_stock,
       coalesce(sum(s.value), 0) > 0 AS in_stock
FROM (SELECT DISTINCT id FROM products WHERE id IS NOT NULL) p
LEFT JOIN storehouses_products s ON s.product_id = p.id
GROUP BY p.id
"""

STOCK_PER_STOREHOUSE_SQL = """
SELECT storehouse_id, count(DISTINCT CASE WHEN value > 0 THEN product_id END) AS products,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS units, count(*) FILTER (WHERE value = 0) AS empty_rows
FROM storehouses_products WHERE storehouse_id IS NOT NULL GROUP BY storehouse_id
"""

RESTOCK_NOTIFICATIONS_SQL = """
WITH st AS (SELECT product_id, CAST(coalesce(sum(value), 0) AS BIGINT) AS total
            FROM storehouses_products GROUP BY product_id)
SELECT DISTINCT w.user_id, w.product_id, st.total AS total_stock
FROM waiting_list w JOIN st ON st.product_id = w.product_id
WHERE st.total > 0
  AND w.user_id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id
                    HAVING NOT bool_or(coalesce(is_deleted, false)))
"""

WAITING_DEMAND_OUT_OF_STOCK_SQL = """
WITH st AS (SELECT product_id, coalesce(sum(value), 0) AS total FROM storehouses_products GROUP BY product_id)
SELECT w.product_id, count(DISTINCT w.user_id) AS waiting_customers,
       bool_or(st.product_id IS NOT NULL) AS has_stock_rows
FROM waiting_list w LEFT JOIN st ON st.product_id = w.product_id
WHERE st.product_id IS NULL OR st.total = 0
GROUP BY w.product_id
"""

WAITLIST_CONVERSION_SQL = """
WITH w AS (SELECT DISTINCT user_id, product_id FROM waiting_list)
SELECT w.product_id, count(*) AS waiting_customers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM purchases p
                                      WHERE p.user_id = w.user_id AND p.product_id = w.product_id)) AS buyers,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM purchases p
                                           WHERE p.user_id = w.user_id AND p.product_id = w.product_id)) AS DOUBLE)
         / count(*) AS conversion
FROM w GROUP BY w.product_id
"""
