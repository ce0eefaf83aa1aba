"""Section-level reports: how purchases, products and orders spread over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.operators.sections import co_buyers, product_sections, section_names, sectioned_purchases
from shopkeep.schema import PRICE_CAP
from shopkeep.sources.tables import Shop

TOP_K = 10  # products listed per section in the best-seller report


def section_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, distinct buyers and distinct products per section."""
    shop = Shop(spark, folder)
    stats = (
        sectioned_purchases(shop.purchases, shop.products)
        .groupBy("section_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.countDistinct("user_id").alias("buyers"),
            F.countDistinct("product_id").alias("products"),
        )
    )
    return stats.join(section_names(shop.catalogs), "section_id", "left").select(
        "section_id", "section", "purchases", "buyers", "products"
    )


def favourite_section_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most-bought section (ties to the smaller id) and its share.

    Counts per (customer, section) are reduced per customer with one
    aggregate (no window), so a hot customer is a single small group.
    """
    shop = Shop(spark, folder)
    per_section = (
        sectioned_purchases(shop.purchases, shop.products)
        .filter(F.col("section_id").isNotNull())
        .groupBy("user_id", "section_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_section.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("section_id"))).alias("best"),
        F.sum("n").alias("all_n"),
    )
    return best.select(
        "user_id",
        F.col("best.section_id").alias("section_id"),
        (-F.col("best.neg")).alias("purchases"),
        ((-F.col("best.neg")) / F.col("all_n")).cast("double").alias("share"),
    )


def top_products_per_section(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k most purchased products of every section, ranked 1..k.

    The rank filter lets Spark cut each section to k rows inside every task
    before the shuffle by section, so a large section never lands whole in
    one task.
    """
    shop = Shop(spark, folder)
    counts = (
        sectioned_purchases(shop.purchases, shop.products)
        .filter(F.col("section_id").isNotNull())
        .groupBy("section_id", "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    order = Window.partitionBy("section_id").orderBy(F.desc("purchases"), "product_id")
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("section_id", F.col("rank").cast("int"), "product_id", "purchases")
    )


def section_catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every section with its number of distinct products, empty sections included."""
    shop = Shop(spark, folder)
    counts = (
        product_sections(shop.products)
        .filter(F.col("product_id").isNotNull())
        .groupBy("section_id")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    return (
        shop.catalogs.select(F.col("id").alias("section_id"), F.col("name").alias("section"))
        .join(counts, "section_id", "left")
        .select("section_id", "section", F.coalesce("products", F.lit(0)).alias("products"))
    )


def section_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Price range, mean and count above the cap for each section.

    Two plain aggregations (per product, then per section) instead of
    several distinct counts, so Spark needs no row expansion.
    """
    shop = Shop(spark, folder)
    cap = F.lit(PRICE_CAP).cast("decimal(11,2)")
    pairs = shop.products.filter(F.col("id").isNotNull()).select("catalog_id", "id", "price").distinct()
    per_product = pairs.groupBy("catalog_id", "id").agg(
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.sum("price").alias("total"),
        F.count("price").alias("n"),
        F.max((F.col("price") > cap).cast("int")).alias("above"),
    )
    stats = per_product.groupBy(F.col("catalog_id").alias("section_id")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum((F.col("n") > 0).cast("bigint")).alias("priced"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        (F.sum("total") / F.sum("n")).cast("double").alias("avg_price"),
        F.coalesce(F.sum("above"), F.lit(0)).cast("bigint").alias("above_cap"),
    )
    return stats.join(section_names(shop.catalogs), "section_id", "left").select(
        "section_id",
        "section",
        "products",
        "priced",
        F.col("min_price").cast("decimal(11,2)"),
        F.col("max_price").cast("decimal(11,2)"),
        "avg_price",
        "above_cap",
    )


def orphan_section_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products filed under sections that do not exist, and how often they sold."""
    shop = Shop(spark, folder)
    known = shop.catalogs.filter(F.col("id").isNotNull()).select(F.col("id").alias("catalog_id"))
    orphans = (
        shop.products.filter(F.col("id").isNotNull() & F.col("catalog_id").isNotNull())
        .select("catalog_id", F.col("id").alias("product_id"))
        .distinct()
        .join(known, "catalog_id", "left_anti")
    )
    products = orphans.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("products"))
    sold = (
        shop.purchases.select("id", "product_id")
        .join(orphans, "product_id")
        .groupBy("catalog_id")
        .agg(F.countDistinct("id").alias("purchases"))
    )
    return products.join(sold, "catalog_id", "left").select(
        "catalog_id", "products", F.coalesce("purchases", F.lit(0)).alias("purchases")
    )


def co_purchase_sections(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of sections, how many customers bought in both.

    Each customer's distinct sections become one sorted array (its length is
    bounded by the number of sections, not by purchases), the pairs of that
    array are formed JVM-side, and partial aggregation sums them per task
    before the shuffle by pair.
    """
    shop = Shop(spark, folder)
    user_sections = (
        shop.purchases.select("user_id", "product_id")
        .join(product_sections(shop.products), "product_id")
        .filter(F.col("section_id").isNotNull())
        .select("user_id", "section_id")
        .distinct()
    )
    return co_buyers(user_sections)


def order_units_per_section(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered lines and units per section.

    Lines are first summed per product (partial aggregation absorbs hot
    products), then attached to sections.
    """
    shop = Shop(spark, folder)
    per_product = shop.orders_products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("units")
    )
    per_section = (
        per_product.join(product_sections(shop.products), "product_id")
        .groupBy("section_id")
        .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    )
    return per_section.join(section_names(shop.catalogs), "section_id", "left").select(
        "section_id",
        "section",
        F.col("lines").cast("bigint"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )

# Oracle SQL (DuckDB, tables as views under their names) stating what each report returns.

SECTION_SALES_SUMMARY_SQL = """
WITH joined AS (
  SELECT p.id, p.user_id, p.pickup_point_id, p.product_id, s.catalog_id AS section_id
  FROM (SELECT DISTINCT * FROM purchases) p
  JOIN (SELECT DISTINCT id, catalog_id FROM products) s ON s.id = p.product_id
)
SELECT j.section_id, c.name AS section, count(*) AS purchases,
       count(DISTINCT j.user_id) AS buyers, count(DISTINCT j.product_id) AS products
FROM joined j LEFT JOIN catalogs c ON c.id = j.section_id
GROUP BY j.section_id, c.name
"""

FAVOURITE_SECTION_PER_USER_SQL = """
WITH joined AS (
  SELECT p.id, p.user_id, p.pickup_point_id, p.product_id, s.catalog_id AS section_id
  FROM (SELECT DISTINCT * FROM purchases) p
  JOIN (SELECT DISTINCT id, catalog_id FROM products) s ON s.id = p.product_id
),
counts AS (SELECT user_id, section_id, count(*) AS n FROM joined WHERE section_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, section_id) AS rn,
         sum(n) OVER (PARTITION BY user_id) AS total
  FROM counts
)
SELECT user_id, section_id, n AS purchases, n / total AS share FROM ranked WHERE rn = 1
"""

TOP_PRODUCTS_PER_SECTION_SQL = """
WITH joined AS (
  SELECT p.id, p.user_id, p.pickup_point_id, p.product_id, s.catalog_id AS section_id
  FROM (SELECT DISTINCT * FROM purchases) p
  JOIN (SELECT DISTINCT id, catalog_id FROM products) s ON s.id = p.product_id
),
counts AS (SELECT section_id, product_id, count(*) AS purchases FROM joined
           WHERE section_id IS NOT NULL GROUP BY 1, 2)
SELECT section_id, CAST(rank AS INTEGER) AS rank, product_id, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY section_id ORDER BY purchases DESC, product_id) AS rank
  FROM counts
) WHERE rank <= 10
"""

SECTION_CATALOG_COUNTS_SQL = """
SELECT c.id AS section_id, c.name AS section,
       (SELECT count(DISTINCT p.id) FROM products p WHERE p.catalog_id = c.id) AS products
FROM catalogs c
"""

SECTION_PRICE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT catalog_id, id, price FROM products WHERE id IS NOT NULL)
SELECT d.catalog_id AS section_id, c.name AS section,
       count(DISTINCT d.id) AS products,
       count(DISTINCT CASE WHEN d.price IS NOT NULL THEN d.id END) AS priced,
       min(d.price) AS min_price, max(d.price) AS max_price,
       CAST(avg(d.price) AS DOUBLE) AS avg_price,
       count(DISTINCT CASE WHEN d.price > 30000.00 THEN d.id END) AS above_cap
FROM d LEFT JOIN catalogs c ON c.id = d.catalog_id
GROUP BY d.catalog_id, c.name
"""

ORPHAN_SECTION_PRODUCTS_SQL = """
WITH o AS (
  SELECT DISTINCT catalog_id, id FROM products
  WHERE id IS NOT NULL AND catalog_id IS NOT NULL
    AND catalog_id NOT IN (SELECT id FROM catalogs WHERE id IS NOT NULL)
)
SELECT o.catalog_id, count(DISTINCT o.id) AS products, count(DISTINCT pu.id) AS purchases
FROM o LEFT JOIN purchases pu ON pu.product_id = o.id
GROUP BY o.catalog_id
"""

CO_PURCHASE_SECTIONS_SQL = """
WITH us AS (
  SELECT DISTINCT p.user_id, s.catalog_id AS sec
  FROM purchases p JOIN products s ON s.id = p.product_id
  WHERE s.catalog_id IS NOT NULL
)
SELECT a.sec AS section_a, b.sec AS section_b, count(*) AS customers
FROM us a JOIN us b ON a.user_id = b.user_id AND a.sec < b.sec
GROUP BY 1, 2
"""

ORDER_UNITS_PER_SECTION_SQL = """
WITH s AS (SELECT DISTINCT id, catalog_id FROM products)
SELECT s.catalog_id AS section_id, c.name AS section, count(*) AS lines,
       CAST(coalesce(sum(op.total), 0) AS BIGINT) AS units
FROM orders_products op JOIN s ON s.id = op.product_id
LEFT JOIN catalogs c ON c.id = s.catalog_id
GROUP BY s.catalog_id, c.name
"""
