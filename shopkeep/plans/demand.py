"""Demand reports: returning customers, products that go together, and units ordered against stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.session import stored
from shopkeep.sources.tables import Shop


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """By month of first order, how many customers order again in each later month.

    A customer shrinks to the set of months with orders before the shuffle.
    Everybody of a cohort ordered in its first month, which gives its size.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    active = Shop(spark, folder).shop_orders.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    counts = (
        active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def products_ordered_together(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others that share the most orders with it; ties go to the smaller id.

    Each pair is counted once per order, with the smaller id first. A product
    paired with itself gives the number of its orders.
    """
    baskets = Shop(spark, folder).orders_products.groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    pairs = baskets.select("products", F.explode("products").alias("a")).select(
        "a", F.explode(F.filter("products", lambda p: p >= F.col("a"))).alias("b")
    )
    counts = stored(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")), "products-in-one-order")
    totals = counts.filter("a = b").select(F.col("a").alias("product_id"), F.col("orders").alias("all_orders"))
    both = counts.filter("a <> b").select(
        "orders",
        F.inline(
            F.array(
                F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")),
            )
        ),
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_product_id")
    return (
        both.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .join(totals, "product_id")
        .select("product_id", "rank", "other_product_id", "orders", (F.col("orders") / F.col("all_orders")).alias("share"))
    )


def stock_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Units ordered of each product against units held, per warehouse.

    Covers every pair of warehouse and product with stock rows or order lines.
    Lines of orders without a warehouse are left out.
    """
    shop = Shop(spark, folder)
    served = shop.orders_storehouses.groupBy("order_id").agg(F.min("storehouse_id").alias("storehouse_id"))
    ordered = shop.orders_products.join(served, "order_id").select(
        "storehouse_id", "product_id", F.col("total").alias("ordered"), F.lit(None).cast("bigint").alias("held")
    )
    held = shop.storehouses_products.select(
        "storehouse_id", "product_id", F.lit(None).cast("bigint").alias("ordered"), F.col("value").alias("held")
    )
    units = (
        ordered.unionByName(held)
        .groupBy("storehouse_id", "product_id")
        .agg(
            F.coalesce(F.sum("ordered"), F.lit(0)).alias("units_ordered"),
            F.coalesce(F.sum("held"), F.lit(0)).alias("units_held"),
        )
    )
    names = shop.storehouses.select(F.col("id").alias("storehouse_id"), F.col("name").alias("storehouse"))
    turnover = F.when(F.col("units_held") != 0, F.col("units_ordered") / F.col("units_held"))
    return units.join(names, "storehouse_id", "left").select(
        "storehouse_id", "product_id", "storehouse", "units_ordered", "units_held", turnover.alias("turnover")
    )


# The same reports as DuckDB SQL over the tables as views.

CUSTOMER_RETENTION_SQL = """
WITH first AS (SELECT user_id, date_trunc('month', min(created_at)) AS cohort FROM shop_orders GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT CAST(cohort AS DATE), CAST(date_diff('month', cohort, created_at) AS INTEGER), count(DISTINCT user_id),
       any_value(cohort_size), count(DISTINCT user_id) / any_value(cohort_size)
FROM shop_orders JOIN first USING (user_id) JOIN sizes USING (cohort)
GROUP BY 1, 2
"""

PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM orders_products WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS all_orders FROM l GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS other, count(*) AS orders
      FROM l x JOIN l y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other) AS INTEGER) AS rank,
       other, orders, orders / all_orders
FROM p JOIN n USING (product_id)
QUALIFY rank <= 10
"""

STOCK_TURNOVER_SQL = """
WITH o AS (SELECT w.storehouse_id, l.product_id, sum(l.total) AS units
           FROM orders_products l JOIN (SELECT DISTINCT * FROM orders_storehouses) w USING (order_id) GROUP BY 1, 2),
h AS (SELECT storehouse_id, product_id, sum(value) AS units FROM storehouses_products GROUP BY 1, 2),
b AS (SELECT coalesce(o.storehouse_id, h.storehouse_id) AS storehouse_id, coalesce(o.product_id, h.product_id) AS product_id,
             CAST(coalesce(o.units, 0) AS BIGINT) AS ordered, CAST(coalesce(h.units, 0) AS BIGINT) AS held
      FROM o FULL JOIN h ON o.storehouse_id = h.storehouse_id AND o.product_id = h.product_id)
SELECT b.storehouse_id, product_id, s.name, ordered, held, CASE WHEN held <> 0 THEN ordered / held END
FROM b LEFT JOIN storehouses s ON s.id = b.storehouse_id
"""
