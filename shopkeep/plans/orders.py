"""Order reports: lines and units per order, money per customer, orders per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.operators.sections import product_sections
from shopkeep.session import stored
from shopkeep.sources.tables import Shop


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and units of every order; orders without lines show zeros."""
    shop = Shop(spark, folder)
    headers = shop.shop_orders.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("order_id"), "user_id"
    ).distinct()
    lines = shop.orders_products.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("units")
    )
    return headers.join(lines, "order_id", "left").select(
        "order_id",
        "user_id",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )


def unit_prices(products: DataFrame) -> DataFrame:
    """Products with exactly one distinct known price: ``product_id``, ``price``."""
    return (
        products.filter(F.col("id").isNotNull() & F.col("price").isNotNull())
        .groupBy(F.col("id").alias("product_id"))
        .agg(F.min("price").alias("price"), F.max("price").alias("hi"))
        .filter(F.col("price") == F.col("hi"))
        .select("product_id", "price")
    )


def order_value_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Money ordered per customer: units times price, exact to the cent.

    A line counts as priced when its units are known and its product has a
    single known price; other lines are counted apart. Lines are reduced per
    (order, product) before meeting prices and headers.
    """
    shop = Shop(spark, folder)
    per_line_group = shop.orders_products.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("total").alias("known"),
        F.sum("total").alias("units"),
    )
    # Prices are stored before the join, so that Spark can split a best seller's lines.
    prices = stored(unit_prices(shop.products), "unit-prices")
    priced = per_line_group.join(prices, "product_id", "left")
    headers = shop.shop_orders.distinct().select(F.col("id").alias("order_id"), "user_id")
    joined = priced.join(headers, "order_id")
    value = F.when(F.col("price").isNotNull(), F.col("units").cast("decimal(20,0)") * F.col("price"))
    unpriced = F.when(F.col("price").isNull(), F.col("lines")).otherwise(F.col("lines") - F.col("known"))
    return joined.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("value"),
        F.sum(unpriced).cast("bigint").alias("unpriced_lines"),
    )


def orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and ordering customers per calendar month of creation."""
    shop = Shop(spark, folder)
    month = F.trunc(F.to_date("created_at"), "month")
    return (
        shop.shop_orders.distinct()
        .filter(F.col("created_at").isNotNull())
        .groupBy(month.alias("month"))
        .agg(F.countDistinct("id").alias("orders"), F.countDistinct("user_id").alias("customers"))
    )

def section_orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered lines and units per catalog section and calendar month of the order line.

    Lines are summed per (product, month) first, so a best seller becomes
    one row per task before the shuffle, then attached to its sections.
    Lines of unknown products are left out; a NULL section is its own group.
    """
    shop = Shop(spark, folder)
    month = F.trunc(F.to_date("created_at"), "month")
    per_product = (
        shop.orders_products.filter(F.col("created_at").isNotNull())
        .groupBy("product_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("units"))
    )
    return (
        per_product.join(product_sections(shop.products), "product_id")
        .groupBy("section_id", "month")
        .agg(F.sum("lines").cast("bigint").alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    )


RECENCY_DAY = "2025-01-01"  # recency is counted in days before this day


QUARTILE_ACCURACY = 10_000  # rank error of the quartile cut points, 1/accuracy of the customers


def customer_order_segments(spark: SparkSession, folder: str, as_of: str = RECENCY_DAY) -> DataFrame:
    """Recency, frequency and money per ordering customer, each placed in a quartile (1 = best).

    Recency is days from the customer's last order to ``as_of``; frequency
    is distinct orders; money is the priced order value (as in the order
    value report). Quartile cut points come from one distributed
    approximate-percentile aggregation (three numbers per measure reach the
    driver), so no task ever sorts all customers.
    """
    values = order_value_per_user(spark, folder)
    shop = Shop(spark, folder)
    last = shop.shop_orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("created_at").alias("last_order_at")
    )
    base = values.join(last, "user_id").select(
        "user_id",
        F.datediff(F.lit(as_of).cast("date"), F.to_date("last_order_at")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("value").alias("money"),
    )
    quarters = [0.25, 0.5, 0.75]
    cuts = base.agg(
        *[F.percentile_approx(c, quarters, QUARTILE_ACCURACY).alias(c) for c in ("recency_days", "frequency", "money")]
    ).first()

    def low_is_best(col: str) -> F.Column:
        c1, c2, c3 = cuts[col] or (None, None, None)
        return (
            F.when(F.col(col) <= F.lit(c1), 1).when(F.col(col) <= F.lit(c2), 2)
            .when(F.col(col) <= F.lit(c3), 3).otherwise(4)
        )

    def high_is_best(col: str) -> F.Column:
        c1, c2, c3 = cuts[col] or (None, None, None)
        return (
            F.when(F.col(col) >= F.lit(c3), 1).when(F.col(col) >= F.lit(c2), 2)
            .when(F.col(col) >= F.lit(c1), 3).otherwise(4)
        )

    return base.select(
        "*",
        low_is_best("recency_days").alias("recency_quartile"),
        high_is_best("frequency").alias("frequency_quartile"),
        high_is_best("money").alias("money_quartile"),
    )


# Oracle SQL (DuckDB, tables as views under their names) stating what each report returns.

ORDER_TOTALS_SQL = """
SELECT h.id AS order_id, h.user_id, count(op.order_id) AS lines,
       CAST(coalesce(sum(op.total), 0) AS BIGINT) AS units
FROM (SELECT DISTINCT id, user_id FROM shop_orders WHERE id IS NOT NULL) h
LEFT JOIN orders_products op ON op.order_id = h.id
GROUP BY h.id, h.user_id
"""

ORDER_VALUE_PER_USER_SQL = """
WITH pr AS (SELECT id, min(price) AS price FROM products WHERE id IS NOT NULL AND price IS NOT NULL
            GROUP BY id HAVING count(DISTINCT price) = 1),
h AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT h.user_id, op.order_id, op.total, pr.price FROM orders_products op
      JOIN h ON h.id = op.order_id LEFT JOIN pr ON pr.id = op.product_id)
SELECT user_id, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CASE WHEN total IS NOT NULL AND price IS NOT NULL
                              THEN CAST(total AS DECIMAL(20, 0)) * price END), 0) AS DECIMAL(38, 2)) AS value,
       count(*) FILTER (WHERE total IS NULL OR price IS NULL) AS unpriced_lines
FROM l GROUP BY user_id
"""

ORDERS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(DISTINCT id) AS orders,
       count(DISTINCT user_id) AS customers
FROM (SELECT DISTINCT * FROM shop_orders) WHERE created_at IS NOT NULL GROUP BY 1
"""

SECTION_ORDERS_PER_MONTH_SQL = """
WITH s AS (SELECT DISTINCT id, catalog_id FROM products)
SELECT s.catalog_id AS section_id, CAST(date_trunc('month', op.created_at) AS DATE) AS month,
       count(*) AS lines, CAST(coalesce(sum(op.total), 0) AS BIGINT) AS units
FROM orders_products op JOIN s ON s.id = op.product_id
WHERE op.created_at IS NOT NULL
GROUP BY 1, 2
"""
