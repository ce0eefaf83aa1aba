"""Reports over the log of product prices: which price held when, and what it earned.

A product's timeline is cut into months. Windows run within a month, and only one
row per product and month is carried over to the next, so a product that is
repriced or ordered all the time never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shopkeep.operators.running import with_earlier_total
from shopkeep.operators.sections import product_sections, section_names
from shopkeep.plans.fulfilment import serving_warehouses, valid_units
from shopkeep.session import fresh_folder, stored
from shopkeep.sources.batches import write_clustered
from shopkeep.sources.tables import Shop


def _months() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("month")


def _within_month() -> WindowSpec:
    return Window.partitionBy("product_id", "month").orderBy("at")


def _month(at: str) -> F.Column:
    return F.trunc(F.to_date(at), "month")


def price_periods(changes: DataFrame) -> DataFrame:
    """``product_id``, ``valid_from``, ``valid_to``, ``price``: one row per period with one price.

    Of changes at the same time the one with the highest id counts. Logging the
    same price again, NULL included, starts no period. The last period is open.
    """
    # The price stays in a struct, so that an unknown price differs from no price.
    logged = changes.groupBy("product_id", F.col("changed_at").alias("at")).agg(
        F.max_by(F.struct("price"), "id").alias("logged")
    )
    logged = stored(logged.withColumn("month", _month("at")), "logged-prices")
    closing = logged.groupBy("product_id", "month").agg(F.max_by("logged", "at").alias("closing"))
    opening = closing.select("product_id", "month", F.lag("closing").over(_months()).alias("opening"))
    before = F.coalesce("before", "opening")
    starts = (
        logged.withColumn("before", F.lag("logged").over(_within_month()))
        .join(opening, ["product_id", "month"])
        .filter(~before.eqNullSafe(F.col("logged")))
        .select("product_id", "month", "at", "logged.price")
    )
    starts = stored(starts, "price-periods")
    first = starts.groupBy("product_id", "month").agg(F.min("at").alias("first"))
    later = first.select("product_id", "month", F.lead("first").over(_months()).alias("later"))
    return (
        starts.withColumn("next", F.lead("at").over(_within_month()))
        .join(later, ["product_id", "month"])
        .select("product_id", F.col("at").alias("valid_from"), F.coalesce("next", "later").alias("valid_to"), "price")
    )


def with_price_in_force(moments: DataFrame) -> DataFrame:
    """Add ``month`` and ``price``, the price in force, to moments of products.

    ``moments`` has one row per ``product_id`` and time ``at``, with the price
    ``logged`` then, if any, in a struct.
    """
    moments = stored(moments.withColumn("month", _month("at")), "moments-of-products")
    closing = moments.groupBy("product_id", "month").agg(
        F.max_by("logged", F.when(F.col("logged").isNotNull(), F.col("at"))).alias("closing")
    )
    earlier = _months().rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select("product_id", "month", F.last("closing", ignorenulls=True).over(earlier).alias("opening"))
    return (
        moments.withColumn("latest", F.last("logged", ignorenulls=True).over(_within_month()))
        .join(opening, ["product_id", "month"], "left")
        .select(*moments.columns, F.coalesce("latest", "opening")["price"].alias("price"))
    )


def logged_prices(changes: DataFrame) -> DataFrame:
    """The log as moments of products: ``product_id``, ``at``, ``id`` and the price ``logged`` in a struct."""
    return changes.select("product_id", F.col("changed_at").alias("at"), "id", F.struct("price").alias("logged"))


def section_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which price of each product held from when to when, by catalog section.

    A product filed in two sections is listed in both, an unknown one under NULL.
    """
    shop = Shop(spark, folder)
    return (
        price_periods(shop.price_changes)
        .join(product_sections(shop.products), "product_id", "left")
        .select("section_id", "product_id", "valid_from", "valid_to", "price")
    )


def section_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per catalog section, each order line at the price in force when it was ordered.

    Lines and price changes of a product at the same second become one row
    first. Lines without units or without a known price are counted apart.
    """
    shop = Shop(spark, folder)
    lines = shop.orders_products.select("product_id", F.col("created_at").alias("at"), "total", F.lit(1).alias("line"))
    timeline = (
        lines.unionByName(logged_prices(shop.price_changes), allowMissingColumns=True)
        .groupBy("product_id", "at")
        .agg(
            F.max_by("logged", "id").alias("logged"),
            F.count("line").alias("lines"),
            F.count("total").alias("known"),
            F.sum("total").alias("units"),
        )
    )
    per_product = (
        with_price_in_force(timeline)
        .filter("lines > 0")
        .groupBy("product_id", "month")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.col("units").cast("decimal(20,0)") * F.col("price")).alias("revenue"),
            F.sum(F.when(F.col("price").isNull(), F.col("lines")).otherwise(F.col("lines") - F.col("known"))).alias("unpriced"),
        )
    )
    return (
        per_product.join(product_sections(shop.products), "product_id", "left")
        .groupBy("month", "section_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
            F.sum("unpriced").alias("unpriced_lines"),
        )
    )


def price_changes_of(periods: DataFrame) -> DataFrame:
    """Where one price gave way to another: ``product_id``, ``changed_at``, ``old_price``, ``new_price``."""
    old = periods.filter("valid_to IS NOT NULL").select("product_id", F.col("valid_to").alias("changed_at"), F.col("price").alias("old_price"))
    new = periods.select("product_id", F.col("valid_from").alias("changed_at"), F.col("price").alias("new_price"))
    return old.join(new, ["product_id", "changed_at"])


def price_change_effect(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Units ordered of a product in the ``days`` before and after each change of its price.

    Both are differences between running totals of the product's units at three
    moments, so no change is ever paired with the order lines around it.
    """
    shop = Shop(spark, folder)
    changes = stored(price_changes_of(price_periods(shop.price_changes)), "price-changes")
    span = F.make_dt_interval(F.lit(days))
    # units before = total at the change - total before it; units after = total later - total at the change
    moments = [(-span, -1, 0), (F.make_dt_interval(), 1, -1), (span, 0, 1)]
    edges = changes.select(
        "*",
        F.inline(F.array(*[F.struct((F.col("changed_at") + shift).alias("at"), F.lit(b).alias("before"), F.lit(a).alias("after")) for shift, b, a in moments])),
    )
    lines = shop.orders_products.select("product_id", F.col("created_at").alias("at"), valid_units("total").alias("units"))
    asked = edges.select("product_id", "at", F.lit(0).cast("bigint").alias("units"), F.lit(True).alias("asked"))
    timeline = lines.unionByName(asked, allowMissingColumns=True).groupBy("product_id", "at").agg(
        F.sum("units").alias("units"), F.max("asked").alias("asked")
    )
    totals = with_earlier_total(stored(timeline, "units-over-time"), ["product_id"], ["at"], "units", _month("at"))
    return (
        edges.join(totals.filter("asked").select("product_id", "at", "earlier"), ["product_id", "at"])
        .groupBy("product_id", "changed_at")
        .agg(
            F.first("old_price").alias("old_price"),
            F.first("new_price").alias("new_price"),
            F.sum(F.col("before") * F.col("earlier")).alias("units_before"),
            F.sum(F.col("after") * F.col("earlier")).alias("units_after"),
        )
    )


def sales(shop: Shop) -> DataFrame:
    """Every order line with its customer, warehouse, section and the price in force when it was ordered.

    What has no match is NULL, and so is the section of a product filed in
    several. Price and section are found once per product and second and then
    joined to the lines, so the lines of a best seller are spread over tasks.
    """
    lines = shop.orders_products.select(
        F.col("id").alias("line_id"), "order_id", "product_id", F.col("created_at").alias("at"), F.col("total").alias("units")
    )
    moments = (
        lines.select("product_id", "at", F.lit(True).alias("ordered"))
        .unionByName(logged_prices(shop.price_changes), allowMissingColumns=True)
        .groupBy("product_id", "at")
        .agg(F.max_by("logged", "id").alias("logged"), F.max("ordered").alias("ordered"))
    )
    filed = shop.products.groupBy(F.col("id").alias("product_id")).agg(
        F.when((F.count("catalog_id") == F.count(F.lit(1))) & (F.min("catalog_id") == F.max("catalog_id")), F.min("catalog_id")).alias("section_id")
    )
    priced = (
        with_price_in_force(moments)
        .filter("ordered")
        .select("product_id", "at", "price")
        .join(stored(filed, "sections-of-products"), "product_id", "left")
        .join(section_names(shop.catalogs), "section_id", "left")
    )
    customers = shop.shop_orders.groupBy(F.col("id").alias("order_id")).agg(F.min("user_id").alias("user_id"))
    return (
        lines.join(priced, ["product_id", "at"], "left")
        .join(customers, "order_id", "left")
        .join(serving_warehouses(shop.orders_storehouses), "order_id", "left")
        .select(
            "line_id", "order_id", "user_id", "storehouse_id", "product_id", "section_id", "section",
            F.col("at").alias("ordered_at"), "units", "price",
            (F.col("units").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,2)").alias("amount"),
        )
    )


def sales_mart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the wide sales table to ``out``, in order of time, and return it.

    Its files cover periods that don't overlap, so a report on one month reads
    only the files of that month.
    """
    out = out or fresh_folder(spark, "sales-mart")
    write_clustered(stored(sales(Shop(spark, folder)), "sales"), ["ordered_at"], out, ["line_id"])
    return spark.read.parquet(out)


# The same reports as DuckDB SQL over the tables as views.

SECTION_PRICE_HISTORY_SQL = """
WITH latest AS (
    SELECT product_id, changed_at, price FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY id DESC) = 1),
marked AS (
    SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w AS starts
    FROM latest WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)),
periods AS (
    SELECT product_id, changed_at, lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS until, price
    FROM marked WHERE starts)
SELECT s.catalog_id, p.product_id, p.changed_at, p.until, p.price
FROM periods p LEFT JOIN (SELECT DISTINCT id, catalog_id FROM products) s ON s.id = p.product_id
"""

SECTION_REVENUE_BY_MONTH_SQL = """
WITH latest AS (
    SELECT product_id, changed_at, price FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY id DESC) = 1),
priced AS (
    SELECT l.product_id, l.created_at, l.total, p.price
    FROM orders_products l ASOF LEFT JOIN latest p ON p.product_id = l.product_id AND p.changed_at <= l.created_at)
SELECT CAST(date_trunc('month', l.created_at) AS DATE), s.catalog_id, count(*),
       CAST(coalesce(sum(CAST(l.total AS DECIMAL(20, 0)) * l.price), 0) AS DECIMAL(38, 2)),
       count(*) FILTER (WHERE l.total IS NULL OR l.price IS NULL)
FROM priced l LEFT JOIN (SELECT DISTINCT id, catalog_id FROM products) s ON s.id = l.product_id
GROUP BY 1, 2
"""

PRICE_CHANGE_EFFECT_SQL = """
WITH latest AS (
    SELECT product_id, changed_at, price FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY id DESC) = 1),
changes AS (
    SELECT product_id, changed_at, lag(price) OVER w AS old_price, price AS new_price
    FROM latest WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)
    QUALIFY row_number() OVER w > 1 AND price IS DISTINCT FROM lag(price) OVER w),
l AS (SELECT product_id, created_at, total FROM orders_products WHERE total BETWEEN 0 AND 4294967295)
SELECT c.product_id, changed_at, old_price, new_price,
       CAST(coalesce(sum(total) FILTER (WHERE created_at < changed_at), 0) AS BIGINT),
       CAST(coalesce(sum(total) FILTER (WHERE created_at >= changed_at), 0) AS BIGINT)
FROM changes c LEFT JOIN l ON l.product_id = c.product_id AND created_at >= changed_at - INTERVAL 30 DAY
                          AND created_at < changed_at + INTERVAL 30 DAY
GROUP BY 1, 2, 3, 4
"""

SALES_MART_SQL = """
WITH latest AS (
    SELECT product_id, changed_at, price FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY id DESC) = 1),
s AS (SELECT id, CASE WHEN count(DISTINCT coalesce(catalog_id, -1)) = 1 THEN min(catalog_id) END AS section_id
      FROM products GROUP BY id)
SELECT l.id, l.order_id, o.user_id, w.storehouse_id, l.product_id, s.section_id, c.name, l.created_at, l.total, p.price,
       CAST(CAST(l.total AS DECIMAL(20, 0)) * p.price AS DECIMAL(38, 2))
FROM orders_products l ASOF LEFT JOIN latest p ON p.product_id = l.product_id AND p.changed_at <= l.created_at
LEFT JOIN (SELECT DISTINCT id, user_id FROM shop_orders) o ON o.id = l.order_id
LEFT JOIN (SELECT DISTINCT * FROM orders_storehouses) w ON w.order_id = l.order_id
LEFT JOIN s ON s.id = l.product_id LEFT JOIN catalogs c ON c.id = s.section_id
"""
