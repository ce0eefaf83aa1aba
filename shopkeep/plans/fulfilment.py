"""Serving orders: taking them in, sharing out the stock, and moving it to where it is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.operators.running import with_earlier_total
from shopkeep.schema import U32_MAX
from shopkeep.session import fresh_folder, stored
from shopkeep.sources.tables import Shop


def valid_units(column: str) -> Column:
    """The units in ``column``, or 0 where they are unknown or out of range."""
    return F.when(F.col(column).between(0, U32_MAX), F.col(column)).otherwise(F.lit(0).cast("bigint"))


def serving_warehouses(orders_storehouses: DataFrame) -> DataFrame:
    """The one warehouse of each order: ``order_id``, ``storehouse_id``."""
    return orders_storehouses.groupBy("order_id").agg(F.min("storehouse_id").alias("storehouse_id"))


def stock_held(storehouses_products: DataFrame) -> DataFrame:
    """Valid units of every product in every warehouse: ``storehouse_id``, ``product_id``, ``held``."""
    return storehouses_products.groupBy("storehouse_id", "product_id").agg(F.sum(valid_units("value")).alias("held"))


def allocate(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Serve ``lines`` from ``stock``, first come, first served.

    ``lines`` are stored rows of ``line_id``, ``storehouse_id``, ``product_id``,
    ``at`` and ``units``. A line gets its units or what earlier lines for the same
    warehouse and product have left. Returns ``line_id``, ``storehouse_id``,
    ``shipped`` and ``waiting``.
    """
    pair = ["storehouse_id", "product_id"]
    queued = with_earlier_total(lines.filter("storehouse_id IS NOT NULL"), pair, ["at", "line_id"], "units", F.date_trunc("hour", "at"))
    left = F.coalesce("held", F.lit(0)) - F.col("earlier")
    served = queued.join(stock, pair, "left").withColumn("shipped", F.greatest(F.lit(0), F.least("units", left)))
    unserved = lines.filter("storehouse_id IS NULL").withColumn("shipped", F.lit(0).cast("bigint"))
    columns = ["line_id", "storehouse_id", "shipped", (F.col("units") - F.col("shipped")).alias("waiting")]
    return served.select(*columns).unionByName(unserved.select(*columns))


def allocate_stock(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Share out warehouse stock among all order lines by time of order; the stock left is written to ``out``.

    Lines of orders without a warehouse wait. ``out``/stock_left has a row for
    every warehouse and product with stock rows.
    """
    shop = Shop(spark, folder)
    out = out or fresh_folder(spark, "allocated-stock")
    lines = shop.orders_products.select(
        F.col("id").alias("line_id"), "order_id", "product_id", F.col("created_at").alias("at"), valid_units("total").alias("units")
    )
    lines = stored(lines.join(serving_warehouses(shop.orders_storehouses), "order_id", "left").drop("order_id"), "lines-to-serve")
    stock = stored(stock_held(shop.storehouses_products), "stock-held")
    wanted = lines.groupBy("storehouse_id", "product_id").agg(F.sum("units").alias("wanted"))
    left = F.greatest(F.lit(0), F.col("held") - F.coalesce("wanted", F.lit(0)))
    stock.join(wanted, ["storehouse_id", "product_id"], "left").select("storehouse_id", "product_id", left.alias("units")).write.parquet(
        f"{out}/stock_left"
    )
    return allocate(lines, stock)


def transfers(balance: DataFrame) -> DataFrame:
    """Moves that even out each product's ``balance`` between warehouses, as far as the surplus goes.

    ``balance`` has one row per ``product_id`` and ``storehouse_id`` with ``units``
    above 0 to give or below 0 to receive. Givers and receivers are each laid
    end to end along a line of units; every stretch between two ends goes from
    the giver above it to the receiver below. That takes fewer moves than
    warehouses and never pairs all givers with all receivers.
    """
    gives = F.col("units") > 0
    side = Window.partitionBy("product_id", gives).orderBy("storehouse_id")
    ends = balance.filter("units <> 0").select(
        "product_id",
        F.sum(F.abs("units")).over(side).alias("end"),
        F.when(gives, F.col("storehouse_id")).alias("giver"),
        F.when(~gives, F.col("storehouse_id")).alias("receiver"),
    )
    ends = ends.groupBy("product_id", "end").agg(F.max("giver").alias("giver"), F.max("receiver").alias("receiver"))
    along = Window.partitionBy("product_id").orderBy("end")
    onward = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return ends.select(
        "product_id",
        F.first("giver", ignorenulls=True).over(onward).alias("from_storehouse_id"),
        F.first("receiver", ignorenulls=True).over(onward).alias("to_storehouse_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("units"),
    ).filter("from_storehouse_id IS NOT NULL AND to_storehouse_id IS NOT NULL")


def stock_transfers(spark: SparkSession, folder: str, month: str = "2024-12-01") -> DataFrame:
    """Units to move between the shop's warehouses so that each could serve ``month`` again from its own stock."""
    shop = Shop(spark, folder)
    start = F.lit(month).cast("date")
    ordered = shop.orders_products.filter(
        (F.col("created_at") >= start.cast("timestamp_ntz")) & (F.col("created_at") < F.add_months(start, 1).cast("timestamp_ntz"))
    )
    needed = (
        ordered.groupBy("order_id", "product_id")
        .agg(F.sum(valid_units("total")).alias("units"))
        .join(serving_warehouses(shop.orders_storehouses), "order_id")
        .select("storehouse_id", "product_id", (-F.col("units")).alias("units"))
    )
    held = stock_held(shop.storehouses_products).withColumnRenamed("held", "units")
    own = shop.storehouses.select(F.col("id").alias("storehouse_id"))
    balance = needed.unionByName(held).groupBy("storehouse_id", "product_id").agg(F.sum("units").alias("units"))
    return transfers(balance.join(own, "storehouse_id", "left_semi"))


def order_readiness(orders: DataFrame, lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every order with its lines, the month it ``arrived`` and the month it was ``stored``.

    An order is stored in the first month in which it, its customer and the
    products of all its lines are known; ``stored`` is NULL while one is missing.
    """
    month = F.trunc(F.to_date("created_at"), "month")

    def first_months(table: DataFrame, key: str) -> DataFrame:
        known = table.filter("id <> 0").groupBy(F.col("id").alias(key)).agg(F.min(month).alias("known"))
        return stored(known, f"first-months-{key}")

    line = F.struct(*[c for c in lines.columns if c != "order_id"])
    with_lines = (
        lines.select("order_id", "product_id", line.alias("line"))
        .join(first_months(products, "product_id"), "product_id", "left")
        .groupBy("order_id")
        .agg(F.collect_list("line").alias("lines"), F.max("known").alias("listed"), F.count_if(F.col("known").isNull()).alias("unlisted"))
    )
    none = F.array().cast(with_lines.schema["lines"].dataType)
    ready = F.when(F.col("known").isNotNull() & (F.coalesce("unlisted", F.lit(0)) == 0), F.greatest("arrived", "known", "listed"))
    return (
        orders.dropDuplicates(["id"])
        .withColumn("arrived", month)
        .join(first_months(users, "user_id"), "user_id", "left")
        .join(with_lines.withColumnRenamed("order_id", "id"), "id", "left")
        .select(*orders.columns, F.coalesce("lines", none).alias("lines"), "arrived", ready.alias("stored"))
    )


def monthly_order_intake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take in orders month by month and report how many arrived, were stored and still wait.

    Orders are written to ``out``/orders, by the month they are stored in, those
    that still wait under none. Each row holds the order and all its lines, so
    neither is ever seen without the other.
    """
    shop = Shop(spark, folder)
    out = out or fresh_folder(spark, "order-intake")
    ready = order_readiness(shop.shop_orders, shop.orders_products, shop.users, shop.products)
    # The stored month names the folder and stays in the rows.
    ready.withColumn("month", F.col("stored")).write.partitionBy("month").parquet(f"{out}/orders")
    taken = spark.read.schema(ready.schema).parquet(f"{out}/orders")
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    none = F.lit(0).cast("bigint")
    events = taken.select(F.col("arrived").alias("month"), F.lit(1).alias("arrived"), none.alias("stored"), none.alias("lines"))
    events = events.unionByName(
        taken.filter("stored IS NOT NULL").select(
            F.col("stored").alias("month"), none.alias("arrived"), F.lit(1).alias("stored"), F.size("lines").alias("lines")
        )
    )
    for table in (shop.users, shop.products):
        events = events.unionByName(table.select(month).distinct().select("month", *[none.alias(c) for c in ("arrived", "stored", "lines")]))
    months = events.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("arrived", "stored", "lines")])
    # One row per month is left, so a single task can add them up.
    waiting = F.sum(F.col("arrived") - F.col("stored")).over(Window.orderBy("month"))
    return months.withColumn("waiting", waiting)


# The same reports as DuckDB SQL over the tables as views.

ALLOCATE_STOCK_SQL = """
WITH l AS (SELECT l.id, w.storehouse_id, l.product_id, l.created_at,
                  CASE WHEN total BETWEEN 0 AND 4294967295 THEN total ELSE 0 END AS units
           FROM orders_products l LEFT JOIN (SELECT DISTINCT * FROM orders_storehouses) w USING (order_id)),
h AS (SELECT storehouse_id, product_id, sum(CASE WHEN value BETWEEN 0 AND 4294967295 THEN value ELSE 0 END) AS held
      FROM storehouses_products GROUP BY 1, 2),
q AS (SELECT l.*, coalesce(held, 0) AS held,
             sum(units) OVER (PARTITION BY l.storehouse_id, l.product_id ORDER BY created_at, id) - units AS earlier
      FROM l LEFT JOIN h ON h.storehouse_id = l.storehouse_id AND h.product_id = l.product_id),
s AS (SELECT *, CAST(greatest(0, least(units, held - earlier)) AS BIGINT) AS shipped FROM q)
SELECT id, storehouse_id, shipped, units - shipped FROM s
"""

MONTHLY_ORDER_INTAKE_SQL = """
WITH u AS (SELECT id, min(date_trunc('month', created_at)) AS known FROM users WHERE id <> 0 GROUP BY id),
p AS (SELECT id, min(date_trunc('month', created_at)) AS known FROM products WHERE id <> 0 GROUP BY id),
o AS (SELECT DISTINCT ON (id) id, user_id, date_trunc('month', created_at) AS arrived FROM shop_orders),
l AS (SELECT order_id, count(*) AS lines, count(*) FILTER (WHERE p.known IS NULL) AS unlisted, max(p.known) AS known
      FROM orders_products l LEFT JOIN p ON p.id = l.product_id GROUP BY order_id),
r AS (SELECT arrived, coalesce(lines, 0) AS lines,
             CASE WHEN u.known IS NOT NULL AND coalesce(unlisted, 0) = 0 THEN greatest(arrived, u.known, l.known) END AS stored
      FROM o LEFT JOIN u ON u.id = o.user_id LEFT JOIN l ON l.order_id = o.id),
m AS (SELECT date_trunc('month', created_at) AS month FROM users UNION SELECT date_trunc('month', created_at) FROM products
      UNION SELECT arrived FROM o)
SELECT CAST(month AS DATE), (SELECT count(*) FROM r WHERE arrived = month), (SELECT count(*) FROM r WHERE stored = month),
       CAST((SELECT coalesce(sum(lines), 0) FROM r WHERE stored = month) AS BIGINT),
       (SELECT count(*) FROM r WHERE arrived <= month AND (stored IS NULL OR stored > month))
FROM m
"""
