"""Customer-level reports: profiles, inactive and deleted customers, duplicates and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.text import shop_text
from shopkeep.operators.graph import connected_components
from shopkeep.schema import U32_MAX
from shopkeep.sources.tables import Shop

CARD_EXPIRY_DAY = "2025-01-01"  # cards expiring before this day count as expired


def customer_ids(users: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids as ``user_id``."""
    return users.filter(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()


def card_owners(cards: DataFrame) -> DataFrame:
    """Distinct card-holding customer ids with a ``has_card`` flag."""
    return (
        cards.filter(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("has_card", F.lit(True))
    )


def active_customer_ids(users: DataFrame) -> DataFrame:
    """Ids held by at least one users row, none of them soft-deleted (NULL is not deleted)."""
    return (
        users.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.max(F.coalesce("is_deleted", F.lit(False)).cast("int")).alias("deleted"))
        .filter(F.col("deleted") == 0)
        .select("user_id")
    )


def deleted_customer_ids(users: DataFrame) -> DataFrame:
    """Ids held by some soft-deleted users row."""
    return (
        users.filter(F.col("id").isNotNull() & (F.col("is_deleted") == F.lit(True)))
        .select(F.col("id").alias("user_id"))
        .distinct()
    )


def customer_purchase_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, distinct products and distinct pickup points per customer, zeros included."""
    shop = Shop(spark, folder)
    stats = shop.purchases.groupBy("user_id").agg(
        F.countDistinct("id").alias("purchases"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.countDistinct("pickup_point_id").alias("distinct_pickup_points"),
    )
    return customer_ids(shop.users).join(stats, "user_id", "left").select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("purchases", "distinct_products", "distinct_pickup_points")],
    )


def customers_without_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who never bought or ordered, with whether they hold a card."""
    shop = Shop(spark, folder)
    buyers = shop.purchases.select("user_id").distinct()
    orderers = shop.shop_orders.select("user_id").distinct()
    return (
        customer_ids(shop.users)
        .join(buyers, "user_id", "left_anti")
        .join(orderers, "user_id", "left_anti")
        .join(card_owners(shop.bank_cards), "user_id", "left")
        .select("user_id", F.coalesce("has_card", F.lit(False)).alias("has_card"))
    )


def _order_stats(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.countDistinct("id").alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per customer: orders, lines, units, purchases, reviews, card, order times.

    Every fact table is reduced to one row per customer before the joins, and
    order lines are summed per order before they meet the order headers, so
    hot customers and big orders are absorbed by partial aggregation.
    """
    shop = Shop(spark, folder)
    per_order = shop.orders_products.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("units")
    )
    lines = (
        shop.shop_orders.select(F.col("id").alias("order_id"), "user_id")
        .distinct()
        .join(per_order, "order_id")
        .groupBy("user_id")
        .agg(F.sum("lines").alias("order_lines"), F.sum("units").alias("units"))
    )
    purchases = shop.purchases.groupBy("user_id").agg(F.countDistinct("id").alias("purchases"))
    reviews = shop.reviews.groupBy(F.col("reviewing_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    joined = (
        customer_ids(shop.users)
        .join(_order_stats(shop.shop_orders), "user_id", "left")
        .join(lines, "user_id", "left")
        .join(purchases, "user_id", "left")
        .join(reviews, "user_id", "left")
        .join(card_owners(shop.bank_cards), "user_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "user_id",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("order_lines", zero).cast("bigint").alias("order_lines"),
        F.coalesce("units", zero).cast("bigint").alias("units"),
        F.coalesce("purchases", zero).alias("purchases"),
        F.coalesce("reviews", zero).alias("reviews"),
        F.coalesce("has_card", F.lit(False)).alias("has_card"),
        "first_order_at",
        "last_order_at",
    )


def deleted_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """What soft-deleted customers still have: orders, purchases, reviews, last order time.

    Orders, purchases and reviews are first cut to the deleted customers
    with a semi-join (the deleted ids are the small side), so only their
    rows are aggregated.
    """
    shop = Shop(spark, folder)
    deleted = deleted_customer_ids(shop.users)
    orders = shop.shop_orders.join(deleted, "user_id", "left_semi")
    purchases = (
        shop.purchases.join(deleted, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.countDistinct("id").alias("purchases"))
    )
    reviews = (
        shop.reviews.withColumnRenamed("reviewing_user_id", "user_id")
        .join(deleted, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        deleted.join(_order_stats(orders), "user_id", "left")
        .join(purchases, "user_id", "left")
        .join(reviews, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("orders", zero).alias("orders"),
            F.coalesce("purchases", zero).alias("purchases"),
            F.coalesce("reviews", zero).alias("reviews"),
            "last_order_at",
        )
    )


def duplicate_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct customer ids sharing an email (case and accents ignored) or a phone.

    Ids are made distinct per contact value first, so repeated rows never
    multiply the pairs; the output is by definition one row per sharing pair.
    """
    shop = Shop(spark, folder)
    users = shop.users.filter(F.col("id").isNotNull())

    def sharing(value: F.Column, flag: str) -> DataFrame:
        ids = users.select(value.alias("v"), F.col("id")).filter(F.col("v").isNotNull()).distinct()
        a, b = ids.alias("a"), ids.alias("b")
        return a.join(b, (F.col("a.v") == F.col("b.v")) & (F.col("a.id") < F.col("b.id"))).select(
            F.col("a.id").alias("user_id_a"),
            F.col("b.id").alias("user_id_b"),
            F.lit(flag == "email").alias("shared_email"),
            F.lit(flag == "phone").alias("shared_phone"),
        )

    both = sharing(shop_text("email"), "email").unionByName(sharing(F.col("phone"), "phone"))
    return both.groupBy("user_id_a", "user_id_b").agg(
        F.max("shared_email").alias("shared_email"), F.max("shared_phone").alias("shared_phone")
    )


def expired_cards_of_active_users(spark: SparkSession, folder: str, day: str = CARD_EXPIRY_DAY) -> DataFrame:
    """Cards expired before ``day`` whose owner exists and is not soft-deleted."""
    shop = Shop(spark, folder)
    return (
        shop.bank_cards.filter(F.col("expiration_date") < F.lit(day).cast("date"))
        .join(active_customer_ids(shop.users), "user_id", "left_semi")
        .select("user_id", "bank_card_number", "expiration_date")
    )


def repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and product pairs bought under two or more purchase ids."""
    shop = Shop(spark, folder)
    return (
        shop.purchases.groupBy("user_id", "product_id")
        .agg(
            F.countDistinct("id").alias("purchases"),
            F.countDistinct("pickup_point_id").alias("pickup_points"),
        )
        .filter(F.col("purchases") >= 2)
    )


def pickup_point_load(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and distinct buyers per pickup point, idle points included."""
    shop = Shop(spark, folder)
    stats = shop.purchases.groupBy("pickup_point_id").agg(
        F.countDistinct("id").alias("purchases"), F.countDistinct("user_id").alias("buyers")
    )
    points = shop.pickup_points.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("pickup_point_id")
    ).distinct()
    return points.join(stats, "pickup_point_id", "left").select(
        "pickup_point_id",
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
    )


def purchase_links_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Links to another customer than the buyer, links to unknown purchases, unlinked purchases."""
    shop = Shop(spark, folder)
    links = shop.users_purchases
    buyers = shop.purchases.select(F.col("id").alias("pid"), F.col("user_id").alias("buyer")).distinct()
    other = links.join(
        buyers, (links.purchase_id == buyers.pid) & (links.user_id != buyers.buyer), "left_semi"
    ).agg(F.count(F.lit(1)).alias("rows"))
    known = shop.purchases.select(F.col("id").alias("purchase_id")).distinct()
    unknown = links.join(known, "purchase_id", "left_anti").agg(F.count(F.lit(1)).alias("rows"))
    linked = links.select("purchase_id").distinct()
    unlinked = (
        known.filter(F.col("purchase_id").isNotNull())
        .join(linked, "purchase_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        other.select(F.lit("other_user").alias("category"), "rows")
        .unionByName(unknown.select(F.lit("unknown_purchase").alias("category"), "rows"))
        .unionByName(unlinked.select(F.lit("unlinked_purchase").alias("category"), "rows"))
    )


def linked_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers connected through purchases linked to someone other than the buyer.

    Every purchase id with links gathers its linked customers and its buyers;
    instead of all pairs among them, each member gets one edge to the
    smallest member, and the components of those star edges are found by
    iterative min-label propagation.
    """
    shop = Shop(spark, folder)
    links = shop.users_purchases.filter(
        F.col("user_id").isNotNull() & F.col("purchase_id").isNotNull()
    ).select(F.col("purchase_id").alias("pid"), F.col("user_id").alias("member"))
    linked_ids = links.select("pid").distinct()
    buyers = (
        shop.purchases.filter(F.col("user_id").isNotNull())
        .select(F.col("id").alias("pid"), F.col("user_id").alias("member"))
        .join(linked_ids, "pid", "left_semi")
    )
    members = links.unionByName(buyers).distinct()
    hub = members.groupBy("pid").agg(F.min("member").alias("hub"))
    edges = (
        members.join(hub, "pid")
        .filter(F.col("member") != F.col("hub"))
        .select(F.col("member").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    labels = connected_components(spark, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "component")
        .filter(F.col("group_size") >= 2)
        .select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size")
    )


def users_purchases_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and linked purchase: link rows, valid and invalid values, and the buyer match.

    A value is valid when it lies in the declared 0..4,294,967,295 range;
    NULL, negative and oversized values are counted apart instead of summed.
    """
    shop = Shop(spark, folder)
    valid = F.col("value").between(0, U32_MAX)
    per_link = shop.users_purchases.groupBy("user_id", "purchase_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("value").alias("distinct_values"),
        F.sum(F.when(valid, F.col("value"))).alias("total_value"),
        F.min(F.when(valid, F.col("value"))).alias("min_value"),
        F.max(F.when(valid, F.col("value"))).alias("max_value"),
        F.sum((~F.coalesce(valid, F.lit(False))).cast("bigint")).alias("invalid_values"),
    )
    buyers = shop.purchases.groupBy(F.col("id").alias("purchase_id")).agg(
        F.min("user_id").alias("buyer"), F.max("user_id").alias("buyer_hi")
    )
    return per_link.join(buyers, "purchase_id", "left").select(
        "user_id",
        "purchase_id",
        "links",
        "distinct_values",
        F.coalesce("total_value", F.lit(0)).cast("bigint").alias("total_value"),
        "min_value",
        "max_value",
        "invalid_values",
        F.col("buyer").isNotNull().alias("purchase_known"),
        F.coalesce(
            (F.col("buyer") == F.col("user_id")) & (F.col("buyer_hi") == F.col("user_id")), F.lit(False)
        ).alias("linked_to_buyer"),
    )

# Oracle SQL (DuckDB, tables as views under their names) stating what each report returns.

ACTIVE_IDS = "SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING NOT bool_or(coalesce(is_deleted, false))"

CUSTOMER_PURCHASE_PROFILE_SQL = """
SELECT u.id AS user_id, count(DISTINCT p.id) AS purchases,
       count(DISTINCT p.product_id) AS distinct_products,
       count(DISTINCT p.pickup_point_id) AS distinct_pickup_points
FROM (SELECT DISTINCT id FROM users WHERE id IS NOT NULL) u
LEFT JOIN purchases p ON p.user_id = u.id
GROUP BY u.id
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT u.id AS user_id, EXISTS (SELECT 1 FROM bank_cards b WHERE b.user_id = u.id) AS has_card
FROM (SELECT DISTINCT id FROM users WHERE id IS NOT NULL) u
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.id)
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT id FROM users WHERE id IS NOT NULL),
o AS (SELECT user_id, count(DISTINCT id) AS orders, min(created_at) AS f, max(created_at) AS l
      FROM shop_orders GROUP BY user_id),
ol AS (SELECT h.user_id, count(*) AS lines, sum(op.total) AS units
       FROM (SELECT DISTINCT id, user_id FROM shop_orders) h
       JOIN orders_products op ON op.order_id = h.id GROUP BY h.user_id),
pu AS (SELECT user_id, count(DISTINCT id) AS n FROM purchases GROUP BY user_id),
r AS (SELECT reviewing_user_id AS user_id, count(*) AS n FROM reviews GROUP BY 1),
c AS (SELECT DISTINCT user_id FROM bank_cards)
SELECT u.id AS user_id, coalesce(o.orders, 0) AS orders, coalesce(ol.lines, 0) AS order_lines,
       CAST(coalesce(ol.units, 0) AS BIGINT) AS units, coalesce(pu.n, 0) AS purchases,
       coalesce(r.n, 0) AS reviews, c.user_id IS NOT NULL AS has_card,
       o.f AS first_order_at, o.l AS last_order_at
FROM u LEFT JOIN o ON o.user_id = u.id LEFT JOIN ol ON ol.user_id = u.id
LEFT JOIN pu ON pu.user_id = u.id LEFT JOIN r ON r.user_id = u.id LEFT JOIN c ON c.user_id = u.id
"""

DELETED_USER_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT id FROM users WHERE is_deleted AND id IS NOT NULL)
SELECT d.id AS user_id,
       (SELECT count(DISTINCT o.id) FROM shop_orders o WHERE o.user_id = d.id) AS orders,
       (SELECT count(DISTINCT p.id) FROM purchases p WHERE p.user_id = d.id) AS purchases,
       (SELECT count(*) FROM reviews r WHERE r.reviewing_user_id = d.id) AS reviews,
       (SELECT max(o.created_at) FROM shop_orders o WHERE o.user_id = d.id) AS last_order_at
FROM d
"""

EXPIRED_CARDS_OF_ACTIVE_USERS_SQL = f"""
SELECT b.user_id, b.bank_card_number, b.expiration_date FROM bank_cards b
WHERE b.expiration_date < DATE '2025-01-01' AND b.user_id IN ({ACTIVE_IDS})
"""

REPEAT_PURCHASES_SQL = """
SELECT user_id, product_id, count(DISTINCT id) AS purchases, count(DISTINCT pickup_point_id) AS pickup_points
FROM purchases GROUP BY user_id, product_id HAVING count(DISTINCT id) >= 2
"""

PICKUP_POINT_LOAD_SQL = """
SELECT pp.id AS pickup_point_id, count(DISTINCT p.id) AS purchases, count(DISTINCT p.user_id) AS buyers
FROM (SELECT DISTINCT id FROM pickup_points WHERE id IS NOT NULL) pp
LEFT JOIN purchases p ON p.pickup_point_id = pp.id
GROUP BY pp.id
"""

PURCHASE_LINKS_MISMATCH_SQL = """
SELECT 'other_user' AS category, count(*) AS rows FROM users_purchases up
WHERE EXISTS (SELECT 1 FROM purchases p WHERE p.id = up.purchase_id AND p.user_id <> up.user_id)
UNION ALL
SELECT 'unknown_purchase', count(*) FROM users_purchases up
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.id = up.purchase_id)
UNION ALL
SELECT 'unlinked_purchase', count(DISTINCT p.id) FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM users_purchases up WHERE up.purchase_id = p.id)
"""

# Exact where emails differ only in case; accent variants would need the shop's collation.
DUPLICATE_CUSTOMER_ACCOUNTS_ASCII_SQL = """
WITH e AS (SELECT DISTINCT lower(email) AS v, id FROM users WHERE id IS NOT NULL AND email IS NOT NULL),
p AS (SELECT DISTINCT phone AS v, id FROM users WHERE id IS NOT NULL AND phone IS NOT NULL),
pairs AS (
  SELECT a.id AS a, b.id AS b, true AS se, false AS sp FROM e a JOIN e b ON a.v = b.v AND a.id < b.id
  UNION ALL
  SELECT a.id, b.id, false, true FROM p a JOIN p b ON a.v = b.v AND a.id < b.id
)
SELECT a AS user_id_a, b AS user_id_b, bool_or(se) AS shared_email, bool_or(sp) AS shared_phone
FROM pairs GROUP BY a, b
"""
