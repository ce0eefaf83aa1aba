"""The shop's own reports: its two ad hoc queries, two views and its procedure.

Where the shop's SQL does not do what its comment promises, both readings are
offered: the one named "as written" reproduces the SQL, the other does what
was meant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.labels import CARDHOLDER_LABELS, SECTION_VIEW_LABELS, labelled
from shopkeep.functions.text import full_name
from shopkeep.operators.sets import union_distinct
from shopkeep.operators.sections import section_names, sectioned_purchases
from shopkeep.sources.tables import Shop

HOT_CUSTOMER = 13  # the customer the shop's section query asks about
CAR_GOODS = 14  # section of car goods
KIDS_GOODS = 5  # section of kids and baby goods
VIEW_MIN_ID = 30  # the first view lists customers above this id


def cardholders_of(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Customers with a card: id, full name, card number, issuer and expiry, by id.

    Both sides are reduced to one row per id before the join (a repeatable
    choice among repeated rows), so the join is one-to-one and the final
    sort is a range shuffle of one row per cardholder.
    """
    one_user = (
        users.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("firstname", "lastname")).alias("u"))
    )
    one_card = (
        cards.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("bank_card_number", "emitter", "expiration_date")).alias("c"))
    )
    return (
        one_user.join(one_card, one_user.id == one_card.user_id)
        .select(
            F.col("user_id"),
            full_name("u.firstname", "u.lastname").alias("name"),
            F.col("c.bank_card_number").alias("bank_card_number"),
            F.col("c.emitter").alias("emitter"),
            F.col("c.expiration_date").alias("expiration_date"),
        )
        .orderBy("user_id")
    )


def cardholders(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer holding a bank card, ordered by customer id."""
    shop = Shop(spark, folder)
    return cardholders_of(shop.users, shop.bank_cards)


def purchases_matching_section_id(
    spark: SparkSession, folder: str, user_id: int = HOT_CUSTOMER, section_id: int = CAR_GOODS
) -> DataFrame:
    """The shop's section query exactly as written.

    It keeps the customer's purchases whose *product* id equals an existing
    *section* id, then groups them by customer, so at most one row survives.
    Products are never read.
    """
    shop = Shop(spark, folder)
    section = shop.catalogs.filter(F.col("id") == section_id).select(F.col("id").alias("product_id"))
    return (
        shop.purchases.filter((F.col("user_id") == user_id) & (F.col("product_id") == section_id))
        .join(section, "product_id", "left_semi")
        .groupBy("user_id")
        .agg(F.min("product_id").alias("product_id"))
        .select("product_id")
    )


def purchases_in_section_of(
    purchases: DataFrame, products: DataFrame, section_id: int, user_id: int | None
) -> DataFrame:
    """Purchases whose product is filed under ``section_id`` (optionally of one customer).

    A semi-join against the section's product ids: several product rows
    never multiply a purchase and rows stored twice stay twice.
    """
    in_section = products.filter(F.col("catalog_id") == section_id).select(F.col("id").alias("product_id"))
    bought = purchases if user_id is None else purchases.filter(F.col("user_id") == user_id)
    return bought.join(in_section, "product_id", "left_semi")


def purchases_in_section(
    spark: SparkSession, folder: str, user_id: int = HOT_CUSTOMER, section_id: int = CAR_GOODS
) -> DataFrame:
    """Every purchase customer 13 made in section 14, as the shop meant its query."""
    shop = Shop(spark, folder)
    return purchases_in_section_of(shop.purchases, shop.products, section_id, user_id).select(
        F.col("id").alias("purchase_id"), "product_id"
    )


def section_purchases(spark: SparkSession, folder: str, section_id: int = CAR_GOODS) -> DataFrame:
    """All purchases of section 14 by every customer.

    The result is skewed by the hot customer and the bestseller, but it is a
    plain semi-join: no aggregation, and adaptive execution splits a skewed
    join partition when the section's product list is too big to broadcast.
    """
    shop = Shop(spark, folder)
    return purchases_in_section_of(shop.purchases, shop.products, section_id, None).select(
        F.col("id").alias("purchase_id"), "user_id", "product_id"
    )


def users_above(users: DataFrame, min_id: int = VIEW_MIN_ID) -> DataFrame:
    """Customers with an id above ``min_id`` and their full names; deleted ones too."""
    return users.filter(F.col("id") > min_id).select("id", full_name("firstname", "lastname").alias("name"))


def users_above_id(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's first view: customers above id 30 with full names."""
    return users_above(Shop(spark, folder).users)


def products_labelled_with_section(
    spark: SparkSession, folder: str, section_id: int = KIDS_GOODS
) -> DataFrame:
    """The shop's second view as written: every product labelled with section 5's name.

    The view's join names only the section, so each product pairs with every
    catalogs row of that id. Those rows (the rows holding one section id)
    are looked up once and attached to each product as a literal list, so
    the plan is a projection of products, with no join.
    """
    shop = Shop(spark, folder)
    names = [r["name"] for r in shop.catalogs.filter(F.col("id") == section_id).select("name").collect()]
    labels = F.array(*[F.lit(n).cast("string") for n in names]) if names else F.array().cast("array<string>")
    return shop.products.select(
        F.col("name").alias("product"), "price", F.explode(labels).alias("section")
    )


def products_in_section(spark: SparkSession, folder: str, section_id: int = KIDS_GOODS) -> DataFrame:
    """Products of section 5 with price and section name, as the shop meant its view."""
    shop = Shop(spark, folder)
    section = shop.catalogs.filter(F.col("id") == section_id).select(
        F.col("id").alias("catalog_id"), F.col("name").alias("section")
    )
    return (
        shop.products.filter(F.col("catalog_id") == section_id)
        .join(section, "catalog_id")
        .select(F.col("name").alias("product"), "price", "section")
    )


def cardholders_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The cardholder report under the headings the shop's query shows."""
    return labelled(cardholders(spark, folder), CARDHOLDER_LABELS)


def products_in_section_labelled(spark: SparkSession, folder: str, section_id: int = KIDS_GOODS) -> DataFrame:
    """Products of section 5 under the headings of the shop's second view."""
    return labelled(products_in_section(spark, folder, section_id), SECTION_VIEW_LABELS)


def names_and_issuers_of(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct name pairs stacked with distinct (issuer, payment system) pairs.

    Pairs are equal when both parts compare equal ignoring case and accents
    (NULL equals NULL); each class is returned once, spelled as its smallest
    member so reruns agree. Partial aggregation collapses repeated pairs
    before the shuffle.
    """
    return union_distinct(users.select("firstname", "lastname"), cards.select("emitter", "payment_system"))


def names_and_issuers(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's procedure: customer names and card issuers as one two-column list."""
    shop = Shop(spark, folder)
    return names_and_issuers_of(shop.users, shop.bank_cards)


def section_preferences_of(purchases: DataFrame, products: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Purchases per customer and section with the section's name, most frequent first."""
    counts = (
        sectioned_purchases(purchases, products)
        .groupBy("user_id", "section_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return (
        counts.join(section_names(catalogs), "section_id", "left")
        .select("user_id", "section_id", "section", "purchases")
        .orderBy(F.desc("purchases"), "user_id", "section_id")
    )


def section_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per customer and catalog section, the analysis the shop set out to do."""
    shop = Shop(spark, folder)
    return section_preferences_of(shop.purchases, shop.products, shop.catalogs)

# Oracle SQL (DuckDB, tables as views under their names) stating what each report returns.

USERS_ABOVE_ID_SQL = """
SELECT id, firstname || ' ' || lastname AS name FROM users WHERE id > 30
"""

PURCHASES_MATCHING_SECTION_ID_SQL = """
SELECT min(product_id) AS product_id FROM purchases
WHERE user_id = 13 AND product_id IN (SELECT id FROM catalogs WHERE id = 14)
GROUP BY user_id
"""

PURCHASES_IN_SECTION_SQL = """
SELECT p.id AS purchase_id, p.product_id FROM purchases p
WHERE p.user_id = 13
  AND EXISTS (SELECT 1 FROM products pr WHERE pr.id = p.product_id AND pr.catalog_id = 14)
"""

SECTION_PURCHASES_SQL = """
SELECT p.id AS purchase_id, p.user_id, p.product_id FROM purchases p
WHERE EXISTS (SELECT 1 FROM products pr WHERE pr.id = p.product_id AND pr.catalog_id = 14)
"""

PRODUCTS_LABELLED_WITH_SECTION_SQL = """
SELECT p.name AS product, p.price, c.name AS section FROM products p JOIN catalogs c ON c.id = 5
"""

PRODUCTS_IN_SECTION_SQL = """
SELECT p.name AS product, p.price, c.name AS section
FROM products p JOIN catalogs c ON c.id = 5 AND p.catalog_id = 5
"""

SECTION_PREFERENCES_SQL = """
WITH joined AS (
  SELECT p.id, p.user_id, p.pickup_point_id, p.product_id, s.catalog_id AS section_id
  FROM (SELECT DISTINCT * FROM purchases) p
  JOIN (SELECT DISTINCT id, catalog_id FROM products) s ON s.id = p.product_id
)
SELECT j.user_id, j.section_id, c.name AS section, count(*) AS purchases
FROM joined j LEFT JOIN catalogs c ON c.id = j.section_id
GROUP BY j.user_id, j.section_id, c.name
"""
