"""Review reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.text import is_blank
from shopkeep.sources.tables import Shop


def product_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, distinct reviewers, blank reviews and latest review time per product."""
    shop = Shop(spark, folder)
    return shop.reviews.groupBy(F.col("for_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("reviewing_user_id").alias("reviewers"),
        F.sum(is_blank("body").cast("bigint")).alias("blank_reviews"),
        F.max("created_at").alias("last_review_at"),
    )


def reviews_by_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Each review marked verified when its author bought the reviewed product.

    Purchases are first cut to the (customer, product) pairs that have a
    review, a semi-join whose small side Spark can broadcast, so the large
    purchase table is filtered inside each task before anything shuffles.
    """
    shop = Shop(spark, folder)
    pairs = ["reviewing_user_id", "for_product_id"]
    reviewed = shop.reviews.select(*pairs).distinct()
    bought = (
        shop.purchases.select(F.col("user_id").alias(pairs[0]), F.col("product_id").alias(pairs[1]))
        .join(reviewed, pairs, "left_semi")
        .distinct()
        .withColumn("verified", F.lit(True))
    )
    return shop.reviews.join(bought, pairs, "left").select(
        F.col("id").alias("review_id"),
        F.col("reviewing_user_id").alias("user_id"),
        F.col("for_product_id").alias("product_id"),
        F.coalesce("verified", F.lit(False)).alias("verified"),
    )


# Oracle SQL (DuckDB, tables as views under their names) stating what each report returns.
# The character class is Unicode's White_Space set.

PRODUCT_REVIEW_SUMMARY_SQL = r"""
SELECT for_product_id AS product_id, count(*) AS reviews, count(DISTINCT reviewing_user_id) AS reviewers,
       count(*) FILTER (WHERE body IS NULL OR regexp_full_match(body,
         '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
         AS blank_reviews,
       max(created_at) AS last_review_at
FROM reviews GROUP BY for_product_id
"""

REVIEWS_BY_BUYERS_SQL = """
SELECT r.id AS review_id, r.reviewing_user_id AS user_id, r.for_product_id AS product_id,
       EXISTS (SELECT 1 FROM purchases p
               WHERE p.user_id = r.reviewing_user_id AND p.product_id = r.for_product_id) AS verified
FROM reviews r
"""
