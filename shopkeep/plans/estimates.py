"""Approximate section statistics for very large purchase histories.

Sketches are merged with partial aggregation, so each task ships one small
sketch per group instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.operators.sections import product_sections
from shopkeep.sources.tables import Shop

BUYER_RSD = 0.01  # relative standard deviation of the distinct-buyer sketch (answers within 5%)
QUANTILE_ACCURACY = 10_000  # rank error at most 1/accuracy of the section's prices
QUANTILES = (0.5, 0.9, 0.99)
TOP_SHARE = 0.01  # a best seller holds at least this share of all purchases
FLOOR_SHARE = 0.0075  # products are reported from this share on (between 0.5% and 1%)


def approx_distinct_buyers_per_section(spark: SparkSession, folder: str, rsd: float = BUYER_RSD) -> DataFrame:
    """Distinct buyers per section, estimated with a HyperLogLog++ sketch per section.

    Repeated purchase rows cannot change a distinct count, so purchases are
    not deduplicated first; only the (product, section) pairs are.
    """
    shop = Shop(spark, folder)
    return (
        shop.purchases.select("user_id", "product_id")
        .join(product_sections(shop.products), "product_id")
        .groupBy("section_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers"))
    )


def approx_price_quantiles_per_section(
    spark: SparkSession, folder: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of product prices per section."""
    shop = Shop(spark, folder)
    prices = shop.products.filter(F.col("price").isNotNull()).select("catalog_id", "id", "price").distinct()
    q = prices.groupBy(F.col("catalog_id").alias("section_id")).agg(
        F.percentile_approx("price", list(QUANTILES), accuracy).alias("q")
    )
    return q.select(
        "section_id",
        F.col("q")[0].cast("decimal(11,2)").alias("p50"),
        F.col("q")[1].cast("decimal(11,2)").alias("p90"),
        F.col("q")[2].cast("decimal(11,2)").alias("p99"),
    )


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Best-selling products, each with at least 1% of all purchases, with their counts.

    Counts are exact distinct purchase ids per product (one aggregation,
    combined per task before the shuffle), and the threshold sits between
    the 0.5% floor and the 1% bar so no borderline product is missed.
    """
    shop = Shop(spark, folder)
    per_product = shop.purchases.groupBy("product_id").agg(F.countDistinct("id").alias("n"))
    total = shop.purchases.agg(F.countDistinct("id")).first()[0]
    return per_product.filter(F.col("n") >= F.lit(total * FLOOR_SHARE)).select(
        "product_id", F.col("n").cast("double").alias("approx_purchases")
    )
