"""Attaching catalog sections to purchases and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def product_sections(products: DataFrame) -> DataFrame:
    """Distinct (product_id, section_id) pairs; a product filed twice keeps both sections."""
    return products.select(
        F.col("id").alias("product_id"), F.col("catalog_id").alias("section_id")
    ).distinct()


def sectioned_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct purchase joined to every section its product is filed under.

    Purchases of unknown products drop out. A purchase stored twice counts
    once. The join key is the product, so the bestseller is a hot key: small
    product lists are broadcast by adaptive execution, larger ones go
    through a sort-merge join whose skewed partitions it splits.
    """
    return purchases.distinct().join(product_sections(products), "product_id")


def section_names(catalogs: DataFrame) -> DataFrame:
    """One (section_id, section) row per section id.

    The section list is the shop's small catalog, which Spark broadcasts to
    every join once it has seen its size.
    """
    names = (
        catalogs.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("section_id"))
        .agg(F.min("name").alias("section"))
    )
    return names


def ordered_pairs(values: str) -> Column:
    """Every pair (a, b) with a before b in the sorted array column ``values``, as structs.

    Built JVM-side with higher-order functions; the array holds one
    customer's distinct sections, so its length is bounded by the catalog.
    """
    s = F.col(values)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(s) - 1),
            lambda i: F.transform(
                F.slice(s, i + 2, F.size(s)),
                lambda b: F.struct(F.element_at(s, i + 1).alias("a"), b.alias("b")),
            ),
        )
    )


def co_buyers(user_sections: DataFrame) -> DataFrame:
    """Customers per pair of sections from distinct (user_id, section_id) rows: ``section_a < section_b``."""
    per_user = user_sections.groupBy("user_id").agg(F.array_sort(F.collect_list("section_id")).alias("s"))
    return (
        per_user.select(F.explode(ordered_pairs("s")).alias("p"))
        .groupBy(F.col("p.a").alias("section_a"), F.col("p.b").alias("section_b"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
