"""Section recommendations learned from purchase history.

A customer's score for a section is their own share of purchases in it,
shrunk toward the shop-wide share:

    score(u, s) = (n(u, s) + m * pop(s)) / (n(u) + m)

where ``n(u, s)`` counts the customer's purchases in the section, ``n(u)``
all of them and ``pop(s)`` the section's share of all purchases. A small
``m`` trusts each customer's history, a large one the shop's best sellers;
customers without history get the best sellers. ``m`` is learned: the
latest part of the history (purchase ids rise with time) is held out, every
candidate ``m`` is scored by how often its top sections contain a section
the customer bought next, and the best one is used on the whole history.

Only a customer's own sections and the shop-wide top ``k`` can reach their
top ``k`` (every other section scores ``m * pop(s) / (n(u) + m)``, ordered
like the best sellers), so no customer-by-section grid is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.operators.sections import sectioned_purchases
from shopkeep.plans.customers import active_customer_ids
from shopkeep.sources.tables import Shop

TOP_SECTIONS = 3  # recommendations per customer
SHRINK_GRID = (0.5, 2.0, 8.0, 32.0, 128.0, 512.0, 4096.0)  # candidate weights of the shop-wide shares
HOLDOUT = 0.2  # share of the latest purchases held out to learn the weight


def _section_counts(purchases: DataFrame, products: DataFrame) -> DataFrame:
    return (
        sectioned_purchases(purchases, products)
        .filter(F.col("section_id").isNotNull())
        .groupBy("user_id", "section_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _popularity(counts: DataFrame) -> DataFrame:
    """Shop-wide share of every section: ``section_id, pop``."""
    per_section = counts.groupBy("section_id").agg(F.sum("n").alias("p"))
    total = per_section.agg(F.sum("p")).first()[0] or 1
    return per_section.select("section_id", (F.col("p") / F.lit(total)).alias("pop"))


def _scored(customers: DataFrame, counts: DataFrame, weights: list[float], k: int) -> DataFrame:
    """Top ``k`` sections per (customer, weight ``m``): ``user_id, m, rank, section_id, score``."""
    pop = _popularity(counts)
    top = pop.orderBy(F.desc("pop"), "section_id").limit(k).collect()
    best_sellers = F.array(*[F.struct(F.lit(r["section_id"]).cast("bigint").alias("section_id")) for r in top])
    totals = counts.groupBy("user_id").agg(F.sum("n").alias("total"))
    own = counts.select("user_id", "section_id")
    fallback = customers.select("user_id", F.explode(best_sellers).alias("b")).select("user_id", "b.section_id")
    candidates = (
        own.unionByName(fallback)
        .join(customers, "user_id", "left_semi")
        .distinct()
        .join(counts, ["user_id", "section_id"], "left")
        .join(totals, "user_id", "left")
        .join(pop, "section_id", "left")
        .fillna(0, ["n", "total", "pop"])
    )
    grid = F.array(*[F.lit(float(m)) for m in weights])
    scored = candidates.withColumn("m", F.explode(grid)).select(
        "user_id",
        "m",
        "section_id",
        ((F.col("n") + F.col("m") * F.col("pop")) / (F.col("total") + F.col("m"))).alias("score"),
    )
    order = Window.partitionBy("user_id", "m").orderBy(F.desc("score"), "section_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def learn_weight(purchases: DataFrame, products: DataFrame, customers: DataFrame, k: int) -> float:
    """The shrinkage weight whose top ``k`` best predicts the held-out latest purchases."""
    cut = purchases.approxQuantile("id", [1.0 - HOLDOUT], 0.001)[0]
    history = purchases.filter(F.col("id") <= cut)
    later = (
        sectioned_purchases(purchases.filter(F.col("id") > cut), products)
        .select("user_id", "section_id")
        .distinct()
    )
    picks = _scored(customers, _section_counts(history, products), list(SHRINK_GRID), k)
    hits = (
        picks.join(later, ["user_id", "section_id"], "left_semi")
        .select("m", "user_id")
        .distinct()
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("hits"))
        .orderBy(F.desc("hits"), F.desc("m"))
        .first()
    )
    return float(hits["m"]) if hits else SHRINK_GRID[-1]


def recommend_sections(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, k: int = TOP_SECTIONS, m: float | None = None
) -> DataFrame:
    """Top ``k`` sections per customer: ``user_id, rank, section_id, score``."""
    if m is None:
        m = learn_weight(purchases, products, customers, k)
    picks = _scored(customers, _section_counts(purchases, products), [m], k)
    return picks.select("user_id", F.col("rank").cast("int"), "section_id", "score")


def section_recommendations(spark: SparkSession, folder: str, k: int = TOP_SECTIONS) -> DataFrame:
    """Sections each existing, not deleted customer is likely to buy from next."""
    shop = Shop(spark, folder)
    return recommend_sections(active_customer_ids(shop.users), shop.purchases, shop.products, k)
