"""Groups of customers with a similar taste, told by the catalog sections they buy from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.operators.sections import sectioned_purchases
from shopkeep.session import fresh_folder, stored
from shopkeep.sources.tables import Shop

#: Grouping ends once fewer customers than this share would change groups.
SETTLED = 0.005
#: Squared distances below this are rounding errors.
NEGLIGIBLE = 1e-12


def tastes(purchases: DataFrame, products: DataFrame) -> tuple[DataFrame, list[int | None]]:
    """Each customer's ``taste``, the share of every section in their purchases, and the sections in that order.

    Products without a section count as a section of their own, the last. The
    length of a taste is the number of sections in the catalog.
    """
    counts = stored(
        sectioned_purchases(purchases, products).groupBy("user_id", "section_id").agg(F.count(F.lit(1)).alias("n")), "purchases-by-section"
    )
    sections = [r.section_id for r in counts.select("section_id").distinct().orderBy(F.asc_nulls_last("section_id")).collect()]
    shares = [F.sum(F.when(F.col("section_id").eqNullSafe(F.lit(s)), F.col("n")).otherwise(0)) / F.sum("n") for s in sections]
    return stored(counts.groupBy("user_id").agg(F.array(*shares).alias("taste")), "tastes"), sections


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("taste")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def favourite_centres(customers: DataFrame, k: int) -> np.ndarray:
    """Mean tastes of the customers whose favourite section is the commonest, the next and so on, and of all others."""
    favourite = F.array_position("taste", F.array_max("taste"))
    liked = customers.withColumn("favourite", favourite)
    common = [r.favourite for r in liked.groupBy("favourite").count().orderBy(F.desc("count"), "favourite").limit(k - 1).collect()]
    place = F.coalesce(F.array_position(F.lit(common).cast("array<bigint>"), F.col("favourite")), F.lit(0))
    means = (
        liked.select(place.alias("place"), F.posexplode("taste")).groupBy("place", "pos").agg(F.avg("col").alias("share")).collect()
    )
    centres = {}
    for r in means:
        centres.setdefault(r.place, {})[r.pos] = r.share
    return np.array([[shares[i] for i in range(len(shares))] for _, shares in sorted(centres.items())])


def regroup(customers: DataFrame, before: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One pass over the customers, each joining the nearest of ``centres``.

    Returns the groups' sizes and mean tastes, the taste farthest from its
    centre (none if all customers are at theirs), and the share of customers
    whose nearest centre is another than it was ``before``. Each task sends a
    few sums per group.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sizes, moved = np.zeros(centres.shape), np.zeros(len(centres)), 0
        gap, farthest = NEGLIGIBLE, None
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch)
            distances = _distances(points, centres)
            group = distances.argmin(axis=1)
            moved += int((group != _distances(points, before).argmin(axis=1)).sum())
            np.add.at(total, group, points)
            sizes += np.bincount(group, minlength=len(centres))
            own = distances.min(axis=1)
            if own.max() > gap:
                gap, farthest = float(own.max()), points[own.argmax()].tolist()
        yield pa.RecordBatch.from_pydict(
            {"total": [total.ravel().tolist()], "sizes": [sizes.tolist()], "moved": [moved], "gap": [gap], "farthest": pa.array([farthest], pa.list_(pa.float64()))}
        )

    kinds = "total array<double>, sizes array<double>, moved bigint, gap double, farthest array<double>"

    def summed(column: str) -> list[float]:
        rows = parts.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
        return [r.s for r in rows]

    parts = stored(customers.select("taste").mapInArrow(sums, kinds), "sums-of-groups")
    sizes = np.array(summed("sizes"))
    means = np.array(summed("total")).reshape(centres.shape) / np.maximum(sizes, 1)[:, None]
    moved, farthest = parts.agg(F.sum("moved"), F.max_by("farthest", "gap")).first()
    return sizes, means, np.array(farthest or []), moved / max(sizes.sum(), 1)


def group_centres(customers: DataFrame, k: int) -> np.ndarray:
    """``k`` centres such that nearly every customer's group, that of the nearest centre, has its own mean nearest too.

    Starts from the groups by favourite section; every pass brings customers
    closer to their centres. A group without customers starts anew at the taste
    that is farthest from its centre. With fewer than ``k`` different tastes
    there are fewer centres.
    """
    before = centres = favourite_centres(customers, k)
    complete = False
    while True:
        sizes, means, farthest, moved = regroup(customers, before, centres)
        if complete and moved <= SETTLED:
            return before
        used = means[sizes > 0]
        complete = len(used) == k or not len(farthest)
        before, centres = centres, (used if complete else np.vstack([used, farthest]))


def customer_taste_groups(spark: SparkSession, folder: str, k: int = 8, out: str | None = None) -> DataFrame:
    """Group customers by taste into ``k`` groups; their sizes and mean shares per section are written to ``out``.

    Every customer weighs the same, however much they buy.
    """
    shop = Shop(spark, folder)
    out = out or fresh_folder(spark, "taste-groups")
    customers, sections = tastes(shop.purchases, shop.products)
    if customers.isEmpty():
        return customers.select("user_id", F.lit(None).cast("int").alias("group_id"))
    centres = group_centres(customers, k)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = _distances(_matrix(batch), centres).argmin(axis=1) + 1 if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group, pa.int32())], [*batch.schema.names, "group_id"])

    grouped = stored(customers.mapInArrow(nearest, "user_id bigint, taste array<double>, group_id int"), "grouped-customers")
    names = F.array(*[F.lit(s).cast("bigint") for s in sections])
    (
        grouped.select("group_id", F.posexplode("taste").alias("place", "share"))
        .groupBy("group_id", F.get(names, F.col("place")).alias("section_id"))
        .agg(F.count(F.lit(1)).alias("customers"), F.avg("share").alias("mean_share"))
        .write.parquet(f"{out}/groups")
    )
    return grouped.select("user_id", "group_id")
