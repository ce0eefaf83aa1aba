"""Changes to stored tables: cascading deletes and key changes, stamped updates, merges, ids.

Parquet tables cannot be changed in place, so every operation here
computes the new contents and writes them to a new folder. A cascade
stores only the removed keys on its way; whole tables are written once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.schema import Link
from shopkeep.session import stored

GONE = "_gone"


class KeyChangeRejected(ValueError):
    """A key map would give two different rows the same key."""


def _reachable(start: str, links: Sequence[Link], tables: Mapping[str, DataFrame]) -> list[str]:
    """Tables reachable from ``start`` over ``links``, parents before children."""
    reach = {start}
    grew = True
    while grew:
        grew = False
        for link in links:
            if link.parent_table in reach and link.child_table not in reach and link.child_table in tables:
                reach.add(link.child_table)
                grew = True
    order: list[str] = []
    while len(order) < len(reach):
        for name in sorted(reach):
            if name in order:
                continue
            parents = {
                lk.parent_table for lk in links if lk.child_table == name and lk.parent_table in reach
            } - {name}
            if parents <= set(order):
                order.append(name)
    return order


def cascade_delete(
    tables: Mapping[str, DataFrame], links: Sequence[Link], start: str, doomed: Column
) -> dict[str, DataFrame]:
    """Remove the ``start`` rows where ``doomed`` holds, then every row that depends on them.

    A parent key counts as removed when a removed row held it and no
    remaining row does; a child row goes when one of its references equals
    a removed key of that parent column. Child rows that were orphans
    before stay. Returns every affected table with a boolean ``_gone``
    column. A key is removed when every row holding it is gone: one
    aggregation per parent column, whose result is stored before children
    are joined to it.
    """
    outcome: dict[str, DataFrame] = {}
    removed_keys: dict[tuple[str, str], DataFrame] = {}
    for name in _reachable(start, links, tables):
        df = tables[name]
        if name == start:
            flagged = df.withColumn(GONE, F.coalesce(doomed, F.lit(False)))
        else:
            hits = []
            for i, link in enumerate(lk for lk in links if lk.child_table == name):
                keys = removed_keys.get((link.parent_table, link.parent_column))
                if keys is None:
                    continue
                marker = f"_hit{i}"
                df = df.join(
                    keys.select(F.col("k").alias(link.child_column), F.lit(True).alias(marker)),
                    link.child_column,
                    "left",
                )
                hits.append(F.coalesce(F.col(marker), F.lit(False)))
            gone = reduce(lambda a, b: a | b, hits, F.lit(False))
            flagged = df.withColumn(GONE, gone).select(*tables[name].columns, GONE)
        outcome[name] = flagged
        for col in sorted({lk.parent_column for lk in links if lk.parent_table == name and lk.child_table in tables}):
            removed = (
                flagged.filter(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("k"))
                .agg(F.min(F.col(GONE).cast("int")).alias("_all_gone"))
                .filter(F.col("_all_gone") == 1)
                .select("k")
            )
            removed_keys[(name, col)] = stored(removed, "removed-keys")
    return outcome


def write_outcome(outcome: Mapping[str, DataFrame], out: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Write each table's remaining rows to ``out``/<table> and report rows before and after.

    Row counts come from the Parquet footers of ``inputs`` (the tables as
    read) and of the written files, so reporting reads no rows.
    """
    spark = next(iter(outcome.values())).sparkSession
    report = []
    for name, flagged in outcome.items():
        flagged.filter(~F.col(GONE)).drop(GONE).write.mode("error").parquet(f"{out}/{name}")
        before = inputs[name].count()
        after = spark.read.parquet(f"{out}/{name}").count()
        report.append((name, before, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


def cascade_update(
    tables: Mapping[str, DataFrame], links: Sequence[Link], parent: str, key: str, key_map: DataFrame
) -> dict[str, DataFrame]:
    """Change ``parent``.``key`` by ``key_map`` (``old``, ``new``) and every column referring to it.

    Rejected with ``KeyChangeRejected`` when a new key equals a key that
    stays, or when the map repeats an old or a new key. Child values without a parent row are orphans and stay as they
    are, since the map only holds keys the parent has. Returns the changed
    tables (parent first), with their original columns.
    """
    for column in ("old", "new"):
        if not key_map.groupBy(column).count().filter("count > 1").isEmpty():
            raise KeyChangeRejected(f"the map of {parent}.{key} repeats a value in {column}")
    staying = (
        tables[parent].filter(F.col(key).isNotNull()).select(F.col(key).alias("new")).distinct()
        .join(key_map.select(F.col("old").alias("new")), "new", "left_anti")
    )
    clash = key_map.select("new").join(staying, "new", "left_semi").limit(1).count()
    if clash:
        raise KeyChangeRejected(f"a new {parent}.{key} value equals a {key} that stays")
    changed: dict[str, DataFrame] = {}
    targets = [(parent, key)] + [
        (lk.child_table, lk.child_column)
        for lk in links
        if lk.parent_table == parent and lk.parent_column == key and lk.child_table in tables
    ]
    for name, column in targets:
        base = changed.get(name, tables[name])
        cols = base.columns
        mapped = base.join(
            key_map.select(F.col("old").alias(column), F.col("new").alias("_new")), column, "left"
        ).select(*[F.coalesce("_new", F.col(c)).alias(c) if c == column else F.col(c) for c in cols])
        changed[name] = mapped
    return changed


def redirect_references(
    tables: Mapping[str, DataFrame], links: Sequence[Link], key_map: DataFrame
) -> dict[str, DataFrame]:
    """Change every column of ``links`` that refers to an ``old`` key of ``key_map`` to its ``new`` key.

    Several old keys may share a new one; each old key occurs once. References
    to other keys stay. Returns the ``tables`` with their original columns.
    """
    changed = dict(tables)
    for link in links:
        rows, column = changed[link.child_table], link.child_column
        moved = key_map.select(F.col("old").alias(column), F.col("new").alias("_new"))
        changed[link.child_table] = rows.join(moved, column, "left").select(
            *[F.coalesce("_new", column).alias(c) if c == column else F.col(c) for c in rows.columns]
        )
    return changed


def stamp_changes(
    df: DataFrame, proposed: Mapping[str, str], now: str, supplied: str | None = None
) -> DataFrame:
    """Apply per-row proposed values and stamp ``updated_at`` only where a value changes.

    ``proposed`` maps a column to the column holding its new value. A
    changed row takes the supplied stamp (column ``supplied``) or ``now``;
    an unchanged row keeps its ``updated_at``. NULL equals NULL. Row by row,
    no join, so repeated keys are neither merged nor multiplied.
    """
    changed = reduce(
        lambda acc, c: acc | ~F.col(c).eqNullSafe(F.col(proposed[c])), proposed, F.lit(False)
    )
    stamp = F.lit(now).cast("timestamp_ntz")
    if supplied is not None:
        stamp = F.coalesce(F.col(supplied), stamp)
    keep = [c for c in df.columns if c not in proposed.values() and c != supplied]
    return df.select(
        *[
            F.col(proposed[c]).alias(c)
            if c in proposed
            else (F.when(changed, stamp).otherwise(F.col("updated_at")).alias(c) if c == "updated_at" else F.col(c))
            for c in keep
        ]
    )


def upsert(
    target: DataFrame, feed: DataFrame, key: str, values: Sequence[str], now: str
) -> tuple[DataFrame, DataFrame]:
    """Merge ``feed`` into ``target`` by ``key``; returns (merged, quarantined feed rows).

    Feed rows with a NULL or 0 key, or whose key is shared by feed rows of
    different content, are quarantined. Other feed rows replace ``values``
    of every target row with their key, stamping ``updated_at`` only when a
    value differs; feed rows matching no target row are inserted as given.
    """
    feed = feed.distinct()
    counts = feed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    judged = feed.join(counts, key, "left").withColumn(
        "_bad", F.col(key).isNull() | (F.col(key) == 0) | (F.col("_n") > 1)
    )
    quarantined = judged.filter("_bad").drop("_n", "_bad").withColumn(
        "reason",
        F.when(F.col(key).isNull() | (F.col(key) == 0), F.lit("missing key")).otherwise(F.lit("ambiguous key")),
    )
    good = judged.filter(~F.col("_bad")).drop("_n", "_bad")
    incoming = good.select(key, *[F.col(v).alias(f"_in_{v}") for v in values]).withColumn("_matched", F.lit(True))
    joined = target.join(incoming, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    differs = reduce(lambda acc, v: acc | ~F.col(v).eqNullSafe(F.col(f"_in_{v}")), values, F.lit(False))
    updated = joined.select(
        *[
            F.when(matched, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c)
            if c in values
            else (
                F.when(matched & differs, F.lit(now).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c)
                if c == "updated_at"
                else F.col(c)
            )
            for c in target.columns
        ]
    )
    inserted = good.join(target.select(key).distinct(), key, "left_anti").select(*target.columns)
    return updated.unionByName(inserted), quarantined


def assign_ids(df: DataFrame, key: str, high_water: int = 0) -> DataFrame:
    """Give rows whose ``key`` is NULL or 0 new consecutive ids above all explicit ids and ``high_water``.

    Rows needing an id are placed in a total order by a content hash (ties
    only between identical rows), range-partitioned on it, stored, numbered inside
    each partition, and shifted by the sizes of the partitions before them,
    a small table of one row per partition. No step sees
    the whole batch in one task, and the result does not depend on how the
    input was split. Adds a boolean ``assigned`` column.
    """
    needs = F.col(key).isNull() | (F.col(key) == 0)
    top = df.filter(~needs).agg(F.max(key)).first()[0]
    base = max(top or 0, high_water)
    others = [c for c in df.columns if c != key]
    order = [F.xxhash64(*[F.col(c) for c in others]).alias("_h")] + [F.col(c) for c in others]
    todo = df.filter(needs).select("*", order[0]).repartitionByRange("_h", *others)
    # Ranges are sampled anew whenever they are computed, so sizes and numbers must read the same stored rows.
    todo = stored(todo.withColumn("_p", F.spark_partition_id()), "rows-without-id")
    numbered = todo.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy("_h", *others)))
    sizes = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_p", (F.sum("_size").over(Window.orderBy("_p")) - F.col("_size")).alias("_before")
    )
    fresh = (
        numbered.join(offsets, "_p")
        .select(
            *[
                (F.lit(base) + F.col("_before") + F.col("_r")).cast("bigint").alias(c) if c == key else F.col(c)
                for c in df.columns
            ],
            F.lit(True).alias("assigned"),
        )
    )
    kept = df.filter(~needs).withColumn("assigned", F.lit(False))
    return kept.unionByName(fresh)


def fill_defaults(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns of ``schema`` an insert left out: their default where declared, else NULL.

    Columns the insert names keep their values, NULLs included; the result
    has the declared column order and types.
    """
    out = []
    for field in schema.fields:
        c = field.name
        if c in df.columns:
            value = F.col(c)
        elif c in defaults:
            value = defaults[c]
        else:
            value = F.lit(None)
        out.append(value.cast(field.dataType).alias(c))
    return df.select(*out)
