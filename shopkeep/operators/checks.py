"""Integrity rules as DataFrame operations.

Every rule returns the rows that break it, never a driver-side verdict:
callers count, list or write those rows. Per-row rules (required values,
length and range limits, the price guard) are evaluated in one scan of a
table; key rules aggregate first and join the few offending keys back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.text import shop_text
from shopkeep.schema import PRICE_CAP, Table
from shopkeep.session import stored


@dataclass(frozen=True)
class RowRule:
    """A rule judged on one row: ``broken`` is true when the row breaks it."""

    rule: str
    column: str
    broken: Column
    value: Column


def required_rules(columns: list[str]) -> list[RowRule]:
    return [RowRule("not_null", c, F.col(c).isNull(), F.lit(None).cast("string")) for c in columns]


def domain_rules(spec: Table, columns: list[str] | None = None, byte_length_text: bool = False) -> list[RowRule]:
    """Length and range limits of ``spec``'s columns; NULL breaks no limit.

    ``byte_length_text`` reports an over-long TEXT value by its UTF-8 size
    instead of the value itself.
    """
    rules = []
    for c in spec.columns:
        if columns is not None and c.name not in columns:
            continue
        col = F.col(c.name)
        conds = []
        if c.max_chars is not None:
            conds.append(F.char_length(col) > c.max_chars)
        if c.max_bytes is not None:
            conds.append(F.octet_length(col) > c.max_bytes)
        if c.min_value is not None:
            conds.append(col < c.min_value)
        if c.max_value is not None:
            conds.append(col > c.max_value)
        if not conds:
            continue
        broken = conds[0]
        for extra in conds[1:]:
            broken = broken | extra
        value = col.cast("string")
        if c.max_bytes is not None and byte_length_text:
            value = F.octet_length(col).cast("string")
        rules.append(RowRule("domain", c.name, F.coalesce(broken, F.lit(False)), value))
    return rules


def price_cap_rule(cap: str = PRICE_CAP) -> RowRule:
    """The shop's guard: a price above the cap, in any section. NULL and the cap itself pass."""
    broken = F.coalesce(F.col("price") > F.lit(cap).cast("decimal(11,2)"), F.lit(False))
    return RowRule("price_cap", "price", broken, F.col("price").cast("string"))


def broken_rows(df: DataFrame, rules: list[RowRule], row_key: Column) -> DataFrame:
    """One row per (input row, broken rule): ``rule, column_name, row_key, value``.

    All rules are evaluated in a single pass: each row builds the array of
    its violations JVM-side and the array is exploded.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "rule string, column_name string, row_key string, value string")
    hits = F.array(
        *[
            F.when(r.broken, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"), r.value.alias("value")))
            for r in rules
        ]
    )
    return (
        df.select(row_key.alias("row_key"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
        .select("h.rule", "h.column_name", "row_key", "h.value")
    )


def count_broken(df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """One row per rule: ``column_name`` and ``bad_rows``, from one aggregation of ``df``."""
    agg = df.agg(*[F.sum(r.broken.cast("bigint")).alias(f"c{i}") for i, r in enumerate(rules)])
    stacked = ", ".join(f"'{r.column}', c{i}" for i, r in enumerate(rules))
    return agg.selectExpr(f"stack({len(rules)}, {stacked}) as (column_name, bad_rows)").select(
        "column_name", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")
    )


def repeated_key_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose non-NULL key is held by two or more rows, with ``rows``.

    Keys are counted with partial aggregation. The repeated ones are stored
    before rows are joined to them, so that Spark knows how few they are, or can
    split the rows of a key held by a third of the table.
    """
    complete = df
    for c in cols:
        complete = complete.filter(F.col(c).isNotNull())
    repeats = complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)
    return complete.join(stored(repeats, "repeated-keys"), cols)


def colliding_rows(df: DataFrame, value: Column, text: bool) -> DataFrame:
    """Rows whose non-NULL ``value`` equals another row's, with ``group_size``.

    Text compares ignoring case and accents (spaces and hyphens count).
    """
    key = shop_text(value) if text else value
    keyed = df.withColumn("_v", key).filter(F.col("_v").isNotNull())
    groups = keyed.groupBy("_v").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return keyed.join(stored(groups, "shared-values"), "_v").drop("_v")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent_column`` value.

    Works for unique and non-unique parent columns alike. The parent side is
    not made distinct, so that Spark can split a value that many rows refer to.
    """
    values = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return child.filter(F.col(column).isNotNull()).join(values, column, "left_anti")


def _parents(links) -> list[tuple[str, str]]:
    """Every parent column of ``links`` once, as table and column."""
    return list(dict.fromkeys((link.parent_table, link.parent_column) for link in links))


def _parent_values(tables, links) -> DataFrame:
    """Distinct non-NULL values ``_v`` of every parent column, with the column's number ``_parent``."""
    parts = [
        tables[table].select(F.lit(i).alias("_parent"), F.col(column).cast("bigint").alias("_v")).filter(F.col("_v").isNotNull())
        for i, (table, column) in enumerate(_parents(links))
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def _child_values(tables, links, row_keys=None) -> DataFrame:
    """Non-NULL values ``_v`` of every referring column, with the numbers of its link and its parent column."""
    parts, parents = [], _parents(links)
    for i, link in enumerate(links):
        parent = parents.index((link.parent_table, link.parent_column))
        cols = [F.lit(i).alias("_link"), F.lit(parent).alias("_parent"), F.col(link.child_column).cast("bigint").alias("_v")]
        if row_keys is not None:
            cols.append(row_keys[link.child_table].alias("row_key"))
        parts.append(tables[link.child_table].select(*cols).filter(F.col("_v").isNotNull()))
    return reduce(lambda a, b: a.unionByName(b), parts)


def link_orphan_rows(tables, links, row_keys) -> DataFrame:
    """Child rows, over all ``links`` at once, whose reference matches no parent value.

    The distinct values of all links meet their parents in a single anti-join.
    Those without a parent are stored before rows are joined to them, so that
    Spark knows how few they are, or can split the rows of a value that a large
    part of a table holds. Returns ``child_table, child_column, row_key, value``.
    """
    values = _child_values(tables, links).distinct()
    orphans = stored(values.join(_parent_values(tables, links), ["_parent", "_v"], "left_anti").select("_link", "_v"), "orphan-values")
    rows = _child_values(tables, links, row_keys).join(orphans, ["_link", "_v"], "left_semi")
    names = {c: F.array(*[F.lit(getattr(link, c)) for link in links])[F.col("_link")].alias(c) for c in ("child_table", "child_column")}
    return rows.select(*names.values(), "row_key", F.col("_v").cast("string").alias("value"))


def link_orphan_counts(tables, links) -> DataFrame:
    """Orphan rows and distinct orphan values for every link, zero counts included.

    Child values are counted per link first (a hot value becomes one row per
    task), then all links meet their parents in one anti-join.
    """
    per_value = (
        _child_values(tables, links)
        .groupBy("_link", "_parent", "_v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orphans = per_value.join(_parent_values(tables, links), ["_parent", "_v"], "left_anti")
    counted = orphans.groupBy("_link").agg(
        F.sum("n").cast("bigint").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
    )
    spark = next(iter(tables.values())).sparkSession
    every = spark.createDataFrame(
        [(i, lk.child_table, lk.child_column, lk.parent_table, lk.parent_column) for i, lk in enumerate(links)],
        "_link int, child_table string, child_column string, parent_table string, parent_column string",
    )
    return every.join(counted, "_link", "left").select(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values"),
    )
