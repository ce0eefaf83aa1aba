"""A consistent copy of the shop: rows that obey all declared rules are kept, the others set aside with their reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.text import shop_text
from shopkeep.operators import checks
from shopkeep.operators.changes import assign_ids
from shopkeep.schema import LINKS, REPORT_TABLES, TABLES, Link, Table
from shopkeep.session import fresh_folder, stored
from shopkeep.sources.tables import Shop

#: Tables whose rows may arrive without an id and then get a new one.
NUMBERED = ("users", "products")
#: Text that must be unique under the shop's comparison, as a column or an expression of it.
UNIQUE_TEXT = {"users": {"email": "email"}, "bank_cards": {"bank_card_number": "bank_card_number"}, "catalogs": {"name": "substring(name, 1, 40)"}}
UNIQUE_NUMBERS = {"users": ("phone",)}
STOCK_LINK = Link("storehouses_products", "storehouse_id", "storehouses")


def with_shared(rows: DataFrame, flag: str, columns: Sequence[str]) -> DataFrame:
    """Add ``flag``: whether another row holds the same values in ``columns``, none of them NULL.

    Only values held more than once are stored and joined back, so that one
    held by a large part of the rows can be split over tasks.
    """
    held = [f"_held{i}" for i in range(len(columns))]
    values = rows.dropna(subset=list(columns)).groupBy(*[F.col(c).alias(h) for c, h in zip(columns, held)])
    shared = values.agg(F.count("*").alias("n")).filter("n > 1").select(*held, F.lit(True).alias(flag))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(h) for c, h in zip(columns, held)])
    return rows.join(stored(shared, "shared-values"), same, "left").drop(*held)


def with_shared_text(rows: DataFrame, flag: str, column: str) -> DataFrame:
    """Add ``flag``: whether another row holds the same text in ``column``, as the shop compares text.

    That comparison is slow. So every spelling takes part once, spread over as
    many tasks as a shuffle has, and rows are joined to the shared spellings
    as they are written.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spellings = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_held")).agg(F.count("*").alias("n"))
    spellings = spellings.withColumn("_text", shop_text("_held")).repartition(parts, "_text")
    shared = spellings.groupBy("_text").agg(F.sum("n").alias("_rows"), F.min("_held").alias("_one")).filter("_rows > 1").select("_one")
    same = shop_text("_held") == shop_text("_one")
    held = spellings.join(stored(shared, "shared-texts"), same, "left_semi").select("_held", F.lit(True).alias(flag))
    return rows.join(stored(held, "shared-spellings"), F.col(column) == F.col("_held"), "left").drop("_held")


def with_unmatched(rows: DataFrame, flag: str, column: str, given: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``flag``: whether ``column`` holds a value of ``given`` that isn't among ``keys``, both tables of one column.

    Every value meets the keys once, however many rows refer to it.
    """
    values = given.toDF("_value").dropna().distinct()
    unmatched = values.join(keys.toDF("_value"), "_value", "left_anti").withColumn(flag, F.lit(True))
    return rows.join(stored(unmatched, "unmatched-values"), F.col(column) == F.col("_value"), "left").drop("_value")


def distinct_rows(rows: DataFrame, spec: Table, above: int = 0) -> DataFrame:
    """Every distinct row with ``_rows`` (how often it is stored) and ``_key`` (whether a different row has its key).

    Copies have equal keys, so whole rows are compared only where a key is
    repeated. Rows of ``NUMBERED`` tables without an id get one above ``above``
    and all ids in ``rows``.
    """
    columns, numbered = rows.columns, spec.name in NUMBERED
    names = [f"_repeated{i}" for i in range(len(spec.key))]
    repeated = rows.groupBy(*[F.col(k).alias(n) for k, n in zip(spec.key, names)]).agg(F.count("*").alias("_n")).filter("_n > 1")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(spec.key, names)])
    marked = rows.join(stored(repeated, "repeated-keys"), same, "left")
    compared = F.col("_n").isNotNull()
    if numbered:
        compared |= F.col("id").isNull() | (F.col("id") == 0)
    several = stored(marked.filter(compared).groupBy(*columns).agg(F.count("*").alias("_rows")), "compared-rows")
    if numbered:
        highest = rows.agg(F.max("id")).first()[0] or 0
        several = stored(assign_ids(several, "id", high_water=max(above, highest)).drop("assigned"), "numbered-rows")
    several = stored(with_shared(several, "_key", spec.key), "compared-rows")
    single = marked.filter(~compared).select(*columns, F.lit(1).cast("bigint").alias("_rows"), F.lit(None).cast("boolean").alias("_key"))
    return single.unionByName(several)


def judged(rows: DataFrame, spec: Table, references: Mapping[str, DataFrame], above: int = 0) -> DataFrame:
    """Every distinct row with ``_rows`` (how often it is stored), ``_faulty``, ``_stranded`` and ``_reasons``.

    ``references`` maps each referring column to the kept keys of its parent.
    New ids lie above ``above`` and all ids in ``rows``.
    """
    columns = rows.columns
    distinct = distinct_rows(rows, spec, above)
    for name, expression in UNIQUE_TEXT.get(spec.name, {}).items():
        distinct = distinct.withColumn(f"_text_{name}", F.expr(expression))
    flags, found = {"primary_key": "_key"}, distinct
    for name in UNIQUE_NUMBERS.get(spec.name, ()):
        flags[f"unique {name}"] = f"_unique_{name}"
        found = with_shared(found, f"_unique_{name}", [name])
    for name in UNIQUE_TEXT.get(spec.name, {}):
        flags[f"unique {name}"] = f"_unique_{name}"
        found = with_shared_text(found, f"_unique_{name}", f"_text_{name}")
    for name, keys in references.items():
        found = with_unmatched(found, f"_unmatched_{name}", name, rows.select(name), keys)

    def some(given: Mapping[str, Column]) -> Column:
        return F.coalesce(reduce(lambda a, b: a | b, given.values(), F.lit(False)), F.lit(False))

    def reasons(given: Mapping[str, Column]) -> Column:
        return F.array_compact(F.array(*[F.when(broken, F.lit(why)) for why, broken in given.items()])).cast("array<string>")

    rules = [*checks.required_rules(spec.required), *checks.domain_rules(spec)]
    faults = {f"{r.rule} {r.column}": r.broken for r in rules} | {why: F.col(flag) for why, flag in flags.items()}
    unmatched = {f"reference {c}": F.col(f"_unmatched_{c}") for c in references}
    return found.select(
        *columns,
        "_rows",
        some(faults).alias("_faulty"),
        (~some(faults) & some(unmatched)).alias("_stranded"),
        F.when(some(faults), reasons(faults)).when(some(unmatched), reasons(unmatched)).otherwise(F.array(F.lit("copy"))).alias("_reasons"),
    )


def split_consistent(tables: Mapping[str, DataFrame], links: Sequence[Link], out: str) -> DataFrame:
    """Write the rows of ``tables`` that obey the declared rules to ``out``/kept and the others to ``out``/quarantine.

    Parents come before the tables that refer to them, and a row goes with the
    parent it refers to. Quarantined rows carry their ``reasons`` and ``rows``,
    the number of stored rows they stand for: a row stored several times is kept
    once and its further copies are set aside as one row. Returns how many rows
    of each table were copies, at fault, stranded and kept.
    """
    specs, counts, left = {**TABLES, **REPORT_TABLES}, [], list(tables)
    while left:
        name = next(n for n in left if not any(lk.child_table == n and lk.parent_table in left for lk in links))
        left.remove(name)
        spark, rows, spec = tables[name].sparkSession, tables[name], specs[name]
        above = 0
        if name in NUMBERED:
            referring = [lk for lk in links if lk.parent_table == name]
            above = max([tables[lk.child_table].agg(F.max(lk.child_column)).first()[0] or 0 for lk in referring], default=0)
        parents = {lk.child_column: lk for lk in links if lk.child_table == name}
        keys = {c: spark.read.parquet(f"{out}/kept/{lk.parent_table}").select(lk.parent_column) for c, lk in parents.items()}
        found = judged(rows, spec, keys, above)
        sound = ~F.col("_faulty") & ~F.col("_stranded")
        found.filter(sound).select(rows.columns).write.parquet(f"{out}/kept/{name}")
        extra = F.when(sound, F.col("_rows") - 1).otherwise(F.col("_rows"))
        aside = found.filter(~sound | (F.col("_rows") > 1))
        aside = aside.select(*rows.columns, F.lit(name).alias("table_name"), F.col("_reasons").alias("reasons"), extra.alias("rows"))
        aside.write.parquet(f"{out}/quarantine/{name}")
        kept, reason = spark.read.parquet(f"{out}/kept/{name}").count(), F.col("reasons")[0]
        copy, stranded = reason == "copy", reason.startswith("reference ")
        sums = {
            "rows_in": F.col("rows"),
            "copies": F.when(copy, F.col("rows")).otherwise(F.col("rows") - 1),
            "at_fault": (~copy & ~stranded).cast("int"),
            "stranded": stranded.cast("int"),
        }
        totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in sums.items()]
        aside = spark.read.schema(aside.schema).parquet(f"{out}/quarantine/{name}").agg(*totals)
        aside = aside.withColumn("rows_in", F.col("rows_in") + kept).withColumn("kept", F.lit(kept).cast("bigint"))
        counts.append(aside.select(F.lit(name).alias("table_name"), *sums, "kept"))
    return reduce(DataFrame.unionByName, counts)


def consistent_shop_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the rows of all thirteen shop tables that obey the declared rules, and set the others aside with their reasons."""
    shop = Shop(spark, folder)
    tables = {name: shop.table(name) for name in [*TABLES, "storehouses"]}
    return split_consistent(tables, [*LINKS, STOCK_LINK], out or fresh_folder(spark, "consistent-shop-snapshot"))
