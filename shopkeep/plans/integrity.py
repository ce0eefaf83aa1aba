"""Integrity reports over all shop tables: the declared rules, checked after the fact.

The tables arrive raw, so keys, limits and links are intentions, not
guarantees. Each report here checks one kind of rule over every table;
``integrity_audit`` runs them all and writes the full violation list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.text import key_text
from shopkeep.operators import checks
from shopkeep.schema import AS_WRITTEN_ORDER_LINKS, LINKS, PRICE_CAP, TABLES
from shopkeep.session import fresh_folder, stored
from shopkeep.sources.tables import Shop

NAME_PREFIX = 40  # section names must differ within this many characters
KIDS_GOODS = 5
SECTION_CAPS = {KIDS_GOODS: PRICE_CAP}  # price caps per section, as the shop meant its guard
AUDITED = ("users", "products", "shop_orders", "orders_products", "users_purchases", "pickup_points",
           "storehouses_products")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every required column, one scan per table, zero counts included."""
    shop = Shop(spark, folder)
    parts = []
    for name, spec in TABLES.items():
        rules = checks.required_rules(spec.required)
        counted = checks.count_broken(shop.table(name), rules)
        parts.append(
            counted.select(F.lit(name).alias("table_name"), "column_name", F.col("bad_rows").alias("null_rows"))
        )
    return _union(parts)


def check_column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each column's declared length or range limit; columns without breaks omitted."""
    shop = Shop(spark, folder)
    parts = []
    for name, spec in TABLES.items():
        rules = checks.domain_rules(spec)
        if not rules:
            continue
        counted = checks.count_broken(shop.table(name), rules)
        parts.append(counted.select(F.lit(name).alias("table_name"), "column_name", "bad_rows"))
    return _union(parts).filter(F.col("bad_rows") > 0)


def _stacked_keys(shop: Shop, with_row_key: bool = False) -> DataFrame:
    """Every table's primary key as numeric parts ``k1``, ``k2`` (``k2`` 0 for single keys), tagged by table.

    Stacking all tables lets one aggregation count keys everywhere, instead
    of one aggregation per table; keys stay numbers until they are shown.
    """
    parts = []
    for name, spec in TABLES.items():
        k1 = F.col(spec.key[0]).cast("bigint")
        k2 = F.col(spec.key[1]).cast("bigint") if len(spec.key) > 1 else F.lit(0).cast("bigint")
        cols = [F.lit(name).alias("table_name"), k1.alias("k1"), k2.alias("k2"), F.lit(len(spec.key)).alias("width")]
        if with_row_key:
            cols.append(_row_key(name).alias("row_key"))
        parts.append(shop.table(name).select(*cols))
    return _union(parts)


def _key_value() -> F.Column:
    return F.when(F.col("width") == 1, F.col("k1").cast("string")).otherwise(
        F.concat(F.col("k1").cast("string"), F.lit(","), F.col("k2").cast("string"))
    )


def primary_key_problems(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Repeated key values of one table with their row counts, plus one row for keys with a NULL part."""
    complete = reduce(lambda acc, c: acc & F.col(c).isNotNull(), key, F.lit(True))
    repeated = (
        df.filter(complete)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
        .select(F.lit(table).alias("table_name"), key_text(*key).alias("key_value"), "rows")
    )
    missing = (
        df.filter(~complete)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 0)
        .select(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("key_value"), "rows")
    )
    return repeated.unionByName(missing)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or missing primary-key values in every table, with how many rows hold each.

    All tables' keys are counted in one aggregation; a key with a NULL part
    falls into its table's NULL group.
    """
    keys = _stacked_keys(Shop(spark, folder))
    missing = F.col("k1").isNull() | F.col("k2").isNull()
    counted = keys.groupBy("table_name", "width", F.when(missing, None).otherwise(F.col("k1")).alias("k1"),
                           F.when(missing, None).otherwise(F.col("k2")).alias("k2")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.filter(F.col("k1").isNull() | (F.col("rows") >= 2)).select(
        "table_name", F.when(F.col("k1").isNull(), None).otherwise(_key_value()).alias("key_value"), "rows"
    )


UNIQUE_CONTACTS = (
    ("users", "email", "id", True),
    ("users", "phone", "id", False),
    ("bank_cards", "bank_card_number", "user_id", True),
)


def contact_collisions(shop: Shop) -> DataFrame:
    """Rows whose contact value collides with another row's (text compared the shop's way)."""
    parts = []
    for table, column, row_id, text in UNIQUE_CONTACTS:
        rows = checks.colliding_rows(shop.table(table), F.col(column), text)
        parts.append(
            rows.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(row_id).cast("string").alias("row_key"),
                F.col(column).cast("string").alias("value"),
                "group_size",
            )
        )
    return _union(parts)


def check_unique_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers sharing an email or phone and cards sharing a number."""
    return contact_collisions(Shop(spark, folder))


def section_prefix_collisions(catalogs: DataFrame, n: int = NAME_PREFIX) -> DataFrame:
    """Sections whose first ``n`` characters agree ignoring case and accents."""
    rows = checks.colliding_rows(catalogs, F.substring("name", 1, n), text=True)
    return rows.select("id", "name", "group_size")


def check_section_name_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog sections whose names agree in their first 40 characters."""
    return section_prefix_collisions(Shop(spark, folder).catalogs)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan child rows and values for each of the fourteen declared links."""
    shop = Shop(spark, folder)
    tables = {n: shop.table(n) for n in {lk.child_table for lk in LINKS} | {lk.parent_table for lk in LINKS}}
    return checks.link_orphan_counts(tables, LINKS).select(
        "child_table", "child_column", "parent_table", "orphan_rows", "orphan_values"
    )


def check_as_written_order_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines checked against the order-line links exactly as the schema writes them."""
    shop = Shop(spark, folder)
    tables = {n: shop.table(n) for n in ("orders_products", "shop_orders", "products")}
    counts = checks.link_orphan_counts(tables, AS_WRITTEN_ORDER_LINKS)
    return counts.select(
        "child_column",
        F.concat_ws(".", "parent_table", "parent_column").alias("parent_column"),
        "orphan_rows",
        "orphan_values",
    )


def over_cap(products: DataFrame, cap: str = PRICE_CAP) -> DataFrame:
    """Products priced above ``cap`` in any section, as the shop's guard is written."""
    return products.filter(checks.price_cap_rule(cap).broken).select("id", "name", "price", "catalog_id")


def check_price_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Products above 30000.00 in any section."""
    return over_cap(Shop(spark, folder).products)


def over_section_cap(products: DataFrame, caps: dict[int, str] = SECTION_CAPS) -> DataFrame:
    """Products above their own section's cap; sections without a cap never appear.

    The cap list is a parameter with one row per capped section, so it is
    broadcast.
    """
    spark = products.sparkSession
    cap_rows = spark.createDataFrame(
        [(int(k), str(v)) for k, v in caps.items()], "catalog_id bigint, cap string"
    ).select("catalog_id", F.col("cap").cast("decimal(11,2)").alias("cap"))
    return (
        products.join(F.broadcast(cap_rows), "catalog_id")
        .filter(F.col("price") > F.col("cap"))
        .select("id", "name", "price", "catalog_id")
    )


def check_section_price_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Products of section 5 (kids and baby goods) above 30000.00."""
    return over_section_cap(Shop(spark, folder).products)


def check_audit_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rows updated before they were created, and rows never stamped, per table."""
    shop = Shop(spark, folder)
    parts = []
    for name in AUDITED:
        df = shop.table(name)
        parts.append(
            df.agg(
                F.sum((F.col("updated_at") < F.col("created_at")).cast("bigint")).alias("a"),
                F.sum(F.col("updated_at").isNull().cast("bigint")).alias("b"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("a", F.lit(0)).cast("bigint").alias("updated_before_created"),
                F.coalesce("b", F.lit(0)).cast("bigint").alias("missing_updated"),
            )
        )
    return _union(parts)


def _row_key(table: str) -> F.Column:
    return key_text(*TABLES[table].key)


def all_violations(shop: Shop) -> DataFrame:
    """Every (row, column) breaking a declared rule: ``table_name, rule, column_name, row_key``."""
    parts = []
    for name, spec in TABLES.items():
        df = shop.table(name)
        rules = checks.required_rules(spec.required) + checks.domain_rules(spec)
        flagged = checks.broken_rows(df, rules, _row_key(name))
        parts.append(flagged.select(F.lit(name).alias("table_name"), "rule", "column_name", "row_key"))
    keys = _stacked_keys(shop, with_row_key=True)
    missing = F.col("k1").isNull() | F.col("k2").isNull()
    repeats = (
        keys.filter(~missing).groupBy("table_name", "k1", "k2").agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2).select("table_name", "k1", "k2")
    )
    # Stored first, so that the rows of a key held by a large part of a table can be split over tasks.
    repeats = stored(repeats, "repeated-keys")
    key_rows = keys.filter(~missing).join(repeats, ["table_name", "k1", "k2"], "left_semi").unionByName(
        keys.filter(missing)
    )
    key_columns = F.create_map(*[x for n, spec in TABLES.items() for x in (F.lit(n), F.lit(",".join(spec.key)))])
    parts.append(
        key_rows.select(
            "table_name",
            F.lit("primary_key").alias("rule"),
            key_columns[F.col("table_name")].alias("column_name"),
            "row_key",
        )
    )
    parts.append(
        contact_collisions(shop).select(
            "table_name", F.lit("unique").alias("rule"), "column_name", "row_key"
        )
    )
    parts.append(
        section_prefix_collisions(shop.catalogs).select(
            F.lit("catalogs").alias("table_name"),
            F.lit("unique").alias("rule"),
            F.lit("name").alias("column_name"),
            F.col("id").cast("string").alias("row_key"),
        )
    )
    tables = {n: shop.table(n) for n in TABLES}
    row_keys = {n: _row_key(n) for n in TABLES}
    parts.append(
        checks.link_orphan_rows(tables, LINKS, row_keys).select(
            F.col("child_table").alias("table_name"),
            F.lit("foreign_key").alias("rule"),
            F.col("child_column").alias("column_name"),
            "row_key",
        )
    )
    parts.append(
        over_section_cap(shop.products).select(
            F.lit("products").alias("table_name"),
            F.lit("price_cap").alias("rule"),
            F.lit("price").alias("column_name"),
            F.col("id").cast("string").alias("row_key"),
        )
    )
    return _union(parts)


def integrity_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run every declared rule over all tables, write the violation list, summarise it.

    The list is written once as Parquet under ``out`` (a fresh folder in the
    shared checkpoint area by default) and the summary is computed from
    those files, so the checks run exactly once.
    """
    shop = Shop(spark, folder)
    out = out or fresh_folder(spark, "integrity_audit")
    all_violations(shop).write.mode("error").parquet(f"{out}/violations")
    written = spark.read.parquet(f"{out}/violations")
    return written.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))

# Oracle SQL (DuckDB, tables as views under their names) stating what each check returns.

CHECK_PRICE_CAP_SQL = """
SELECT id, name, price, catalog_id FROM products WHERE price > 30000.00
"""

CHECK_SECTION_PRICE_CAP_SQL = """
SELECT id, name, price, catalog_id FROM products WHERE catalog_id = 5 AND price > 30000.00
"""

CHECK_AUDIT_TIME_ORDER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE updated_at < created_at) AS updated_before_created, "
    f"count(*) FILTER (WHERE updated_at IS NULL) AS missing_updated FROM {t}"
    for t in AUDITED
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{lk.child_table}' AS child_table, '{lk.child_column}' AS child_column, "
    f"'{lk.parent_table}' AS parent_table, count(*) AS orphan_rows, "
    f"count(DISTINCT c.{lk.child_column}) AS orphan_values FROM {lk.child_table} c "
    f"WHERE c.{lk.child_column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {lk.parent_table} p WHERE p.{lk.parent_column} = c.{lk.child_column})"
    for lk in LINKS
)

CHECK_AS_WRITTEN_ORDER_REFS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{lk.child_column}' AS child_column, '{lk.parent_table}.{lk.parent_column}' AS parent_column, "
    f"count(*) AS orphan_rows, count(DISTINCT c.{lk.child_column}) AS orphan_values FROM {lk.child_table} c "
    f"WHERE c.{lk.child_column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {lk.parent_table} p WHERE p.{lk.parent_column} = c.{lk.child_column})"
    for lk in AS_WRITTEN_ORDER_LINKS
)

CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_rows "
    f"FROM {name}"
    for name, spec in TABLES.items()
    for col in spec.required
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, concat_ws(',', {', '.join(f'CAST({k} AS VARCHAR)' for k in spec.key)}) "
    f"AS key_value, count(*) AS rows FROM {name} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in spec.key)} "
    f"GROUP BY {', '.join(spec.key)} HAVING count(*) >= 2 "
    f"UNION ALL SELECT '{name}', NULL, count(*) FROM {name} "
    f"WHERE {' OR '.join(f'{k} IS NULL' for k in spec.key)} HAVING count(*) > 0"
    for name, spec in TABLES.items()
)
