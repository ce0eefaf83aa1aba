"""All-or-nothing batch loads into the shop's tables.

Each loader checks a whole batch against the table's declared rules
(required values, limits, keys, uniqueness, links, the price guard) and
appends it only when nothing breaks. The reports list every broken rule
per row and column; when the list is not empty the load stores nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.text import key_text, shop_text
from shopkeep.operators import checks
from shopkeep.operators.changes import assign_ids, fill_defaults
from shopkeep.schema import TABLES, Table
from shopkeep.session import fresh_folder, shared_root, stored
from shopkeep.sources.batches import BatchRejected, highest_id, insert_together, inserted_rows, key_block
from shopkeep.sources.tables import Shop

GUARD_MESSAGE = (
    "Триггер: у нас демократичные цены на детские товары. "
    "Товары из данной категории не могут стоить более 30 тысяч рублей"
)  # the shop's price-guard error text, as the shop words it
BATCH_TIME = "2025-01-01 00:00:00"
VIOLATIONS = "rule string, column_name string, row_key string, value string"


@dataclass
class BatchRules:
    """The rules one batch must pass before it may be stored."""

    spec: Table
    row_key: Column
    required: list[str] = field(default_factory=list)
    domain: list[checks.RowRule] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    unique: list[tuple[str, bool]] = field(default_factory=list)
    links: list[tuple[str, DataFrame, str]] = field(default_factory=list)
    price_cap: bool = False


def _repeats_of_stored(batch: DataFrame, rules: BatchRules, out: str) -> list[DataFrame]:
    """Rows of ``batch`` whose key or unique value the stored table already holds.

    For keys only the stored key blocks that the batch touches are read.
    """
    held, block = inserted_rows(batch.sparkSession, out, rules.spec), key_block(rules.spec)
    found = []

    def repeats(rule: str, columns: list[str], values: list[Column], rows: DataFrame) -> None:
        names = [f"_v{i}" for i in range(len(values))]
        there = rows.select(*[v.alias(n) for v, n in zip(values, names)])
        found.append(
            batch.withColumns(dict(zip(names, values))).join(there, names, "left_semi").select(
                F.lit(f"{rule}_stored").alias("rule"),
                F.lit(",".join(columns)).alias("column_name"),
                F.col("_row_key").alias("row_key"),
                key_text(*columns).alias("value"),
            )
        )

    if rules.key:
        touched = batch.select(block.alias("key_block")).distinct()
        low, high = touched.agg(F.min("key_block"), F.max("key_block")).first()
        near = F.lit(False) if low is None else F.col("key_block").between(low, high)
        nearby = held.filter(near).join(touched.filter(near), "key_block", "left_semi")
        repeats("primary_key", rules.key, [F.col(c) for c in rules.key], nearby)
    for c, text in rules.unique:
        repeats("unique", [c], [shop_text(F.col(c)) if text else F.col(c)], held)
    return found


def batch_violations(batch: DataFrame, rules: BatchRules, out: str | None = None) -> DataFrame:
    """One row per (input row, broken rule, column): ``rule, column_name, row_key, value``.

    With ``out``, the folder of the stored tables, keys and unique values are
    also compared with the rows stored by earlier batches (rules
    ``primary_key_stored`` and ``unique_stored``).
    """
    keyed = batch.withColumn("_row_key", rules.row_key)
    row_rules = checks.required_rules(rules.required) + list(rules.domain)
    if rules.price_cap:
        row_rules.append(checks.price_cap_rule())
    parts = [checks.broken_rows(keyed, row_rules, F.col("_row_key"))]
    if rules.key:
        repeated = checks.repeated_key_rows(keyed, rules.key)
        parts.append(
            repeated.select(
                F.lit("primary_key").alias("rule"),
                F.lit(",".join(rules.key)).alias("column_name"),
                F.col("_row_key").alias("row_key"),
                key_text(*rules.key).alias("value"),
            )
        )
    if out:
        parts += _repeats_of_stored(keyed, rules, out)
    for column, text in rules.unique:
        hit = checks.colliding_rows(keyed, F.col(column), text)
        parts.append(
            hit.select(
                F.lit("unique").alias("rule"),
                F.lit(column).alias("column_name"),
                F.col("_row_key").alias("row_key"),
                F.col(column).cast("string").alias("value"),
            )
        )
    for column, parent, parent_column in rules.links:
        orphans = checks.orphan_rows(keyed, column, parent, parent_column)
        parts.append(
            orphans.select(
                F.lit("foreign_key").alias("rule"),
                F.lit(column).alias("column_name"),
                F.col("_row_key").alias("row_key"),
                F.col(column).cast("string").alias("value"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_batch(
    spark: SparkSession, batches: dict[str, DataFrame], violations: DataFrame, out: str
) -> DataFrame:
    """Store the batches under ``out``/<table>, all together, if clean; return the violation list either way."""
    try:
        insert_together({name: (TABLES[name], rows) for name, rows in batches.items()}, violations, out)
        return spark.createDataFrame([], violations.schema)
    except BatchRejected as rejected:
        return rejected.violations


def _domain(spec: Table, cols: list[str], byte_length_text: bool = False) -> list[checks.RowRule]:
    return checks.domain_rules(spec, cols, byte_length_text)


def load_users_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert all customers as one batch: assign missing ids, check every rule, store all or none.

    The numbered batch is checkpointed once, so every rule and the final
    write see the same rows and ids are assigned a single time.
    """
    spec = TABLES["users"]
    shared_root(spark)
    out = out or fresh_folder(spark, "load_users_batch")
    given = Shop(spark, folder).users.withColumn("_given", F.col("id"))
    top = highest_id(spark, out, "users")
    batch = assign_ids(given, "id", high_water=top).drop("assigned").checkpoint()
    rules = BatchRules(
        spec,
        row_key=F.col("_given").cast("string"),
        domain=_domain(spec, ["id", "firstname", "lastname", "email", "password_hash", "home_address", "gender"]),
        key=["id"],
        unique=[("email", True), ("phone", False)],
    )
    return load_batch(spark, {"users": batch.drop("_given")}, batch_violations(batch, rules, out), out)


def load_bank_cards_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert all cards as one batch, checking key, limits, number uniqueness and owner link."""
    shop = Shop(spark, folder)
    spec = TABLES["bank_cards"]
    batch = shop.bank_cards
    rules = BatchRules(
        spec,
        row_key=F.col("user_id").cast("string"),
        required=["user_id"],
        domain=_domain(spec, ["user_id", "bank_card_number", "emitter", "payment_system"]),
        key=["user_id"],
        unique=[("bank_card_number", True)],
        links=[("user_id", shop.users, "id")],
    )
    out = out or fresh_folder(spark, "load_bank_cards_batch")
    return load_batch(spark, {"bank_cards": batch}, batch_violations(batch, rules, out), out)


def load_pickup_points_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert all pickup points as one batch, checking key, required phone and address length."""
    spec = TABLES["pickup_points"]
    batch = Shop(spark, folder).pickup_points
    rules = BatchRules(
        spec,
        row_key=F.col("id").cast("string"),
        required=["phone"],
        domain=_domain(spec, ["id", "phone", "address"]),
        key=["id"],
    )
    out = out or fresh_folder(spark, "load_pickup_points_batch")
    return load_batch(spark, {"pickup_points": batch}, batch_violations(batch, rules, out), out)


def insert_products(batch: DataFrame, out: str, now: str, by_new_id: bool = False) -> str:
    """Insert products into the table under ``out`` as one batch; returns the insert's name.

    Columns that ``batch`` leaves out are filled: audit times with ``now``, ids
    with numbers that continue from the largest one ever stored, as for rows
    with an id of NULL or 0. Violations name a row by its id as given or, with
    ``by_new_id``, as numbered. Raises ``BatchRejected`` and stores nothing if a row breaks a rule or repeats a
    stored id, with the shop's own message if a price is above 30000.00.
    """
    spark, spec = batch.sparkSession, TABLES["products"]
    shared_root(spark)
    time = F.lit(now).cast("timestamp_ntz")
    filled = fill_defaults(batch, spec.schema, {"created_at": time, "updated_at": time})
    numbered = assign_ids(filled.withColumn("_given", F.col("id")), "id", high_water=highest_id(spark, out, spec.name))
    rows = stored(numbered, "numbered-products")
    rules = BatchRules(
        spec,
        row_key=F.col("id" if by_new_id else "_given").cast("string"),
        required=["catalog_id"],
        domain=_domain(spec, ["id", "name", "description", "catalog_id"]),
        key=["id"],
        price_cap=True,
    )
    try:
        return insert_together({spec.name: (spec, rows.select(spec.column_names))}, batch_violations(rows, rules, out), out)
    except BatchRejected as rejected:
        if rejected.violations.filter("rule = 'price_cap'").isEmpty():
            raise
        raise BatchRejected(GUARD_MESSAGE, rejected.violations) from None


def insert_products_in_turn(
    spark: SparkSession, batches: Sequence[Callable[[], DataFrame]], out: str, now: str = BATCH_TIME
) -> DataFrame:
    """Insert product batches one after another and report what became of each.

    A batch is made when its turn comes, so it may hold rows stored before.
    Returns ``batch`` (from 1), ``rows``, ``bad_rows`` (rows that broke a rule),
    ``stored``, the smallest and largest id that the table gave out, and the
    table's rows afterwards.
    """
    spec, report = TABLES["products"], []
    for number, make in enumerate(batches, 1):
        batch = stored(make(), "product-batch")
        bad, first, last = 0, None, None
        try:
            insert = insert_products(batch, out, now, by_new_id=True)
            if "id" not in batch.columns:
                new = inserted_rows(spark, out, spec).filter(F.col("insert") == insert)
                first, last = new.agg(F.min("id"), F.max("id")).first()
        except BatchRejected as rejected:
            bad = rejected.violations.select("row_key").distinct().count()
        report.append((number, batch.count(), bad, not bad, first, last, inserted_rows(spark, out, spec).count()))
    kinds = "batch int, rows bigint, bad_rows bigint, stored boolean, first_id bigint, last_id bigint, table_rows bigint"
    return spark.createDataFrame(report, kinds)


def load_products_guarded(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert all products as one batch under the price guard; returns what the guard and the other rules refused.

    ``insert_products`` raises the refusal as an error; this report lists it.
    """
    out = out or fresh_folder(spark, "load_products_guarded")
    try:
        insert_products(Shop(spark, folder).products, out, BATCH_TIME)
        return spark.createDataFrame([], VIOLATIONS)
    except BatchRejected as rejected:
        return rejected.violations


def load_purchases_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert all purchases as one batch, checking key and links to customers, points and products."""
    shop = Shop(spark, folder)
    spec = TABLES["purchases"]
    batch = shop.purchases
    rules = BatchRules(
        spec,
        row_key=F.col("id").cast("string"),
        required=["user_id", "pickup_point_id", "product_id"],
        domain=_domain(spec, ["id", "user_id", "pickup_point_id", "product_id"]),
        key=["id"],
        links=[("user_id", shop.users, "id"), ("pickup_point_id", shop.pickup_points, "id"),
               ("product_id", shop.products, "id")],
    )
    out = out or fresh_folder(spark, "load_purchases_batch")
    return load_batch(spark, {"purchases": batch}, batch_violations(batch, rules, out), out)


def load_orders_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert order headers and lines together; both are stored or neither."""
    shop = Shop(spark, folder)
    headers, lines = shop.shop_orders, shop.orders_products
    header_rules = BatchRules(
        TABLES["shop_orders"],
        row_key=F.col("id").cast("string"),
        required=["user_id"],
        domain=_domain(TABLES["shop_orders"], ["id", "user_id"]),
        key=["id"],
        links=[("user_id", shop.users, "id")],
    )
    line_rules = BatchRules(
        TABLES["orders_products"],
        row_key=F.col("id").cast("string"),
        required=["order_id", "product_id"],
        domain=_domain(TABLES["orders_products"], ["id", "order_id", "product_id", "total"]),
        key=["id"],
        links=[("order_id", headers, "id"), ("product_id", shop.products, "id")],
    )
    out = out or fresh_folder(spark, "load_orders_batch")
    violations = batch_violations(headers, header_rules, out).select(
        F.lit("shop_orders").alias("table_name"), "*"
    ).unionByName(batch_violations(lines, line_rules, out).select(F.lit("orders_products").alias("table_name"), "*"))
    return load_batch(spark, {"shop_orders": headers, "orders_products": lines}, violations, out)


def load_reviews_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert all reviews as one batch, checking key, body size and links to authors and products."""
    shop = Shop(spark, folder)
    spec = TABLES["reviews"]
    batch = shop.reviews
    rules = BatchRules(
        spec,
        row_key=F.col("id").cast("string"),
        required=["reviewing_user_id", "for_product_id"],
        domain=_domain(spec, ["id", "reviewing_user_id", "for_product_id", "body"], byte_length_text=True),
        key=["id"],
        links=[("reviewing_user_id", shop.users, "id"), ("for_product_id", shop.products, "id")],
    )
    out = out or fresh_folder(spark, "load_reviews_batch")
    return load_batch(spark, {"reviews": batch}, batch_violations(batch, rules, out), out)


def load_stock_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert warehouse stock as one batch, checking the pair key, stock limits and product link."""
    shop = Shop(spark, folder)
    spec = TABLES["storehouses_products"]
    batch = shop.storehouses_products
    rules = BatchRules(
        spec,
        row_key=key_text("storehouse_id", "product_id"),
        required=["storehouse_id", "product_id"],
        domain=_domain(spec, ["storehouse_id", "product_id", "value"]),
        key=["storehouse_id", "product_id"],
        links=[("product_id", shop.products, "id")],
    )
    out = out or fresh_folder(spark, "load_stock_batch")
    return load_batch(spark, {"storehouses_products": batch}, batch_violations(batch, rules, out), out)


def load_waiting_list_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Insert waiting-list pairs as one batch, checking the pair key and both links."""
    shop = Shop(spark, folder)
    spec = TABLES["waiting_list"]
    batch = shop.waiting_list
    rules = BatchRules(
        spec,
        row_key=key_text("user_id", "product_id"),
        required=["user_id", "product_id"],
        domain=_domain(spec, ["user_id", "product_id"]),
        key=["user_id", "product_id"],
        links=[("user_id", shop.users, "id"), ("product_id", shop.products, "id")],
    )
    out = out or fresh_folder(spark, "load_waiting_list_batch")
    return load_batch(spark, {"waiting_list": batch}, batch_violations(batch, rules, out), out)
