"""Integrity rules find planted faults and pass clean rows."""

import decimal
import os
import re

import pytest
from pyspark.sql import functions as F

from shopkeep.operators import checks
from shopkeep.plans import integrity, loads
from shopkeep.schema import TABLES, Link
from shopkeep.sources import batches
from shopkeep.sources.batches import BatchRejected, inserted_rows
from tests.shopdata import write_shop


def test_domain_limits_count_code_points_and_ranges(spark):
    spec = TABLES["users"]
    df = spark.createDataFrame(
        [(1, "Лариса", -1), (2, "Ларисса", 5)], "id bigint, gender string, phone bigint"
    )
    rules = [r for r in checks.domain_rules(spec) if r.column == "gender"]
    bad = checks.broken_rows(df, rules, F.col("id").cast("string")).collect()
    assert [(r.row_key, r.column_name) for r in bad] == [("2", "gender")]
    stock = spark.createDataFrame([(1, -1), (2, 4294967296), (3, 4294967295), (4, None)], "product_id bigint, value bigint")
    rules = [r for r in checks.domain_rules(TABLES["storehouses_products"]) if r.column in ("value", "product_id")]
    bad = checks.broken_rows(stock, rules, F.col("product_id").cast("string")).collect()
    assert sorted(r.row_key for r in bad) == ["1", "2"]


def test_repeated_composite_key_reported_with_count(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (1, 2)], "user_id bigint, product_id bigint")
    got = integrity.primary_key_problems(df, "waiting_list", ("user_id", "product_id")).collect()
    assert [(r.key_value, r.rows) for r in got] == [("1,2", 2)]


def test_unique_text_ignores_case_and_nulls_never_collide(spark):
    df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a@x.test"), (4, "A@X.test"), (5, "a@x.test ")], "id bigint, email string"
    )
    got = checks.colliding_rows(df, F.col("email"), text=True).collect()
    assert sorted(r.id for r in got) == [3, 4]
    assert {r.group_size for r in got} == {2}


def test_section_prefix_rule_looks_at_forty_characters(spark):
    base = "x" * 40
    df = spark.createDataFrame(
        [(1, base + "a"), (2, base + "b"), (3, "y" * 39 + "a"), (4, "y" * 39 + "b")], "id bigint, name string"
    )
    got = integrity.section_prefix_collisions(df).collect()
    assert sorted(r.id for r in got) == [1, 2]


def test_links_against_non_unique_parent_column(spark):
    child = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id bigint, order_id bigint")
    parent = spark.createDataFrame([(10, 7), (11, 7)], "id bigint, user_id bigint")
    orphans = checks.orphan_rows(child, "order_id", parent, "user_id").collect()
    assert [r.id for r in orphans] == [2]
    link = Link("orders_products", "order_id", "shop_orders", "user_id")
    tables = {"orders_products": child, "shop_orders": parent}
    counts = checks.link_orphan_counts(tables, [link]).first()
    assert (counts.orphan_rows, counts.orphan_values) == (1, 1)
    rows = checks.link_orphan_rows(tables, [link], {"orders_products": F.col("id").cast("string")}).collect()
    assert [(r.row_key, r.value) for r in rows] == [("2", "8")]


def test_price_guard_as_written_and_as_meant(spark, workdir):
    folder = write_shop(
        spark, workdir,
        products=[
            {"id": 1, "catalog_id": 5, "price": "30000.00"},
            {"id": 2, "catalog_id": 5, "price": "30000.01"},
            {"id": 3, "catalog_id": 5, "price": None},
            {"id": 4, "catalog_id": 7, "price": "30000.01"},
            {"id": 5, "catalog_id": None, "price": "99999.00"},
        ],
    )
    assert sorted(r.id for r in integrity.check_price_cap(spark, folder).collect()) == [2, 4, 5]
    assert [r.id for r in integrity.check_section_price_cap(spark, folder).collect()] == [2]


def test_section_zero_is_not_a_declared_link(spark, workdir):
    folder = write_shop(spark, workdir, products=[{"id": 1, "catalog_id": 0}])
    rows = integrity.check_foreign_keys(spark, folder).collect()
    assert len(rows) == 14
    assert all(r.orphan_rows == 0 for r in rows)


def test_required_columns_report_every_column(spark, workdir):
    folder = write_shop(spark, workdir, purchases=[{"id": 1, "user_id": None, "pickup_point_id": 2, "product_id": 0}])
    rows = {(r.table_name, r.column_name): r.null_rows for r in integrity.check_required_columns(spark, folder).collect()}
    assert rows[("purchases", "user_id")] == 1
    assert rows[("purchases", "product_id")] == 0
    assert len(rows) == sum(len(s.required) for s in TABLES.values())


def test_batch_load_stores_nothing_when_one_row_is_bad(spark, workdir):
    folder = write_shop(
        spark, workdir + "/in",
        pickup_points=[{"id": 1, "phone": 5, "address": "ok"}, {"id": 2, "phone": None, "address": "ok"}],
    )
    out = workdir + "/out"
    got = loads.load_pickup_points_batch(spark, folder, out=out).collect()
    assert [(r.rule, r.column_name, r.row_key, r.value) for r in got] == [("not_null", "phone", "2", None)]
    assert not (spark.read.parquet(out + "/_check/violations").count() == 0)
    assert not os.path.exists(out + "/pickup_points")


def test_clean_batch_is_appended_whole(spark, workdir):
    folder = write_shop(spark, workdir + "/in", pickup_points=[{"id": 1, "phone": 5}, {"id": 2, "phone": 6}])
    out = workdir + "/out"
    assert loads.load_pickup_points_batch(spark, folder, out=out).count() == 0
    assert spark.read.parquet(out + "/pickup_points").count() == 2


def test_products_guard_reports_prices_with_two_decimals(spark, workdir):
    folder = write_shop(spark, workdir + "/in", products=[
        {"id": 0, "catalog_id": 5, "price": "30000.01"}, {"id": None, "catalog_id": 5, "price": "10"},
        {"id": 9, "catalog_id": None, "price": "1"}])
    got = sorted((r.rule, r.column_name, r.row_key, r.value) for r in
                 loads.load_products_guarded(spark, folder, out=workdir + "/out").collect())
    assert got == [("not_null", "catalog_id", "9", None), ("price_cap", "price", "0", "30000.01")]
    assert decimal.Decimal("30000.01") > decimal.Decimal("30000.00")


def test_collation_equates_unicode_forms_but_not_spaces_or_hyphens(spark):
    composed, decomposed = "Caf\u00e9 and kitchenware", "Cafe\u0301 and kitchenware"
    df = spark.createDataFrame(
        [(1, composed), (2, decomposed), (3, "PET SUPPLIES "), (4, "Pet supplies")], "id bigint, name string"
    )
    got = sorted(r.id for r in integrity.section_prefix_collisions(df).collect())
    assert got == [1, 2]
    cards = spark.createDataFrame(
        [(1, "0000-1111-2222-3333"), (2, "0000111122223333"), (3, "0000 1111 2222 3333"), (4, "0000111122223333")],
        "user_id bigint, bank_card_number string",
    )
    got = sorted(r.user_id for r in checks.colliding_rows(cards, F.col("bank_card_number"), text=True).collect())
    assert got == [2, 4]


def test_later_batches_are_compared_with_stored_rows(spark, workdir):
    out = workdir + "/out"
    first = write_shop(spark, workdir + "/a", pickup_points=[{"id": 1, "phone": 5}])
    second = write_shop(spark, workdir + "/b", pickup_points=[{"id": 2, "phone": 5}])
    assert loads.load_pickup_points_batch(spark, first, out=out).count() == 0
    assert loads.load_pickup_points_batch(spark, second, out=out).count() == 0
    refused = loads.load_pickup_points_batch(spark, first, out=out).collect()
    assert [(r.rule, r.value) for r in refused] == [("primary_key_stored", "1")]
    assert sorted(r.id for r in spark.read.parquet(out + "/pickup_points").collect()) == [1, 2]


def test_price_guard_raises_its_message_and_stores_nothing(spark, workdir):
    shop = write_shop(spark, workdir + "/in", products=[{"id": 1, "catalog_id": 1, "price": "30000.01"}])
    with pytest.raises(BatchRejected, match=loads.GUARD_MESSAGE):
        loads.insert_products(spark.read.parquet(shop + "/products.parquet"), workdir + "/out", loads.BATCH_TIME)
    assert not os.path.exists(workdir + "/out/products")


def test_product_inserts_continue_ids_fill_times_and_refuse_stored_keys(spark, workdir):
    out, spec = workdir + "/out", TABLES["products"]
    two = spark.createDataFrame([("a", 1), ("b", 2)], "name string, catalog_id bigint")
    lacking = spark.createDataFrame([("c", None), ("d", 1)], "name string, catalog_id bigint")
    again = spark.createDataFrame([(2, "b", 2), (9, "e", 2)], "id bigint, name string, catalog_id bigint")
    turns = [two, lacking, two, again, again.filter("id = 9"), two.limit(1)]
    got = [tuple(r) for r in loads.insert_products_in_turn(spark, [lambda b=b: b for b in turns], out).collect()]
    assert got == [
        (1, 2, 0, True, 1, 2, 2),
        (2, 2, 1, False, None, None, 2),
        (3, 2, 0, True, 3, 4, 4),
        (4, 2, 1, False, None, None, 4),
        (5, 1, 0, True, None, None, 5),
        (6, 1, 0, True, 10, 10, 6),
    ]
    rows = inserted_rows(spark, out, spec)
    assert rows.filter("created_at <> timestamp_ntz'2025-01-01 00:00:00' or updated_at is null").isEmpty()


def test_headers_and_lines_show_up_together_or_not_at_all(spark, workdir, monkeypatch):
    shop = write_shop(
        spark, workdir + "/in", users=[{"id": 1}], products=[{"id": 1}], shop_orders=[{"id": 1, "user_id": 1}],
        orders_products=[{"id": 1, "order_id": 1, "product_id": 1}],
    )
    out, held = workdir + "/out", lambda name: inserted_rows(spark, workdir + "/out", TABLES[name]).count()

    def stop(*_):
        raise KeyboardInterrupt

    # A stop after the headers are written and before the lines.
    with monkeypatch.context() as patched:
        patched.setattr(batches, "highest_id", stop)
        with pytest.raises(KeyboardInterrupt):
            loads.load_orders_batch(spark, shop, out=out)
    assert os.path.exists(out + "/shop_orders") and held("shop_orders") == held("orders_products") == 0
    assert loads.load_orders_batch(spark, shop, out=out).count() == 0
    assert held("shop_orders") == held("orders_products") == 1


def test_a_deleted_top_id_is_not_given_out_again(spark, workdir):
    out = workdir + "/out"
    for folder, email in (("/a", "a@x"), ("/b", "b@x")):
        shop = write_shop(spark, workdir + folder, users=[{"id": None, "email": email, "phone": -5 if folder == "/a" else None}])
        assert loads.load_users_batch(spark, shop, out=out).count() == 0
        # All stored rows are gone before the next load.
        stored_files = [f"{d}/{f}" for d, _, names in os.walk(out + "/users") for f in names if f.endswith(".parquet")]
        ids = [r.id for f in stored_files for r in spark.read.parquet(f).collect()]
        assert max(ids) == (1 if folder == "/a" else 2)
        for f in stored_files:
            os.remove(f)


def test_a_small_batch_reads_only_the_key_blocks_it_touches(spark, workdir):
    out, spec = workdir + "/out", TABLES["pickup_points"]
    rows = [{"id": i << 20, "phone": 5} for i in range(6)]
    loads.load_pickup_points_batch(spark, write_shop(spark, workdir + "/a", pickup_points=rows), out=out)
    small = spark.createDataFrame([((3 << 20) + 1, 5, None, None, None)], spec.schema)
    found = loads.batch_violations(small, loads.BatchRules(spec, F.col("id").cast("string"), key=["id"]), out)
    assert found.count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*key_block#\d+L >= 3[^]]*key_block#\d+L <= 3", plan) and "dynamicpruning" in plan


def test_rows_of_orphans_join_values_that_were_found_before(spark):
    users = spark.createDataFrame([(1,), (2,)], "id bigint")
    orders = spark.createDataFrame([(i, 9 if i % 3 else 1) for i in range(30)], "id bigint, user_id bigint")
    tables = {"users": users, "shop_orders": orders}
    found = checks.link_orphan_rows(tables, [Link("shop_orders", "user_id", "users")], {"shop_orders": F.col("id").cast("string")})
    rows = sorted(map(tuple, found.collect()))
    assert rows == sorted(("shop_orders", "user_id", str(i), "9") for i in range(30) if i % 3)
    # An aggregation beside the join would keep Spark from splitting the rows of value 9.
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
