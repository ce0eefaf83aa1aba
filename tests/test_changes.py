"""Cascades, key changes, stamped updates, merges, ids, defaults and conversions."""

import datetime
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopkeep.functions.coerce import to_bigint, to_date, to_decimal
from shopkeep.operators import changes
from shopkeep.plans import maintenance
from shopkeep.schema import AS_WRITTEN_ORDER_LINKS, LINKS, TABLES
from shopkeep.sources.batches import read_high_water, store_with_high_water
from tests.shopdata import write_shop

NOW = "2025-01-01 00:00:00"


def test_coercion_of_quoted_values(spark):
    df = spark.createDataFrame([("77",), ("x",), ("1.5",), (None,), (" 12 ",)], "t string")
    value, bad = to_bigint(F.col("t"))
    got = [(r.v, r.b) for r in df.select(value.alias("v"), bad.alias("b")).collect()]
    assert got == [(77, False), (None, True), (None, True), (None, False), (12, False)]
    d = spark.createDataFrame([("1.005",), ("-1.005",), ("123456789012.00",), ("1.0049999999999999",)], "t string")
    value, bad = to_decimal(F.col("t"))
    got = [(str(r.v) if r.v is not None else None, r.b) for r in d.select(value.alias("v"), bad.alias("b")).collect()]
    assert got == [("1.01", False), ("-1.01", False), (None, True), ("1.00", False)]
    dates = spark.createDataFrame([("2021-02-30",), ("2021",), ("2024-02-29",)], "t string")
    value, bad = to_date(F.col("t"))
    got = [(r.v, r.b) for r in dates.select(value.alias("v"), bad.alias("b")).collect()]
    assert got == [(None, True), (None, True), (datetime.date(2024, 2, 29), False)]


def test_defaults_fill_only_omitted_columns(spark):
    spec = TABLES["orders_products"]
    omitted = spark.createDataFrame([(1, 2, 3)], "id bigint, order_id bigint, product_id bigint")
    given_null = spark.createDataFrame([(1, 2, 3, None)], "id bigint, order_id bigint, product_id bigint, total bigint")
    now = F.lit(NOW).cast("timestamp_ntz")
    defaults = {"total": F.lit(1), "created_at": now, "updated_at": now}
    assert changes.fill_defaults(omitted, spec.schema, defaults).first().total == 1
    assert changes.fill_defaults(given_null, spec.schema, defaults).first().total is None
    assert changes.fill_defaults(omitted, spec.schema, defaults).columns == spec.column_names


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_missing_ids_go_above_explicit_ids_and_high_water(spark, parts):
    df = spark.createDataFrame([(None, "a"), (0, "b"), (20, "c")], "id bigint, email string").repartition(parts)
    got = sorted((r.id, r.email, r.assigned) for r in changes.assign_ids(df, "id", high_water=7).collect())
    assert got[-1] == (22, got[-1][1], True) and got[0] == (20, "c", False)
    assert sorted(r[0] for r in got) == [20, 21, 22]
    again = sorted((r.id, r.email) for r in changes.assign_ids(df.coalesce(1), "id", high_water=7).collect())
    assert again == sorted((r[0], r[1]) for r in got)


def test_many_missing_ids_are_distinct_without_reused_shuffles(spark):
    n = 2_000_000
    df = spark.range(0, n, 1, 8).select(F.lit(None).cast("bigint").alias("id"), F.sha1(F.col("id").cast("string")).alias("email"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = changes.assign_ids(df, "id").agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1, n, n)


def test_deleted_top_id_is_never_reused(spark, workdir):
    table = workdir + "/users"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, email string")
    assert store_with_high_water(first, table, "id") == 2
    # the row with the highest id is deleted: the stored rows no longer hold id 2
    later = changes.assign_ids(spark.createDataFrame([(None, "c")], "id bigint, email string"), "id",
                               high_water=read_high_water(spark, table))
    assert later.first().id == 3


def test_stamps_only_real_changes(spark):
    t = datetime.datetime(2023, 5, 5)
    df = spark.createDataFrame(
        [(1, 10, 10, t, None), (2, None, 5, t, None), (3, 4, 6, t, datetime.datetime(2024, 12, 31)),
         (4, None, None, None, None)],
        "id bigint, price bigint, _p bigint, updated_at timestamp_ntz, _s timestamp_ntz",
    )
    got = {r.id: (r.price, r.updated_at) for r in changes.stamp_changes(df, {"price": "_p"}, NOW, "_s").collect()}
    assert got[1] == (10, t)
    assert got[2] == (5, datetime.datetime(2025, 1, 1))
    assert got[3] == (6, datetime.datetime(2024, 12, 31))
    assert got[4] == (None, None)


def test_key_change_rejected_when_it_would_repeat_a_key(spark, workdir):
    users = spark.createDataFrame([(1,), (2,)], "id bigint")
    key_map = spark.createDataFrame([(1, 2)], "old bigint, new bigint")
    with pytest.raises(changes.KeyChangeRejected):
        changes.cascade_update({"users": users}, LINKS, "users", "id", key_map)


def test_key_change_reaches_children_and_leaves_orphans(spark):
    users = spark.createDataFrame([(1,), (3,)], "id bigint")
    purchases = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "id bigint, user_id bigint")
    key_map = spark.createDataFrame([(1, 101)], "old bigint, new bigint")
    out = changes.cascade_update({"users": users, "purchases": purchases}, LINKS, "users", "id", key_map)
    assert sorted(r.id for r in out["users"].collect()) == [3, 101]
    assert sorted((r.id, r.user_id) for r in out["purchases"].collect()) == [(10, 101), (11, 2), (12, 3)]


def test_delete_reaches_links_through_purchases(spark, workdir):
    # customer 1 is deleted; their purchase 100 is linked to customer 2, and that link goes too
    folder = write_shop(
        spark, workdir + "/in",
        users=[{"id": 1, "is_deleted": True}, {"id": 2, "is_deleted": False}],
        purchases=[{"id": 100, "user_id": 1, "pickup_point_id": 1, "product_id": 1},
                   {"id": 101, "user_id": 2, "pickup_point_id": 1, "product_id": 1}],
        users_purchases=[{"user_id": 2, "purchase_id": 100}, {"user_id": 2, "purchase_id": 101},
                         {"user_id": 5, "purchase_id": 999}],
    )
    out = workdir + "/out"
    report = {r.table_name: (r.rows_before, r.rows_after) for r in
              maintenance.cascade_delete_users(spark, folder, out=out).collect()}
    assert report["users"] == (2, 1)
    assert report["purchases"] == (2, 1)
    assert report["users_purchases"] == (3, 2)
    kept = sorted((r.user_id, r.purchase_id) for r in spark.read.parquet(out + "/users_purchases").collect())
    assert kept == [(2, 101), (5, 999)]


def test_as_written_order_link_removes_lines_by_customer_id(spark, workdir):
    orders = spark.createDataFrame([(1, 7, True), (2, 7, False), (3, 8, True)], "id bigint, user_id bigint, _d boolean")
    lines = spark.createDataFrame([(10, 7), (11, 8), (12, 1), (13, 3)], "id bigint, order_id bigint")
    outcome = changes.cascade_delete({"shop_orders": orders, "orders_products": lines}, AS_WRITTEN_ORDER_LINKS,
                                     "shop_orders", F.col("_d"))
    gone = sorted(r.id for r in outcome["orders_products"].filter(F.col(changes.GONE)).collect())
    # order 1 goes but customer 7 keeps order 2, so only customer 8's value is removed
    assert gone == [11]


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.booleans()), min_size=1, max_size=8),
    st.lists(st.tuples(st.integers(1, 30), st.integers(1, 7)), max_size=12),
    st.lists(st.tuples(st.integers(1, 7), st.integers(1, 30)), max_size=12),
)
def test_cascade_creates_no_orphans(spark, users, purchases, links):
    users_df = spark.createDataFrame(users, "id bigint, is_deleted boolean")
    purchases_df = spark.createDataFrame(purchases, "id bigint, user_id bigint")
    links_df = spark.createDataFrame(links, "user_id bigint, purchase_id bigint")
    tables = {"users": users_df, "purchases": purchases_df, "users_purchases": links_df}
    deleted = {u for u, d in users if d}
    doomed = F.col("id").isin(list(deleted)) if deleted else F.lit(False)
    outcome = changes.cascade_delete(tables, LINKS, "users", doomed)
    kept_users = {r.id for r in outcome["users"].filter(~F.col(changes.GONE)).collect()}
    kept_purchases = outcome["purchases"].filter(~F.col(changes.GONE)).collect()
    kept_links = outcome["users_purchases"].filter(~F.col(changes.GONE)).collect()
    all_users = {u for u, _ in users}
    all_purchase_ids = {p for p, _ in purchases}
    kept_purchase_ids = {r.id for r in kept_purchases}
    for r in kept_purchases:
        assert r.user_id in kept_users or r.user_id not in all_users
    for r in kept_links:
        assert r.user_id in kept_users or r.user_id not in all_users
        assert r.purchase_id in kept_purchase_ids or r.purchase_id not in all_purchase_ids
    # orphans that existed before stay
    orphan_links = [lk for lk in links if lk[0] not in all_users and lk[1] not in all_purchase_ids]
    assert len([r for r in kept_links if r.user_id not in all_users and r.purchase_id not in all_purchase_ids]) == len(orphan_links)


def test_upsert_quarantines_ambiguous_rows_and_stamps_changes(spark):
    cols = "id bigint, name string, price int, created_at timestamp_ntz, updated_at timestamp_ntz"
    t = datetime.datetime(2023, 1, 1)
    target = spark.createDataFrame([(1, "a", 1, t, t), (2, "b", 2, t, t), (2, "b2", 2, t, t)], cols)
    feed = spark.createDataFrame([(1, "a", 1, t, t), (2, "x", 3, t, t), (3, "c", 3, t, t), (3, "c", 4, t, t),
                                  (0, "z", 0, t, t), (4, "d", 4, t, t)], cols)
    merged, quarantined = changes.upsert(target, feed, "id", ["name", "price"], NOW)
    got = sorted((r.id, r.name, r.price, r.updated_at) for r in merged.collect())
    new = datetime.datetime(2025, 1, 1)
    assert got == [(1, "a", 1, t), (2, "x", 3, new), (2, "x", 3, new), (4, "d", 4, t)]
    assert sorted(r.id for r in quarantined.collect()) == [0, 3, 3]


def test_price_correction_writes_a_new_table(spark, workdir):
    folder = write_shop(spark, workdir + "/in", products=[{"id": 1, "price": "30000.01"}, {"id": 2, "price": None}])
    out = workdir + "/out"
    got = sorted((r.id, str(r.price), r.updated_at) for r in maintenance.apply_price_updates(spark, folder, out=out).collect())
    assert got == [(1, "30000.00", datetime.datetime(2025, 1, 1)), (2, "None", datetime.datetime(2024, 1, 1))]
    assert os.path.exists(out + "/products")


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.just(0), st.integers(1, 50)), min_size=1, max_size=25),
    st.integers(1, 6),
    st.integers(0, 60),
)
def test_ids_unique_and_consecutive_under_any_partitioning(spark, ids, parts, high_water):
    rows = [(v, f"row{i}") for i, v in enumerate(ids)]
    df = spark.createDataFrame(rows, "id bigint, email string").repartition(parts)
    out = changes.assign_ids(df, "id", high_water=high_water).collect()
    explicit = [v for v in ids if v not in (None, 0)]
    fresh = sorted(r.id for r in out if r.assigned)
    base = max(explicit + [high_water])
    assert fresh == list(range(base + 1, base + 1 + len(fresh)))
    assert len(fresh) == sum(1 for v in ids if v in (None, 0))
    assert sorted(r.id for r in out if not r.assigned) == sorted(explicit)
    assert len(out) == len(ids)


def _brute_force_cascade(tables, links, start, doomed_rows):
    """Row-by-row cascade: a child row goes when its reference equals a key that only removed rows held."""
    gone = {name: [False] * len(rows) for name, rows in tables.items()}
    gone[start] = [doomed_rows(r) for r in tables[start]]
    changed = True
    while changed:
        changed = False
        for lk in links:
            if lk.child_table not in tables or lk.parent_table not in tables:
                continue
            prow = tables[lk.parent_table]
            kept = {r[lk.parent_column] for r, g in zip(prow, gone[lk.parent_table]) if not g}
            removed = {r[lk.parent_column] for r, g in zip(prow, gone[lk.parent_table]) if g} - kept - {None}
            for i, r in enumerate(tables[lk.child_table]):
                if not gone[lk.child_table][i] and r[lk.child_column] in removed:
                    gone[lk.child_table][i] = True
                    changed = True
    return {name: (len(rows), len(rows) - sum(gone[name])) for name, rows in tables.items()}


def _rows(data_root, scale, name):
    import duckdb

    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(data_root, scale, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cascades_match_a_row_by_row_version(spark, data_root, workdir, scale):
    folder = os.path.join(data_root, scale)
    names = ["users", "bank_cards", "waiting_list", "shop_orders", "orders_products", "reviews", "purchases",
             "users_purchases"]
    tables = {n: _rows(data_root, scale, n) for n in names}
    deleted = {r["id"] for r in tables["users"] if r["is_deleted"] is True and r["id"] is not None}
    want = _brute_force_cascade(tables, LINKS, "users", lambda r: r["id"] in deleted)
    got = {r.table_name: (r.rows_before, r.rows_after) for r in
           maintenance.cascade_delete_users(spark, folder, out=workdir + "/u").collect()}
    assert got == want

    names = ["products", "waiting_list", "reviews", "purchases", "users_purchases", "storehouses_products",
             "orders_products"]
    tables = {n: _rows(data_root, scale, n) for n in names}
    sections = {r["id"] for r in _rows(data_root, scale, "catalogs")}
    want = _brute_force_cascade(tables, LINKS, "products", lambda r: r["catalog_id"] is None or r["catalog_id"] not in sections)
    got = {r.table_name: (r.rows_before, r.rows_after) for r in
           maintenance.cascade_delete_products(spark, folder, out=workdir + "/p").collect()}
    assert got == want

    tables = {n: _rows(data_root, scale, n) for n in ["pickup_points", "purchases", "users_purchases"]}
    want = _brute_force_cascade(tables, LINKS, "pickup_points", lambda r: r["phone"] is None)
    got = {r.table_name: (r.rows_before, r.rows_after) for r in
           maintenance.cascade_delete_pickup_points(spark, folder, out=workdir + "/pp").collect()}
    assert got == want

    tables = {n: _rows(data_root, scale, n) for n in ["shop_orders", "orders_products"]}
    want = _brute_force_cascade(tables, AS_WRITTEN_ORDER_LINKS, "shop_orders", lambda r: r["user_id"] in deleted)
    got = {r.table_name: (r.rows_before, r.rows_after) for r in
           maintenance.cascade_delete_as_written(spark, folder, out=workdir + "/w").collect()}
    assert got == want


def test_renumbering_matches_a_row_by_row_version(spark, data_root, workdir):
    folder = os.path.join(data_root, "odd")
    users = {r["id"] for r in _rows(data_root, "odd", "users") if r["id"] is not None}
    moved = {u: u + maintenance.KEY_OFFSET for u in users if 1 <= u <= 30}
    want = sorted((r["id"], moved.get(r["user_id"], r["user_id"]), r["pickup_point_id"], r["product_id"])
                  for r in _rows(data_root, "odd", "purchases"))
    got = sorted(tuple(r) for r in maintenance.cascade_update_user_keys(spark, folder, out=workdir + "/k").collect())
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.booleans()), min_size=1, max_size=12))
def test_an_update_that_changes_nothing_stamps_nothing(spark, rows):
    t = datetime.datetime(2023, 3, 3)
    data = [(i, v, v, None if stamped else t) for i, (v, stamped) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, price bigint, _p bigint, updated_at timestamp_ntz")
    got = {r.id: r.updated_at for r in changes.stamp_changes(df, {"price": "_p"}, NOW).collect()}
    assert got == {i: u for i, _, _, u in data}


def test_unconvertible_values_go_to_the_side_table_with_raw_text(spark, workdir):
    from shopkeep.plans.raw import coerce_long

    raw = spark.createDataFrame(
        [("1", "2", "3", "4"), ("5", "x", "1.5", None), (" 7 ", "8", "9", "10")],
        "id string, user_id string, pickup_point_id string, product_id string",
    )
    got = sorted((tuple(r) for r in coerce_long({"purchases": raw}, workdir + "/rejects").collect()), key=repr)
    assert ("purchases", 5, "user_id", None) in got and ("purchases", 7, "id", "7") in got
    assert len(got) == 12
    rejects = sorted(tuple(r) for r in spark.read.parquet(workdir + "/rejects").collect())
    assert rejects == [("purchases", 5, "pickup_point_id", "1.5"), ("purchases", 5, "user_id", "x")]
