"""The consistent snapshot, merged accounts and the demand forecast, against plain versions over small made-up shops."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from shopkeep.plans import snapshot
from shopkeep.plans.forecast import forecast_errors, forecast_units, product_demand_forecast
from shopkeep.plans.merging import accounts_to_merge, merge_customer_accounts
from shopkeep.plans.snapshot import STOCK_LINK, consistent_shop_snapshot, split_consistent
from shopkeep.schema import LINKS, REPORT_TABLES, TABLES
from shopkeep.session import stored
from tests.shopdata import write_shop


def write_storehouses(spark, folder, rows):
    spec = REPORT_TABLES["storehouses"]
    spark.createDataFrame([(i, n, None, None) for i, n in rows], spec.schema).write.parquet(f"{folder}/storehouses.parquet")


def test_snapshot_spreads_faults_along_references(spark, workdir):
    shop = write_shop(
        spark, f"{workdir}/shop",
        users=[{"id": 1, "email": "a@x"}, {"id": 1, "email": "a@x"}, {"id": 2, "email": "É@x"}, {"id": 3, "email": "e@X"},
               {"id": None, "email": "n@x"}, {"id": 0, "email": "z@x", "gender": "unknown"}, {"id": 5, "phone": 7}, {"id": 6, "phone": 7}],
        catalogs=[{"id": 1, "name": "b" * 40 + "x"}, {"id": 2, "name": "B" * 40 + "y"}, {"id": 3, "name": "b"}],
        products=[{"id": 1, "catalog_id": 9}, {"id": 2, "catalog_id": None}, {"id": 3, "catalog_id": 1, "price": 99999}],
        pickup_points=[{"id": 1, "phone": 5}, {"id": 2}],
        purchases=[{"id": i, "user_id": u, "pickup_point_id": p, "product_id": g}
                   for i, u, p, g in [(1, 1, 1, 1), (2, 2, 1, 1), (3, 1, 2, 1), (4, 1, 1, 2), (5, 1, 1, 3), (5, 1, 1, 1), (6, 0, 1, 1), (7, 40, 1, 1)]],
        users_purchases=[{"user_id": 1, "purchase_id": i, "value": v} for i, v in [(1, 1), (2, 1), (5, 1), (1, 1)]],
        storehouses_products=[{"storehouse_id": s, "product_id": 1, "value": 1} for s in (1, 13)],
    )
    write_storehouses(spark, shop, [(1, "n"), (2, "x" * 256)])
    got = {r.table_name: tuple(r)[1:] for r in consistent_shop_snapshot(spark, shop, f"{workdir}/out").collect()}
    assert len(got) == 13
    assert got["users"] == (8, 1, 5, 0, 2)
    assert got["catalogs"] == (3, 0, 2, 0, 1)
    assert got["products"] == (3, 0, 1, 0, 2)
    assert got["pickup_points"] == (2, 0, 1, 0, 1)
    assert got["purchases"] == (8, 0, 2, 5, 1)
    assert got["users_purchases"] == (4, 1, 0, 2, 1)
    assert got["storehouses_products"] == (2, 0, 0, 1, 1)
    assert got["reviews"] == (0,) * 5
    ids = {r.email: r.id for r in spark.read.parquet(f"{workdir}/out/kept/users").collect()}
    assert ids["a@x"] == 1 and ids["n@x"] > 40
    aside = {(r.id, *r.reasons, r.rows) for r in spark.read.parquet(f"{workdir}/out/quarantine/users").collect() if r.id < 40}
    assert aside == {(1, "copy", 1), (2, "unique email", 1), (3, "unique email", 1), (5, "unique phone", 1), (6, "unique phone", 1)}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_snapshot_of_its_own_result_keeps_all(spark, data_root, workdir, size):
    first = consistent_shop_snapshot(spark, os.path.join(data_root, size), f"{workdir}/first").collect()
    assert all(r.rows_in == r.copies + r.at_fault + r.stranded + r.kept for r in first) and sum(r.kept for r in first) > 500
    tables = {name: spark.read.parquet(f"{workdir}/first/kept/{name}") for name in [*TABLES, "storehouses"]}
    again = {r.table_name: r for r in split_consistent(tables, [*LINKS, STOCK_LINK], f"{workdir}/second").collect()}
    assert {r.table_name: r.kept for r in first} == {n: r.rows_in for n, r in again.items()} == {n: r.kept for n, r in again.items()}


def test_snapshot_compares_whole_rows_only_where_keys_repeat(spark, workdir, monkeypatch):
    sizes = []

    def counted(df, name):
        sizes.append(stored(df, name).count())
        return stored(df, name)

    monkeypatch.setattr(snapshot, "stored", counted)
    rows = [(i, 5, "here", None, None) for i in [*range(1, 301), 1, 2]] + [(2, 6, "there", None, None)]
    points = spark.createDataFrame(rows, TABLES["pickup_points"].schema)
    got = split_consistent({"pickup_points": points}, [], f"{workdir}/out").first()
    assert tuple(got) == ("pickup_points", 303, 2, 2, 0, 299)
    assert max(sizes) <= 3


def test_accounts_are_merged_through_shared_contacts(spark, workdir):
    shop = write_shop(
        spark, f"{workdir}/shop",
        users=[{"id": 9, "email": "A@x"}, {"id": 4, "email": "á@X", "phone": 1}, {"id": 7, "phone": 1}, {"id": 3, "email": "a@x "},
               {"id": 3, "phone": 2}, {"id": 12, "phone": 2}, {"id": None, "phone": 1}, {"id": 0, "phone": 2}, {"id": 1}],
        purchases=[{"id": i, "user_id": 9, "pickup_point_id": 1, "product_id": 1} for i in (1, 1, 2)],
        reviews=[{"id": 1, "reviewing_user_id": 7, "for_product_id": 1}, {"id": 2, "reviewing_user_id": 4, "for_product_id": 1}],
        waiting_list=[{"user_id": 9, "product_id": 1}],
    )
    got = {tuple(r) for r in merge_customer_accounts(spark, shop, f"{workdir}/out").collect()}
    assert got == {(9, 4, 4), (7, 4, 1), (12, 3, 0)}
    assert sorted(r.id or 0 for r in spark.read.parquet(f"{workdir}/out/users").collect()) == [0, 0, 1, 3, 3, 4]
    assert {r.user_id for r in spark.read.parquet(f"{workdir}/out/purchases").collect()} == {4}
    assert {r.reviewing_user_id for r in spark.read.parquet(f"{workdir}/out/reviews").collect()} == {4}


def test_a_phone_shared_by_many_accounts_makes_no_pairs(spark):
    users = spark.range(1, 100_001).select("id", F.lit(None).cast("string").alias("email"), F.lit(5).cast("bigint").alias("phone"))
    merged = accounts_to_merge(users)
    assert merged.agg(F.count("*"), F.min("new"), F.max("new")).first()[:] == (99_999, 1, 1)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_month_before(spark, data_root, workdir, size):
    got = product_demand_forecast(spark, os.path.join(data_root, size), out=f"{workdir}/out")
    errors = spark.read.parquet(f"{workdir}/out/errors").first()
    assert got.filter("units is null or units < 0").isEmpty() and got.count() == got.select("product_id").distinct().count()
    assert 0 < errors.forecast_error < errors.repeating_error


def test_forecast_ignores_later_lines_and_invalid_units(spark):
    day = datetime.datetime
    kept = [(1, 5, day(2024, 11, 3)), (1, 4, day(2024, 10, 3)), (2, 3, day(2020, 1, 1)), (3, 0, day(2024, 11, 30, 23, 59, 59))]
    others = [(1, 900, day(2024, 12, 1)), (4, None, day(2024, 11, 1)), (5, -1, day(2024, 11, 1)), (1, 2**32, day(2024, 11, 2))]
    kind = "product_id bigint, total bigint, created_at timestamp_ntz"
    month = "2024-12-01"
    got = {tuple(r) for r in forecast_units(spark.createDataFrame(kept + others, kind), month).collect()}
    assert got == {tuple(r) for r in forecast_units(spark.createDataFrame(kept, kind), month).collect()}
    assert {i for i, _ in got} == {1, 2, 3} and dict(got)[2] == 0
    none = spark.createDataFrame([], kind)
    assert forecast_units(none, month).count() == 0
    assert forecast_errors(forecast_units(none, month), none, month).first()[:] == (0, 0)
