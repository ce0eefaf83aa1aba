"""The shop's reports on small tables built here, including the odd rows each rule must survive."""

import datetime
import decimal

from shopkeep.plans import shop_reports, views
from shopkeep.plans.views import USERS_ABOVE_ID_VIEW, register_view
from shopkeep.session import ensure_database
from tests.shopdata import write_shop


def test_full_name_is_null_when_a_part_is_missing(spark, workdir):
    folder = write_shop(spark, workdir, users=[
        {"id": 31, "firstname": "Ann", "lastname": None},
        {"id": 32, "firstname": "Bo", "lastname": "Li"},
    ])
    got = {r.id: r.name for r in shop_reports.users_above_id(spark, folder).collect()}
    assert got == {31: None, 32: "Bo Li"}


def test_users_above_id_keeps_deleted_and_repeated_rows(spark, workdir):
    folder = write_shop(spark, workdir, users=[
        {"id": 30, "firstname": "A", "lastname": "B"},
        {"id": 31, "firstname": "C", "lastname": "D", "is_deleted": True},
        {"id": 31, "firstname": "C", "lastname": "D", "is_deleted": True},
        {"id": None, "firstname": "E", "lastname": "F"},
    ])
    got = sorted(r.id for r in shop_reports.users_above_id(spark, folder).collect())
    assert got == [31, 31]


def test_section_query_as_written_and_as_meant_differ(spark, workdir):
    # Product 14 sits in section 12 although its id equals section 14's id;
    # product 8 sits in section 14 and was bought twice by customer 13.
    folder = write_shop(
        spark, workdir,
        catalogs=[{"id": 14, "name": "Car goods"}, {"id": 12, "name": "Books"}],
        products=[{"id": 14, "catalog_id": 12, "price": 5}, {"id": 8, "catalog_id": 14, "price": 7}],
        purchases=[
            {"id": 1, "user_id": 13, "pickup_point_id": 1, "product_id": 14},
            {"id": 2, "user_id": 13, "pickup_point_id": 1, "product_id": 14},
            {"id": 3, "user_id": 13, "pickup_point_id": 2, "product_id": 8},
            {"id": 4, "user_id": 13, "pickup_point_id": 2, "product_id": 8},
            {"id": 5, "user_id": 7, "pickup_point_id": 2, "product_id": 8},
        ],
    )
    as_written = [tuple(r) for r in shop_reports.purchases_matching_section_id(spark, folder).collect()]
    assert as_written == [(14,)]
    as_meant = sorted(tuple(r) for r in shop_reports.purchases_in_section(spark, folder).collect())
    assert as_meant == [(3, 8), (4, 8)]
    everyone = sorted(r.purchase_id for r in shop_reports.section_purchases(spark, folder).collect())
    assert everyone == [3, 4, 5]


def test_semi_join_never_multiplies_and_null_matches_nothing(spark, workdir):
    folder = write_shop(
        spark, workdir,
        products=[{"id": 8, "catalog_id": 14}, {"id": 8, "catalog_id": 14}, {"id": None, "catalog_id": 14},
                  {"id": 8, "catalog_id": 3}],
        purchases=[{"id": 1, "user_id": 13, "pickup_point_id": 1, "product_id": 8},
                   {"id": 1, "user_id": 13, "pickup_point_id": 1, "product_id": 8}],
    )
    got = [tuple(r) for r in shop_reports.purchases_in_section(spark, folder).collect()]
    assert got == [(1, 8), (1, 8)]


def test_second_view_as_written_labels_every_product(spark, workdir):
    folder = write_shop(
        spark, workdir,
        catalogs=[{"id": 5, "name": "Kids"}, {"id": 6, "name": "Garden"}],
        products=[{"id": 1, "name": "pram", "catalog_id": 5, "price": 10},
                  {"id": 2, "name": "rake", "catalog_id": 6, "price": None}],
    )
    labelled = sorted(tuple(r) for r in shop_reports.products_labelled_with_section(spark, folder).collect())
    assert labelled == [("pram", decimal.Decimal("10.00"), "Kids"), ("rake", None, "Kids")]
    meant = [tuple(r) for r in shop_reports.products_in_section(spark, folder).collect()]
    assert meant == [("pram", decimal.Decimal("10.00"), "Kids")]


def test_views_of_a_missing_section_are_empty(spark, workdir):
    folder = write_shop(spark, workdir, catalogs=[{"id": 6, "name": "Garden"}],
                        products=[{"id": 1, "name": "pram", "catalog_id": 5}])
    assert shop_reports.products_labelled_with_section(spark, folder).count() == 0
    assert shop_reports.products_in_section(spark, folder).count() == 0


def test_names_and_issuers_one_row_per_class(spark, workdir):
    folder = write_shop(
        spark, workdir,
        users=[{"id": 1, "firstname": "Анна", "lastname": "Ли"}, {"id": 2, "firstname": "анна", "lastname": "ЛИ"},
               {"id": 3, "firstname": None, "lastname": None}, {"id": 4, "firstname": None, "lastname": None},
               {"id": 5, "firstname": "Jose", "lastname": "Ruiz"}, {"id": 6, "firstname": "José", "lastname": "Ruiz"},
               {"id": 7, "firstname": "Йена", "lastname": "X"}, {"id": 8, "firstname": "Иена", "lastname": "X"}],
        bank_cards=[{"user_id": 1, "emitter": "Bank A", "payment_system": "Visa"},
                    {"user_id": 2, "emitter": "bank a", "payment_system": "VISA"},
                    {"user_id": 5, "emitter": "Bank  A", "payment_system": "Visa"}],
    )
    rows = shop_reports.names_and_issuers(spark, folder).collect()
    # Anna Li, NULL pair, Jose Ruiz, two distinct Cyrillic names, Bank A/Visa, Bank  A/Visa
    assert len(rows) == 7
    called = views.report_table_function(spark, folder)
    assert called.count() == 7


def test_cardholders_one_row_per_id_sorted(spark, workdir):
    folder = write_shop(
        spark, workdir,
        users=[{"id": 3, "firstname": "C", "lastname": "c"}, {"id": 1, "firstname": "A", "lastname": "a"},
               {"id": 1, "firstname": "A2", "lastname": "a"}, {"id": 2, "firstname": "B", "lastname": "b"}],
        bank_cards=[{"user_id": 1, "bank_card_number": "0001"}, {"user_id": 1, "bank_card_number": "0002"},
                    {"user_id": 3, "bank_card_number": "0003", "expiration_date": datetime.date(2020, 1, 1)},
                    {"user_id": 9, "bank_card_number": "0009"}],
    )
    rows = shop_reports.cardholders(spark, folder).collect()
    assert [r.user_id for r in rows] == [1, 3]
    assert rows[0].name in ("A a", "A2 a") and rows[0].bank_card_number in ("0001", "0002")


def test_section_preferences_counts_sum_to_joined_rows(spark, workdir):
    folder = write_shop(
        spark, workdir,
        catalogs=[{"id": 1, "name": "One"}],
        products=[{"id": 10, "catalog_id": 1}, {"id": 11, "catalog_id": 99}, {"id": 12, "catalog_id": None}],
        purchases=[{"id": i, "user_id": 13, "pickup_point_id": 1, "product_id": p}
                   for i, p in enumerate([10, 10, 11, 12, 404], start=1)]
        + [{"id": 1, "user_id": 13, "pickup_point_id": 1, "product_id": 10}],
    )
    rows = shop_reports.section_preferences(spark, folder).collect()
    assert sum(r.purchases for r in rows) == 4
    assert rows[0].purchases == 2 and rows[0].section == "One"
    assert {r.section_id: r.section for r in rows} == {1: "One", 99: None, None: None}


def test_view_shows_rows_appended_after_it_was_defined(spark, workdir):
    ensure_database(spark, "shop_view_test")
    first = write_shop(spark, workdir + "/a", users=[{"id": 40, "firstname": "A", "lastname": "B"}])
    table = "shop_view_test.customers"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.read.parquet(first + "/users.parquet").write.option("path", workdir + "/stored").saveAsTable(table)
    register_view(spark, "above_30_test", USERS_ABOVE_ID_VIEW.format(table=table, min_id=30))
    assert spark.table("above_30_test").count() == 1
    more = spark.createDataFrame([(41, "C", "D")], "id bigint, firstname string, lastname string")
    spark.table(table).limit(0).unionByName(more, allowMissingColumns=True).write.mode("append").insertInto(table)
    assert sorted(r.id for r in spark.table("above_30_test").collect()) == [40, 41]


def test_labels_with_dots_and_spaces_read_back(spark, workdir):
    from shopkeep.functions.labels import label_column

    folder = write_shop(spark, workdir, catalogs=[{"id": 5, "name": "Kids"}],
                        products=[{"id": 1, "name": "pram", "catalog_id": 5, "price": 10}])
    df = shop_reports.products_in_section_labelled(spark, folder)
    assert df.columns == ["Товар", "Цена (руб.)", "Раздел"]
    assert df.select(label_column("Цена (руб.)")).first()[0] == decimal.Decimal("10.00")


def test_union_distinct_without_text_columns(spark):
    from shopkeep.operators.sets import union_distinct

    a = spark.createDataFrame([(1, None), (1, None), (2, 3)], "x bigint, y bigint")
    b = spark.createDataFrame([(2, 3), (None, None), (None, None)], "p bigint, q bigint")
    got = sorted(union_distinct(a, b).collect(), key=lambda r: (r.x is None, r.x or 0))
    assert [tuple(r) for r in got] == [(1, None), (2, 3), (None, None)]
