"""Physical plans stay JVM-side, avoid nested loops and push filters to the scan."""

import contextlib
import io
import os

import pytest

from shopkeep.plans import customers, demand, integrity, orders, prices, reviews, sections, shop_reports, stock
from tests.shopdata import write_shop

REPORTS = [
    shop_reports.cardholders, shop_reports.purchases_matching_section_id, shop_reports.purchases_in_section,
    shop_reports.section_purchases, shop_reports.users_above_id, shop_reports.products_labelled_with_section,
    shop_reports.products_in_section, shop_reports.names_and_issuers, shop_reports.section_preferences,
    sections.section_sales_summary, sections.favourite_section_per_user, sections.top_products_per_section,
    sections.section_catalog_counts, sections.section_price_profile, sections.orphan_section_products,
    sections.co_purchase_sections, sections.order_units_per_section, customers.customer_purchase_profile,
    customers.customers_without_purchases, customers.customer_lifetime_summary, customers.deleted_user_activity,
    customers.duplicate_customer_accounts, customers.expired_cards_of_active_users, customers.repeat_purchases,
    customers.pickup_point_load, customers.purchase_links_mismatch, orders.order_totals,
    orders.order_value_per_user, orders.orders_per_month, stock.stock_by_product, stock.stock_per_storehouse,
    stock.restock_notifications, stock.waiting_demand_out_of_stock, reviews.product_review_summary,
    reviews.reviews_by_buyers, integrity.check_foreign_keys, integrity.check_primary_keys,
    integrity.check_unique_contacts, integrity.check_required_columns, integrity.check_column_domains,
    prices.section_price_history, prices.section_revenue_by_month, demand.stock_turnover,
    demand.customer_retention, demand.products_ordered_together,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_no_python_udf_or_nested_loop(spark, data_root, query):
    plan = plan_of(query(spark, os.path.join(data_root, "sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_customer_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(shop_reports.purchases_in_section(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,13)" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(shop_reports.users_above_id(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<id:bigint,firstname:string,lastname:string>" in plan


def test_top_k_is_cut_before_the_shuffle(spark, data_root):
    plan = plan_of(sections.top_products_per_section(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _bracket_groups(text: str) -> int:
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def window_arguments(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 2] for i, line in enumerate(lines)
            if line.rstrip().endswith(") Window") and i + 2 < len(lines) and lines[i + 2].startswith("Arguments:")]


def test_window_detector_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert [_bracket_groups(a) for a in window_arguments(plan_of(bad))] == [2]
    assert [_bracket_groups(a) for a in window_arguments(plan_of(good))] == [3]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_no_window_over_a_whole_table(spark, data_root, query):
    plan = plan_of(query(spark, os.path.join(data_root, "sf0.001")))
    for arguments in window_arguments(plan):
        assert _bracket_groups(arguments) == 3, arguments


SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def early_splits(spark):
    before = {key: spark.conf.get(key, None) for key in SPLIT_EARLY}
    for key, value in SPLIT_EARLY.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_lines_of_a_best_seller_are_split(spark, workdir, early_splits):
    lines = [{"id": i, "order_id": i, "product_id": 7 if i % 3 else i % 40, "total": i * 7919 % 1000} for i in range(1, 9001)]
    folder = write_shop(
        spark,
        workdir,
        products=[{"id": i, "price": i} for i in range(1, 41)],
        orders_products=lines,
        shop_orders=[{"id": i, "user_id": i % 50} for i in range(1, 9001)],
    )
    report = orders.order_value_per_user(spark, folder)
    report.collect()
    assert "SortMergeJoin(skew=true)" in report._jdf.queryExecution().executedPlan().toString()
