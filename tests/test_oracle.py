"""Each report against an independent DuckDB formulation of what it returns."""

import os

import pytest

from shopkeep.plans import (
    customers,
    demand,
    fulfilment,
    integrity,
    maintenance,
    orders,
    prices,
    reviews,
    sections,
    shop_reports,
    stock,
    storage,
)
from shopkeep.streaming import jobs
from tests.helpers import assert_same, duck, duck_rows, rows_of

CASES = [
    (shop_reports.users_above_id, shop_reports.USERS_ABOVE_ID_SQL),
    (shop_reports.purchases_matching_section_id, shop_reports.PURCHASES_MATCHING_SECTION_ID_SQL),
    (shop_reports.purchases_in_section, shop_reports.PURCHASES_IN_SECTION_SQL),
    (shop_reports.section_purchases, shop_reports.SECTION_PURCHASES_SQL),
    (shop_reports.products_labelled_with_section, shop_reports.PRODUCTS_LABELLED_WITH_SECTION_SQL),
    (shop_reports.products_in_section, shop_reports.PRODUCTS_IN_SECTION_SQL),
    (shop_reports.section_preferences, shop_reports.SECTION_PREFERENCES_SQL),
    (sections.section_sales_summary, sections.SECTION_SALES_SUMMARY_SQL),
    (sections.favourite_section_per_user, sections.FAVOURITE_SECTION_PER_USER_SQL),
    (sections.top_products_per_section, sections.TOP_PRODUCTS_PER_SECTION_SQL),
    (sections.section_catalog_counts, sections.SECTION_CATALOG_COUNTS_SQL),
    (sections.section_price_profile, sections.SECTION_PRICE_PROFILE_SQL),
    (sections.orphan_section_products, sections.ORPHAN_SECTION_PRODUCTS_SQL),
    (sections.co_purchase_sections, sections.CO_PURCHASE_SECTIONS_SQL),
    (sections.order_units_per_section, sections.ORDER_UNITS_PER_SECTION_SQL),
    (customers.customer_purchase_profile, customers.CUSTOMER_PURCHASE_PROFILE_SQL),
    (customers.customers_without_purchases, customers.CUSTOMERS_WITHOUT_PURCHASES_SQL),
    (customers.customer_lifetime_summary, customers.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (customers.deleted_user_activity, customers.DELETED_USER_ACTIVITY_SQL),
    (customers.expired_cards_of_active_users, customers.EXPIRED_CARDS_OF_ACTIVE_USERS_SQL),
    (customers.repeat_purchases, customers.REPEAT_PURCHASES_SQL),
    (customers.pickup_point_load, customers.PICKUP_POINT_LOAD_SQL),
    (customers.purchase_links_mismatch, customers.PURCHASE_LINKS_MISMATCH_SQL),
    (customers.duplicate_customer_accounts, customers.DUPLICATE_CUSTOMER_ACCOUNTS_ASCII_SQL),
    (orders.order_totals, orders.ORDER_TOTALS_SQL),
    (orders.order_value_per_user, orders.ORDER_VALUE_PER_USER_SQL),
    (orders.orders_per_month, orders.ORDERS_PER_MONTH_SQL),
    (orders.section_orders_per_month, orders.SECTION_ORDERS_PER_MONTH_SQL),
    (prices.section_price_history, prices.SECTION_PRICE_HISTORY_SQL),
    (prices.section_revenue_by_month, prices.SECTION_REVENUE_BY_MONTH_SQL),
    (prices.price_change_effect, prices.PRICE_CHANGE_EFFECT_SQL),
    (prices.sales_mart, prices.SALES_MART_SQL),
    (fulfilment.allocate_stock, fulfilment.ALLOCATE_STOCK_SQL),
    (fulfilment.monthly_order_intake, fulfilment.MONTHLY_ORDER_INTAKE_SQL),
    (demand.stock_turnover, demand.STOCK_TURNOVER_SQL),
    (demand.customer_retention, demand.CUSTOMER_RETENTION_SQL),
    (demand.products_ordered_together, demand.PRODUCTS_ORDERED_TOGETHER_SQL),
    (stock.stock_by_product, stock.STOCK_BY_PRODUCT_SQL),
    (stock.stock_per_storehouse, stock.STOCK_PER_STOREHOUSE_SQL),
    (stock.restock_notifications, stock.RESTOCK_NOTIFICATIONS_SQL),
    (stock.waiting_demand_out_of_stock, stock.WAITING_DEMAND_OUT_OF_STOCK_SQL),
    (stock.waitlist_conversion, stock.WAITLIST_CONVERSION_SQL),
    (reviews.product_review_summary, reviews.PRODUCT_REVIEW_SUMMARY_SQL),
    (reviews.reviews_by_buyers, reviews.REVIEWS_BY_BUYERS_SQL),
    (integrity.check_price_cap, integrity.CHECK_PRICE_CAP_SQL),
    (integrity.check_section_price_cap, integrity.CHECK_SECTION_PRICE_CAP_SQL),
    (integrity.check_audit_time_order, integrity.CHECK_AUDIT_TIME_ORDER_SQL),
    (integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (integrity.check_as_written_order_refs, integrity.CHECK_AS_WRITTEN_ORDER_REFS_SQL),
    (integrity.check_required_columns, integrity.CHECK_REQUIRED_COLUMNS_SQL),
    (integrity.check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL),
    (maintenance.apply_price_updates, maintenance.APPLY_PRICE_UPDATES_SQL),
    (jobs.stream_purchase_ingest, jobs.STREAM_PURCHASE_INGEST_SQL),
    (jobs.stream_price_cap_guard, jobs.STREAM_PRICE_CAP_GUARD_SQL),
    (jobs.stream_section_preferences, shop_reports.SECTION_PREFERENCES_SQL),
    (storage.incremental_purchase_append, storage.DISTINCT_PURCHASES_SQL),
    (storage.restart_interrupted_load, storage.STORED_PURCHASES_SQL),
    (storage.write_clustered_purchases, storage.STORED_PURCHASES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_oracle(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    got = rows_of(query(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert_same(got, want, query.__name__)


def test_oracles_return_rows_somewhere(data_root):
    """Two empty results prove nothing: every oracle returns rows at one scale at least."""
    cons = {s: duck(os.path.join(data_root, s)) for s in ("sf0.01", "odd", "sf0.1")}
    for query, sql in CASES:
        assert any(duck_rows(con, sql) for con in cons.values()), query.__name__
