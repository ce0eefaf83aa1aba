"""Declared layout of the shop's tables: types, comments, keys, limits and links.

Everything here is plain data. Readers use it to refuse files with another
layout, checks use it to find rows that break a rule, and the cascade jobs
use the relationship lists to carry deletes and key changes to child tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Largest value of the shop's 32-bit unsigned counters (units, stock, link values).
U32_MAX = 4_294_967_295
# Largest UTF-8 size of a TEXT column (product descriptions, review bodies).
TEXT_MAX_BYTES = 65_535
# The price guard: no product may cost more than this.
PRICE_CAP = "30000.00"

_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "decimal(11,2)": T.DecimalType(11, 2),
}


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    comment: str
    max_chars: int | None = None
    max_bytes: int | None = None
    min_value: int | None = None
    max_value: int | None = None
    required: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.dtype]


@dataclass(frozen=True)
class Table:
    name: str
    comment: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def schema(self) -> T.StructType:
        """Spark schema; every field stays nullable, required columns are checked separately."""
        return T.StructType(
            [
                T.StructField(c.name, c.spark_type, True, {"comment": c.comment})
                for c in self.columns
            ]
        )

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]


def _id(name: str, comment: str, required: bool = True) -> Column:
    return Column(name, "bigint", comment, min_value=0, required=required)


def _audit() -> tuple[Column, Column]:
    return (
        Column("created_at", "timestamp_ntz", "When the row was created"),
        Column("updated_at", "timestamp_ntz", "When the row last changed"),
    )


USERS = Table(
    "users",
    "Customer accounts",
    (
        _id("id", "Customer id"),
        Column("firstname", "string", "First name", max_chars=100),
        Column("lastname", "string", "Last name", max_chars=100),
        Column("email", "string", "Email address, meant unique", max_chars=100),
        Column("password_hash", "string", "Password hash", max_chars=100),
        Column("phone", "bigint", "Phone number, meant unique"),
        Column("home_address", "string", "Home address", max_chars=200),
        Column("gender", "string", "Gender", max_chars=6),
        Column("birthday_at", "date", "Date of birth"),
        *_audit(),
        Column("is_deleted", "boolean", "Soft-delete flag"),
    ),
    key=("id",),
    unique=("email", "phone"),
)

BANK_CARDS = Table(
    "bank_cards",
    "Customers' payment cards",
    (
        _id("user_id", "Owning customer"),
        Column("bank_card_number", "string", "Card number, meant unique", max_chars=16),
        Column("emitter", "string", "Issuing bank", max_chars=50),
        Column("payment_system", "string", "Payment network", max_chars=50),
        Column("beginning_date", "date", "First day of validity"),
        Column("expiration_date", "date", "Expiry date"),
    ),
    key=("user_id",),
    unique=("bank_card_number",),
)

CATALOGS = Table(
    "catalogs",
    "Shop sections",
    (
        _id("id", "Section id"),
        Column("name", "string", "Section name; first 40 characters meant unique", max_chars=255),
    ),
    key=("id",),
)

PRODUCTS = Table(
    "products",
    "Products on sale",
    (
        _id("id", "Product id"),
        Column("name", "string", "Product name", max_chars=255),
        Column("description", "string", "Product description", max_bytes=TEXT_MAX_BYTES),
        Column("price", "decimal(11,2)", "Price"),
        _id("catalog_id", "Section the product is filed under"),
        *_audit(),
    ),
    key=("id",),
)

WAITING_LIST = Table(
    "waiting_list",
    "Products customers wait for",
    (_id("user_id", "Waiting customer"), _id("product_id", "Awaited product")),
    key=("user_id", "product_id"),
)

SHOP_ORDERS = Table(
    "shop_orders",
    "Order headers",
    (_id("id", "Order id"), _id("user_id", "Ordering customer"), *_audit()),
    key=("id",),
)

ORDERS_PRODUCTS = Table(
    "orders_products",
    "Order lines",
    (
        _id("id", "Order line id"),
        _id("order_id", "Order of the line"),
        _id("product_id", "Ordered product"),
        Column("total", "bigint", "Units ordered", min_value=0, max_value=U32_MAX),
        *_audit(),
    ),
    key=("id",),
)

PURCHASES = Table(
    "purchases",
    "Products bought by customers at pickup points",
    (
        _id("id", "Purchase id"),
        _id("user_id", "Buying customer"),
        _id("pickup_point_id", "Pickup point"),
        _id("product_id", "Bought product"),
    ),
    key=("id",),
)

USERS_PURCHASES = Table(
    "users_purchases",
    "Links between customers and purchases",
    (
        _id("user_id", "Linked customer"),
        _id("purchase_id", "Linked purchase"),
        Column("value", "bigint", "Opaque count", min_value=0, max_value=U32_MAX),
        *_audit(),
    ),
    key=("user_id", "purchase_id"),
)

PICKUP_POINTS = Table(
    "pickup_points",
    "Collection points",
    (
        _id("id", "Pickup point id"),
        Column("phone", "bigint", "Contact phone", min_value=0, required=True),
        Column("address", "string", "Address", max_chars=200),
        *_audit(),
    ),
    key=("id",),
)

STOREHOUSES_PRODUCTS = Table(
    "storehouses_products",
    "Stock of products in warehouses",
    (
        _id("storehouse_id", "Warehouse"),
        _id("product_id", "Stocked product"),
        Column("value", "bigint", "Units in stock", min_value=0, max_value=U32_MAX),
        *_audit(),
    ),
    key=("storehouse_id", "product_id"),
)

REVIEWS = Table(
    "reviews",
    "Customers' product reviews",
    (
        _id("id", "Review id"),
        _id("reviewing_user_id", "Reviewing customer"),
        _id("for_product_id", "Reviewed product"),
        Column("body", "string", "Review text", max_bytes=TEXT_MAX_BYTES),
        Column("created_at", "timestamp_ntz", "When the review was written"),
    ),
    key=("id",),
)

TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        USERS,
        BANK_CARDS,
        CATALOGS,
        PRODUCTS,
        WAITING_LIST,
        SHOP_ORDERS,
        ORDERS_PRODUCTS,
        PURCHASES,
        USERS_PURCHASES,
        PICKUP_POINTS,
        STOREHOUSES_PRODUCTS,
        REVIEWS,
    )
}

# Tables that only reports read; the shop's rules and batch loads don't cover them.
REPORT_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "storehouses",
            "Warehouses",
            (_id("id", "Warehouse id"), Column("name", "string", "Warehouse name", max_chars=255), *_audit()),
            key=("id",),
        ),
        Table(
            "orders_storehouses",
            "The warehouse that serves an order",
            (_id("order_id", "Order"), _id("storehouse_id", "Serving warehouse")),
            key=("order_id",),
        ),
        Table(
            "price_changes",
            "Log of product prices",
            (
                _id("id", "Log entry id"),
                _id("product_id", "Priced product"),
                Column("price", "decimal(11,2)", "Price from then on"),
                Column("changed_at", "timestamp_ntz", "When the price took effect"),
            ),
            key=("id",),
        ),
    )
}


@dataclass(frozen=True)
class Link:
    """A child column that refers to a parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str = "id"

    @property
    def label(self) -> str:
        return f"{self.child_table}.{self.child_column}"


# The shop's relationships, every one cascading on delete and on key change.
LINKS: tuple[Link, ...] = (
    Link("bank_cards", "user_id", "users"),
    Link("waiting_list", "user_id", "users"),
    Link("shop_orders", "user_id", "users"),
    Link("reviews", "reviewing_user_id", "users"),
    Link("purchases", "user_id", "users"),
    Link("users_purchases", "user_id", "users"),
    Link("waiting_list", "product_id", "products"),
    Link("reviews", "for_product_id", "products"),
    Link("purchases", "product_id", "products"),
    Link("storehouses_products", "product_id", "products"),
    Link("orders_products", "product_id", "products"),
    Link("purchases", "pickup_point_id", "pickup_points"),
    Link("users_purchases", "purchase_id", "purchases"),
    Link("orders_products", "order_id", "shop_orders"),
)

# The two order-line links exactly as the schema declares them: an order line's
# order_id points at the customer column of orders, and its product_id at the
# section column of products. Neither parent column is unique.
AS_WRITTEN_ORDER_LINKS: tuple[Link, ...] = (
    Link("orders_products", "order_id", "shop_orders", "user_id"),
    Link("orders_products", "product_id", "products", "catalog_id"),
)
