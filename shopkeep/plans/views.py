"""Named queries: views and a callable report, reachable from Spark SQL by name.

Views are defined from SQL text, so they are re-read on every use and show
rows appended to their tables after they were defined. The names-and-issuers
report is a SQL table function: calling it evaluates the tables at call time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopkeep.functions.text import SHOP_COLLATION

# Customers above an id with their full names; {table} and {min_id} are filled in.
USERS_ABOVE_ID_VIEW = (
    "SELECT id, concat(firstname, ' ', lastname) AS name FROM {table} WHERE id > {min_id}"
)

# Distinct name pairs and (issuer, payment system) pairs, equal when both parts
# match ignoring case and accents; {users} and {cards} are filled in.
NAMES_AND_ISSUERS_QUERY = f"""
SELECT p.firstname, p.lastname FROM (
  SELECT min(struct(firstname, lastname)) AS p
  FROM (SELECT firstname, lastname FROM {{users}}
        UNION ALL
        SELECT emitter, payment_system FROM {{cards}})
  GROUP BY collate(firstname, '{SHOP_COLLATION}'), collate(lastname, '{SHOP_COLLATION}')
)
"""


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Name ``query`` as a session view, replacing any earlier one."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def register_report(spark: SparkSession, name: str, returns: str, query: str) -> None:
    """Make ``query`` callable from SQL as ``SELECT * FROM name()``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE({returns}) RETURN {query}")


def register_table_files(spark: SparkSession, name: str, path: str) -> None:
    """Name the Parquet files at ``path`` as a view that lists them afresh on every use."""
    register_view(spark, name, f"SELECT * FROM parquet.`{path}`")


def report_table_function(spark: SparkSession, folder: str, name: str = "names_and_issuers") -> DataFrame:
    """Register the names-and-issuers report as a SQL function and return one call of it."""
    register_table_files(spark, "shop_users", f"{folder.rstrip('/')}/users.parquet")
    register_table_files(spark, "shop_bank_cards", f"{folder.rstrip('/')}/bank_cards.parquet")
    register_report(
        spark,
        name,
        "firstname STRING, lastname STRING",
        NAMES_AND_ISSUERS_QUERY.format(users="shop_users", cards="shop_bank_cards"),
    )
    return spark.sql(f"SELECT * FROM {name}()")
