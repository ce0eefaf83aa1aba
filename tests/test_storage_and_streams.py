"""Stored tables: restartable and idempotent loads, clustered layout, publishing, and streams."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from shopkeep.plans import shop_reports, storage
from shopkeep.schema import TABLES
from shopkeep.sources import batches
from shopkeep.sources.tables import SchemaMismatch, read_shop_tables, read_table
from shopkeep.streaming import jobs
from tests.helpers import rows_of


def _split(spark, df, folder, name, parts):
    """Store ``df`` as ``parts`` files in stored order, so a stream reads it in several batches."""
    os.makedirs(folder, exist_ok=True)
    n = df.count()
    size = -(-n // parts)
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = indexed.orderBy("_i").collect()
    for p in range(parts):
        chunk = ordered[p * size:(p + 1) * size]
        if not chunk:
            continue
        part = spark.createDataFrame([tuple(r)[:-1] for r in chunk], df.schema)
        tmp = f"{folder}/_tmp{p}"
        part.coalesce(1).write.parquet(tmp)
        src = glob.glob(f"{tmp}/part-*.parquet")[0]
        os.replace(src, f"{folder}/{name}-{p:03d}.parquet")
    return folder


def test_restart_after_stop_equals_one_run(spark, sf001, workdir):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    target = workdir + "/load"
    batches.restartable_load(purchases, target, "id", 6, stop_after=2)
    assert batches.completed_batches(spark, target) == {0, 1}
    # a stop during a write leaves a half-written attempt without a ledger entry
    purchases.limit(5).write.parquet(f"{target}/batch=2/attempt=stopped")
    assert batches.read_completed(spark, target, purchases).count() < purchases.count()
    done = batches.restartable_load(purchases, target, "id", 6)
    assert rows_of(done) == rows_of(purchases)


def test_a_resumed_load_keeps_its_ranges_while_the_source_grows(spark, sf001, workdir):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    target = workdir + "/load"
    early = purchases.filter("id between 200 and 700 and id % 7 <> 0")
    batches.restartable_load(early, target, "id", 8, stop_after=2)
    batches.restartable_load(early, target, "id", 4)
    unkeyed = purchases.limit(3).withColumn("id", F.lit(None).cast("bigint"))
    grown = purchases.unionByName(unkeyed)
    assert rows_of(batches.restartable_load(grown, target, "id", 4)) == rows_of(grown)


def test_second_append_adds_nothing(spark, sf001, workdir):
    out = workdir + "/inc"
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    first = batches.append_new_ids(purchases, out)
    assert first == purchases.select("id").distinct().count()
    assert batches.append_new_ids(purchases, out) == 0


def test_clustered_files_cover_disjoint_customer_ranges(spark, sf001, workdir):
    out = workdir + "/clustered"
    got = storage.write_clustered_purchases(spark, sf001, out=out)
    assert rows_of(got) == rows_of(spark.read.parquet(f"{sf001}/purchases.parquet"))
    ranges = []
    for f in sorted(glob.glob(f"{out}/part-*.parquet")):
        ids = [r.user_id for r in spark.read.parquet(f).collect()]
        assert ids == sorted(ids)
        if ids:
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi <= b_lo
    want = spark.read.parquet(f"{sf001}/purchases.parquet").filter("user_id <= 30")
    assert rows_of(spark.read.parquet(out).filter("user_id <= 30")) == rows_of(want)


def test_publish_twice_replaces_tables(spark, sf001, workdir):
    first = {r.table_name: r.row_count for r in storage.publish_shop_tables(spark, sf001, "shop_pub", workdir + "/p").collect()}
    second = {r.table_name: r.row_count for r in storage.publish_shop_tables(spark, sf001, "shop_pub", workdir + "/p").collect()}
    assert first == second
    assert first["purchases"] == spark.read.parquet(f"{sf001}/purchases.parquet").count()
    described = spark.sql("DESCRIBE TABLE EXTENDED shop_pub.products").collect()
    assert any(r.col_name == "price" and r.comment for r in described)
    assert any(r.col_name == "Comment" and r.data_type == "Products on sale" for r in described)


def test_reader_refuses_other_layouts(spark, workdir):
    spark.createDataFrame([(1, "x")], "id bigint, name string").write.parquet(workdir + "/catalogs.parquet")
    read_table(spark, workdir, "catalogs")
    spark.createDataFrame([(1, 2)], "id bigint, name bigint").write.parquet(workdir + "/other/catalogs.parquet")
    with pytest.raises(SchemaMismatch, match="catalogs: column name has type bigint"):
        read_table(spark, workdir + "/other", "catalogs")
    spark.createDataFrame([(1, "x", 3)], "id bigint, name string, extra bigint").write.parquet(
        workdir + "/extra/catalogs.parquet")
    with pytest.raises(SchemaMismatch, match="catalogs: column extra is not declared"):
        read_table(spark, workdir + "/extra", "catalogs")


def test_reader_checks_every_file_of_a_table(spark, workdir):
    for name, schema in (("catalogs", "id bigint, other string"), ("users", "id string")):
        table = f"{workdir}/{name}.parquet"
        spark.createDataFrame([], TABLES[name].schema).write.parquet(table)
        spark.createDataFrame([], schema).write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="catalogs: column name is missing"):
        read_table(spark, workdir, "catalogs")
    with pytest.raises(SchemaMismatch, match="users: column firstname is missing"):
        read_table(spark, workdir, "users")


def test_reader_notices_a_file_that_only_lacks_a_column(spark, workdir):
    table = f"{workdir}/catalogs.parquet"
    for i in range(3):
        spark.createDataFrame([(i, "x")], "id bigint, name string").write.mode("append").parquet(table)
    assert read_table(spark, workdir, "catalogs").count() == 3
    spark.createDataFrame([(3,)], "id bigint").write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="catalogs: column name is missing"):
        read_table(spark, workdir, "catalogs")
    typed = f"{workdir}/typed/catalogs.parquet"
    spark.createDataFrame([(1, "x")], "id bigint, name string").write.parquet(typed)
    spark.createDataFrame([(1, "x")], "id int, name string").write.mode("append").parquet(typed)
    with pytest.raises(SchemaMismatch, match="catalogs: column id has type int, declared bigint"):
        read_table(spark, workdir + "/typed", "catalogs")


def test_read_report_counts_rows_and_nulls(spark, sf001):
    rows = {r.table_name: (r.rows, r.null_cells) for r in read_shop_tables(spark, sf001).collect()}
    assert set(rows) == set(TABLES)
    users = spark.read.parquet(f"{sf001}/users.parquet")
    nulls = sum(users.filter(F.col(c).isNull()).count() for c in users.columns)
    assert rows["users"] == (users.count(), nulls)


def test_streams_in_many_batches_match_the_batch_reports(spark, sf001, workdir):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    src = _split(spark, purchases, workdir + "/src", "purchases", 4)
    stream = jobs.table_stream(spark, src, "purchases", glob="purchases-*.parquet", files_per_batch=1)
    prefs = jobs.section_preferences_stream(
        stream, spark.read.parquet(f"{sf001}/products.parquet"), spark.read.parquet(f"{sf001}/catalogs.parquet"),
        workdir + "/prefs",
    )
    assert rows_of(prefs) == rows_of(shop_reports.section_preferences(spark, sf001))
    assert len(glob.glob(workdir + "/prefs/changes/batch_id=*")) == 4


def test_stream_ingest_survives_a_restart(spark, sf001, workdir):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    src = _split(spark, purchases, workdir + "/src", "purchases", 3)
    out = workdir + "/ingest"
    first = jobs.table_stream(spark, src, "purchases", glob="purchases-000.parquet")
    jobs.purchase_ingest(first, out)
    whole = jobs.table_stream(spark, src, "purchases", glob="purchases-*.parquet", files_per_batch=1)
    got = jobs.purchase_ingest(whole, out)
    assert rows_of(got) == rows_of(purchases.distinct())


def _orders_brute_force(rows, late_days=60):
    latest = None
    counted = {}
    for r in rows:
        if latest is None or r.created_at >= latest - datetime.timedelta(days=late_days):
            counted.setdefault(r.created_at.date(), {}).setdefault(r.id, r.user_id)
        latest = r.created_at if latest is None else max(latest, r.created_at)
    return sorted((d, len(ids), len(set(ids.values()))) for d, ids in counted.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_orders_judged_row_by_row_in_stored_order(spark, data_root, workdir, scale):
    orders = spark.read.parquet(os.path.join(data_root, scale, "shop_orders.parquet"))
    src = _split(spark, orders, workdir + "/src", "shop_orders", 5)
    stored_order = []
    for f in sorted(glob.glob(src + "/shop_orders-*.parquet")):
        stored_order.extend(spark.read.parquet(f).collect())
    stream = jobs.table_stream(spark, src, "shop_orders", glob="shop_orders-*.parquet", files_per_batch=2)
    got = sorted(tuple(r) for r in jobs.orders_per_day_stream(stream, workdir + "/days").collect())
    assert got == _orders_brute_force(stored_order)
    final = jobs.final_days(spark, workdir + "/days")
    assert final.count() == final.select("day").distinct().count()
    whole = {r.day: (r.orders, r.customers) for r in jobs.orders_per_day_stream(
        jobs.table_stream(spark, src, "shop_orders", glob="shop_orders-*.parquet"), workdir + "/days").collect()}
    for r in final.collect():
        assert whole[r.day] == (r.orders, r.customers)


def test_price_guard_quarantines_with_reason(spark, sf001, workdir):
    products = spark.read.parquet(f"{sf001}/products.parquet")
    src = _split(spark, products, workdir + "/src", "products", 2)
    stream = jobs.table_stream(spark, src, "products", glob="products-*.parquet", files_per_batch=1)
    kept = jobs.price_cap_guard(stream, workdir + "/guard")
    want = products.filter("price IS NULL OR price <= 30000.00")
    assert rows_of(kept.select(*products.columns)) == rows_of(want)
    rejected = jobs.quarantined(spark, workdir + "/guard")
    assert rejected.count() == products.count() - want.count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0
