"""Structured Streaming jobs over the shop's tables arriving as files.

Every job keeps its progress in a checkpoint folder and writes its output
so that a replayed micro-batch never repeats what it wrote before: either
Spark's exactly-once file sink, or a new attempt folder per batch id that
counts only once committed to a ledger (readers take one committed attempt
per batch). Nothing is overwritten or deleted. Stopping and restarting a
job with the same ``out`` folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.operators.sections import product_sections, section_names
from shopkeep.schema import PRICE_CAP, TABLES
from shopkeep.session import fresh_folder
from shopkeep.sources.batches import commit_attempt, read_committed, write_attempt
from shopkeep.sources.tables import Shop

_COUNTS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("section_id", T.LongType()),
                        T.StructField("purchases", T.LongType())])
_SEEN = T.StructType([T.StructField("seen", T.TimestampNTZType())])
_COUNTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
                         T.StructField("day", T.DateType())])
_DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("orders", T.LongType()),
                       T.StructField("customers", T.LongType())])
LATE_DAYS = 60  # an order more than this many days older than the latest seen is too late
BLOCK_ROWS = 1 << 20  # rows per block when ordering a micro-batch by stored position


def table_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder``, one file or a folder of files, with its declared schema.

    ``glob`` names other files or folders than ``name``.parquet. A stream takes
    a single file only by a pattern, so a plain name is written as one.
    """
    pattern = glob or f"{name}.parquet"
    if not any(c in pattern for c in "*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(TABLES[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def purchase_ingest(stream: DataFrame, out: str) -> DataFrame:
    """Store each purchase id once, whatever the batches and restarts; return the stored table.

    Deduplication state is kept per id in the checkpoint and the file sink
    commits each batch exactly once.
    """
    query = (
        stream.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/table")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return stream.sparkSession.read.parquet(f"{out}/table")


def stream_purchase_ingest(spark: SparkSession, folder: str, out: str | None = None,
                           glob: str | None = None) -> DataFrame:
    """Ingest purchases continuously into a stored table, once per id."""
    out = out or fresh_folder(spark, "stream_purchase_ingest")
    return purchase_ingest(table_stream(spark, folder, "purchases", glob), out).select(
        "id", "user_id", "pickup_point_id", "product_id"
    )


def price_cap_guard(stream: DataFrame, out: str, cap: str = PRICE_CAP) -> DataFrame:
    """Store streamed products within the price cap; quarantine the rest with the reason.

    One exactly-once file sink writes every row under ``verdict=accepted``
    or ``verdict=quarantined`` (with its ``reason``); the stored table is
    the accepted part, read through the sink's commit log.
    """
    limit = F.lit(cap).cast("decimal(11,2)")
    ok = F.col("price").isNull() | (F.col("price") <= limit)
    judged = stream.select(
        "*",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("verdict"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit(f"price above {cap}")).alias("reason"),
    )
    query = (
        judged.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/guarded")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    stored = stream.sparkSession.read.parquet(f"{out}/guarded")
    return stored.filter(F.col("verdict") == "accepted").select(*stream.columns)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Products the price guard rejected, with the reason."""
    return spark.read.parquet(f"{out}/guarded").filter(F.col("verdict") == "quarantined").drop("verdict")


def stream_price_cap_guard(spark: SparkSession, folder: str, out: str | None = None,
                           glob: str | None = None) -> DataFrame:
    """Guard a stream of new products: keep those within 30000.00, quarantine the rest."""
    out = out or fresh_folder(spark, "stream_price_cap_guard")
    return price_cap_guard(table_stream(spark, folder, "products", glob), out).select(
        "id", "name", "price", "catalog_id"
    )


def section_preferences_stream(stream: DataFrame, products: DataFrame, catalogs: DataFrame, out: str) -> DataFrame:
    """Keep purchases per (customer, section) current while purchases stream in.

    Purchase ids are deduplicated in state, joined to the static product
    sections and counted; each batch writes the groups it changed as a new
    attempt under its batch id and commits it, and the current table takes
    every group's latest committed version.
    """
    counts = (
        stream.dropDuplicates(["id"])
        .join(product_sections(products), "product_id")
        .groupBy("user_id", "section_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        attempt = write_attempt(batch, f"{out}/changes", "batch_id", batch_id)
        commit_attempt(batch.sparkSession, f"{out}/changes", "batch_id", batch_id, attempt)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    spark = stream.sparkSession
    changes = read_committed(spark, f"{out}/changes", "batch_id", _COUNTS)
    current = changes.groupBy("user_id", "section_id").agg(
        F.max_by("purchases", "batch_id").alias("purchases")
    )
    return current.join(section_names(catalogs), "section_id", "left").select(
        "user_id", "section_id", "section", "purchases"
    )


def stream_section_preferences(spark: SparkSession, folder: str, out: str | None = None,
                               glob: str | None = None) -> DataFrame:
    """Purchases per customer and section, kept up to date from a purchase stream."""
    shop = Shop(spark, folder)
    out = out or fresh_folder(spark, "stream_section_preferences")
    return section_preferences_stream(table_stream(spark, folder, "purchases", glob), shop.products,
                                      shop.catalogs, out)


def _latest_before(batch: DataFrame, carried) -> DataFrame:
    """Add ``latest_before``: the latest ``created_at`` read before each row, in stored order.

    Stored order is file order (modification time, path) then row position.
    Rows are cut into blocks of bounded size; a window over the block maxima
    (one row per block) gives each block the latest time before it, and a
    window inside each block finishes the prefix, so no task holds more
    than one block of rows.
    """
    keyed = batch.withColumn("_blk", F.floor(F.col("_row") / BLOCK_ROWS))
    file_order = [F.col("_mtime"), F.col("_file")]
    blocks = keyed.groupBy("_mtime", "_file", "_blk").agg(F.max("created_at").alias("_bmax"))
    earlier_blocks = Window.orderBy(*file_order, F.col("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_mtime", "_file", "_blk", F.max("_bmax").over(earlier_blocks).alias("_before_blk"))
    inside = Window.partitionBy("_file", "_blk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_before_in", F.max("created_at").over(inside))
        .join(blocks, ["_mtime", "_file", "_blk"])
        .withColumn(
            "latest_before",
            F.greatest(F.lit(carried).cast("timestamp_ntz"), F.col("_before_blk"), F.col("_before_in")),
        )
    )


def orders_per_day_stream(stream: DataFrame, out: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Orders and customers per day from a stream of orders that may arrive late.

    An order counts when it is at most ``late_days`` older than the latest
    order read before it (in stored order, across batches). Counted orders
    are written per batch; once the latest time seen is ``late_days`` past a
    day's end, that day's row is final and written under the batch id. The
    latest time seen is kept per batch id, so a replayed batch sees the
    state its first run saw.
    """
    spark = stream.sparkSession
    positioned = stream.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )

    def latest_seen(before_batch: int):
        seen = read_committed(spark, f"{out}/seen", "batch_id", _SEEN)
        return seen.filter(F.col("batch_id") < before_batch).agg(F.max("seen")).first()[0]

    def store(batch: DataFrame, batch_id: int) -> None:
        carried = latest_seen(batch_id)
        judged = _latest_before(batch, carried)
        late = F.expr(f"INTERVAL {late_days} DAYS")
        counted = judged.filter(
            F.col("latest_before").isNull() | (F.col("created_at") >= F.col("latest_before") - late)
        ).select("id", "user_id", F.to_date("created_at").alias("day"))
        attempt = write_attempt(counted, f"{out}/counted", "batch_id", batch_id)
        commit_attempt(spark, f"{out}/counted", "batch_id", batch_id, attempt)
        top = batch.agg(F.max("created_at")).first()[0]
        seen = max([t for t in (carried, top) if t is not None], default=None)
        attempt = write_attempt(spark.createDataFrame([(seen,)], _SEEN), f"{out}/seen", "batch_id", batch_id)
        commit_attempt(spark, f"{out}/seen", "batch_id", batch_id, attempt)
        if seen is None:
            return
        closed_to = F.lit(seen).cast("timestamp_ntz") - late
        day_end = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
        newly = day_end <= closed_to
        if carried is not None:
            newly = newly & (day_end > F.lit(carried).cast("timestamp_ntz") - late)
        so_far = read_committed(spark, f"{out}/counted", "batch_id", _COUNTED).filter(F.col("batch_id") <= batch_id)
        attempt = write_attempt(daily(so_far.filter(newly)), f"{out}/days", "batch_id", batch_id)
        commit_attempt(spark, f"{out}/days", "batch_id", batch_id, attempt)

    query = (
        positioned.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return daily(read_committed(spark, f"{out}/counted", "batch_id", _COUNTED))


def final_days(spark: SparkSession, out: str) -> DataFrame:
    """Day rows already final while the stream runs, each written once by the batch that closed it."""
    return read_committed(spark, f"{out}/days", "batch_id", _DAILY).drop("attempt")


def daily(counted: DataFrame) -> DataFrame:
    """Distinct counted order ids and customers per day."""
    return counted.groupBy("day").agg(
        F.countDistinct("id").alias("orders"), F.countDistinct("user_id").alias("customers")
    )


def stream_orders_per_day(spark: SparkSession, folder: str, out: str | None = None,
                          glob: str | None = None) -> DataFrame:
    """Orders and ordering customers per day from a stream of orders that may arrive late."""
    out = out or fresh_folder(spark, "stream_orders_per_day")
    return orders_per_day_stream(table_stream(spark, folder, "shop_orders", glob), out)

# Oracle SQL (DuckDB, tables as views under their names): what the streams hold once the whole table arrived.

STREAM_PURCHASE_INGEST_SQL = """
SELECT DISTINCT id, user_id, pickup_point_id, product_id FROM purchases
"""

STREAM_PRICE_CAP_GUARD_SQL = """
SELECT id, name, price, catalog_id FROM products WHERE price IS NULL OR price <= 30000.00
"""
