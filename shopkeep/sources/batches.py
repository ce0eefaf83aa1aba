"""Writing batches into stored tables: all-or-nothing appends, idempotent and restartable loads.

Stored tables are Parquet folders. Spark's file commit protocol makes a
finished write appear at once and leaves an unfinished one invisible
(hidden ``_temporary`` files), which the loaders here build on.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shopkeep.schema import Table
from shopkeep.session import shared_root


HIGH_WATER = "_high_water"  # side folder holding a table's id high-water mark
INSERTS = "_inserts"  # ledger of the inserts into the tables of one folder
LEDGER = "_ledger"  # side folder listing the completed batches of a load
RANGES = "_ranges"  # side folder holding the key ranges of a restartable load


class BatchRejected(RuntimeError):
    """A batch broke a rule; nothing was stored. ``violations`` lists what broke."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_high_water(spark: SparkSession, table: str) -> int:
    """The table's high-water mark, 0 for a table never written."""
    path = f"{table}/{HIGH_WATER}"
    if not table_exists(spark, path):
        return 0
    return spark.read.parquet(path).agg(F.max("mark")).first()[0] or 0


def store_with_high_water(batch: DataFrame, table: str, key: str) -> int:
    """Append ``batch`` to ``table`` and raise its high-water mark to the largest key stored.

    The mark never goes down, so ids freed by deletions are never handed out again.
    """
    spark = batch.sparkSession
    previous = read_high_water(spark, table)
    batch.write.mode("append").parquet(f"{table}/data")
    top = spark.read.parquet(f"{table}/data").agg(F.max(key)).first()[0] or 0
    mark = max(previous, top)
    spark.createDataFrame([(mark,)], "mark bigint").write.mode("append").parquet(f"{table}/{HIGH_WATER}")
    return mark


ID_BLOCK = 1 << 20  # ids per partition folder of an idempotently appended table


def append_new_ids(batch: DataFrame, table: str, key: str = "id", block: int = ID_BLOCK) -> int:
    """Append the rows of ``batch`` whose ``key`` is not stored yet; rerunning adds nothing.

    Rows sharing a key inside the batch are copies and are stored once. The
    table is partitioned by key block (``key`` div ``block``), and only the
    stored blocks the batch touches are read: the semi-join on the block
    lets Spark prune the other partition folders at run time. Returns the
    number of rows appended.
    """
    spark = batch.sparkSession
    shared_root(spark)
    part = f"{key}_block"
    fresh = batch.dropDuplicates([key]).withColumn(part, F.floor(F.col(key) / F.lit(block)).cast("bigint"))
    if table_exists(spark, table):
        touched = fresh.select(part).distinct()
        stored = spark.read.parquet(table).select(key, part).join(touched, part, "left_semi")
        fresh = fresh.join(stored, [part, key], "left_anti")
    staged = fresh.checkpoint()
    n = staged.count()
    if n:
        staged.write.mode("append").partitionBy(part).parquet(table)
    return n


def _inserts_into(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Ledger entries of ``table``: ``insert`` and ``mark``, the largest id ever stored."""
    path = f"{root}/{INSERTS}"
    return spark.read.parquet(path).filter(F.col("table") == table) if table_exists(spark, path) else None


def highest_id(spark: SparkSession, root: str, table: str) -> int:
    """The largest id that ``table`` under ``root`` ever held; deleting rows doesn't lower it."""
    entries = _inserts_into(spark, root, table)
    return (entries.agg(F.max("mark")).first()[0] or 0) if entries is not None else 0


def inserted_rows(spark: SparkSession, root: str, spec: Table) -> DataFrame:
    """All rows that finished inserts stored in ``spec``'s table, with ``insert`` and ``key_block``.

    The table is stored by blocks of its first key column, so a filter or a
    semi-join on ``key_block`` reads only these.
    """
    kinds = T.StructType([*spec.schema.fields, T.StructField("insert", T.StringType()), T.StructField("key_block", T.LongType())])
    entries = _inserts_into(spark, root, spec.name)
    done = [r["insert"] for r in entries.select("insert").collect()] if entries is not None else []
    if not done:
        return spark.createDataFrame([], kinds)
    base = f"{root}/{spec.name}"
    return spark.read.schema(kinds).option("basePath", base).parquet(*[f"{base}/insert={i}" for i in done])


def key_block(spec: Table) -> Column:
    return F.floor(F.col(spec.key[0]) / F.lit(ID_BLOCK)).cast("bigint")


def insert_together(batches: dict[str, tuple[Table, DataFrame]], violations: DataFrame, root: str) -> str:
    """Store the rows of one or several tables under ``root``, all at once, or none if there are ``violations``.

    The violation list is written once and read back, so the rules run a single
    time. Rows of every table are written first and count only with the one
    ledger entry that follows; a stop before it leaves files that no reader of
    ``inserted_rows`` sees. Raises ``BatchRejected`` on violations. Returns the
    insert's name.
    """
    spark, insert = violations.sparkSession, uuid.uuid4().hex
    listed = f"{root}/_check/violations/batch={insert}"
    violations.write.parquet(listed)
    found = spark.read.parquet(listed)
    if not found.isEmpty():
        raise BatchRejected(f"batch rejected; violations are listed in {listed}", found)
    entries = []
    for name, (spec, batch) in batches.items():
        path = f"{root}/{name}/insert={insert}"
        batch.withColumn("key_block", key_block(spec)).write.partitionBy("key_block").parquet(path)
        kinds = T.StructType([*spec.schema.fields, T.StructField("key_block", T.LongType())])
        top = spark.read.schema(kinds).parquet(path).agg(F.max(spec.key[0])).first()[0]
        entries.append((insert, name, max(top or 0, highest_id(spark, root, name))))
    ledger = spark.createDataFrame(entries, "insert string, table string, mark bigint")
    ledger.coalesce(1).write.mode("append").parquet(f"{root}/{INSERTS}")
    return insert


def write_attempt(df: DataFrame, root: str, part: str, value: int) -> str:
    """Write ``df`` as a new attempt of part ``value`` under ``root``; nothing is replaced.

    Each attempt lands in its own folder ``part=value/attempt=<id>``; it
    counts only once ``commit_attempt`` records it, so a stopped write
    leaves an attempt no reader sees.
    """
    attempt = uuid.uuid4().hex
    df.write.mode("error").parquet(f"{root}/{part}={value}/attempt={attempt}")
    return attempt


def commit_attempt(spark: SparkSession, root: str, part: str, value: int, attempt: str) -> None:
    """Record a finished attempt in the ledger of ``root``, with the time."""
    row = (int(value), attempt, time.time_ns())
    spark.createDataFrame([row], f"{part} bigint, attempt string, at bigint").write.mode("append").parquet(
        f"{root}/{LEDGER}"
    )


def committed_parts(spark: SparkSession, root: str, part: str) -> set[int]:
    """Part values with a committed attempt."""
    path = f"{root}/{LEDGER}"
    if not table_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select(part).distinct().collect()}


def read_committed(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame:
    """Rows of one committed attempt per part value (with the ``part`` column), others ignored.

    ``schema`` lists the data columns; the part and attempt folders add the
    ``part`` and ``attempt`` columns. Of several committed attempts the latest is taken.
    """
    full = T.StructType(schema.fields + [T.StructField(part, T.LongType()), T.StructField("attempt", T.StringType())])
    ledger_path = f"{root}/{LEDGER}"
    if not table_exists(spark, ledger_path):
        return spark.createDataFrame([], full)
    chosen = spark.read.parquet(ledger_path).groupBy(part).agg(F.max_by("attempt", "at").alias("attempt"))
    data = spark.read.schema(full).option("basePath", root).parquet(f"{root}/{part}=*/attempt=*")
    return data.join(chosen, [part, "attempt"], "left_semi")


def completed_batches(spark: SparkSession, target: str) -> set[int]:
    return committed_parts(spark, target, "batch")


def restartable_load(
    source: DataFrame, target: str, key: str, batches: int, stop_after: int | None = None
) -> DataFrame:
    """Load ``source`` into ``target`` in key ranges, resumable after any stop.

    The first run splits the keys into ``batches`` ranges of equal width and
    stores them. Later runs keep to these, whatever ``batches`` says; smaller
    and larger keys that arrive later belong to the first and the last range.
    Rows without a key form one more batch.

    Each batch is written as a new attempt folder and then recorded in the
    ledger, through which the table is read. A restart loads the batches that
    aren't recorded, and again those for which the source now holds another
    number of rows. ``stop_after`` stops after that many batches, as an
    interruption would.
    """
    spark = source.sparkSession
    plan = f"{target}/{RANGES}"
    if not table_exists(spark, plan):
        low, high = source.agg(F.min(key), F.max(key)).first()
        width = 1 if low is None else -(-(high - low + 1) // batches)
        ranges = spark.createDataFrame([(low or 0, width, batches)], "low bigint, width bigint, batches bigint")
        ranges.write.parquet(plan)
    low, width, batches = spark.read.parquet(plan).first()
    place = F.expr(f"greatest(0, least({batches - 1}, (`{key}` - {low}) div {width}))")
    number = F.when(F.col(key).isNull(), batches).otherwise(place).cast("bigint")
    due = source.groupBy(number.alias("batch")).agg(F.count("*").alias("n"))
    held = read_committed(spark, target, "batch", source.schema).groupBy("batch").agg(F.count("*").alias("held"))
    left = due.join(held, "batch", "left").filter("held is null or held <> n").select("batch").collect()
    for i in sorted(r.batch for r in left)[:stop_after]:
        part = source.filter(F.col(key).isNull() if i == batches else F.col(key).isNotNull())
        if 0 < i < batches:
            part = part.filter(F.col(key) >= low + i * width)
        if i < batches - 1:
            part = part.filter(F.col(key) < low + (i + 1) * width)
        attempt = write_attempt(part, target, "batch", i)
        commit_attempt(spark, target, "batch", i, attempt)
    return read_completed(spark, target, source)


def read_completed(spark: SparkSession, target: str, source: DataFrame) -> DataFrame:
    """The rows of every completed batch of a restartable load, in the source's columns."""
    return read_committed(spark, target, "batch", source.schema).select(*source.columns)


def write_clustered(df: DataFrame, cols: list[str], path: str, tie_break: list[str] | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``cols`` so lookups read few files.

    Files cover disjoint ranges of ``cols`` apart from their end values:
    ``tie_break`` columns extend the range key, so a hot value can spread
    over several files instead of landing in one task.
    """
    order = [*cols, *(tie_break or [])]
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("error").parquet(path)
