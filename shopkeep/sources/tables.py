"""Reading the shop's tables with their declared layout."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.schema import REPORT_TABLES, TABLES, Table


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns or types."""


def check_layout(df: DataFrame, spec: Table) -> None:
    """Raise unless ``df`` has exactly the declared columns, in order, with their types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(c.name, c.spark_type) for c in spec.columns]
    got_names = [n for n, _ in got]
    for name, dtype in want:
        if name not in got_names:
            raise SchemaMismatch(f"{spec.name}: column {name} is missing")
    for name, dtype in got:
        if name not in spec.column_names:
            raise SchemaMismatch(f"{spec.name}: column {name} is not declared")
        expected = spec.column(name).spark_type
        if dtype != expected:
            raise SchemaMismatch(
                f"{spec.name}: column {name} has type {dtype.simpleString()}, "
                f"declared {expected.simpleString()}"
            )
    if got_names != spec.column_names:
        raise SchemaMismatch(f"{spec.name}: columns are not in declared order")


#: Tables whose files were all found as declared in this process, by path, modification time and files.
_checked: set[tuple] = set()


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each file the columns that its footer names.

    A file that Arrow cannot open gets its own address instead, so that it is
    looked at by itself.
    """
    for batch in batches:
        layouts = []
        for file in batch.column("file").to_pylist():
            try:
                system, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
                with system.open_input_file(path) as opened:
                    layouts.append(pq.read_schema(opened).remove_metadata().to_string(show_field_metadata=False))
            except (pa.ArrowException, OSError):
                layouts.append(file)
        yield pa.RecordBatch.from_pydict({"file": batch.column("file"), "layout": pa.array(layouts, pa.string())})


def one_file_per_layout(spark: SparkSession, files: list[str]) -> list[str]:
    """One of ``files`` for each different layout among them; tasks read the footers, no rows are read."""
    if len(files) < 2:
        return files
    listed = spark.createDataFrame([(f,) for f in files], "file string")
    layouts = listed.mapInArrow(_footers, "file string, layout string").groupBy("layout").agg(F.min("file").alias("file"))
    return sorted(r.file for r in layouts.select("file").collect())


def _modified(spark: SparkSession, path: str) -> int:
    """When the file or folder ``path`` was last changed."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).getModificationTime()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``/``name``.parquet, refusing another layout.

    Every file must have the declared columns itself; one that lacks a column
    would otherwise be read as if it held NULLs. A table is checked again only
    once its files have changed.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    spec = TABLES.get(name) or REPORT_TABLES.get(name)
    if not spec:
        return spark.read.parquet(path)
    df = spark.read.schema(spec.schema).parquet(path)
    files = sorted(df.inputFiles())
    version = (path, _modified(spark, path), *files)
    if version not in _checked:
        for file in one_file_per_layout(spark, files):
            check_layout(spark.read.parquet(file), spec)
        _checked.add(version)
    return df


class Shop:
    """Lazy access to the shop's tables in one folder: ``Shop(spark, folder).purchases``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def read_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read all twelve tables with their declared layout and report rows and NULL cells.

    A file whose columns or types differ from the declaration raises
    ``SchemaMismatch`` naming the table and column. Each table is scanned
    once; the per-table counts are combined with a union of one-row results.
    """
    parts = []
    for name, spec in TABLES.items():
        df = read_table(spark, folder, name)
        nulls = sum(
            (F.col(c).isNull().cast("bigint") for c in spec.column_names), F.lit(0).cast("bigint")
        )
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_cells"),
            ).select(F.lit(name).alias("table_name"), "rows", "null_cells")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
