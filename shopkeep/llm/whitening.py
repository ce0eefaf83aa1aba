"""Whitening of embedding vectors: uncorrelated components of deviation one, in order of falling deviation.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X. Each step sends a direction over all rows and sums up what comes back:
u = Xv and then Xᵀu, in one pass, as a row needs only its own entry of u. Earlier
directions on either side are taken out of each new one in full. The long side
is never stored: every u is X times a short vector, and products of two of them
follow from the sums kept. What remains is a small bidiagonal matrix whose
singular values and vectors give deviations and components.

Vectors hold whole numbers (scale and round floats first), so that sums and
centres are exact and don't depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from shopkeep.session import stored

#: Deviations below this share of the greatest count as none.
NOTHING = 1e-11


@dataclass
class Whitening:
    """What whitening needs: ``n`` rows, per-dimension ``sums``, unit ``axes`` (columns), their variances, and the total variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total if self.total else self.variances

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The means as whole numbers and the fractions left over."""
        whole = [s // self.n for s in self.sums]
        return np.array(whole, np.int64), np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole)])


def bidiagonalise(
    forth_and_back: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, total: float
) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (columns) of a matrix X with ``size`` columns, the greatest first.

    ``forth_and_back(w)`` returns the sums Xᵀ(Xw) and, as last entry, (Xw)·(Xw);
    ``total`` is the sum of X's squared entries. Ends when the ``wanted`` greatest
    values are exact and what is left of ``total`` can't hold a greater one.
    """
    rng = np.random.RandomState(11)
    right, left, back = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    band = np.zeros((0, 0))
    scale, coupling, following = np.sqrt(total), 0.0, None
    while right.shape[1] < size:
        if following is None:
            following, coupling = rng.standard_normal(size), 0.0
            for _ in range(2):
                following -= right @ (right.T @ following)
            following /= np.linalg.norm(following)
        v = following
        w = v - left @ (back.T @ v)
        answer = forth_and_back(w)
        back_w, length = answer[:-1], np.sqrt(answer[-1])
        k = right.shape[1]
        band = np.pad(band, ((0, 1), (0, 1)))
        if k:
            band[k - 1, k] = coupling
        right = np.column_stack([right, v])
        if length > NOTHING * scale:
            band[k, k] = length
            left, back = np.column_stack([left, w / length]), np.column_stack([back, back_w / length])
            rest = back[:, -1] - length * v
        else:
            left, back = np.column_stack([left, np.zeros(size)]), np.column_stack([back, np.zeros(size)])
            rest = np.zeros(size)
        for _ in range(2):
            rest = rest - right @ (right.T @ rest)
        coupling = np.linalg.norm(rest)
        following = rest / coupling if coupling > NOTHING * scale else None
        if k + 1 >= wanted:
            u, values, _ = np.linalg.svd(band)
            open_ends = coupling * np.abs(u[-1, :wanted])
            if (open_ends <= 1e-14 * scale).all() and total - (values**2).sum() <= values[wanted - 1] ** 2:
                break
    _, values, turned = np.linalg.svd(band)
    return values, right @ turned.T


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The vectors of a batch, all of ``size`` entries, as a matrix."""
    return batch.column("vector").flatten().to_numpy().reshape(-1, size)


def _matrices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for n, data in zip(batch.column("n").to_pylist(), batch.column("data")):
            yield np.frombuffer(data.as_buffer(), f"<i{len(data.as_buffer()) // (n * size)}").reshape(n, size)


def _sum_over(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(matrix)`` over all blocks; every task adds up its own first."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(x) for x in _matrices(batches, size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    kinds = StructType([StructField("at", IntegerType()), StructField("value", DoubleType())])
    summed = blocks.select("n", "data").mapInArrow(add, kinds).groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(summed.collect())])


def _exact_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors of the most common length, and their sums per dimension."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                x = _rows(batch.filter(pa.array(sizes == size)), size)
                found[size] = found.get(size, 0) + np.append(x.sum(0), len(x))
        for size, total in found.items():
            at = np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full_like(at, size)), pa.array(at), pa.array(total)], ["size", "at", "value"])

    kinds = StructType([StructField("size", IntegerType()), StructField("at", IntegerType()), StructField("value", LongType())])
    summed = stored(rows.mapInArrow(add, kinds).groupBy("size", "at").agg(F.sum("value").alias("value")), "vector-sums")
    most = summed.filter("at = size").orderBy(F.desc("value"), "size").first()
    if most is None:
        return 0, []
    return most.value, [r.value for r in summed.filter(F.col("size") == most["size"]).orderBy("at").collect()][:-1]


def whiten(vectors: DataFrame, carry: list[str], components: int = 32) -> tuple[DataFrame, Whitening, float]:
    """Whiten ``vector`` (whole numbers) of every row.

    Returns the rows with ``doc`` (a struct of the columns named in ``carry``),
    ``deviation`` (n² times the squared distance from the centre, exact; null
    beyond the range of a long) and ``whitened`` (up to ``components`` values);
    the fitted ``Whitening``; and the greatest difference between the covariance
    of the whitened rows and the identity matrix.

    Rows whose vector is null, empty, holds a null or has another length than
    most are left out. Repeated rows all count. There are fewer components than
    asked for, or none, if the vectors vary in fewer directions.
    """
    rows = vectors.filter("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)").select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), F.col("vector").cast("array<bigint>").alias("vector")
    )
    n, sums = _exact_sums(rows.select("vector"))
    size = len(sums)
    fitted = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    whole, fraction = fitted.centre() if n else (np.zeros(0, np.int64), np.zeros(0))
    doc = rows.schema["doc"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch, size) - whole
                x = x.astype(next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or np.abs(x).max() < np.iinfo(t).max))
                docs = pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), batch.column("doc"))
                yield pa.RecordBatch.from_arrays([docs, pa.array([len(x)], pa.int32()), pa.array([x.tobytes()])], ["docs", "n", "data"])

    kinds = [StructField("docs", ArrayType(doc.dataType)), StructField("n", IntegerType()), StructField("data", BinaryType())]
    blocks = stored(rows.filter(F.size("vector") == size).mapInArrow(pack, StructType(kinds)), "vector-blocks")

    if n:
        total = float(_sum_over(blocks, size, lambda x: np.array([((x - fraction) ** 2).sum()]))[0])

        def forth_and_back(w: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                x = x - fraction
                u = x @ w
                return np.append(u @ x, u @ u)

            return _sum_over(blocks, size, part)

        values, axes = bidiagonalise(forth_and_back, size, min(components, size), total) if total else (np.zeros(0), fitted.axes)
        some = (values > NOTHING * np.sqrt(total)).nonzero()[0][:components]
        fitted = Whitening(n, sums, axes[:, some], values[some] ** 2 / n, total / n)
    turn = fitted.axes / np.sqrt(fitted.variances)

    def products(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([(x - fraction) @ turn, np.ones(len(x))])
        return (y.T @ y).ravel()

    error, k = 0.0, turn.shape[1]
    if k:
        found = _sum_over(blocks, size, products).reshape(k + 1, k + 1) / n
        error = float(np.abs(found[:k, :k] - np.outer(found[k, :k], found[k, :k]) - np.eye(k)).max())
    left_over = np.array([s - int(w) * n for s, w in zip(sums, whole)], np.int64)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, x in zip(batch.column("docs"), _matrices([batch], size)):
                away = n * x.astype(np.int64) - left_over
                fits = ((n * (x - fraction)) ** 2).sum(1) < 2.0**62
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * k)
                whitened = pa.ListArray.from_arrays(ends, pa.array(((x - fraction) @ turn).ravel()))
                deviation = pa.array((away**2).sum(1), mask=~fits)
                yield pa.RecordBatch.from_arrays([docs.values, deviation, whitened], ["doc", "deviation", "whitened"])

    kinds = [doc, StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
    return blocks.mapInArrow(project, StructType(kinds)), fitted, error


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, one row each; embeddings with missing or infinite entries are left out."""
    finite = "embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    scaled = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1000000)
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").filter(finite).select("vec_id", scaled.alias("vector"))
    found, fitted, error = whiten(vectors, ["vec_id"])
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return found.select("doc.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
