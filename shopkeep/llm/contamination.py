"""Benchmark passages in training documents, found with suffix arrays over shards of the corpus.

A shard is a few megabytes of documents. Its suffix array holds the positions
from which the text could match a test item, ordered by the words that follow;
positions whose first two words begin no test suffix are left out. Every suffix
of the test items is looked up by binary search, and hits that continue each
other are joined into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopkeep.llm.words import NOT_ALPHANUMERIC, mix, pieces, split_words, windows

#: Test text that is looked up in one pass over the corpus; a larger benchmark takes more passes.
BLOCK_BYTES = 4 << 20

_FILTER_BITS = 22
_MATCHES = "array<struct<start: bigint, length: bigint, item_id: bigint, item_start: bigint>>"


def _suffixes(hashes: np.ndarray, at: np.ndarray, until: np.ndarray, depth: int, rest: int = 0) -> np.ndarray:
    """The next ``depth`` words from each position as one sortable key, filled up with ``rest`` past ``until``."""
    place = at[:, None] + np.arange(depth)
    keys = np.where(place < until[:, None], hashes[np.minimum(place, len(hashes) - 1)], np.uint64(rest))
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{8 * depth}").ravel()


def _openings(hashes: np.ndarray) -> np.ndarray:
    """A small number for the pair of words that starts at each position."""
    following = np.append(hashes[1:], np.uint64(0))
    return (mix(hashes + (following << np.uint64(1))) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class TestSuffixes:
    """Every window of the test items, ready to be looked up in a shard."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None], window: int):
        words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        hashes = words.hashes()
        _, self.start, first = windows(words, window)
        self.item = np.repeat(np.arange(len(texts)), np.diff(first))
        self.item_start = self.start - words.first[self.item]
        self.length = np.minimum(words.counts, window)[self.item]
        self.item_ids = np.array([i if i is not None else 0 for i in item_ids], np.int64)
        self.no_id = np.array([i is None for i in item_ids], bool)
        self.window = window
        self.opens = np.zeros(1 << _FILTER_BITS, bool)
        self.single = np.zeros(0, np.uint64)
        if len(self.start):
            end = self.start + self.length
            self.low = _suffixes(hashes, self.start, end, window)
            self.high = _suffixes(hashes, self.start, end, window, 2**64 - 1)
            self.opens[_openings(hashes)[self.start[self.length > 1]]] = True
            self.single = np.unique(hashes[self.start[self.length == 1]])

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest matches in a shard whose document ``i`` has the words from ``first[i]``: word, length, item, item word."""
        if not len(self.start) or not len(hashes):
            return (np.zeros(0, np.int64),) * 4
        may = self.opens[_openings(hashes)]
        if len(self.single):
            may |= np.isin(hashes, self.single)
        at = np.flatnonzero(may)
        keys = _suffixes(hashes, at, first[np.searchsorted(first, at, "right")], self.window)
        order = np.argsort(keys)
        low = np.searchsorted(keys, self.low, "left", sorter=order)
        count = np.searchsorted(keys, self.high, "right", sorter=order) - low
        query = np.repeat(np.arange(len(low)), count)
        place = at[order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]]

        diagonal = place - self.start[query]
        order = np.lexsort((place, diagonal))
        query, place, diagonal = query[order], place[order], diagonal[order]
        document = np.searchsorted(first, place, "right")
        begins = np.ones(len(place), bool)
        begins[1:] = (
            (np.diff(diagonal) != 0)
            | (np.diff(place) != 1)
            | (np.diff(self.item[query]) != 0)
            | (np.diff(document) != 0)
        )
        run = np.flatnonzero(begins)
        last = np.append(run[1:], len(place)) - 1 if len(place) else run
        length = place[last] + self.length[query[last]] - place[run]
        return place[run], length, self.item[query[run]], self.item_start[query[run]]


def _blocks(benchmark: DataFrame, window: int) -> Iterator[TestSuffixes]:
    """The test items in blocks, made one at a time; the last, which may be empty, lets the words be counted without any item."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
        if size >= BLOCK_BYTES:
            yield TestSuffixes(ids, texts, window)
            ids, texts, size = [], [], 0
    yield TestSuffixes(ids, texts, window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, carry: list[str], window: int = 10) -> DataFrame:
    """Find every run of at least ``window`` words that ``docs`` (``text``) share with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and characters beyond ASCII, A-Z compared
    as a-z. A test item of fewer words matches as a whole. Returns one row per
    document: ``doc`` (a struct of the columns named in ``carry``), ``n_words``,
    and ``matches`` (first word and length in words, the item and the item's
    first matching word).

    Null and empty texts have no words, match nothing and, as test items, are
    never found. Repeated documents and items are each reported. An item without
    an id matches with a null ``item_id``.
    """
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
        "text",
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(_MATCHES).alias("matches"),
    )
    for block in _blocks(benchmark, window):
        found = _look_up(found, docs.sparkSession.sparkContext.broadcast(block))
    return found.select("doc", "n_words", "matches")


def _look_up(found: DataFrame, block) -> DataFrame:
    """Add the matches with one block of test items."""

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = block.value
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), NOT_ALPHANUMERIC)
            start, length, item, item_start = suffixes.matches(words.hashes(), words.first)
            order = np.argsort(start, kind="stable")
            start, length, item, item_start = start[order], length[order], item[order], item_start[order]
            document = np.searchsorted(words.first, start, "right") - 1
            matches = pa.StructArray.from_arrays(
                [
                    pa.array(start - words.first[document], pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(suffixes.item_ids[item], pa.int64(), mask=suffixes.no_id[item]),
                    pa.array(item_start, pa.int64()),
                ],
                ["start", "length", "item_id", "item_start"],
            )
            ends = np.searchsorted(document, np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc"),
                    piece.column("text"),
                    pa.array(words.counts, pa.int64()),
                    piece.column("matches"),
                    pa.ListArray.from_arrays(pa.array(ends), matches),
                ],
                ["doc", "text", "n_words", "matches", "more"],
            )

    more = StructField("more", found.schema["matches"].dataType)
    return found.mapInArrow(look_up, StructType([*found.schema.fields, more])).select(
        "doc", "text", "n_words", F.concat("matches", "more").alias("matches")
    )


def covered_words(spans: Column) -> Column:
    """Number of words in the union of ``spans`` (``start``, ``length``)."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("a"), (s["start"] + s["length"]).alias("b"))))
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        ordered,
        F.struct(zero.alias("n"), zero.alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(zero, s["b"] - F.greatest(s["a"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], s["b"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"])
    items = F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))
    items = F.array_sort(F.filter(items, lambda i: i.isNotNull()))
    hit = covered_words(F.col("matches"))
    return found.select(
        "doc.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
