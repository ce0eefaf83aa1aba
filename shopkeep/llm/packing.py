"""Packing documents into training sequences of equal length, best fit first.

Documents longer than a sequence are cut; their full parts fill sequences of
their own. The rest go, longest first, into the open sequence that they fill up
most tightly among those they may join: a sequence never takes two texts of one
duplicate cluster, nor more than twice its fair share of one source. Each sequence
carries what it holds as two bitmaps, and the search moves on from the tightest
fit to the next until the bitmaps agree.

Documents are dealt by hash to independent shards of bounded size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.near_duplicates import near_duplicate_groups
from shopkeep.session import stored

#: Characters of a sequence, about four thousand tokens.
CAPACITY = 16_384
SHARD_ROWS = 20_000


class Sequences:
    """Open sequences of one shard, ordered by the room left."""

    def __init__(self, shard: int):
        self.shard, self.made = shard, 0
        self.open: list[tuple[int, int]] = []
        self.sources: dict[int, int] = {}
        self.clusters: dict[int, int] = {}
        self.bits: dict[object, int] = {}

    def _bit(self, kind: str, value: object) -> int:
        return 0 if value is None else 1 << self.bits.setdefault((kind, value), len(self.bits))

    def place(self, length: int, source: object, cluster: object) -> tuple[int, int]:
        """Number of the sequence that takes the text, and the room it had left."""
        from_source, in_cluster = self._bit("source", source), self._bit("cluster", cluster)
        at = bisect_left(self.open, (length, -1))
        while at < len(self.open):
            room, number = self.open[at]
            if not self.sources[number] & from_source and not self.clusters[number] & in_cluster:
                del self.open[at]
                break
            at += 1
        else:
            room, number = CAPACITY, self.made
            self.made += 1
        self.sources[number] = self.sources.get(number, 0) | from_source
        self.clusters[number] = self.clusters.get(number, 0) | in_cluster
        if room > length:
            self.open.insert(bisect_left(self.open, (room - length, number)), (room - length, number))
        else:
            del self.sources[number], self.clusters[number]
        return number, room


def _source_slots(texts: DataFrame) -> DataFrame:
    """How many texts of each source a sequence may hold: twice its share of an average sequence, rounded up."""
    sizes = texts.groupBy("source").agg(F.count("*").alias("n"))
    total = texts.agg(F.count("*"), F.sum("n_chars")).first()
    per_sequence = CAPACITY * (total[0] or 0) / max(total[1] or 0, 1)
    share = F.ceil(2 * F.col("n") * min(per_sequence, CAPACITY) / max(total[0] or 0, 1))
    return sizes.filter("source is not null").select("source", F.greatest(F.lit(1), share).cast("int").alias("slots"))


def packed_sequences(docs: DataFrame, cluster: Column, merged: DataFrame | None = None) -> DataFrame:
    """Assign all of ``docs`` (``doc_id``, ``text``, ``source``) to sequences of at most ``CAPACITY`` characters.

    ``cluster`` names the duplicate cluster of a row; null conflicts with nothing,
    and so does a null source. ``merged`` gives some clusters (``cluster``) the one
    that they are part of (``into``). Returns one row per part: ``doc_id``, ``start`` and
    ``length`` in the text, and ``shard``, ``sequence`` and ``position`` where it
    goes. Null and empty texts take no room and are left out; repeated rows are
    each placed, in different sequences.
    """
    # Whole texts are read once; all that follows needs only their lengths.
    texts = docs.select("doc_id", "source", cluster.alias("cluster"), F.length("text").alias("n_chars"))
    texts = stored(texts, "text-lengths")
    n = F.col("n_chars")
    rest = n % CAPACITY
    parts = F.filter(
        F.concat(
            F.transform(
                F.when(n >= CAPACITY, F.sequence(F.lit(1), F.floor(n / CAPACITY).cast("int"))).otherwise(
                    F.array().cast("array<int>")
                ),
                lambda i: F.struct(((i - 1) * CAPACITY).alias("start"), F.lit(CAPACITY).alias("length")),
            ),
            F.array(F.struct((n - rest).alias("start"), rest.alias("length"))),
        ),
        lambda p: p["length"] > 0,
    )
    slots = _source_slots(texts)
    rows = texts.select("doc_id", "source", "cluster", F.explode(parts).alias("part"))
    if merged is not None:
        rows = rows.join(merged, "cluster", "left").withColumn("cluster", F.coalesce("into", "cluster"))
    rows = rows.join(slots, "source", "left").select(
        "doc_id",
        F.xxhash64("source", F.pmod(F.xxhash64("doc_id"), "slots")).alias("source"),
        F.col("source").isNull().alias("free"),
        "cluster",
        "part.*",
    )
    shards = max(1, math.ceil(texts.count() / SHARD_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)).cast("int"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Sequences(-1)
        for batch in batches:
            placed = []
            for r in batch.to_pylist():
                if r["shard"] != shard.shard:
                    shard = Sequences(r["shard"])
                number, room = shard.place(r["length"], None if r["free"] else r["source"], r["cluster"])
                placed.append((number, CAPACITY - room))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "start", "length", "shard")),
                    pa.array([p[0] for p in placed], pa.int64()),
                    pa.array([p[1] for p in placed], pa.int32()),
                ],
                ["doc_id", "start", "length", "shard", "sequence", "position"],
            )

    ordered = dealt.repartition("shard").sortWithinPartitions("shard", F.desc("length"), "doc_id", "start")
    return ordered.mapInArrow(pack, "doc_id bigint, start int, length int, shard int, sequence bigint, position int")


def same_text() -> Column:
    """Cluster of documents with equal texts."""
    return F.xxhash64("text")


def near_texts(docs: DataFrame) -> DataFrame:
    """The clusters of ``same_text`` that are near copies of another one (``cluster``), and that one (``into``)."""
    texts = docs.select(same_text().alias("doc_id"), "text").dropDuplicates(["doc_id"])
    groups = near_duplicate_groups(stored(texts, "distinct-texts"))
    return stored(groups.filter("not kept").selectExpr("doc_id as cluster", "component_id as into"), "near-texts")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences, copies and near copies apart from each other."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return packed_sequences(docs, same_text(), near_texts(docs))
