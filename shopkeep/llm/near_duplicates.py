"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard confirmation.

Every document is a set of word shingles. Its signature takes two permutations
of the 32-bit numbers: the first scatters the shingles, the second, shifted
circularly by 0, 1, 2, ... places, gives one minimum per shift. Documents that
agree in a whole band of minima are candidates.

Groups of near copies can hold a large part of a corpus, so most of a group must
come together without pairing all its members. Equal sets are merged first. In
each bucket a few central documents (those found in the largest buckets overall,
hence nearest to what the group has in common) are compared with all others on
the full sets, and the confirmed links are joined into components.

Where a bucket still holds several components, its members are then searched for
every link between them. Sets that are similar enough share one of their rarest
shingles, and what the places of that shingle leave over must suffice for the
similarity; all pairs for which both hold are compared on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.words import mix, pieces, split_words, windows
from shopkeep.session import stored

BANDS, ROWS = 25, 5
#: Central documents with which the members of a bucket are compared.
CENTRES = 12
#: Shingles are counted in so many slots (as a power of two) to tell rare ones from frequent ones.
SLOT_BITS = 20
#: First factor of the permutation that is shifted.
STEP = 0x21F0AAAD


def _scatter(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(a)
    x ^= x >> np.uint32(15)
    x *= np.uint32(b)
    x ^= x >> np.uint32(16)
    return x


def band_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of every band for several sets laid end to end; set ``i`` starts at ``first[i]`` and isn't empty."""
    places = _scatter((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    # The second permutation multiplies, folds and multiplies; after its first step a shift is a sum.
    places *= np.uint32(STEP)
    shifted, folded = np.empty_like(places), np.empty_like(places)
    keys = np.empty((len(first), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(first), band, np.uint64)
        for row in range(ROWS):
            np.add(places, np.uint32((band * ROWS + row) * STEP % 2**32), out=shifted)
            np.right_shift(shifted, np.uint32(15), out=folded)
            np.bitwise_xor(shifted, folded, out=shifted)
            np.multiply(shifted, np.uint32(0xD35A2D97), out=shifted)
            key = mix(key ^ np.minimum.reduceat(shifted, first).astype(np.uint64))
        keys[:, band] = key
    return keys.view(np.int64)


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of all texts laid end to end, and where each text's begin (and the last one's end)."""
    hashes, _, first = windows(split_words(texts), size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, size of the shingle set, a digest that equal sets share, and the band keys (null for empty sets)."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, first = _shingle_sets(piece.column("text"), size)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            keys: list = [None] * len(sizes)
            if len(full):
                for i, key in zip(full, band_keys(shingles, first[full])):
                    keys[i] = key
            digests = [
                hashlib.blake2b(shingles[a:b], digest_size=16).digest() if a < b else None
                for a, b in zip(first[:-1].tolist(), first[1:].tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(sizes),
                    pa.array(digests, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    )


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and the distinct shingles of every document."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, first = _shingle_sets(piece.column("text"), size)
            found = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), found], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id bigint, shingles array<bigint>")


def band_members(sets: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and size ``n`` of every bucket of several sets, from one row (``doc_id``, ``bands``) for each."""
    keys = sets.select("doc_id", F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "shared-bands")
    return stored(keys.join(shared, "key"), "band-members")


def central_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of every member of a bucket with the bucket's central documents."""
    weight = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centres = (
        members.join(weight, "doc_id")
        .groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(CENTRES)).alias("lane"))
        .agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("centre"))
    )
    return (
        members.join(stored(centres.select("key", "centre"), "band-centres"), "key")
        .filter("doc_id <> centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, size ``n`` of its set, and ``rarest``: its rarest shingles, one of which any similar set has too.

    The first ``n_short`` of them suffice for a similar set that isn't smaller.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            shingles = batch.column("shingles").flatten().to_numpy().view(np.uint64)
            seen += np.bincount((shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(seen))
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "n"])

    counts = sets.select("shingles").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    frequency = np.zeros(1 << SLOT_BITS, np.int64)
    frequency[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes, short, rarest = batch.column("shingles"), [], [], []
            for i in range(batch.num_rows):
                mine = shingles[i].values.to_numpy().view(np.uint64)
                n = len(mine)
                order = np.lexsort((mine, shared.value[(mine >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]))
                sizes.append(n)
                short.append(n + 1 + -2 * percent * n // (100 + percent))
                rarest.append(mine[order[: n + 1 + -percent * n // 100]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(short, pa.int64()),
                    pa.array(rarest, pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "n_short", "rarest"],
            )

    return sets.select("doc_id", "shingles").mapInArrow(
        pick, "doc_id bigint, n bigint, n_short bigint, rarest array<bigint>"
    )


def pairs_between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a`` < ``b`` that may be similar, of different ``groups``, among members of buckets with several groups."""
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("group")
    )
    grouped = stored(grouped, "grouped-members")
    mixed = stored(grouped.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).filter("a <> b"), "mixed-bands")
    several = grouped.join(mixed.select("key"), "key").select("doc_id", "group").distinct()
    rows = rarest_shingles(sets, percent).join(several.hint("merge"), "doc_id")
    rows = rows.select("doc_id", "group", "n", "n_short", F.posexplode("rarest").alias("at", "shingle"))
    rows = stored(rows.withColumn("short", F.col("at") < F.col("n_short")).drop("n_short"), "rarest-shingles")
    # Members of a shingle's largest group are compared only with those of its other groups.
    sizes = rows.groupBy("shingle", "group").agg(F.count("*").alias("size"), F.max("short").alias("short"))
    largest = sizes.groupBy("shingle").agg(
        F.max_by("group", F.struct("size", "group")).alias("largest"), F.count("*").alias("many"), F.max("short").alias("short")
    )
    largest = stored(largest.filter("many > 1 and short").select("shingle", "largest"), "shared-shingles")
    rows = stored(rows.join(largest, "shingle").withColumn("inner", F.col("group") == F.col("largest")), "shared-rarest")
    sides = F.when(F.col("inner"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = rows.filter("short").select("shingle", F.explode(sides).alias("inner"), *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "group", "n", "at")])
    left = F.least(F.col("n") - F.col("at"), F.col("n_a") - F.col("at_a"))
    return (
        small.join(rows, ["shingle", "inner"])
        .filter("group_a <> group and n_a <= n")
        .filter((100 + percent) * left >= percent * (F.col("n") + F.col("n_a")))
        .select(F.least("doc_id_a", "doc_id").alias("a"), F.greatest("doc_id_a", "doc_id").alias("b"))
        .distinct()
    )


def confirmed_links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle ``sets`` have a Jaccard similarity of at least ``percent`` / 100."""
    size_a, size_b = F.size("shingles_a"), F.size("shingles_b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .filter(100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
        .filter((100 + percent) * both >= percent * (size_a + size_b))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its ``links`` (``src``, ``dst``) lead to.

    Every round merges each node with the neighbour that a hash ranks first and
    drops the links within merged nodes, so that large groups shrink at once and
    long chains by a constant factor.
    """
    links = stored(links.filter("src <> dst").distinct(), "links")
    names = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    names = stored(names.select("node", F.col("node").alias("root")), "nodes")
    turn = 0
    while not links.isEmpty():
        turn += 1
        near = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        best = near.groupBy(F.col("src").alias("root")).agg(
            F.min(F.struct(F.xxhash64("dst", F.lit(turn)).alias("rank"), F.col("dst").alias("to"))).alias("best")
        )
        own = F.struct(F.xxhash64("root", F.lit(turn)).alias("rank"), F.col("root").alias("to"))
        moved = stored(best.select("root", F.least(own, "best")["to"].alias("to")), "merged-nodes")
        names = stored(names.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "nodes")
        links = links.join(moved.select(F.col("root").alias("src"), F.col("to").alias("a")), "src")
        links = links.join(moved.select(F.col("root").alias("dst"), F.col("to").alias("b")), "dst")
        links = links.filter("a <> b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        links = stored(links.distinct(), "links")
    smallest = stored(names.groupBy("root").agg(F.min("node").alias("component")), "smallest-nodes")
    return names.join(smallest, "root").select("node", "component")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by links of at least ``percent`` / 100 Jaccard similarity.

    Shingles are runs of ``size`` words, A-Z compared as a-z; a shorter text is
    one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (true for that document).

    Null, empty and blank texts have no shingles and form groups of their own.
    Rows that repeat a ``doc_id`` are one document to the links and each keep
    their row. Rows with a null ``doc_id`` join the group of an equal text with
    an id, or else have a null group and are kept. Other columns are ignored.
    """
    signed = stored(signatures(docs, size), "signatures")
    sets = stored(
        signed.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")),
        "distinct-sets",
    )
    members = band_members(sets.filter("doc_id is not null"))
    # The ids grow with the corpus, so they are never broadcast, also while they are few.
    ids = members.select("doc_id").distinct().hint("merge")
    shingles = shingle_sets(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), size)
    shingles = stored(shingles.dropDuplicates(["doc_id"]), "shingle-sets")
    links = confirmed_links(shingles, stored(central_pairs(members), "pairs"), percent)
    groups = stored(components(links), "groups")
    pairs = stored(pairs_between_groups(members, groups, shingles, percent), "pairs-between-groups")
    found = stored(confirmed_links(shingles, pairs, percent), "links-between-groups")
    if not found.isEmpty():
        groups = components(found.union(groups.select("node", "component")))
    of_set = stored(
        sets.select("digest", "doc_id")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("digest", F.coalesce("component", "doc_id").alias("group")),
        "group-of-set",
    )
    component = F.coalesce("group", "doc_id")
    return signed.join(of_set, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=85)
