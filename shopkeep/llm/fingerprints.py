"""Short fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash: the five-word shingles of a text are hashed once, and
the leading bits of a hash name its bin. A bin keeps its least hash. An empty bin
borrows from a full one, picked at random but alike for all texts (optimal
densification). The low byte of every bin makes the fingerprint. Bytes also agree
by chance, which the estimate takes into account. Everything runs as Spark SQL
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.session import stored

SHINGLE = 5
BIN_BITS = 7
CODE_BITS = 8
#: Random bins that an empty bin tries one by one before it ranks all full ones.
TRIES = 12
#: Neighbouring ids handled together, and blocks of ids grouped together, as powers of two.
BLOCK_BITS, GROUP_BITS = 9, 14


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS).cast("int")


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words, or of all words if there are fewer."""
    several = F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])
    )
    return F.when(F.size(words) >= SHINGLE, several).otherwise(F.array(F.xxhash64(words)))


def _codes(least: Column, bins: Column) -> Column:
    """The low byte of every bin; ``least`` holds the full bins' hashes and ``bins`` maps bins to them."""

    def value(b: Column) -> Column:
        tries = [bins[F.pmod(F.xxhash64(b, F.lit(t)), F.lit(2**BIN_BITS)).cast("int")] for t in range(TRIES)]
        borrowed = F.array_min(F.transform(least, lambda x: F.struct(F.xxhash64(b, _bin(x)).alias("by"), x.alias("x"))))
        return F.coalesce(bins[b], *tries, borrowed["x"])

    return F.transform(
        F.sequence(F.lit(0), F.lit(2**BIN_BITS - 1)),
        lambda b: (value(b).bitwiseAND(2**CODE_BITS - 1) - 2 ** (CODE_BITS - 1)).cast("tinyint"),
    )


def fingerprint(text: Column) -> Column:
    """One byte for each bin of the text; null and blank texts have an empty array."""

    def of_hashes(hashes: Column) -> Column:
        least = F.filter(hashes, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(hashes, i - 1))))
        return _given(least, lambda m: _given(F.map_from_arrays(F.transform(m, _bin), m), lambda bins: _codes(m, bins)))

    words = F.transform(F.split(F.trim(text), r"\s+"), lambda w: F.xxhash64(w))
    codes = _given(words, lambda w: _given(F.sort_array(_shingles(w)), of_hashes))
    return F.when(text.rlike(r"\S"), codes).otherwise(F.array().cast("array<tinyint>"))


def packed(codes: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(codes, lambda c: F.substring(F.hex(c.cast("int") + 384), 2, 2)), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their fingerprints, less the agreement expected by chance.

    Two texts without words are alike (1), one with and one without aren't (0).
    """
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda s: s)) / 2**BIN_BITS
    chance = 2.0**-CODE_BITS
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
        .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
    )


def _with_previous(keys: DataFrame, bits: int) -> DataFrame:
    """Add to ``key``, ``high`` the ``high`` of the next smaller key, as ``before``.

    Keys are compared within groups of bounded width, and the first of a group
    looks at the groups before, so that no task sorts all keys.
    """
    top = bits + GROUP_BITS >= 64
    group = F.lit(0).cast("bigint") if top else F.shiftright("key", GROUP_BITS)
    inside = keys.select("key", "high", group.alias("group")).withColumn(
        "before", F.lag("high").over(Window.partitionBy("group").orderBy("key"))
    )
    if top:
        return inside.drop("group")
    groups = keys.groupBy(F.shiftright("key", GROUP_BITS).alias("key")).agg(F.max("high").alias("high"))
    outer = _with_previous(groups, bits + GROUP_BITS).select(F.col("key").alias("group"), F.col("before").alias("far"))
    return inside.join(outer, "group", "left").select("key", "high", F.coalesce("before", "far").alias("before"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the row with the next smaller ``doc_id`` (for the smallest: the largest).

    Rows that repeat an id follow each other by text. Rows without an id get null.
    """
    block = F.shiftright("doc_id", BLOCK_BITS)
    there = docs.filter("doc_id is not null")
    blocks = there.groupBy(block.alias("key")).agg(F.max("doc_id").alias("high"))
    blocks = stored(_with_previous(blocks, BLOCK_BITS), "blocks-of-ids")
    largest = blocks.agg(F.max("high")).first()[0]
    givers = blocks.select(F.col("key").alias("block"), F.coalesce("before", F.lit(largest)).alias("doc_id"))
    given = stored(
        there.join(givers, "doc_id")
        .groupBy("block")
        .agg(F.max_by(F.struct(*columns), F.coalesce("text", F.lit(""))).alias("given")),
        "next-of-blocks",
    )
    order = Window.partitionBy("block").orderBy("doc_id", "text")
    rows = docs.withColumn("block", block).withColumn("next", F.lag(F.struct(*columns)).over(order))
    return rows.join(given, "block", "left").select(
        *docs.columns, F.when(F.col("doc_id").isNotNull(), F.coalesce("next", "given")).alias("next")
    )


def fingerprints_after_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well fingerprints tell an edited text from another: each document, with its last third overwritten, and the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(docs.withColumn("codes", fingerprint(F.col("text"))), ["text", "codes"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), third))
    both = marked.select(
        "doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "codes", F.col("next.codes").alias("next_codes")
    ).withColumn("edited_codes", fingerprint(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        packed(F.col("codes")).alias("fingerprint"),
        packed(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        F.coalesce(likeness(F.col("codes"), F.col("next_codes")), F.lit(0.0)).alias("near_next"),
    )
