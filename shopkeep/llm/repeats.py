"""Passages of many words that stand more than once in a corpus.

Hashing and shuffling every window of every text would move several times the
corpus. Instead each text first sends hashes from a small share of its places,
its anchors, chosen so that two copies of a passage always share one. Only the
windows around anchors that occur twice are then hashed in full and counted.

Two ways to choose anchors are offered: windows at difference-cover places, and
sparse suffixes that start at content-selected minimisers.

Hashes travel packed, one row for each piece of text (about two megabytes) and
bucket of hash values. A piece names a hash once, however often it holds it, and
no pairs of places are ever formed, so passages with very many copies stay cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopkeep.llm.words import BLANKS, hash_runs, mix, pieces, run_starts, split_words
from shopkeep.session import stored

#: Any two places reach members of the cover together after one shift of less than the period.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
#: Any so many places in a row hold a minimiser.
SPREAD = 20
#: Text per bucket of hashes; keeps a bucket to a few megabytes.
BUCKET_BYTES = 4 << 20
LEAST_BUCKETS = 512

#: Takes the word hashes of several texts, where each text begins, and the passage size.
#: Gives the anchors' places, one row of hashes for each, and their length in words.
Anchors = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, int]]

_SENT = "bucket int, piece bigint, keys array<string>, first array<bigint>, hashes binary, places binary"
_SPANS = "array<struct<start: bigint, length: bigint>>"


def cover_anchors(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Shortened windows that start at difference-cover places.

    Moving both copies of a passage on by the same suitable number of words,
    less than the period, puts both on cover places with the shortened window
    still inside the passage.
    """
    length = size - PERIOD + 1
    start, many = run_starts(first, length)
    start = start[np.isin(np.arange(PERIOD), COVER)[(start - np.repeat(first[:-1], many)) % PERIOD]]
    return start, hash_runs(hashes, start, length)[:, None], length


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def suffix_anchors(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffixes that start at minimisers of word pairs, ordered by the hashes of their first words.

    A suffix is keyed by two blocks: half of the words that a shared passage is
    certain to hold from its first minimiser on, then all of them.
    """
    length = size - SPREAD + 1
    start, _ = run_starts(first, length)
    pairs = mix(hashes + (np.append(hashes[1:], np.uint64(0)) << np.uint64(1)))
    edge = np.full(SPREAD - 1, 2**64 - 1, np.uint64)
    least = _slide(np.minimum, np.concatenate([edge, pairs, edge]), SPREAD)
    least[: SPREAD - 1] = least[len(least) - SPREAD + 1 :] = 0
    start = start[(_slide(np.maximum, least, SPREAD) == pairs)[start]]
    keys = [hash_runs(hashes, start, n) for n in (length // 2, length)]
    return start, np.stack(keys, 1), length


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of hashes and compare neighbours: which rows have an equal one, and which are the first of their kind."""
    order = np.lexsort(keys.T[::-1])
    same = (keys[order[1:]] == keys[order[:-1]]).all(1)
    again, leads = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    leads[order[1:][same]] = False
    return again, leads


def _sent(keys: pa.Array, first: np.ndarray, places: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row for each bucket that gets hashes, and one with the piece's texts and the repeats within the piece."""
    names = keys.to_pylist()
    piece = int.from_bytes(hashlib.blake2b("\n".join(names).encode(), digest_size=7).digest(), "big")
    again, leads = _repeated(hashes)
    known = places[again]
    places, hashes = places[leads], hashes[leads]
    bucket = ((hashes[:, 0] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
    n = len(parts)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([*(bucket[p[0]] for p in parts), piece % buckets], pa.int32()),
            pa.array([piece] * (n + 1), pa.int64()),
            pa.array([None] * n + [names], pa.list_(pa.string())),
            pa.array([None] * n + [first], pa.list_(pa.int64())),
            pa.array([*(hashes[p].tobytes() for p in parts), None], pa.binary()),
            pa.array([x.astype(np.int32).tobytes() for x in (*(places[p] for p in parts), known)], pa.binary()),
        ],
        ["bucket", "piece", "keys", "first", "hashes", "places"],
    )


def _repeated_spans(sent: DataFrame, width: int, before: int, after: int) -> DataFrame:
    """For every text with a hash that occurs twice: ``key`` and the words from ``before`` to ``after`` such places."""

    def compare(bucket: pa.Table) -> pa.Table:
        rows = bucket.select(["piece", "keys", "first", "hashes", "places"]).to_pylist()
        hashed = [r for r in rows if r["hashes"] is not None]
        found = [r for r in rows if r["hashes"] is None]
        if hashed:
            keys = np.frombuffer(b"".join(r["hashes"] for r in hashed), np.uint64).reshape(-1, width)
            places = np.frombuffer(b"".join(r["places"] for r in hashed), np.int32)
            again, _ = _repeated(keys)
            cuts = np.cumsum([len(r["places"]) // 4 for r in hashed])[:-1]
            for r, at, hit in zip(hashed, np.split(places, cuts), np.split(again, cuts)):
                if hit.any():
                    found.append(r | {"places": at[hit].tobytes()})
        return pa.Table.from_pylist(found, pa.schema([bucket.schema.field(c) for c in ("piece", "keys", "first", "places")]))

    def gather(piece: pa.Table) -> pa.Table:
        named = next(r for r in piece.select(["keys", "first"]).to_pylist() if r["keys"] is not None)
        first = np.array(named["first"], np.int64)
        places = np.unique(np.frombuffer(b"".join(piece.column("places").to_pylist()), np.int32)).astype(np.int64)
        text = np.searchsorted(first, places, "right") - 1
        start = np.maximum(places - before, first[text])
        end = np.minimum(places + after, first[text + 1])
        opens = np.ones(len(places), bool)
        opens[1:] = (start[1:] > end[:-1]) | (text[1:] != text[:-1])
        head = np.flatnonzero(opens)
        tail = np.append(head[1:], len(places)) - 1 if len(places) else head
        of_text: dict[int, list] = {}
        for t, a, b in zip(text[head], start[head] - first[text[head]], end[tail] - first[text[head]]):
            of_text.setdefault(int(t), []).append({"start": int(a), "length": int(b - a)})
        spans = {named["keys"][t]: found for t, found in of_text.items()}
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return pa.table({"key": pa.array(spans.keys(), pa.string()), "spans": pa.array(spans.values(), kind)})

    repeated = sent.groupBy("bucket").applyInArrow(
        compare, "piece bigint, keys array<string>, first array<bigint>, places binary"
    )
    spans = repeated.groupBy("piece").applyInArrow(gather, f"key string, spans {_SPANS}")
    return spans.groupBy("key").agg(F.any_value("spans").alias("spans"))


def _key():
    """Tells rows apart by id and text, so that repeated ids and null ids do no harm."""
    return F.concat_ws(":", F.lit("k"), F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def repeated_passages(docs: DataFrame, size: int, anchors: Anchors, lower: bool = False) -> DataFrame:
    """Find the words of ``docs`` (``doc_id``, ``text``) in runs of ``size`` words that also start anywhere else.

    Words are separated by blanks; ``lower`` compares A-Z as a-z. Returns one
    row for each document with such words: ``key`` (see ``with_passages``) and
    ``spans`` (first word and length in words, in order, apart from each other).
    Rows equal in id and text each count as a place, so all their long enough
    runs are repeats. Null texts have no words.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, total // BUCKET_BYTES)
    width = anchors(np.zeros(0, np.uint64), np.zeros(1, np.int64), size)[1].shape[1]
    length = anchors(np.zeros(0, np.uint64), np.zeros(1, np.int64), size)[2]

    def send_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), BLANKS, lower)
            places, hashes, _ = anchors(words.hashes(), words.first, size)
            yield _sent(piece.column("key"), words.first, places, hashes, buckets)

    def send_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), BLANKS, lower)
            start, _ = run_starts(words.first, size)
            near = np.zeros(len(words.start) + 1, np.int64)
            for begin, spans in zip(words.first, piece.column("spans").to_pylist()):
                for s in spans:
                    near[begin + s["start"]] += 1
                    near[begin + s["start"] + s["length"]] -= 1
            start = start[np.cumsum(near)[start] > 0]
            hashes = hash_runs(words.hashes(), start, size)[:, None]
            yield _sent(piece.column("key"), words.first, start, hashes, buckets)

    keyed = docs.select(_key().alias("key"), "text")
    near = stored(_repeated_spans(keyed.mapInArrow(send_anchors, _SENT), width, size - length, 1), "repeated-anchors")
    return stored(
        _repeated_spans(keyed.join(near, "key").mapInArrow(send_windows, _SENT), 1, 0, size), "repeated-passages"
    )


def with_passages(docs: DataFrame, passages: DataFrame, carry: list[str]) -> DataFrame:
    """Add ``spans`` (null if none) to every document: ``doc`` (a struct of the columns in ``carry``) and ``spans``."""
    doc = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc")
    return docs.select(_key().alias("key"), doc).join(passages, "key", "left").select("doc", "spans")


def without_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """Drop the words in ``spans`` from the texts of ``with_passages``.

    Returns ``doc``, ``kept`` (the other words joined by one space), ``n_words``
    and ``n_removed``. A null text gives an empty one.
    """

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), BLANKS, lower=False)
            keep = np.ones(len(words.start), bool)
            for begin, spans in zip(words.first, piece.column("spans").to_pylist()):
                for s in spans or []:
                    keep[begin + s["start"] : begin + s["start"] + s["length"]] = False
            start, end = words.start[keep], words.end[keep]
            until = np.cumsum(end - start + 1)
            at = np.repeat(start - np.append(0, until[:-1])[: len(start)], end - start + 1) + np.arange(
                until[-1] if len(until) else 0
            )
            kept = words.data[np.minimum(at, len(words.data) - 1)] if len(at) else np.zeros(0, np.uint8)
            kept[until - 1] = 0x20
            n_kept = np.diff(np.append(0, np.cumsum(keep))[words.first])
            bounds = np.append(0, until)[np.append(0, np.cumsum(n_kept))]
            texts = [kept[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc"),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(words.counts, pa.int64()),
                    pa.array(words.counts - n_kept, pa.int64()),
                ],
                ["doc", "kept", "n_words", "n_removed"],
            )

    rows = found.select("doc", F.col("doc")[text].alias("text"), "spans")
    counts = [StructField(n, LongType()) for n in ("n_words", "n_removed")]
    return rows.mapInArrow(remove, StructType([found.schema["doc"], StructField("kept", StringType()), *counts]))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the words in passages of 35 words that also stand elsewhere."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_passages(docs, repeated_passages(docs, 35, cover_anchors), ["doc_id", "text"])
    return without_passages(found).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_suffixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold passages of at least 50 words which repeat in the corpus, with all those passages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_passages(docs, repeated_passages(docs, 50, suffix_anchors, lower=True), ["doc_id"])
    lengths = F.transform("spans", lambda s: s["length"])
    return found.filter("spans is not null").select(
        "doc.doc_id",
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_repeated"),
        F.array_max(lengths).alias("longest"),
        "spans",
    )
