"""Which tokens of two vocabularies cover the same stretches of text.

Both token sequences of a text are lists of places where tokens end. The ends of
the shorter list are looked up in the longer one by galloping: from a guess, steps
of doubling width find a range that holds the place, and halving the range finds
it. The ends that both lists share cut the text into the smallest groups of tokens
that cover the same bytes, and every token of one vocabulary is linked with the
other's tokens in its group.

How many documents link a pair of ids is counted in pieces of a few megabytes of
text, so that a pair found everywhere is one row per piece and not one per document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopkeep.llm.words import pieces
from shopkeep.session import stored

#: Text whose linked pairs are counted together, and text aligned at once: some 200 bytes of memory for each of its bytes.
PIECE_BYTES, ALIGNED_BYTES = 2 << 20, 256 << 10
#: Words whose tokens a task remembers, and new words encoded at once.
REMEMBERED, TOGETHER = 300_000, 1024
#: Groups with more links than this are counted by distinct ids.
MANY_LINKS = 256

#: A link between ids ``a`` and ``b`` as one document holds it: its place among the piece's links and how often.
_HELD = np.dtype([("at", "<i4"), ("times", "<i8")])
_SIZES = [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups")]


@dataclass
class Groups:
    """Tokens of several texts laid end to end, cut into groups that cover the same bytes.

    Group ``g`` has the ids ``a[a_cuts[g]:a_cuts[g + 1]]`` and ``b[b_cuts[g]:b_cuts[g + 1]]``;
    text ``i`` has the groups ``first[i]`` to ``first[i + 1]``.
    """

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    first: np.ndarray


def gallop(ends: np.ndarray, wanted: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """The first place in the rising ``ends`` that isn't below each of ``wanted``, searched outwards from ``guess``."""
    low, high, last = guess.copy(), guess.copy(), len(ends) - 1
    step, ahead = 1, np.flatnonzero(ends[guess] < wanted)
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, last)
        ahead, step = ahead[ends[high[ahead]] < wanted[ahead]], 2 * step
    step, behind = 1, np.flatnonzero((low > 0) & (low == guess))
    behind = behind[ends[low[behind] - 1] >= wanted[behind]]
    while len(behind):
        high[behind] = low[behind] - 1
        low[behind] = np.maximum(low[behind] - step, 0)
        behind, step = behind[low[behind] > 0], 2 * step
        behind = behind[ends[low[behind] - 1] >= wanted[behind]]
    wide = np.flatnonzero(low < high)
    while len(wide):
        middle = (low[wide] + high[wide]) >> 1
        less = ends[middle] < wanted[wide]
        low[wide[less]], high[wide[~less]] = middle[less] + 1, middle[~less]
        wide = wide[low[wide] < high[wide]]
    return low


class Aligner:
    """Encodes texts with a byte-level BPE file of ``tokenizers`` (A) and a ``sentencepiece`` model (B) and groups the tokens."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        a_names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        alphabet = {letter: bytes([byte]) for byte, letter in enumerate(_letters())}
        self.a_bytes = [b"".join(alphabet.get(c, c.encode()) for c in name) for name in a_names]
        b_names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(b_names)
        ]
        if any("▁" in name.strip("▁") for name in b_names):
            raise ValueError(f"{b_path} has tokens that reach across words")
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in known]) for known in (self.a_bytes, self.b_bytes))
        n = max(len(a_names), len(b_names))
        self.n_ids, self.numbers = n, pa.array([f"{i}{mark}" for mark in ",|;" for i in range(n)])
        self._remembered: dict[str, tuple[bytes, bytes]] = {}
        self._met_again: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        """Encode words, each with a space before it, as one text; no tokens where they don't give back the word."""
        text = " " + " ".join(words)
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        if b"".join(map(self.a_bytes.__getitem__, a)) == text.encode() == b"".join(map(self.b_bytes.__getitem__, b)):
            ends, parts = np.cumsum(pc.binary_length(pa.array(words)).to_numpy() + 1), []
            for ids, sizes in ((np.array(a, np.int32), self.a_sizes), (np.array(b, np.int32), self.b_sizes)):
                cuts, joined = 4 * np.searchsorted(np.cumsum(sizes[ids]), ends) + 4, ids.tobytes()
                parts.append([joined[x:y] for x, y in pairwise([0, *cuts.tolist()])])
            self._remembered.update(zip(words, zip(*parts)))
        elif len(words) > 1:
            # Halves, so that one such word among many costs few more calls.
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])
        else:
            self._remembered[words[0]] = b"", b""

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Ids by A and B, as 32-bit integers, of a space and each text; none if either doesn't give back the text."""
        if len(self._remembered) > REMEMBERED:
            # Most words of a corpus are met once; those met again are worth their memory.
            kept = self._met_again if len(self._met_again) < REMEMBERED // 2 else ()
            self._remembered, self._met_again = {w: self._remembered[w] for w in kept}, set()
        known = self._remembered
        # Neither vocabulary has tokens across a single space between two words.
        split = [re.split(r" (?<=\S )(?=\S)", text) if text else [] for text in texts]
        words = set(chain.from_iterable(split))
        new = words.difference(known)
        self._met_again |= words - new
        # White space at a word's edge would merge with the space beside it.
        plain = [w for w in new if w == w.strip()]
        for word in new.difference(plain):
            self._learn([word])
        for i in range(0, len(plain), TOGETHER):
            self._learn(plain[i : i + TOGETHER])
        a, b = [], []
        for words in split:
            found = [known[w] for w in words]
            of_a = [f[0] for f in found]
            whole = all(of_a)
            a.append(b"".join(of_a) if whole else b"")
            b.append(b"".join([f[1] for f in found]) if whole else b"")
        return a, b

    def align(self, texts: list[str | None]) -> Groups:
        """Tokens of every text in groups that cover the same bytes."""
        found = self.encode(texts)
        a, b = (np.frombuffer(b"".join(f), np.int32) for f in found)
        a_first, b_first = (np.cumsum([0] + [len(x) // 4 for x in f]) for f in found)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        swap = len(a) > len(b)
        short, long = (b_ends, a_ends) if swap else (a_ends, b_ends)
        short_first, long_first = (b_first, a_first) if swap else (a_first, b_first)
        # A token's place within its text is a good guess for its place in the other list.
        n_short, n_long = np.diff(short_first), np.diff(long_first)
        within = np.arange(len(short)) - np.repeat(short_first[:-1], n_short)
        guess = np.repeat(long_first[:-1], n_short) + within * np.repeat(n_long, n_short) // np.repeat(np.maximum(n_short, 1), n_short)
        place = gallop(long, short, guess) if len(short) else guess
        shared = np.flatnonzero(long[place] == short) if len(short) else place
        cuts = np.append(0, shared + 1), np.append(0, place[shared] + 1)
        a_cuts, b_cuts = cuts[::-1] if swap else cuts
        return Groups(a, b, a_cuts, b_cuts, np.searchsorted(a_cuts, a_first))

    def written(self, g: Groups) -> pa.Array:
        """The groups of every text as ``a1,a2|b1;a3|b2,b3``."""
        marks_a, marks_b = np.zeros(len(g.a), np.int64), np.zeros(len(g.b), np.int64)
        marks_a[g.a_cuts[1:] - 1], marks_b[g.b_cuts[1:] - 1] = 1, 2
        order = np.empty(len(g.a) + len(g.b), np.int64)
        order[np.arange(len(g.a)) + np.repeat(g.b_cuts[:-1], np.diff(g.a_cuts))] = marks_a * self.n_ids + g.a
        order[np.arange(len(g.b)) + np.repeat(g.a_cuts[1:], np.diff(g.b_cuts))] = marks_b * self.n_ids + g.b
        ends = (g.a_cuts + g.b_cuts)[g.first].astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.numbers.take(pa.array(order))), "")
        return pc.utf8_rtrim(joined, ";")


def _letters() -> list[str]:
    """The letters by which byte-level vocabularies write the bytes 0 to 255: printable ones as they are, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def links(g: Groups, n_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text, pair of ids (``a * n_b + b``) linked in it, and the number of such links, by text and pair."""
    a_many, b_many = np.diff(g.a_cuts), np.diff(g.b_cuts)
    text = np.repeat(np.arange(len(g.first) - 1), np.diff(g.first))
    n = a_many * b_many
    few = np.flatnonzero(n <= MANY_LINKS)
    n_few, b_few = np.repeat(n[few], n[few]), np.repeat(b_many[few], n[few])
    inside = np.arange(len(n_few)) - np.repeat(np.cumsum(n[few]) - n[few], n[few])
    a = g.a[np.repeat(g.a_cuts[few], n[few]) + inside // b_few].astype(np.int64)
    keys = [np.repeat(text[few], n[few]) << 32 | a * n_b + g.b[np.repeat(g.b_cuts[few], n[few]) + inside % b_few]]
    times = [np.ones(len(n_few), np.int64)]
    for i in np.flatnonzero(n > MANY_LINKS):
        a, a_times = np.unique(g.a[g.a_cuts[i] : g.a_cuts[i + 1]], return_counts=True)
        b, b_times = np.unique(g.b[g.b_cuts[i] : g.b_cuts[i + 1]], return_counts=True)
        keys.append((text[i] << 32 | a.astype(np.int64)[:, None] * n_b + b).ravel())
        times.append(np.outer(a_times, b_times).ravel())
    keys, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    return keys[new] >> 32, keys[new] & 0xFFFFFFFF, np.add.reduceat(times[order], new) if len(keys) else keys


@lru_cache(2)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def _sizes(g: Groups) -> list[np.ndarray]:
    """Tokens by A, tokens by B and groups of every text."""
    return [np.diff(g.a_cuts[g.first]), np.diff(g.b_cuts[g.first]), np.diff(g.first)]


def token_groups(docs: DataFrame, a_path: str, b_path: str, carry: list[str]) -> DataFrame:
    """Groups of A and B tokens that cover the same bytes of a space and the ``text``.

    ``a_path`` names a byte-level BPE file of ``tokenizers`` and ``b_path`` a
    ``sentencepiece`` model, both readable on every executor. Returns ``doc`` (a
    struct of the columns named in ``carry``), ``n_a``, ``n_b``, ``n_groups`` and
    ``groups``, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor have texts that either vocabulary
    doesn't give back byte by byte. Repeated rows are each aligned.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), "text")

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for piece in pieces(batches, "text", ALIGNED_BYTES):
            g = aligner.align(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc"), *map(pa.array, _sizes(g)), aligner.written(g)], ["doc", "n_a", "n_b", "n_groups", "groups"]
            )

    return rows.mapInArrow(align, StructType([rows.schema["doc"], *_SIZES, StructField("groups", StringType())]))


def linked_piece(aligner: Aligner, piece: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """The documents of a piece with their links, and every linked pair with the number of documents that hold it."""
    n_b, found, digests, done = len(aligner.b_bytes), [], [], 0
    for part in pieces([piece], "text", ALIGNED_BYTES):
        g = aligner.align(part.column("text").to_pylist())
        text, pair, times = links(g, n_b)
        found.append((text + done, pair, times, np.transpose(_sizes(g))))
        digests += [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in aligner.written(g).to_pylist()]
        done += part.num_rows
    text, pair, times, sizes = map(np.concatenate, zip(*found))
    pairs, at, documents = np.unique(pair, return_inverse=True, return_counts=True)
    held = np.empty(len(pair), _HELD)
    held["at"], held["times"] = at, times
    cuts = np.searchsorted(text, np.arange(piece.num_rows + 1))
    parts = [
        piece.column("doc"),
        *map(pa.array, sizes.T.copy()),
        pa.array(digests),
        pa.array([held[x:y].tobytes() for x, y in zip(cuts[:-1], cuts[1:])], pa.binary()),
    ]
    documents_in = pa.StructArray.from_arrays(parts, ["doc", "n_a", "n_b", "n_groups", "groups_sha256", "held"])
    pairs_in = pa.StructArray.from_arrays(
        [pa.array(pairs // n_b, pa.int32()), pa.array(pairs % n_b, pa.int32()), pa.array(documents, pa.int64())],
        ["a", "b", "documents"],
    )
    return documents_in, pairs_in


def _linked_pieces(docs: DataFrame, a_path: str, b_path: str, carry: list[str]) -> DataFrame:
    """One row per piece of text, with what ``linked_piece`` finds in it."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), "text")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = _aligner(a_path, b_path), TaskContext.get().partitionId()
        for i, piece in enumerate(pieces(batches, "text", PIECE_BYTES)):
            found = linked_piece(aligner, piece)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows) for rows in found]
            yield pa.RecordBatch.from_arrays([pa.array([task << 32 | i], pa.int64()), *lists], ["piece", "docs", "pairs"])

    of_docs = StructType([rows.schema["doc"], *_SIZES, StructField("groups_sha256", StringType()), StructField("held", BinaryType())])
    of_pairs = StructType([StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("documents", LongType())])
    kinds = [StructField("piece", LongType()), StructField("docs", ArrayType(of_docs)), StructField("pairs", ArrayType(of_pairs))]
    return rows.mapInArrow(link, StructType(kinds))


def linked_documents(docs: DataFrame, a_path: str, b_path: str, carry: list[str]) -> DataFrame:
    """How usual the links between each document's A and B tokens are in the whole corpus.

    Takes what ``token_groups`` takes. Tokens of one group are linked, each A with
    each B. The count of a pair of ids is the number of documents that link it.
    Returns per document ``doc``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``
    (SHA-256 of the written groups, empty without tokens), ``n_links``, ``n_best``
    (links whose count is the highest that their A id has with any B id) and
    ``count_sum`` (the counts of all links together).
    """
    found = stored(_linked_pieces(docs, a_path, b_path, carry), "linked-pieces")
    pairs = found.select("piece", F.posexplode("pairs").alias("at", "pair")).select("piece", "at", "pair.*")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("documents").alias("count")), "linked-pairs")
    # One row per A id: the vocabulary bounds the table.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    counted = pairs.select("piece", "at", "a", "b").join(counts, ["a", "b"])
    counted = counted.select(F.col("piece").alias("of"), "at", "count", "best")

    def sum_up(docs: pa.Table, counted: pa.Table) -> pa.Table:
        at = counted.column("at").to_numpy()
        count, best = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
        count[at], best[at] = counted.column("count").to_numpy(), counted.column("best").to_numpy()
        rows = docs.column("docs").combine_chunks().flatten()
        sums = np.zeros((3, len(rows)), np.int64)
        for i, held in enumerate(rows.field("held")):
            held = np.frombuffer(held.as_buffer(), _HELD)
            times = held["times"]
            sums[:, i] = times.sum(), times[best[held["at"]]].sum(), times @ count[held["at"]]
        names = ["doc", "n_a", "n_b", "n_groups", "groups_sha256"]
        columns = [rows.field(n) for n in names] + [pa.array(s) for s in sums]
        return pa.table(columns, [*names, "n_links", "n_best", "count_sum"])

    of_docs = found.schema["docs"].dataType.elementType
    kinds = [f for f in of_docs.fields if f.name != "held"] + [StructField(n, LongType()) for n in ("n_links", "n_best", "count_sum")]
    return (
        found.select("piece", "docs").groupBy("piece").cogroup(counted.groupBy("of")).applyInArrow(sum_up, StructType(kinds))
    )


def token_links_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary correspond in every document."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"]
    found = linked_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", ["doc_id"])
    return found.select("doc.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
