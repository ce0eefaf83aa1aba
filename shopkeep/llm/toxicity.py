"""Toxicity scores from weak supervision.

Voters are short lexicons of whole words and of word beginnings that stand out in
documents labelled toxic. How often each combination of votes occurs in the whole
corpus is what a generative label model learns from: it estimates how accurate
each voter is and which voters merely repeat another (a tree links each voter to
the one it depends on most). A linear classifier is then trained on the model's
posterior labels, so that it also weighs words outside the lexicons.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopkeep.llm.sample import bounded_sample
from shopkeep.llm.words import NOT_ALPHANUMERIC, pieces, split_words
from shopkeep.session import stored

#: Labelled documents that voters and classifier are fitted on, at most.
FIT_ROWS = 12_000
FEATURE_BITS = 18
#: Bytes of a word's beginning; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
VOTERS_OF_KIND = 5
LEXICON = 20
CHOSEN = 4_000
#: How far a given label is trusted, and the label model, which overrules it when the voters agree.
LABEL_TRUST, MODEL_TRUST = 0.9, 0.95


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs; a feature is a hashed word or beginning, its kind in the top bits."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    document = np.repeat(np.arange(len(texts)), words.counts)
    shift = np.uint64(64 - FEATURE_BITS)
    found = []
    for kind, n in enumerate(BEGINNINGS):
        hashed = words.prefixes(n) if n else words.hashes()
        found.append((hashed >> shift).astype(np.int64) + (kind << FEATURE_BITS))
    return np.tile(document, len(BEGINNINGS)), np.concatenate(found)


def _distinct(document: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((document << 32) | feature)
    return both >> 32, both & 0xFFFFFFFF


def pick_voters(inside: np.ndarray, outside: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """A voter number (or -1) for every feature, from how many toxic and other documents hold it."""
    odds = np.log((inside + 0.1) / (n_toxic + 1)) - np.log((outside + 0.1) / (n_clean + 1))
    odds[inside < 2] = 0
    voter = np.full(len(inside), -1)
    whole = np.arange(len(inside)) < (1 << FEATURE_BITS)
    for kind, mine in enumerate((whole, ~whole)):
        ranked = np.flatnonzero(mine & (odds > 2))
        ranked = ranked[np.argsort(-odds[ranked] * np.sqrt(inside[ranked]), kind="stable")][: VOTERS_OF_KIND * LEXICON]
        voter[ranked] = kind * VOTERS_OF_KIND + np.arange(len(ranked)) % VOTERS_OF_KIND
    return voter


def votes(document: np.ndarray, feature: np.ndarray, n: int, voter: np.ndarray) -> np.ndarray:
    """One bit for each voter whose lexicon a document touches."""
    cast = voter[feature]
    out = np.zeros(n, np.int64)
    np.bitwise_or.at(out, document[cast >= 0], 1 << cast[cast >= 0])
    return out


class LabelModel:
    """P(label) and P(vote | label, vote that it depends on), fitted to counts of vote combinations by EM."""

    def __init__(self, n_voters: int, counts: np.ndarray, known: np.ndarray, rounds: int = 25):
        """``counts``: documents per combination; ``known``: labelled documents per combination and label."""
        self.bits = (np.arange(1 << n_voters)[:, None] >> np.arange(n_voters)) & 1
        rest = np.maximum(counts - known.sum(1), 0)
        share = (known + [0.5, 0.05]) / (known + [0.5, 0.05]).sum(1, keepdims=True)
        for _ in range(rounds):
            weight = known + rest[:, None] * share + 1e-6
            share = self._posterior(weight)
        self.toxic = share[:, 1]

    def _posterior(self, weight: np.ndarray) -> np.ndarray:
        n = self.bits.shape[1]
        either = np.stack([1 - self.bits, self.bits], 2)
        joint = np.einsum("pia,pjb,pc->cijab", either, either, weight) + 0.5
        joint /= joint.sum((3, 4), keepdims=True)
        alone = np.einsum("ciiaa->cia", joint) / np.einsum("ciiaa->ci", joint)[..., None]
        apart = alone[:, :, None, :, None] * alone[:, None, :, None, :]
        prior = weight.sum(0) / weight.sum()
        shared = np.einsum("c,cijab->ij", prior, joint * np.log(joint / apart))
        log = np.log(prior)[None, :] + np.log(alone[:, 0, :][:, self.bits[:, 0]]).T
        linked, strength, parent = {0}, shared[0].copy(), np.zeros(n, int)
        while len(linked) < n:
            j = max((k for k in range(n) if k not in linked), key=lambda k: strength[k])
            given = joint[:, parent[j], j]
            given = given / given.sum(2, keepdims=True)
            log += np.log(given[:, self.bits[:, parent[j]], self.bits[:, j]]).T
            linked.add(j)
            closer = shared[j] > strength
            strength[closer], parent[closer] = shared[j][closer], j
        chance = np.exp(log - log.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def _train(document: np.ndarray, feature: np.ndarray, target: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Logistic regression on present features with soft targets, by gradient steps scaled per feature."""
    weights, bias = np.zeros(size), 0.0
    squares, bias_square = np.full(size, 1e-3), 1e-3
    for _ in range(150):
        score = np.bincount(document, weights[feature], len(target)) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.bincount(feature, error[document], size) + 0.3 * weights
        squares += slope**2
        bias_square += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= 0.5 * error.sum() / np.sqrt(bias_square)
    return weights, bias


def _feature_counts(rows: DataFrame, size: int) -> np.ndarray:
    """How many clean (first row) and toxic documents of ``rows`` hold each feature that at least two hold."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, size), np.int64)
        for batch in batches:
            for toxic, found in zip(batch.column("toxic").to_pylist(), batch.column("features")):
                held[int(toxic > 0), np.frombuffer(found.as_buffer(), np.int32)] += 1
        some = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, *held[:, some])], ["feature", "clean", "toxic"])

    counts = rows.mapInArrow(count, "feature bigint, clean bigint, toxic bigint").groupBy("feature")
    found = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("clean + toxic > 1").toArrow()
    held = np.zeros((2, size))
    held[:, found.column("feature").to_numpy()] = [found.column(c).to_numpy() for c in ("clean", "toxic")]
    return held


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights of all features and a bias, from ``labels`` (``doc_id``, ``toxic``) and all ``docs`` (``doc_id``, ``text``).

    Without labelled rows nothing is known to be toxic and every score is low.
    Of labels that repeat a ``doc_id`` the greatest counts; rows of ``docs`` that
    repeat one each count. Only features that the classifier weighs, and counts,
    reach the driver, so long texts don't burden it.
    """

    def of_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            document, feature = _distinct(*features(piece.column("text")))
            cuts = np.searchsorted(document, np.arange(1, piece.num_rows))
            found = [f.astype(np.int32).tobytes() for f in np.split(feature, cuts)]
            yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array(found, pa.binary())], ["toxic", "features"])

    size = len(BEGINNINGS) << FEATURE_BITS
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = bounded_sample(known, docs.select("doc_id", "text"), FIT_ROWS).select("toxic", "text")
    rows = stored(sample.mapInArrow(of_sample, "toxic int, features binary"), "labelled-features")
    n, n_toxic = rows.agg(F.count("*"), F.count_if(F.col("toxic") > 0)).first()
    if not n:
        return np.zeros(size, np.float32), -5.0
    held = _feature_counts(rows, size)
    voter = pick_voters(held[1], held[0], n_toxic, n - n_toxic)

    # Weigh the features whose count in toxic documents is furthest from what chance would give.
    share = n_toxic / n
    expected = held.sum(0) * share
    surprise = np.abs(held[1] - expected) / np.sqrt(expected * (1 - share) + 0.5)
    surprise[held.sum(0) < 2] = 0
    chosen = voter >= 0
    chosen[np.argsort(-surprise, kind="stable")[:CHOSEN]] = True
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), np.int32) for f in batch.column("features")]
            found = [f[shared.value[f]].tobytes() for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "features"])

    telling = rows.mapInArrow(choose, "toxic int, features binary").toArrow()
    toxic = telling.column("toxic").to_numpy()
    lists = [np.frombuffer(f.as_buffer(), np.int32) for f in telling.column("features")]
    document, feature = np.repeat(np.arange(len(lists)), [len(f) for f in lists]), np.concatenate(lists)
    n_voters = 2 * VOTERS_OF_KIND

    def count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << n_voters, np.int64)
        for piece in pieces(batches, "text"):
            cast = votes(*features(piece.column("text")), piece.num_rows, voter)
            counts += np.bincount(cast, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["votes", "n"])

    counts = np.zeros(1 << n_voters)
    for r in docs.select("text").mapInArrow(count_votes, "votes bigint, n bigint").groupBy("votes").agg(F.sum("n")).collect():
        counts[r[0]] = r[1]
    cast = votes(document, feature, len(toxic), voter)
    seen = np.stack([np.bincount(cast[(toxic > 0) == y], minlength=len(counts)) for y in (False, True)], 1)
    model = LabelModel(n_voters, counts, seen)
    belief = np.clip(model.toxic[cast], 1 - MODEL_TRUST, MODEL_TRUST)
    trust = np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    target = 1 / (1 + np.exp(-(np.log(belief / (1 - belief)) + np.where(toxic > 0, trust, -trust))))

    some, place = np.unique(feature, return_inverse=True)
    weights = np.zeros(size, np.float32)
    weights[some], bias = _train(document, place, target, len(some))
    return weights, bias


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], carry: list[str]) -> DataFrame:
    """Score the ``text`` of every document: ``doc`` (a struct of the columns in ``carry``) and ``score`` from 0 to 1.

    Null and empty texts get the score of a text without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for piece in pieces(batches, "text"):
            document, feature = features(piece.column("text"))
            telling = weights[feature] != 0
            document, feature = _distinct(document[telling], feature[telling])
            total = np.bincount(document, weights[feature], piece.num_rows) + bias
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc", "score"]
            )

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), "text")
    return rows.mapInArrow(score, StructType([rows.schema["doc"], StructField("score", DoubleType())]))


def held_out():
    """Marks a fifth of the documents, by a checksum of the id, as never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, fitted without the labels of a held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    scored = with_toxicity(docs, fit(docs, labels), ["doc_id"]).select("doc.doc_id", "score")
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
