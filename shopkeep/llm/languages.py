"""Language of web pages, from several kinds of evidence.

The text's likelihood under byte trigrams of each language is combined, by Bayes'
rule, with what the page declares in its markup and with how likely the language
is at the page's address. The latter is counted over all pages: hosts with few
pages lean on their address suffix, and suffixes on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.pages import main_text
from shopkeep.llm.sample import bounded_sample
from shopkeep.llm.words import pieces
from shopkeep.session import stored

#: Documents of each language that the trigram model is fitted on, at most.
FIT_ROWS = 1_000
TRIGRAM_BITS = 16
#: Trigrams overlap and repeat; a text counts as so many independent ones at most.
TEXT_WEIGHT = 40.0
#: Pages' worth of belief that a host borrows from its suffix, and a suffix from the corpus.
HOST_PRIOR, SUFFIX_PRIOR = 5.0, 50.0


def _trigrams(text: str) -> np.ndarray:
    b = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    return ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)


def fit_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` (``doc_id``, ``text``, ``lang``) and log-probabilities of trigrams for each."""
    known = docs.filter("lang is not null").groupBy("doc_id").agg(F.min("lang").alias("known"))
    rows = bounded_sample(known, docs.select("doc_id", "text"), FIT_ROWS, each="known").select("known", "text")
    counts: dict[str, np.ndarray] = {}
    for r in rows.toLocalIterator():
        mine = counts.setdefault(r.known, np.zeros(1 << TRIGRAM_BITS))
        mine += np.bincount(_trigrams(r.text or ""), minlength=len(mine))
    names = sorted(counts) or ["und"]
    table = np.stack([counts.get(n, np.zeros(1 << TRIGRAM_BITS)) for n in names], 1) + 0.1
    return names, np.log(table / table.sum(0))


def text_evidence(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the log-likelihood of the page's text in each language."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for piece in pieces(batches, "html"):
            found = []
            for html in piece.column("html").to_pylist():
                seen = _trigrams(main_text(html))
                mean = table[seen].mean(0) if len(seen) else np.zeros(len(names))
                found.append((mean - mean.max()) * min(len(seen), TEXT_WEIGHT))
            yield pa.RecordBatch.from_arrays(
                [
                    *(piece.column(c) for c in ("page_id", "url", "declared")),
                    pa.array(found, pa.list_(pa.float64())),
                ],
                ["page_id", "url", "declared", "text"],
            )

    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared")
    return pages.select("page_id", "url", "html", declared).mapInArrow(
        weigh, "page_id bigint, url string, declared string, text array<double>"
    )


def page_languages(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The likeliest language of every page in ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``lang``, its ``probability``, and ``text_lang``,
    the likeliest by text alone. Null and empty pages are judged by their address,
    and those without an address by the whole corpus. Repeated pages each count.
    """
    names, _ = model
    index = range(len(names))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    seen = stored(text_evidence(pages, model), "text-evidence")
    weight = F.transform("text", lambda x: F.exp(x))
    total = F.aggregate(weight, F.lit(0.0), lambda a, b: a + b)
    seen = seen.withColumns({"host": host, "share": F.transform(weight, lambda x: x / total)})
    seen = seen.withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
    sums = [F.sum(F.col("share")[i]).alias(f"n{i}") for i in index]

    def prior(own: list, n: object, lent: list, strength: float) -> list:
        return [(own[i] + strength * lent[i]) / (n + strength) for i in index]

    hosts = stored(seen.groupBy("suffix", "host").agg(F.count("*").alias("n"), *sums), "hosts")
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("m"), *[F.sum(f"n{i}").alias(f"m{i}") for i in index])
    corpus = hosts.agg(F.sum("n"), *[F.sum(f"n{i}") for i in index]).first()
    overall = [F.lit(((corpus[i + 1] or 0.0) + 1) / ((corpus[0] or 0) + len(names))) for i in index]
    of_suffix = prior([F.col(f"m{i}") for i in index], F.col("m"), overall, SUFFIX_PRIOR)
    of_host = prior([F.col(f"n{i}") for i in index], F.col("n"), of_suffix, HOST_PRIOR)
    priors = stored(hosts.join(suffixes, "suffix").select("host", F.array(*of_host).alias("prior")), "host-priors")

    # How often pages of each language declare each of the languages, or none of them.
    declares = F.when(F.col("declared").isin(names), F.col("declared")).otherwise("")
    table = {r[0]: r[1:] for r in seen.groupBy(declares).agg(*sums).collect()}
    all_of = [sum(r[i] for r in table.values()) for i in index]
    likelihood = {d: [float(np.log((r[i] + 0.5) / (all_of[i] + 0.5 * (len(names) + 1)))) for i in index] for d, r in table.items()}
    said = F.create_map(*[x for d, v in likelihood.items() for x in (F.lit(d), F.array(*map(F.lit, v)))]) if table else F.lit(None).cast("map<string,array<double>>")

    scores = [F.col("text")[i] + F.log(F.col("prior")[i]) + said[declares][i] for i in index]
    fused = seen.join(priors, "host").select("page_id", "url", "text", F.array(*scores).alias("score"))
    best = F.array_max("score")
    spread = F.aggregate(F.transform("score", lambda x: F.exp(x - F.array_max("score"))), F.lit(0.0), lambda a, b: a + b)
    known = F.array(*map(F.lit, names))
    return fused.select(
        "page_id",
        "url",
        F.element_at(known, F.array_position("score", best).cast("int")).alias("lang"),
        (1 / spread).alias("probability"),
        F.element_at(known, F.array_position("text", F.array_max("text")).cast("int")).alias("text_lang"),
    )


def languages_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page, with a text model fitted on documents of known language."""
    model = fit_trigrams(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return page_languages(spark.read.parquet(f"{sf_dir}/pages.parquet"), model)
