"""From raw documents to packed training sequences, in stages that each read what the one before has written.

``run(spark, folder)`` filters and packs the table ``documents`` in ``folder``. A
stage takes the session, the documents so far and the folder, and returns the
documents that go on, with the same columns; the last returns where each goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.contamination import benchmark_matches
from shopkeep.llm.near_duplicates import near_duplicate_groups
from shopkeep.llm.packing import packed_sequences, same_text
from shopkeep.llm.secrets import find_secrets, redacted
from shopkeep.llm.toxicity import fit, held_out, with_toxicity
from shopkeep.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    return with_toxicity(docs, fit(docs, labels), docs.columns).filter("score < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows are told apart by a number of their own, so those that lack an id or
    repeat one are judged by their texts like all others.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), whole), "numbered-documents")
    others = near_duplicate_groups(numbered.select("doc_id", "doc.text")).filter("not kept")
    return numbered.join(others.select("doc_id"), "doc_id", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that share ten words in a row with a benchmark item."""
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), docs.columns)
    return found.filter(F.size("matches") == 0).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = find_secrets(docs, others).select("doc.*", redacted(F.col("text"), F.col("secrets")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents to training sequences."""
    return packed_sequences(docs, same_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
