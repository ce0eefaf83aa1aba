"""Every stage of the corpus pipeline on a small corpus whose right result is known. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

KINDS = "doc_id bigint, text string, `the lang` string, source string, n_chars bigint"


def prose(rng, n):
    return " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return [prose(rng, 80) for _ in range(8)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], KINDS).repartition(3)


def left(found):
    return sorted((r.doc_id, r.text) for r in found.collect())


def test_near_duplicates_go_and_unique_texts_with_repeated_or_missing_ids_stay(spark, texts):
    near = texts[0] + " changed"
    docs = table(spark, [(1, texts[0]), (5, near), (5, texts[1]), (None, texts[2]), (None, texts[3]), (7, texts[3]), (8, ""), (9, None)])
    found = pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    got = [(r.doc_id, r.text) for r in found.collect()]
    assert len(got) == 6 and (5, texts[1]) in got and (None, texts[2]) in got and (8, "") in got and (9, None) in got
    assert sum(t in (texts[0], near) for _, t in got) == sum(t == texts[3] for _, t in got) == 1


def test_benchmark_passages_go_and_secrets_are_redacted(spark, texts, workdir):
    spark.createDataFrame([(1, " ".join(texts[0].split()[20:40]))], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    # A made-up credential.
    docs = table(spark, [(1, texts[0]), (2, texts[1] + " password = hunter22x"), (3, None), (3, texts[2])])
    found = pipeline.drop_contaminated(spark, docs, workdir)
    assert {r.doc_id for r in found.collect()} == {2, 3} and found.count() == 3 and found.columns == docs.columns
    clean = {(r.doc_id, r.text, r.n_chars) for r in pipeline.redact_secrets(spark, found, workdir).collect()}
    assert clean == {(2, t := texts[1] + " [secret]", len(t)), (3, None, None), (3, texts[2], len(texts[2]))}


def test_run_drops_toxic_documents_and_packs_the_rest(spark, workdir):
    rng = random.Random(1)
    rude = ["grobnik", "grobnox", "fuliment", "fulimast"]  # invented insults
    made = [(i, prose(rng, 60) + (" " + " ".join(rng.sample(rude, 3)) if i % 4 == 0 else "")) for i in range(400)]
    table(spark, [*made, (400, made[1][1]), (401, None)]).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in made], "doc_id bigint, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, made[3][1])], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    packed = pipeline.run(spark, workdir)
    held = packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    want = {i: len(t) for i, t in made if i % 4 and i != 3}
    got = {r.doc_id if r.doc_id != 400 else 1: r.n for r in held}
    assert got.keys() <= want.keys() | {i for i, _ in made if i % 4 == 0} and len(want.keys() - got.keys()) <= 6
    assert all(got[i] == want[i] for i in got.keys() & want.keys()) and len(got.keys() - want.keys()) <= 6
