"""Token ids against plain BPE and against the tokenizers library. All texts are made up."""

import hashlib
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopkeep.llm.subwords import WordEndBpe, tokens_of_documents, with_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " \n\t ", "aaaaaaaaaa", "hahahaha ha", "don't WE'LL", "12 345", "a<|endoftext|>b <|startoftext|>", "</w> <</w>>", "ΣΑΣ İ ﬁ",
    "é a ́b", "a\x1cb\x85c\xa0d　e", "汉字한국어", "👩‍👩‍👧 ok!!!!!", "a\x00b", "x" * 20000,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = ["".join(rng.choice("abcdehinorst" * 3 + "Aäß'1. ") for _ in range(rng.randrange(1, 60))) for _ in range(3000)]
    return ODD + made + ["".join(rng.choice("ab") for _ in range(30)) for _ in range(300)]


def merge_step_by_step(word, ranks):
    parts = [*word[:-1], word[-1] + "</w>"]
    while True:
        rank, at = min(((ranks.get(p, 1 << 30), i) for i, p in enumerate(zip(parts, parts[1:]))), default=(1 << 30, 0))
        if rank == 1 << 30:
            return parts
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def test_words_are_encoded_as_by_merging_step_by_step():
    with open(VOCABULARY, encoding="utf-8") as file:
        merges = json.load(file)["model"]["merges"]
    ranks = {tuple(pair): i for i, pair in enumerate(merges)}
    bpe, rng = WordEndBpe(VOCABULARY), random.Random(4)
    for _ in range(3000):
        word = "".join(rng.choice("aehinorst") for _ in range(rng.randrange(1, 16)))
        assert [bpe.names[t] for t in bpe.word(word)] == merge_step_by_step(word, ranks)


def test_ids_and_decoded_texts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(VOCABULARY)
    rows = [*enumerate(texts), (None, "a repeated row"), (None, "a repeated row")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "`doc id` bigint, text string, tokens string, decoded int").repartition(3)
    got = with_tokens(docs, VOCABULARY, docs.columns).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(r.doc.text or "", add_special_tokens=False).ids
        assert (r.tokens, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False)), r.doc.text


def test_digests_of_documents(spark, workdir):
    spark.createDataFrame([(1, "Hello there"), (2, None)], "doc_id bigint, text string").write.parquet(f"{workdir}/documents.parquet")
    ids = np.frombuffer(WordEndBpe(VOCABULARY).encode("Hello there"), np.int32).tolist()
    got = {r.doc_id: r[1:] for r in tokens_of_documents(spark, workdir).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (2, digest(" ".join(map(str, ids))), digest("hello</w> there</w>")), 2: (0, digest(""), digest(""))}


def test_empty_table_and_unfit_vocabulary(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert with_tokens(none, VOCABULARY, ["doc_id"]).count() == 0
    with pytest.raises(ValueError, match="word ends"):
        WordEndBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
