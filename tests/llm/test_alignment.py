"""Linked tokens of two vocabularies against a plain version. All texts are made up."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopkeep.llm import alignment
from shopkeep.llm.alignment import PIECE_BYTES, Aligner, gallop, linked_documents, linked_piece, token_groups

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [
    None, "", " ", "  two  spaces ", "\n\n a\tb \r\n", "<|endoftext|> <s> </s>", "▁ mark", "a\x00b \x1c c", "é é 漢字 👩‍👩‍👧",
    "x" * 3000, "a b" * 2000, "  nb 　 wide", "don't we'll 12345 ....", "0af91b" * 400,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = [" ".join("".join(rng.choice("aehinorstüß") for _ in range(rng.randrange(1, 12))) for _ in range(rng.randrange(60))) for _ in range(150)]
    return ODD + made + made[:5]


def plain_groups(texts):
    """Groups of every text from both libraries' tokens of the whole text and sets of ends."""
    a_lib, b_lib, known = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH), Aligner(A_PATH, B_PATH)
    a_lib.encode_special_tokens = True
    for text in texts:
        a = a_lib.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        if not b"".join(known.a_bytes[i] for i in a) == (" " + (text or "")).encode() == b"".join(known.b_bytes[i] for i in b):
            yield []
            continue
        ends = [np.cumsum([len(sizes[i]) for i in ids]) for ids, sizes in ((a, known.a_bytes), (b, known.b_bytes))]
        groups = defaultdict(lambda: ([], []))
        shared = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            for i, end in zip(ids, ends[side]):
                groups[next(s for s in shared if s >= end)][side].append(i)
        yield [groups[s] for s in shared]


def test_gallop_finds_the_place_from_any_guess():
    rng = np.random.RandomState(1)
    for size in (1, 2, 50, 4000):
        ends = np.cumsum(rng.randint(1, 9, size))
        wanted = rng.randint(1, ends[-1] + 1, 500)
        assert (gallop(ends, wanted, rng.randint(0, size, 500)) == np.searchsorted(ends, wanted)).all()


def test_groups_and_counts_equal_a_plain_version(spark, texts):
    groups = list(plain_groups(texts))
    assert not groups[0] and not groups[6] and sum(map(bool, groups)) > 100
    count = Counter(pair for gs in groups for pair in {(a, b) for g in gs for a in g[0] for b in g[1]})
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "`doc id` bigint, text string, a string").repartition(4)
    written = {r.doc["doc id"]: r for r in token_groups(docs, A_PATH, B_PATH, docs.columns).collect()}
    got = {r.doc["doc id"]: r for r in linked_documents(docs, A_PATH, B_PATH, docs.columns).collect()}
    assert len(got) == len(written) == len(texts)
    for i, gs in enumerate(groups):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in gs)
        pairs = [(a, b) for g in gs for a in g[0] for b in g[1]]
        sizes = (sum(len(g[0]) for g in gs), sum(len(g[1]) for g in gs), len(gs))
        assert (written[i].groups, *written[i][1:4]) == (text, *sizes), texts[i]
        assert got[i][1:] == (
            *sizes, hashlib.sha256(text.encode()).hexdigest() if text else "", len(pairs),
            sum(count[p] == highest[p[0]] for p in pairs), sum(count[p] for p in pairs),
        )


def test_empty_table_and_texts_without_tokens(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert linked_documents(none, A_PATH, B_PATH, ["doc_id"]).count() == 0
    blank = spark.createDataFrame([(1, None), (None, "")], "doc_id bigint, text string")
    assert sorted(tuple(r)[1:] for r in linked_documents(blank, A_PATH, B_PATH, ["doc_id"]).collect()) == [(0, 0, 0, "", 0, 0, 0)] * 2


def test_a_piece_of_many_texts_takes_little_memory():
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("aehinorst", k=rng.randrange(1, 9))) for _ in range(400)) for _ in range(PIECE_BYTES // 2200)]
    piece = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc", "text"])
    aligner = Aligner(A_PATH, B_PATH)
    tracemalloc.start()
    docs, pairs = linked_piece(aligner, piece)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(docs) == len(texts) and len(pairs)
    assert peak < 100 << 20


def test_words_encoded_together_keep_their_own_tokens():
    words = ["plain", "it's", "▁", "\n edged", "ﬁ", "漢字", "12345", "x" * 300]
    together, alone = Aligner(A_PATH, B_PATH), Aligner(A_PATH, B_PATH)
    together.encode([" ".join(words)])
    for word in together._remembered:
        alone._learn([word])
    assert together._remembered == alone._remembered


def test_words_met_again_are_encoded_once_however_many_others_come(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 50)
    aligner, encoded = Aligner(A_PATH, B_PATH), Counter()
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda words: (encoded.update(words), learn(words)))
    found = [aligner.encode([f"usual words {' '.join(f'rare{i}x{j}' for j in range(20))}"]) for i in range(30)]
    assert encoded["usual"] == encoded["words"] == 1
    assert len(aligner._remembered) < 100
    assert found[-1] == Aligner(A_PATH, B_PATH).encode([f"usual words {' '.join(f'rare29x{j}' for j in range(20))}"])
