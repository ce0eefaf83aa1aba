"""Exact BPE token ids of texts, and texts of token ids, for vocabularies that mark the ends of words.

A word's tokens are found from left to right: every prefix of the word has just
one last token in the encoding that BPE gives that prefix. An automaton over the
vocabulary lists the tokens that end at a place, and the last token is the one
that BPE leaves next to the last token of the prefix before it. Following these
tokens back from the end of the word gives its encoding, in time that grows with
the word's length and not with its square.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from shopkeep.llm.words import pieces

#: Stands for the end of a word; the vocabulary's alphabet has no white space.
_END = " "
#: Runs of text without white space whose ids a task remembers.
REMEMBERED = 1 << 19

_NEVER = 1 << 62


class WordEndBpe:
    """Encodes and decodes with the BPE vocabulary in a ``tokenizers`` JSON file.

    The vocabulary must have a word-end mark and split texts at white space,
    and every token must come from one merge.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        mark = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not mark or spec.get("decoder"):
            raise ValueError(f"{path} is no BPE vocabulary with marked word ends and undecorated decoding")
        tokenizer = Tokenizer.from_file(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = added
        self.around_added = re.compile("|".join(["(?!)", *map(re.escape, sorted(added, key=len, reverse=True))]))

        ids = model["vocab"]
        self.names = [""] * (1 + max([*ids.values(), *added.values()]))
        for name, token in [*ids.items(), *added.items()]:
            self.names[token] = name
        self.name_array = pa.array(self.names)
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token = ids[left + right]
            if token in self.parts:
                raise ValueError(f"{path} makes the token {left + right!r} by two merges")
            self.merged[ids[left], ids[right]] = rank
            self.parts[token] = (ids[left], ids[right], rank)

        # Tokens that no text is ever encoded to, as other merges come first, are left out.
        self.automaton, whole = ahocorasick.Automaton(), {t for t in ids.values() if t not in self.parts}
        for token, (left, right, rank) in self.parts.items():
            if left in whole and right in whole and self._apart(left, right, rank):
                whole.add(token)
        for name, token in ids.items():
            if token in whole:
                text = name.removesuffix(mark) + _END if name.endswith(mark) and name != mark else name
                self.automaton.add_word(text, (len(text), token))
        self.automaton.make_automaton()
        self.stay_apart = lru_cache(REMEMBERED)(self._apart)
        self.word = lru_cache(REMEMBERED // 2)(self._word)
        self._remembered: dict[str, bytes] = {}
        self._length = 0

    def _apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge of a rank below ``until`` joins a part that ends ``left`` with one that begins ``right``.

        A part can be merged across the border only before it becomes part of
        something larger on its own side; of equal merges the leftmost is first.
        """
        x, x_ends = left, until
        while True:
            y, y_ends = right, until - 1
            while True:
                rank = self.merged.get((x, y))
                if rank is not None and rank < x_ends and rank <= y_ends:
                    return False
                if y not in self.parts:
                    break
                y, _, y_ends = self.parts[y]
            if x not in self.parts:
                return True
            _, x, x_ends = self.parts[x]

    def _word(self, word: str) -> list[int]:
        """The ids of one word in the vocabulary's alphabet."""
        word += _END
        last, starts = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        stay_apart = self.stay_apart
        for end, (size, token) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                start = end - size
                if not start or (last[start] >= 0 and stay_apart(last[start], token)):
                    last[end], starts[end] = token, start
        found, at = [], len(word)
        while at:
            found.append(last[at])
            at = starts[at]
        found.reverse()
        return found

    def _run(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        if text.isascii() and text.isalpha():
            return array("i", self.word(text.lower())).tobytes()
        found, at = [], 0
        for special in [*self.around_added.finditer(text), None]:
            plain = text[at : special.start() if special else len(text)]
            for word, _ in self.split(self.normalize(plain)) if plain else ():
                found += self.word(word)
            if special:
                found.append(self.added[special.group()])
                at = special.end()
        return array("i", found).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers; words met before are looked up."""
        if len(self._remembered) > REMEMBERED or self._length > REMEMBERED * 32:
            self._remembered, self._length = {}, 0
        known = self._remembered
        # No word, and no change that comes before the split into words, reaches across ASCII white space.
        runs = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        for run in set(runs).difference(known):
            known[run] = self._run(run)
            self._length += len(run)
        return b"".join([known[run] for run in runs])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every list of ids: the tokens joined by spaces, word-end marks and special tokens included."""
        names = self.name_array.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names), " ")


@lru_cache(2)
def _vocabulary(path: str) -> WordEndBpe:
    return WordEndBpe(path)


def with_tokens(docs: DataFrame, vocabulary: str, carry: list[str]) -> DataFrame:
    """Encode every ``text``: ``doc`` (a struct of the columns named in ``carry``), ``tokens`` (ids) and ``decoded``.

    ``vocabulary`` is the path of a ``tokenizers`` file that every executor can
    read. The ids are those of the library without added begin and end tokens;
    a special token written in a text is encoded as that token. ``decoded`` is
    the text that the ids stand for. Null, empty and blank texts have no tokens
    and decode to an empty text; repeated rows are each encoded.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), "text")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(vocabulary)
        for piece in pieces(batches, "text"):
            found = [bpe.encode(text or "") for text in piece.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(f) // 4 for f in found]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            decoded = bpe.decode(ids)
            yield pa.RecordBatch.from_arrays([piece.column("doc"), ids, decoded], ["doc", "tokens", "decoded"])

    return rows.mapInArrow(
        encode,
        StructType([rows.schema["doc"], StructField("tokens", ArrayType(IntegerType())), StructField("decoded", StringType())]),
    )


def tokens_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, both as digests."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = with_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ["doc_id"])
    return found.select(
        "doc.doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
