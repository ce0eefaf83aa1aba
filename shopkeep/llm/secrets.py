"""Secrets in texts, found with a trigram index before any pattern runs.

A rule's pattern says which trigrams a text must hold to match. An inverted index
maps those trigrams to document ids, in blocks of neighbouring ids. Intersecting
and uniting the postings of a block gives each rule its candidates, and only
those are searched. Rules whose pattern demands no trigram search every text.
Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as code
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids per block of postings, as a power of two.
BLOCK_BITS = 12
#: Character classes and alternatives are spelled out up to so many strings.
SPELLINGS = 12


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

#: A rule's demand: of every clause, at least one set of trigrams must be in the text in full.
Demand = list[list[frozenset[str]]]


def _spellings(parsed: Iterable) -> set[str] | None:
    """All strings that a piece of a pattern matches, or None if there are too many."""
    found = {""}
    for op, value in parsed:
        if op is code.LITERAL:
            part: set[str] | None = {chr(value)}
        elif op is code.SUBPATTERN:
            part = _spellings(value[3])
        elif op is code.BRANCH:
            each = [_spellings(p) for p in value[1]]
            part = None if None in each else set().union(*each)
        elif op is code.IN and all(o is code.LITERAL for o, _ in value):
            part = {chr(v) for _, v in value}
        elif op is code.MAX_REPEAT and value[1] == 1:
            part = _spellings(value[2])
            part = part and part | ({""} if value[0] == 0 else set())
        else:
            part = None
        if part is None or len(found) * len(part) > SPELLINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def demanded_trigrams(pattern: str) -> Demand:
    """The trigrams, in lower case, without which ``pattern`` can't match; empty if there are none."""
    demand, run = [], []
    for part in [*patterns.parse(pattern), None]:
        if part is not None and _spellings([*run, part]) is not None:
            run.append(part)
            continue
        sets = [
            frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in _spellings(run) or {""}
        ]
        if all(sets):
            demand.append(sorted(set(sets), key=sorted))
        run = [part] if part is not None and _spellings([part]) is not None else []
    return demand


def _postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: for each block of ids, a map from trigram to the ids of the texts that hold it."""
    found = docs.select("doc_id", F.lower("text").alias("lower")).select(
        "doc_id", F.explode(F.array_compact(F.array(*[F.when(F.col("lower").contains(t), F.lit(t)) for t in trigrams])))
    )
    lists = found.groupBy(F.shiftright("doc_id", BLOCK_BITS).alias("block"), F.col("col").alias("trigram")).agg(
        F.collect_set("doc_id").alias("ids")
    )
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("postings"))


def _meet(demand: Demand) -> Column:
    """Ids that satisfy a demand within one block of postings."""

    def ids(trigram: str) -> Column:
        return F.coalesce(F.col("postings")[trigram], F.array().cast("array<bigint>"))

    def fold(join, columns: list[Column]) -> Column:
        out = columns[0]
        for c in columns[1:]:
            out = join(out, c)
        return out

    clauses = [
        fold(F.array_union, [fold(F.array_intersect, [ids(t) for t in sorted(all_of)]) for all_of in clause])
        for clause in demand
    ]
    return fold(F.array_intersect, clauses)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``suspects``: the indexed kinds that its text could hold. Other documents are left out."""
    demands = {r.kind: d for r in rules if (d := demanded_trigrams(r.pattern))}
    trigrams = sorted({t for d in demands.values() for clause in d for all_of in clause for t in all_of})
    if not trigrams:
        return docs.select("doc_id", F.array().cast("array<string>").alias("suspects")).filter("false")

    def hits(kind: str) -> Column:
        return F.transform(_meet(demands[kind]), lambda i: F.struct(i.alias("doc_id"), F.lit(kind).alias("kind")))

    return (
        _postings(docs, trigrams)
        .select(F.explode(F.flatten(F.array(*map(hits, demands)))).alias("hit"))
        .groupBy("hit.doc_id")
        .agg(F.collect_set("hit.kind").alias("suspects"))
    )


def _spans(rule: Rule, order: int) -> Column:
    """All matches of a rule in ``text``: the text between matches and the matches give their places."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        found = F.when(F.length(part["value"]) >= rule.least, F.concat(seen["spans"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(seen["spans"]).alias("spans"))

    matches = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(F.col("text").rlike(rule.pattern), matches).otherwise(none)


def find_secrets(docs: DataFrame, carry: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every secret in ``docs`` (``doc_id``, ``text``).

    Returns one row per document: ``doc`` (a struct of the columns named in
    ``carry``), ``text``, and ``secrets``: kind, start and end (exclusive) in
    characters, ordered by start and then as the rules are listed. Matches of one
    rule don't overlap; those of different rules may. Null texts have no secrets.
    Rows that repeat a ``doc_id`` are searched one by one; those without an id
    aren't indexed and are searched by every rule.
    """
    indexed = {r.kind for r in rules if demanded_trigrams(r.pattern)}
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"))
    searched = rows.join(candidates(docs, rules), "doc_id", "left")
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")
    spans = [
        F.when(F.array_contains("suspects", r.kind) | F.col("doc_id").isNull(), _spans(r, i)).otherwise(none)
        if r.kind in indexed
        else _spans(r, i)
        for i, r in enumerate(rules)
    ]
    return searched.select("doc", "text", F.array_sort(F.flatten(F.array(*spans))).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; secrets that overlap get one mark."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("keep"))
    kept = F.aggregate(
        secrets,
        state,
        lambda seen, s: F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(
                (s["start"] >= seen["at"]),
                F.concat(
                    seen["keep"],
                    F.array(F.struct(seen["at"].alias("start"), (s["start"] - seen["at"]).alias("length"))),
                ),
            )
            .otherwise(seen["keep"])
            .alias("keep"),
        ),
        lambda seen: F.concat(
            seen["keep"], F.array(F.struct(seen["at"].alias("start"), F.lit(2**31 - 1).alias("length")))
        ),
    )
    parts = F.transform(kept, lambda k: F.substring(text, k["start"] + 1, k["length"]))
    return F.when(F.size(secrets) > 0, F.array_join(parts, mark)).otherwise(text)


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    base = len(BASE_RULES)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(docs, ["doc_id"]).select(
        "doc.doc_id",
        *[count(r.kind) for r in BASE_RULES],
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
