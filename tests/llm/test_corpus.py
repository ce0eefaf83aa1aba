"""Every corpus operator against a plain version over small rows, odd ones included. All texts are made up."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopkeep.llm.contamination import benchmark_matches, covered_words
from shopkeep.llm.fingerprints import fingerprint, likeness, with_next
from shopkeep.llm.languages import fit_trigrams, page_languages
from shopkeep.llm.near_duplicates import components, near_duplicate_groups
from shopkeep.llm.packing import CAPACITY, packed_documents, packed_sequences, same_text
from shopkeep.llm.pages import extract_main_text, main_text
from shopkeep.llm.repeats import cover_anchors, repeated_passages, suffix_anchors, with_passages, without_passages
from shopkeep.llm.secrets import demanded_trigrams, find_secrets, redacted
from shopkeep.llm.toxicity import fit, with_toxicity

DOCS = "doc_id bigint, text string, source string, secrets string, spans int"


def words(rng, n):
    return [rng.choice("ab cd ef gh Ij kl mn öp".split()) + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    passage = words(rng, 70)
    base = words(rng, 150)
    texts = [None, "", "  \n\t ", "one", "one", "two words", " ".join(words(rng, 9000))]
    for i in range(60):
        text = words(rng, rng.choice([3, 40, 200]))
        if i % 3 == 0:
            at = rng.randrange(len(text))
            text[at:at] = passage[i % 7 :]
        if i % 4 == 0:
            text = base[:]
            for _ in range(i // 10):
                text[rng.randrange(150)] = f"changed{i}"
        texts.append(" ".join(text))
    texts += [texts[10]] * 5
    found = [(i, t, f"s{i % 2}", "x", 1) for i, t in enumerate(texts)]
    return [*found, found[10], (None, texts[12], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_near_duplicate_groups_follow_all_links(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        if i is not None:
            sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicate_groups(docs, 3, 85).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert len(set(group.values())) < len(group) - 10


def test_near_copies_within_a_family_of_less_similar_texts_are_all_found(spark):
    # 80 pairs at 0.82 whose texts all share a template, at 0.74 to each other; a shingle is one word.
    texts = [
        (2 * pair + i, " ".join([f"all{k}" for k in range(154)] + [f"pair{pair}x{k}" for k in range(9)] + [f"own{pair}x{i}x{k}" for k in range(18)]))
        for pair in range(80)
        for i in range(2)
    ]
    got = near_duplicate_groups(spark.createDataFrame(texts, "doc_id bigint, text string"), 1, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in texts}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


@pytest.mark.parametrize("anchors, size", [(cover_anchors, 35), (suffix_anchors, 50)])
def test_repeated_passages_are_exact(docs, rows, anchors, size):
    split = [(i, (text or "").split()) for i, text, *_ in rows]
    seen = Counter(tuple(w[k : k + size]) for _, w in split for k in range(len(w) - size + 1))
    want = Counter()
    for i, w in split:
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(size)}
        want[i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)] += 1
    found = with_passages(docs, repeated_passages(docs, size, anchors), docs.columns)
    got = without_passages(found).select("doc.doc_id", "kept", "n_words", "n_removed").collect()
    assert Counter(map(tuple, got)) == want
    assert sum(k[3] for k in want) > 500


def test_benchmark_matches_cover_every_shared_window(spark, docs, rows):
    items = [(1, " ".join(rows[8][1].split()[:25])), (2, "ONE"), (3, None), (4, ""), (5, "ab-1, " * 12), (None, rows[9][1])]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for i, text in items:
        w = re.findall(pattern, (text or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    want = Counter()
    for i, text, *_ in rows:
        w = re.findall(pattern, (text or "").lower())
        hit, of = set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    of |= windows[tuple(w[k : k + n])]
        want[i, len(w), len(hit), tuple(sorted(of, key=str))] += 1
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id bigint, text string"), docs.columns)
    got = found.select("doc.doc_id", "n_words", covered_words(F.col("matches")), "matches").collect()
    assert Counter((a, b, c, tuple(sorted({m.item_id for m in d}, key=str))) for a, b, c, d in got) == want


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    texts = {1: "é Token = 'abcdef12' x", 2: "secret:token:abcdef", 3: "AKIA" + "Q7" * 9, 4: "0af" * 9, 5: None, 6: "", 7: "ghp_" + "a1B" * 12}
    df = spark.createDataFrame([*texts.items(), (None, "passwd:hunter22")], "doc_id bigint, text string")
    got = {r[0]: r for r in find_secrets(df, ["doc_id"]).select("doc.doc_id", "secrets", redacted(F.col("text"), F.col("secrets"))).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.secrets] for i, r in got.items()}
    assert spans == {1: [("assign", 2, 19)], 2: [], 3: [("access", 0, 22)], 4: [("hex", 0, 27)], 5: [], 6: [], 7: [("code_host", 0, 40)], None: [("assign", 0, 15)]}
    assert got[1][2] == "é [secret]' x" and got[5][2] is None
    assert demanded_trigrams("[0-9a-f]{24,}") == []


def test_fingerprints_estimate_similarity(docs, rows):
    near = with_next(docs.select("doc_id", "text").withColumn("codes", fingerprint(F.col("text"))), ["doc_id", "text", "codes"])
    text = {i: t for i, t, *_ in rows}
    for r in near.select("doc_id", "text", "next", likeness(F.col("codes"), F.col("next.codes")).alias("near")).collect():
        if r.doc_id is None:
            assert r.next is None
            continue
        assert r.next.doc_id in (r.doc_id, (r.doc_id - 1) % len(text.keys() - {None}))
        a, b = ({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in ((r.text or "").split(), (r.next.text or "").split()))
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.2


def test_main_text_drops_surroundings():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>OK?</div>"
        "<article><h1>Big&nbsp;news</h1><p>A &amp; <b>b</b>old\n move<br>now<script>if (a</p>) x()</script><aside>Buy</aside>"
        "<p>Short.</p><section class=comments><p>First!</p></section></article><footer>&copy; us</footer>"
    )
    assert main_text(page) == "Big news A & bold move now Short."
    prose = "The cat is on the mat and it was in the house for a day with the dog."
    assert main_text(f"<div><p>{prose}</p><p>Indeed.</p></div><p><a>one</a> <a>two</a></p>") == f"{prose} Indeed."
    teaser = "<article><h2>Next</h2><a href=x>Read the next story</a></article>"
    assert prose in main_text(f"<div><p>{prose}</p></div>{teaser}") and "Read" not in main_text(f"<div><p>{prose}</p></div>{teaser}")
    links = "<ul><li><a href=x>one</a><li><a href=y>two</a></ul>"
    assert main_text(f"<main><h1>News</h1>{links}<p>Short.</p><p>{prose}</p>{links}</main><div>Top</div>") == f"News Short. {prose}"
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_linked_and_hidden_words_within_articles():
    prose = "The cat is on the mat and it was in the house for a day with the dog."
    page = f"<article><p>{prose}</p>%s<p>{prose}</p></article>"
    around = f"{prose} %s {prose}"
    item = "<ul><li><a>\n      \n See \n </a> the full report of this week</li></ul>"
    assert main_text(page % item) == around % "See the full report of this week"
    assert main_text(page % "<p><a>Read the paper by the authors of this study</a></p>") == around % "Read the paper by the authors of this study"
    assert main_text(page % "<p><a>One</a></p><p><a>Two</a></p>") == f"{prose} {prose}"
    assert main_text(page % '<p>Kept <span class="ad"><span>Buy</span> this <b>now</b></span> words</p>') == around % "Kept words"
    assert main_text(f"<div><p>{prose}</p><p>{'Lorem ' * 30}</p><p>{prose}</p></div>") == f"{prose} {prose}"
    assert main_text(f"<div>{'zdanie ' * 30}</div>") == " ".join(["zdanie"] * 30)


@pytest.mark.parametrize("broken", ["<a '", "<a ", '<a ="x ', "<div>", "<", "<a '\">", "</b ", "<!--"])
def test_broken_pages_of_a_megabyte_take_seconds(broken):
    begun = time.monotonic()
    main_text(broken * (1_000_000 // len(broken)))
    assert time.monotonic() - begun < 20


def test_pages_and_their_languages(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog " * 9, "en"), (2, "der Hund und die Katze " * 9, "de"), (3, None, None)], "doc_id bigint, text string, lang string")
    pages = [(1, "http://a.de/x", "<html lang=de><article>der Hund und die Katze"), (2, "http://b.com", "<article>the dog and the cat"), (3, None, None), (1, "http://a.de/x", "")]
    # A page without text goes by what its host usually holds.
    pages += [(5, "http://a.de/y", "<article>der Hund und die Katze")] * 30
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    assert extract_main_text(df).count() == 34
    got = sorted((r.page_id, r.lang) for r in page_languages(df, fit_trigrams(docs)).collect())
    assert got[:3] == [(1, "de"), (1, "de"), (2, "en")] and len(got) == 34


def test_packing_places_every_character_once_and_keeps_copies_apart(docs, rows):
    got = packed_sequences(docs, same_text()).collect()
    assert sum(r.length for r in got) == sum(len(t or "") for _, t, *_ in rows)
    text = {i: t for i, t, *_ in rows}
    held = defaultdict(list)
    for r in got:
        held[r.shard, r.sequence].append(r)
    for parts in held.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.position):
            assert r.position == at
            at += r.length
        assert at <= CAPACITY
        inside = [hashlib.md5(text[r.doc_id].encode()).digest() for r in parts]
        assert len(set(inside)) == len(inside)


def test_packing_reads_whole_texts_only_once(spark, docs, workdir):
    docs.write.parquet(f"{workdir}/texts")
    got = packed_sequences(spark.read.parquet(f"{workdir}/texts"), same_text())
    assert got.inputFiles() and not [f for f in got.inputFiles() if workdir in f]


def test_packing_keeps_near_copies_apart(spark, workdir):
    rng = random.Random(7)
    base = words(rng, 150)
    texts = [(None if i == 3 else i, " ".join([*base, f"changed{i}"]), None) for i in range(12)]
    texts += [(100 + i, " ".join(words(rng, 150)), None) for i in range(12)]
    spark.createDataFrame(texts, "doc_id bigint, text string, source string").write.parquet(f"{workdir}/documents.parquet")
    got = packed_documents(spark, workdir).collect()
    assert len(got) == 24
    near = [(r.shard, r.sequence) for r in got if r.doc_id is None or r.doc_id < 100]
    assert len(near) == len(set(near)) == 12


def test_toxicity_is_learnt_from_labels(spark):
    rng = random.Random(5)
    bad = ["grobnik", "grobnox", "fuliment", "fulimast"]  # invented insults
    texts = [(i, " ".join(words(rng, 40) + (rng.sample(bad, 2) if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(500)]
    df = spark.createDataFrame([*texts, (900, None, None), (901, "", None)], "doc_id bigint, text string, toxic int")
    model = fit(df, df.filter("doc_id < 300").select("doc_id", "toxic"))
    got = {r[0]: r[1] for r in with_toxicity(df, model, ["doc_id"]).select("doc.doc_id", "score").collect()}
    right = sum((got[i] >= 0.5) == bool(y) for i, _, y in texts if i >= 300)
    assert right >= 195 and got[900] == got[901] < 0.5
    assert with_toxicity(df, fit(df, df.filter("false")), ["doc_id"]).filter("score < 0.5").count() == 502


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(none).count() == 0
    assert with_passages(none, repeated_passages(none, 35, cover_anchors), ["doc_id"]).count() == 0
    assert benchmark_matches(none, none.select(F.col("doc_id").alias("item_id"), "text"), ["doc_id"]).count() == 0
    assert find_secrets(none, ["doc_id"]).count() == 0
    assert packed_sequences(none, same_text()).count() == 0
    assert with_next(none.select("doc_id", "text"), ["text"]).count() == 0
    assert with_toxicity(none, fit(none, none.select("doc_id", F.lit(1).alias("toxic"))), ["doc_id"]).count() == 0
