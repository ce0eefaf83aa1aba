"""Main text of web pages, by two passes over their text blocks.

Markup names much of what surrounds an article: navigation, headers, footers,
asides, forms, and containers whose class or id says advert, comments and so on.
All other blocks are judged twice, those of articles too. First, many stop words
mean prose and many linked words mean a list of links. Then blocks too short to
tell follow their nearest decided neighbours on the same side of an article
element's bounds; within one they are dropped only between two lists of links.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopkeep.llm.words import pieces

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    the of and to in is that it for was with as on are be by this at from or an not have
    der die das und ist nicht von zu mit sich auf für ein eine den dem des im auch
    le la les des et un une du est que qui dans pour pas sur par au avec ne
    el los las de en y que un una por con para del se no al lo su
    """.split()
)
STOP_SHARE, FEW_STOPS, LINK_SHARE, LONG_WORDS = 0.2, 0.05, 0.4, 12

#: Elements that never hold article text.
SURROUNDINGS = frozenset(
    "head title nav header footer aside form menu dialog template noscript iframe object svg math canvas "
    "button select option datalist audio video".split()
)
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea".split())
#: Words in a class, id or role that mark surroundings.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav\w*|breadcrumbs?|header|footer|"
    r"comments?|replies|respond|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|"
    r"related|recommended|widget|complementary|contentinfo|search|login|signup|hidden)(?:$|[\s_-])",
    re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q ruby rt rp s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPENING = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
QUOTE_OR_END = re.compile("[>\"']")
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """The text before each tag, whether it is an end tag, its name in small letters, and its attributes; last the remaining text.

    Reads the page once, however broken it is: if a quote in a tag is never
    closed, quotes mean nothing from there on.
    """
    at, quotes = 0, True
    while tag := OPENING.search(html, at):
        text, end = html[at : tag.start()], tag.end()
        if tag[1]:
            end = html.find("-->", end)
            at = end + 3 if end >= 0 else len(html)
            yield text, False, "", ""
            continue
        while quotes and tag[3] and (mark := QUOTE_OR_END.search(html, end)) and mark[0] != ">":
            end = html.find(mark[0], mark.end()) + 1
            quotes = end > 0
        end = html.find(">", end if quotes else tag.end())
        if end < 0 and quotes:
            quotes, end = False, html.find(">", tag.end())
        if end < 0:
            break
        name, at = (tag[3] or "").lower(), end + 1
        if name in RAW and not tag[2]:
            closing = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at, name = closing.end() if closing else len(html), ""
        yield text, bool(tag[2]), name, html[tag.end() : end]
    yield html[at:], False, "", ""


def _blocks(html: str) -> Iterator[tuple[str, int, bool]]:
    """Text, number of linked characters without white space, and whether it stands in an article element, for blocks outside surroundings."""
    open_: list[tuple[str, bool, bool]] = []
    names: Counter[str] = Counter()
    text: list[str] = []
    linked = links = 0
    for before, ends, name, attributes in _tags(html):
        hidden, article = open_[-1][1:] if open_ else (False, False)
        if before and not hidden:
            text.append(unescape(before))
            linked += len("".join(text[-1].split())) if links else 0
        if name == "a":
            links = max(0, links + (-1 if ends else 1))
        if name == "br":
            text.append(" ")
        if not name or name == "br" or (ends and name in INLINE and not names[name]):
            continue
        marks = " ".join(map("".join, NAMED.findall(attributes))) if "=" in attributes and not ends else ""
        marked = name not in ("html", "body", "article", "main") and bool(marks and MARKS.search(marks))
        # Inline elements count only where something is hidden: to find its end.
        if name in INLINE and not ends and not hidden and (name == "a" or not marked):
            continue
        if name not in INLINE:
            if text:
                yield "".join(text), linked, article
            text, linked, links = [], 0, 0
        if ends:
            while names[name] and (last := open_.pop()[0]):
                names[last] -= 1
                if last == name:
                    break
        elif name not in VOID:
            if open_ and open_[-1][0] == "p" and name not in INLINE:
                names[open_.pop()[0]] -= 1
                hidden, article = open_[-1][1:] if open_ else (False, False)
            names[name] += 1
            open_.append((name, hidden or name in SURROUNDINGS or marked, article or name in ("article", "main")))
    if text:
        yield "".join(text), linked, bool(open_ and open_[-1][2])


def _is_list(text: str, linked: int) -> bool:
    return linked > LINK_SHARE * len(text.replace(" ", ""))


def _stop_share(text: str) -> float | None:
    """Share of stop words; None for texts too short to tell."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words) if len(words) >= LONG_WORDS else None


def _verdicts(blocks: list[tuple[str, int, bool]], article: bool) -> list[bool | None]:
    """Whether each block is prose, by itself; None if that can't be told.

    Long blocks with few stop words are none if others show that the page is in
    a known language. Among the prose of an article a linked block stands for
    itself unless the next one is linked too.
    """
    lists = [_is_list(text, linked) for text, linked, _ in blocks]
    shares = [_stop_share(text) for text, *_ in blocks]
    prose = [not x and s is not None and s >= STOP_SHARE for x, s in zip(lists, shares)]
    known, found = any(prose), []
    for i, (is_list, share) in enumerate(zip(lists, shares)):
        alone = article and known and not any(lists[max(0, i - 1) : i] + lists[i + 1 : i + 2])
        few = known and not article and share is not None and share < FEW_STOPS
        found.append(True if prose[i] or (is_list and alone) else False if is_list or few else None)
    return found


def _settled(verdicts: list[bool | None], article: bool, alone: bool) -> Iterator[bool]:
    """Verdicts in which undecided blocks follow their neighbours, or are ``alone`` if none is decided."""
    decided = [i for i, v in enumerate(verdicts) if v is not None]
    for i, verdict in enumerate(verdicts):
        if verdict is None:
            after = bisect_left(decided, i)
            sides = decided[max(0, after - 1) : after + 1]
            near = min((abs(i - j) for j in sides), default=0)
            if article:
                verdict = len(sides) < 2 or any(verdicts[j] for j in sides)
            else:
                verdict = any(verdicts[j] for j in sides if abs(i - j) == near) if sides else alone
        yield bool(verdict)


def main_text(html: str | None) -> str:
    """The article's text: white space within a block becomes one space, and so do the bounds of blocks."""
    blocks = [(" ".join(t.split()), linked, article) for t, linked, article in _blocks(html or "")]
    blocks = [b for b in blocks if b[0]]
    kept: dict[int, str] = {}
    for inside in (True, False):
        places = [i for i, b in enumerate(blocks) if b[2] == inside]
        verdicts = _verdicts([blocks[i] for i in places], inside)
        # Short blocks outside an article that has text are most likely its surroundings.
        keep = list(_settled(verdicts, inside, alone=not kept))
        kept |= {i: blocks[i][0] for i, k in zip(places, keep) if k}
    return " ".join(kept[i] for i in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``page_id`` and ``url``. Null, empty and textless pages give ''."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = [main_text(h) for h in piece.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")


def text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.selectExpr("page_id", "url", "text", "cast(length(text) as bigint) as n_chars")
