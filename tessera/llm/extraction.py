"""Main text of web pages by minimum cut.

A page is a row of text blocks. A linear classifier scores each block by its place in the document
tree, its length and its share of links; the scores are capacities from a source (content) and to a
sink (boilerplate). Neighbouring blocks, and blocks of one parent, are joined by edges that cost
more to cut the closer they are in the tree. The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import small_batches

# Elements that don't end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
# Elements that hold other blocks.
CONTAINERS = frozenset(
    "article aside blockquote body dialog div dl fieldset figure footer form header main menu nav ol "
    "section table ul".split())
# Elements that hold no text of their own, or the whole page.
UNMARKED = frozenset("area base col embed head hr html input link meta param source track".split())
# Open elements that the start of another one ends. Most others also end a paragraph.
PEERS = {name: frozenset(["p", *names.split()]) for names in (
    "li", "dt dd", "td th", "tr", "thead tbody tfoot", "option", "h1 h2 h3 h4 h5 h6") for name in names.split()}
MOST_DEPTH = 512  # as in browsers; elements nested deeper, other than containers, are read as part of the one around them
CONTENT = frozenset("article main".split())
BOILERPLATE = frozenset("aside dialog footer form menu nav".split())
# Words in an element's class or id that mark boilerplate.
MARKERS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo related share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
DISCUSSION = frozenset("comment comments commentlist disqus discussion replies respond".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<skipped>template|svg|select|button|object)(?=[\s/>])(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
# What ends a skipped element. A button or select can't hold another one, so the next one shows that it was never closed.
_END = {name: re.compile(rf"<{slash}{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name, slash in (
    ("template", "/"), ("svg", "/"), ("object", "/"), ("select", "/?"), ("button", "/?"))}
# Words that say nothing about the text beside such a marker. Others do: "share-price" is no sharing menu.
STRUCTURE = frozenset(
    "area article bar block body bottom box button buttons col column container content entry first form global group header "
    "inner item items js last layer layout left link links list main middle module outer overlay page panel post primary region "
    "right row secondary section site slot small sticky text thread top unit user wrap wrapper zone".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]{2,}")

# Scores: above 0 speaks for content.
PLACE_SCORE = {"content": 5.0, "unknown": -0.5, "plain": 2.5, "boilerplate": -6.0, "discussion": -6.0}
LENGTH_SCORE, LONG = 2.0, 120  # for a block of LONG characters or more
LINK_SCORE = {"plain": -6.0}  # for a block of links only
OTHER_LINK_SCORE = -3.0
SMOOTHNESS = 1.0


@dataclass
class Block:
    text: str
    place: str
    links: float
    path: tuple[int, ...] = field(default=())

    @property
    def score(self) -> float:
        return (PLACE_SCORE[self.place] + LENGTH_SCORE * min(1.0, len(self.text) / LONG)
                + LINK_SCORE.get(self.place, OTHER_LINK_SCORE) * self.links)


def _marks(attributes: str) -> set[str]:
    """The marker words among an element's class names, ids and roles.

    A name counts if all its words are markers or speak of structure only.
    """
    found = set()
    for value in _NAMED.findall(attributes):
        for name in value.lower().strip("\"'").split():
            words = set(_WORD.findall(name))
            if words <= MARKERS | DISCUSSION | STRUCTURE:
                found |= words
    return found


def _place(name: str, attributes: str, outer: str) -> str:
    """What an element says about its text, given what the elements around it say."""
    words = _marks(attributes) if attributes else set()
    if outer == "discussion" or words & DISCUSSION:
        return "discussion"
    if name == "body":
        return outer
    if name in BOILERPLATE or words & MARKERS:
        return "boilerplate"
    if name in CONTENT:
        return "content"
    if (name == "header" or "header" in words and name in CONTAINERS) and outer != "content":
        return "boilerplate"
    return outer


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. White space within a block is one space."""
    blocks: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, str, int]] = []  # open elements: name, place, number (0 for all but containers)
    opened, linked, in_link, at = 0, 0, False, 0
    never_closed: set[str] = set()  # skipped elements without a further closing tag

    def close() -> None:
        nonlocal linked
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        if text:
            blocks.append(Block(text, stack[-1][1] if stack else "unknown", linked / len(raw), tuple(s[2] for s in stack if s[2])))
        parts.clear()
        linked = 0

    def end(names: Iterable[str]) -> None:
        """End the outermost of the named elements within the innermost container, and what it holds."""
        first = len(stack)
        while first and not stack[first - 1][2]:
            first -= 1
        del stack[next((i for i in range(first, len(stack)) if stack[i][0] in names), len(stack)):]

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    while markup := _MARKUP.search(page, at):
        if markup.start() > at:
            add(page[at:markup.start()])
        at = markup.end()
        skipped = (markup["skipped"] or "").lower()
        if skipped and skipped not in never_closed and not (skipped == "svg" and markup[0].endswith("/>")):
            closing = _END[skipped].search(page, at)
            if closing is None:
                never_closed.add(skipped)
            elif closing[0].startswith("</"):
                at = closing.end()
        name = (markup["name"] or "").lower()
        if name == "a":
            in_link = not markup["end"]
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            close()
            in_link = False
            if not markup["end"]:
                if "-" not in name:  # custom elements may stand in a paragraph
                    end(PEERS.get(name, ("p",)))
                holds = name in CONTAINERS
                if holds or name not in UNMARKED and len(stack) < MOST_DEPTH and not markup["attributes"].endswith("/"):
                    opened += holds
                    place = _place(name, markup["attributes"], stack[-1][1] if stack else "unknown")
                    stack.append((name, place, opened if holds else 0))
            elif name in CONTAINERS:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if depth is not None:
                    del stack[depth:]
            else:
                end((name,))
    add(page[at:])
    close()
    if not any(b.place == "content" for b in blocks):  # nothing on the page is named as its content
        for block in blocks:
            block.place = "plain" if block.place == "unknown" else block.place
    return blocks


def smooth_edges(blocks: list[Block]) -> Iterable[tuple[int, int, float]]:
    """Edges between neighbours in the page, and between blocks of one parent that others part."""
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].path
            common = next((k for k, (a, b) in enumerate(zip(before, block.path)) if a != b), min(len(before), len(block.path)))
            yield i - 1, i, SMOOTHNESS / (1 + len(before) + len(block.path) - 2 * common)
        if last.get(block.path, i - 1) != i - 1:
            yield last[block.path], i, SMOOTHNESS / 2
        last[block.path] = i


def source_side(scores: list[float], edges: Iterable[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut between a source joined to positive nodes and a sink joined to negative ones.

    Flow is pushed from one node after the other along shortest open paths. Nodes from which no open
    path leads to the sink stay so and are not searched again.
    """
    open_: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        open_[a][b] = open_[a].get(b, 0.0) + capacity
        open_[b][a] = open_[b].get(a, 0.0) + capacity
    demand = [max(0.0, -s) for s in scores]
    closed, kept = [False] * len(scores), [False] * len(scores)
    for root, supply in enumerate(scores):
        while supply > 1e-12 and not closed[root]:
            came, queue = {root: root}, [root]
            end = None
            for node in queue:
                if demand[node] > 1e-12:
                    end = node
                    break
                for other, capacity in open_[node].items():
                    if capacity > 1e-12 and other not in came and not closed[other]:
                        came[other] = node
                        queue.append(other)
            if end is None:
                for node in queue:
                    closed[node] = kept[node] = True
                break
            path, node = [], end
            while node != root:
                path.append((came[node], node))
                node = came[node]
            flow = min(supply, demand[end], *(open_[a][b] for a, b in path))
            for a, b in path:
                open_[a][b] -= flow
                open_[b][a] += flow
            supply -= flow
            demand[end] -= flow
        if supply > 1e-12:
            kept[root] = True
    return kept


def main_text(page: str) -> str:
    """The content blocks of a page, one a line."""
    blocks = page_blocks(page)
    kept = source_side([b.score for b in blocks], smooth_edges(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(df: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page, replacing a column so named; empty for null or empty pages."""
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py() or "") for p in pages), pa.string())

    return small_batches(df).withColumn(out, extracted(page))
