"""A page as a tree of blocks, with what a classifier needs to know of each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # A self-closed svg is empty; a slash at the end of an unquoted value belongs to the value.
    r"|<svg(?=[\s/>])(?:[^>=/]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?|/(?!>))*+/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
MARK = re.compile(r"data-main=\"([01])\"")

# Elements that start a block of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul head button".split()
)
# How much likelier leaving a node to its children must be than one choice for all;
# what only holds the body is always left to it.
MIXED = 1.0
AROUND_BODY = ("", "html")
EMPTY = frozenset(("hr",))
KINDS = (
    ("article", "main"), ("p", "blockquote", "pre"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("div", "section"),
    ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "fieldset", "dialog", "button"), ("ul", "ol", "dl"), ("li", "dt", "dd"),
    ("table", "tbody", "tr", "td", "th"),
)
# Beginnings of words in class, id and role that tell what a block is for.
TOKENS = (
    ("article", "content", "main", "post", "story", "entry", "text", "body"),
    ("nav", "menu", "breadcrumb", "toc"), ("head", "masthead", "top"), ("foot", "bottom", "copyright"),
    ("side", "related", "widget", "recommend", "more"), ("ad", "ads", "advert", "promo", "banner", "sponsor"),
    ("cookie", "notice", "alert", "consent", "popup", "modal"), ("comment", "reply", "discussion", "disqus", "respond"),
    ("form", "login", "search", "subscribe", "newsletter", "share", "social"),
)
ADVERT = 5
WORD = re.compile(r"[a-z]+")
WHOLE_WORDS = frozenset(("ad", "top", "body", "more", "text", "main"))


@dataclass
class Node:
    tag: str
    attrs: str
    parent: int
    depth: int
    text: int = 0
    links: int = 0
    blocks: int = 0
    mark: str = ""


@dataclass
class Page:
    """Blocks of text in order, each with the node that holds it.

    ``continued`` are the blocks that only an inline advert or button parts from
    the block of the same node before them.
    """

    nodes: list[Node] = field(default_factory=lambda: [Node("", "", -1, 0)])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    continued: set[int] = field(default_factory=set)


def parse(html: str) -> Page:
    """The tree of a page; unclosed, stray and cut-off tags are tolerated.

    Inline elements are part of the text around them, except for those that
    their attributes call an advert.
    """
    page, open_, pieces, at, in_link, linked = Page(), [0], [], 0, False, 0
    n_open: Counter[str] = Counter()
    # The node whose text an inline block has just interrupted, if any.
    interrupted = -1

    def end_block() -> None:
        nonlocal linked, interrupted
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            node = page.nodes[open_[-1]]
            node.text += len(text)
            node.links += min(linked, len(text))
            node.blocks += 1
            if interrupted == open_[-1]:
                page.continued.add(len(page.blocks))
            interrupted = -1
            page.blocks.append((open_[-1], text))
        linked = 0

    # A last bracket closes a tag that the page breaks off, so that each is read once.
    closed = html + ">"
    for token in TOKEN.finditer(closed):
        if token.start() > at:
            pieces.append(closed[at : token.start()])
            linked += (token.start() - at) if in_link else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        inline = tag not in BLOCKS
        if tag and (not inline or n_open[tag] or not token["close"] and _is_advert(token["attrs"])):
            around = open_[-1]
            end_block()
            if token["close"]:
                if n_open[tag]:
                    while (name := page.nodes[open_.pop()].tag) != tag:
                        n_open[name] -= 1
                    n_open[tag] -= 1
                interrupted = open_[-1] if inline or tag == "button" else -1
                continue
            if not inline and tag != "button" and (page.nodes[around].tag == "p" or page.nodes[around].tag == tag == "li"):
                n_open[page.nodes[open_.pop()].tag] -= 1
            mark = MARK.search(token["attrs"])
            page.nodes.append(Node(tag, token["attrs"], open_[-1], len(open_), mark=mark[1] if mark else ""))
            if tag not in EMPTY:
                open_.append(len(page.nodes) - 1)
                n_open[tag] += 1
        elif tag == "a":
            in_link = not token["close"]
        elif tag == "br":
            pieces.append(" ")
    pieces.append(closed[at:-1])
    end_block()
    return page


def _is_advert(attrs: str) -> bool:
    return "=" in attrs and _purposes(attrs)[ADVERT] > 0


def _purposes(attrs: str) -> list[float]:
    words = {w for found in ATTRIBUTE.findall(attrs) for w in WORD.findall("".join(found).lower())} if "=" in attrs else set()
    return [float(any(w == t or t not in WHOLE_WORDS and len(t) > 3 and w.startswith(t) for w in words for t in group)) for group in TOKENS]


def features(page: Page) -> np.ndarray:
    """One row per node: what it is, where it stands, what it holds, and how it compares with its siblings."""
    nodes = page.nodes
    text, links = [n.text for n in nodes], [n.links for n in nodes]
    size, blocks, children = [1] * len(nodes), [n.blocks for n in nodes], [0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i].parent
        text[parent] += text[i]
        links[parent] += links[i]
        size[parent] += size[i]
        blocks[parent] += blocks[i]
        children[parent] += 1
    inherited: list[list[float]] = []
    rows = []
    total = max(1, text[0])
    before = 0
    for i, node in enumerate(nodes):
        kind = [float(node.tag in kinds) for kinds in KINDS]
        own = kind[:1] + kind[4:9] + _purposes(node.attrs)
        above = inherited[node.parent] if i else [0.0] * len(own)
        inherited.append([max(a, b) for a, b in zip(own, above)])
        parent = max(node.parent, 0)
        rows.append(
            [
                *kind, *own[6:], *above, node.depth, size[i], np.log1p(text[i]), text[i] / size[i], links[i] / max(1, text[i]),
                text[i] / max(1, blocks[i]), text[i] / total, before / total, children[parent],
                text[i] / max(1, text[parent]), text[parent] / max(1, children[parent]),
            ]
        )
        before += node.text
    return np.array(rows, dtype=np.float64)


def choose(page: Page, chance: np.ndarray) -> list[str]:
    """The blocks of main text, given each node's chance to be part of it.

    A node is wholly in, wholly out, or left to its children, whichever makes
    the chances of all nodes below it likeliest; so nothing is in under a node
    that is out, or out under one that is in.
    """
    nodes = page.nodes
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    all_in, all_out = np.log(chance), np.log1p(-chance)
    own = np.maximum(all_in, all_out) * np.array([n.blocks > 0 for n in nodes])
    mixed = own - MIXED * np.array([n.tag not in AROUND_BODY for n in nodes])
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i].parent
        mixed[parent] += max(all_in[i], all_out[i], mixed[i])
        all_in[parent] += all_in[i]
        all_out[parent] += all_out[i]
    chosen: list[bool | None] = []
    for i, node in enumerate(nodes):
        above = chosen[node.parent] if i else None
        if above is None and mixed[i] <= max(all_in[i], all_out[i]):
            above = bool(all_in[i] > all_out[i])
        chosen.append(above)
    texts: list[str] = []
    last = -1
    for at, (i, text) in enumerate(page.blocks):
        if chosen[i] if chosen[i] is not None else chance[i] > 0.5:
            if at in page.continued and last == i:
                texts[-1] += " " + text
            else:
                texts.append(text)
            last = i
    return texts
