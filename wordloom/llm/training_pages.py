"""Made-up pages with known main text, from which the extraction model learns.

Layouts differ in how they mark the article and what surrounds it. Every block
carries ``data-main``: 1 for main text, 0 for anything else.
"""

from __future__ import annotations

import random

MENUS = ("nav", 'div class="menu"', 'ul class="navigation"', 'div id="nav-bar"', "menu", "ul")
HEADERS = ("header", 'div class="header"', 'div id="masthead"', 'div class="site-head"')
FOOTERS = ("footer", 'div class="footer"', 'div id="footer"', "footer", 'p class="copyright"')
SIDES = ("aside", 'div class="sidebar"', 'div class="related-posts"', 'section class="widget"', 'div id="side"')
ADVERTS = ('div class="ad"', 'div class="advert-box"', 'div class="sponsored"', 'aside class="promo"', 'div id="banner"')
NOTICES = ('div class="cookie-notice"', 'div id="consent"', 'div class="alert"', 'div role="alert"', 'dialog class="popup"')
FORMS = ("form", 'form class="newsletter"', 'div class="subscribe"', 'div class="share-buttons"', 'form id="search"')
INLINE = ("button", 'span class="ad"', 'a class="promo"')
COMMENTS = ('section id="comments"', 'div class="comments"', 'div class="comment-list"', 'ol class="discussion"')
ARTICLES = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'div class="entry"', 'section class="story"', "div", "td")


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("w" * rng.randrange(1, 11) for _ in range(rng.randrange(low, high)))


def _block(opening: str, inner: str, main: int) -> str:
    return f'<{opening} data-main="{main}">{inner}</{opening.split()[0]}>'


def _links(rng: random.Random) -> str:
    items = [f'<a href="/x">{_words(rng, 1, 5)}</a>' for _ in range(rng.randrange(2, 12))]
    if rng.random() < 0.7:
        return _block("ul", "".join(_block("li", item, 0) for item in items), 0)
    return " ".join(items)


def _short(rng: random.Random) -> str:
    text = _words(rng, 3, 45)
    return _block("p", text, 0) if rng.random() < 0.5 else text


def _paragraphs(rng: random.Random) -> str:
    parts = []
    if rng.random() < 0.85:
        parts.append(_block(rng.choice(("h1", "h1", "h2")), _words(rng, 1, 15), 1))
    for _ in range(rng.choice((1, 2, 3, 5, 8, 14))):
        kind = rng.random()
        long = _words(rng, 1, 6) if rng.random() < 0.3 else _words(rng, 8, 130)
        if kind < 0.06:
            parts.append(_block("p", f"{long} {_block(rng.choice(INLINE), _words(rng, 1, 8), 0)} {_words(rng, 1, 40)}", 1))
        elif kind < 0.8:
            parts.append(_block("p", long, 1))
        elif kind < 0.87:
            parts.append(_block("h2", _words(rng, 1, 8), 1))
        elif kind < 0.92:
            parts.append(_block("ul", "".join(_block("li", _words(rng, 2, 25), 1) for _ in range(rng.randrange(2, 6))), 1))
        elif kind < 0.95:
            rows = ["".join(_block("td", _words(rng, 1, 6), 1) for _ in range(3)) for _ in range(rng.randrange(2, 6))]
            parts.append(_block("table", "".join(_block("tr", row, 1) for row in rows), 1))
        else:
            parts.append(_block("blockquote", _words(rng, 5, 50), 1))
    if rng.random() < 0.2:
        # Sources and further reading, which belong to the article.
        items = "".join(_block("li", f'<a href="/x">{_words(rng, 2, 9)}</a>', 1) for _ in range(rng.randrange(2, 8)))
        parts.append(_block(rng.choice(("ul", "ol")), items, 1))
    return "".join(parts)


def training_page(seed: int) -> str:
    """One page; its layout follows from the seed."""
    rng = random.Random(seed)
    other = lambda kinds, inner: _block(rng.choice(kinds), inner, 0)
    maybe = lambda chance, part: part if rng.random() < chance else ""
    inside = maybe(0.15, other(ADVERTS, _short(rng))) + maybe(0.1, other(FORMS, _short(rng)))
    article = _block(rng.choice(ARTICLES), _paragraphs(rng), 1)
    if rng.random() < 0.15:
        # The article's parts stand in the page itself.
        article = _paragraphs(rng) + inside
    elif inside:
        # The article then holds something else, so it is neither wholly in nor out.
        article = article.replace(' data-main="1"', "", 1)
        end = article.rindex("</")
        article = article[:end] + inside + article[end:]
    remarks = "".join(_block(rng.choice(("p", "div", "li")), _words(rng, 3, 70), 0) for _ in range(rng.randrange(1, 7)))
    before = [
        maybe(0.5, other(HEADERS, _short(rng) + maybe(0.4, _links(rng)))), maybe(0.8, other(MENUS, _links(rng))),
        maybe(0.3, other(NOTICES, _short(rng))), maybe(0.5, other(ADVERTS, _short(rng))), maybe(0.2, other(SIDES, _links(rng))),
    ]
    after = [
        maybe(0.4, other(SIDES, rng.choice((_links, _short))(rng))), maybe(0.35, other(COMMENTS, remarks)),
        maybe(0.3, other(FORMS, _short(rng))), maybe(0.2, other(ADVERTS, _short(rng))), maybe(0.85, other(FOOTERS, _short(rng))),
    ]
    rng.shuffle(before)
    around = rng.random()
    if around < 0.15:
        # Nothing but the article.
        before, after = [], []
    elif around < 0.3:
        # One bare link stands for the menu.
        before, after = [_block(rng.choice(("nav", "div", "p")), f'<a href="/">{_words(rng, 1, 3)}</a>', 0)], []
    body = "".join(before) + article + "".join(after)
    return f"<html><body>{f'<div>{body}</div>' if rng.random() < 0.3 else body}</body></html>"
