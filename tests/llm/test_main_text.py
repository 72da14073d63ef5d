from __future__ import annotations

import itertools

import numpy as np

from wordloom.llm import main_text, page_tree
from wordloom.llm.training_pages import training_page

# A made-up page with unclosed tags, references, and everything that isn't main text.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header class="site-head"><a href="/">Home page</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site.</div><!-- <p>hidden</p> -->
<article><h1>The&nbsp;title</h1><p>A first <b>paragraph of
   text &amp; more<br>that goes on for quite a number of words so that it is clearly prose.<p>Another one, "quoted" &#233;t&eacute;,
with enough words to be taken for a paragraph of the article itself.</p></article>
<div class="ad">Buy things now</div><section id="comments"><p>I liked this text.</p><p>So did I, very much.</p></section>
<footer>&copy; somebody"""


def test_extracts_unseen_layouts(spark):
    forest = main_text.train(spark, pages=800)
    text = main_text.extract([PAGE], forest)[0]
    assert text == (
        "The title\n\nA first paragraph of text & more that goes on for quite a number of words so that it is clearly prose."
        '\n\nAnother one, "quoted" été, with enough words to be taken for a paragraph of the article itself.'
    )
    right = total = 0
    for seed in range(10**6, 10**6 + 150):
        page = page_tree.parse(training_page(seed))
        chosen = set(main_text.extract([training_page(seed)], forest)[0].split("\n\n"))
        for node, block in page.blocks:
            while node > 0 and not page.nodes[node].mark:
                node = page.nodes[node].parent
            right += (page.nodes[node].mark == "1") == (block in chosen)
            total += 1
    assert right / total > 0.95
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<p" * 20_000, "x"), (3, "u", "<div>" * 5_000 + "deep", "x"), (None, "u", PAGE, "x"), (4, "u", 'a < b <a href="x', "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text.extract_main_text(frame, forest).collect()
    assert len(got) == len(rows) and got[0].text == got[1].text == "" and got[4].text == text
    assert main_text.extract_main_text(frame.limit(0), forest).count() == 0


def _words(n: int) -> str:
    return " ".join(["meadow", "river", "of", "stones"][i % 4] for i in range(n)).capitalize() + "."


def test_articles_on_plain_pages_are_whole(spark):
    # Made-up pages that have little or nothing around their article.
    forest = main_text.train(spark)
    article = ["A heading of some words", *(_words(n) for n in (40, 60, 25, 80, 33, 50))]
    html = f"<h1>{article[0]}</h1>" + "".join(f"<p>{p}</p>" for p in article[1:])
    links = "".join(f'<li><a href="/{i}">Source number {i}</a></li>' for i in range(5))
    advert = html.replace("river of stones meadow", 'river <span class="ad">Buy <span>now</span></span> of <button>Share</button> stones meadow', 1)
    pages = [
        f"<html><body>{html}</body></html>",
        f"<html><body><article>{html}</article></body></html>",
        f'<html><body><nav><a href="/">Home</a></nav><article>{html[: html.index("<p>", 200)]}</article></body></html>',
        f'<html><body><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><article>{html}<ul>{links}</ul></article><footer>Imprint</footer></body></html>',
        f"<html><body><article>{advert}</article></body></html>",
    ]
    whole = "\n\n".join(article)
    found = main_text.extract(pages, forest)
    assert found[:2] == [whole, whole]
    assert found[2] == "\n\n".join(article[:2])
    assert found[3] == "\n\n".join([whole, *(f"Source number {i}" for i in range(5))])
    assert found[4] == whole


def test_choice_equals_trying_all_consistent_ones():
    rng = np.random.default_rng(5)
    for _ in range(60):
        html = "".join(rng.choice(["<div>", "</div>", "text ", "<p>", "</p>"], size=9))
        page = page_tree.parse(html)
        chance = rng.uniform(0.02, 0.98, len(page.nodes))
        children = [[j for j, n in enumerate(page.nodes) if n.parent == i] for i in range(len(page.nodes))]

        def every(i):
            """(log likelihood, nodes that are in) of all choices for a subtree."""
            below = [i]
            for j in below:
                below += children[j]
            yield sum(np.log(chance[j]) for j in below), frozenset(below)
            yield sum(np.log(1 - chance[j]) for j in below), frozenset()
            own = page.nodes[i].blocks > 0
            alone = max(np.log(chance[i]), np.log(1 - chance[i])) * own - page_tree.MIXED * (i > 0)
            for parts in itertools.product(*(list(every(j)) for j in children[i])):
                mine = {i} if own and chance[i] > 0.5 else set()
                yield alone + sum(p[0] for p in parts), frozenset(mine.union(*(p[1] for p in parts)))

        best = max(every(0), key=lambda choice: choice[0])[1]
        assert page_tree.choose(page, chance) == [text for i, text in page.blocks if i in best]


def test_broken_and_deep_pages_are_read_once():
    assert page_tree.parse("<p" * 500_000).blocks == []
    deep = page_tree.parse("<div>" * 50_000 + "in" + "</div>" * 50_000 + "<p>out</p>")
    assert [page_tree.parse("<p>1 > 0").blocks[0][1], deep.nodes[deep.blocks[1][0]].depth] == ["1 > 0", 1]


def test_text_after_elements_that_only_look_skipped_is_kept():
    # A made-up page of custom elements and drawings around its text.
    html = (
        '<svg-icon name="a"></svg-icon><p>one</p><select-menu>two</select-menu><template-x><p>three</p></template-x>'
        '<svg class="b" title="x > y"/><p>four</p><svg/><p>five</p><svg viewBox="0 0 1 1"><path d="M0"/><text>no</text></svg><p>six</p>'
        "<svg class=c/><text>no</text></svg><SVG\n/><p>seven</p><script src=/a/>no</script><p>eight</p>"
    )
    assert [text for _, text in page_tree.parse(html).blocks] == ["one", "two", "three", "four", "five", "six", "seven", "eight"]
