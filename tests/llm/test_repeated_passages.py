from __future__ import annotations

import random
import re
from collections import Counter

from wordloom.llm.repeated_passages import remove_repeated_passages


def kept_words(texts: list[str], window: int) -> list[tuple[int, list[str]]]:
    """Number of removed words and the kept ones per text, by comparing all windows."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    result = []
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)}
        result.append((len(gone), [w for i, w in enumerate(words) if i not in gone]))
    return result


def corpus(window: int) -> list[str | None]:
    rng = random.Random(4)
    fresh = lambda n: [str(rng.getrandbits(40)) for _ in range(n)]
    passage, other = fresh(3 * window), fresh(window)
    texts: list[str | None] = [" ".join(fresh(rng.randrange(0, 4 * window))) for _ in range(40)]
    for _ in range(30):
        a = rng.randrange(0, 2 * window)
        part = passage[a : a + rng.randrange(window - 2, 2 * window)]
        texts.append("\n".join([" ".join(fresh(5)), "\t".join(part), "  ".join(fresh(rng.randrange(0, 50)))]))
    inside = fresh(3)
    texts += [" ".join(other + inside + other), " ".join(passage), " ".join(passage), " ".join(passage[: window - 1])]
    return [*texts, "same word " * 3 * window, "", None, " \n", "x " * 50_000]


def test_equals_comparing_all_windows(spark):
    for window in (7, 35):
        texts = corpus(window)
        docs = spark.createDataFrame([(i, t, "s", i) for i, t in enumerate(texts)], "doc_id long, text string, id string, found long")
        rows = {r.doc_id: r for r in remove_repeated_passages(docs, window).collect()}
        assert len(rows) == len(texts)
        for i, (n_gone, kept) in enumerate(kept_words(texts, window)):
            assert (rows[i].n_removed, rows[i].text.split()) == (n_gone, kept), (window, i)
            assert rows[i].rest.asDict() == {"id": "s", "found": i}
            if not n_gone:
                assert rows[i].text == (texts[i] or "")
            assert all(p.occurrences > 1 and p.end - p.start >= window for p in rows[i].paths)


def test_missing_ids_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text + " end"), (1, "start " + text), (2, text + " x"), (None, None)], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (61, 60), (61, 60), (61, 60)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    texts = [t for t in corpus(35) if t != "x " * 50_000]
    passage = " ".join(f"w{i}" for i in range(50))
    texts += ["copy " + passage, "copy " + passage, "copy " + passage, passage + " end", "only here " * 10 + passage, "short"]
    for ids in ([None] * len(texts), [1] * len(texts), [(i * 7) % 5 or None for i in range(len(texts))]):
        docs = spark.createDataFrame([(d, t, i) for i, (d, t) in enumerate(zip(ids, texts))], "doc_id long, text string, place long")
        rows = {r.rest.place: r for r in remove_repeated_passages(docs).collect()}
        assert len(rows) == len(texts)
        for i, (n_gone, kept) in enumerate(kept_words(texts, 35)):
            assert (rows[i].doc_id, rows[i].n_removed, rows[i].text.split()) == (ids[i], n_gone, kept), i
        # The equal texts enter the graph once, beside the two others that hold the passage.
        assert [p.occurrences for p in rows[len(texts) - 3].paths] == [3]
