from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from wordloom.llm import log_bilinear

# Two made-up languages: what came before tells which words can follow.
WORDS = {"north": ["ka", "ki", "kora", "kunta", "kel"], "south": ["lo", "lumo", "lira", "losta", "lenu"]}


def texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS[rng_lang]) for _ in range(rng.randrange(5, 60))) for rng_lang in rng.choices(["north", "south"], k=n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long").repartition(3)


def test_counts_equal_plain_ones_and_context_helps(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "KNOWN", 6)
    monkeypatch.setattr(log_bilinear, "MOST_COUNTED", 4)
    training = [*texts(1500, 1), "Ka KA É é", "", " \n ", "word\x0bline " * 30_000]
    model, counts = log_bilinear.fit(table(spark, enumerate(training)), share=1.0)
    plain = Counter(t for text in training for t in log_bilinear.tokens(text.encode()))
    assert (model.n_tokens, model.n_words) == (sum(plain.values()), len(plain))

    held_out = [*texts(200, 2), None, "", "ka never seen", "ka lo " * 70_000]
    rows = [*enumerate(held_out), (None, "ka"), (0, "lo lo")]
    found = log_bilinear.score(table(spark, rows), model, counts).collect()
    got = {(r.doc_id, r.n_tokens): r for r in found}
    assert len(found) == len(rows)
    scored = model_total = 0
    for i, text in rows:
        words = log_bilinear.tokens((text or "").encode())
        row = got[i, len(words)]
        assert row.n_known == sum(plain[w] > 0 for w in words)
        expected = sum(math.log10((plain[w] + 1) / (model.n_tokens + model.n_words + 1)) for w in words)
        assert row.base_score == pytest.approx(expected)
        if i is not None and i < 200 and text != "lo lo":
            scored += row.base_score
            model_total += row.score
    # Knowing the language leaves half of the words.
    assert model_total > 0.85 * scored


def test_probabilities_add_up(spark):
    model, _ = log_bilinear.fit(table(spark, enumerate(texts(300, 3))), share=1.0)
    before = np.array([log_bilinear.NOTHING] * 3 + [5, 7, 1, 0, 2])
    each = [np.exp(log_bilinear.class_scores(model.vectors, np.append(before, c))[0]) for c in range(log_bilinear.CLASSES)]
    assert sum(each) == pytest.approx(1, abs=1e-4)
    shared = 10 ** -model.log_class[log_bilinear.ALONE :]
    known = np.zeros(log_bilinear.SHARED)
    np.add.at(known, model.classes[log_bilinear.ALONE :] - log_bilinear.ALONE, 10 ** model.log_share[log_bilinear.ALONE :])
    assert np.allclose(known + shared, 1)


def test_vectors_learn_from_all_text(spark):
    docs = table(spark, enumerate(texts(600, 4))).coalesce(1)
    learnt, everything = log_bilinear.fit(docs)[0], log_bilinear.fit(docs, share=1.0)[0]
    assert np.allclose(learnt.vectors.flat(), everything.vectors.flat())


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model, counts = log_bilinear.fit(empty)
    assert log_bilinear.score(empty, model, counts).count() == 0
    row = log_bilinear.score(table(spark, [(1, "ka lo")]), model, counts).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score < 0
