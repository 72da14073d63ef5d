from __future__ import annotations

import os
import random
from functools import partial

from pyspark.sql import functions as F

import corpus_pipeline
from wordloom.llm import mixing


def test_stages_keep_the_columns_and_take_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    extra = docs.selectExpr("*", "1 as copies", "'x' as component_id", "2 as id")
    frame, sizes = extra, [extra.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, root).checkpoint()
        assert frame.columns == extra.columns
        sizes.append(frame.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, frame, root)
    assert encoded.where("n_tokens > 0").count() == sizes[4] > 0


def test_empty_documents_pass_every_stage(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    frame = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        frame = stage(spark, frame, root)
        assert frame.count() == 0


def test_near_copies_leave_one_row_of_repeated_rows(spark):
    text = "a plain text of some words that is long enough to have shingles"
    rows = [(1, text), (1, text), (2, text), (None, text), (3, "quite another text about something else entirely, and longer")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in left.collect()) == [1, 3]


def test_documents_that_share_an_id_are_decided_one_by_one(spark, monkeypatch):
    # Made-up texts: random words, so that none is a near copy of another.
    rng = random.Random(3)
    texts = [" ".join(str(rng.getrandbits(30)) for _ in range(40)) for _ in range(30)]
    kept = set(texts[::3])
    equal = [(None, "the same few words", "s")] * 9
    docs = spark.createDataFrame([((None, 7)[i % 2], t, "s") for i, t in enumerate(texts)] + equal, "doc_id long, text string, source string")

    near = corpus_pipeline.keep_one_of_near_copies(spark, docs.union(docs.selectExpr("1", "text", "source")), "")
    assert sorted((r.doc_id, r.text) for r in near.collect()) == sorted((1, t) for t in {*texts, equal[0][1]})

    monkeypatch.setattr(corpus_pipeline.importance, "fit", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "wanted_labels", lambda *_: None)
    monkeypatch.setattr(
        corpus_pipeline.importance, "resample", lambda d, _, carry: d.select(F.col("text").isin(kept).alias("kept"), *carry)
    )
    assert {r.text for r in corpus_pipeline.keep_wanted(spark, docs, "").collect()} == kept

    monkeypatch.setattr(corpus_pipeline.mixing, "mix", partial(mixing.mix, share=0.5))
    expected = mixing.mix(docs, share=0.5).agg(F.sum("copies")).first()[0]
    assert 0 < corpus_pipeline.mix_sources(spark, docs, "").count() == expected < docs.count()
