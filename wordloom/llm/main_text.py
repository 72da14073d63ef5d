"""Main text of web pages by gradient-boosted trees over the page's blocks.

Every block element is judged by its subtree's text and link density, the words
of its attributes, its depth and place, and its siblings; a consistent choice
over the tree then yields the text. The trees are trained on made-up pages of
many layouts whose main text is known.

Missing and empty pages give an empty text, repeated rows are extracted each, an
empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.page_tree import choose, features, parse
from wordloom.llm.training_pages import training_page

TRAINING_PAGES = 1_500
PAGES_AT_ONCE = 200
# Per tree node: feature (-1 at a leaf), threshold, left, right, value.
Forest = list[tuple[float, np.ndarray]]


def _training_rows(spark: SparkSession, pages: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, labels = [], []
            for seed in batch.column(0).to_pylist():
                page = parse(training_page(seed))
                for row, node in zip(features(page).tolist(), page.nodes):
                    if node.mark:
                        values.append(row)
                        labels.append(float(node.mark))
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), pa.array(labels, pa.float64())], names=["x", "label"])

    return spark.range(0, pages, 1, 4).mapInArrow(run, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> Forest:
    """Boosted trees that tell main text from the rest, as arrays."""
    model = GBTClassifier(maxIter=15, maxDepth=5, stepSize=0.3, seed=7).fit(_training_rows(spark, pages))
    forest = []
    for tree, weight in zip(model.trees, model.treeWeights):
        rows: list[list[float]] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([-1, 0, at, at, node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                rows[at][:2] = split.featureIndex(), split.threshold()
                rows[at][2:4] = add(node.leftChild()), add(node.rightChild())
            return at

        add(tree._call_java("rootNode"))
        forest.append((weight, np.array(rows)))
    return forest


def chances(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Each row's chance to be main text."""
    margin = np.zeros(len(x))
    rows = np.arange(len(x))
    for weight, tree in forest:
        feature, left, right = (tree[:, c].astype(np.int64) for c in (0, 2, 3))
        at = np.zeros(len(x), np.int64)
        while (feature[at] >= 0).any():
            at = np.where(x[rows, feature[at]] <= tree[at, 1], left[at], right[at])
        margin += weight * tree[at, 4]
    return 1 / (1 + np.exp(-2 * margin))


def extract(html: list[str | None], forest: Forest) -> list[str]:
    """The main text of each page, its blocks separated by an empty line."""
    pages = [parse(h or "") for h in html]
    found = [features(page) for page in pages]
    ends = np.cumsum([len(f) for f in found])
    chance = np.split(chances(forest, np.concatenate(found)), ends[:-1])
    return ["\n\n".join(choose(page, c)) for page, c in zip(pages, chance)]


def extract_main_text(pages: DataFrame, forest: Forest, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every page."""
    model = pages.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                texts = extract(part.column(2).to_pylist(), model.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=[id_col, url_col, "text"])

    kept = pages.select(id_col, url_col, html_col)
    kind = kept.schema[id_col].dataType.simpleString()
    return kept.mapInArrow(run, f"`{id_col}` {kind}, `{url_col}` string, text string")
