from __future__ import annotations

import tempfile

import pytest

from wordloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        app_name="wordloom-tests",
        shuffle_partitions=8,
        extra_conf={"spark.ui.showConsoleProgress": "false"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordloom-test-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="wordloom-test-")


def corpus_frame(spark, docs: dict[str, str]):
    """A corpus of whole documents cut into line rows (doc, line)."""
    rows = []
    for doc, text in docs.items():
        for line in text.split("\n"):
            rows.append((doc, line))
    return spark.createDataFrame(rows, "doc string, line string")
