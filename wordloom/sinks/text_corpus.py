"""Laying a corpus out as text files under their exact names.

Spark's own writer names its files; here each file keeps the name it has in the
corpus, with its blanks, signs and letters. Lines are dealt by ranges of path and
offset, so a long file may be cut into several of the same name in different
folders. Every attempt of a task writes to a folder of its own, and only the
folders of attempts that counted are returned: a lost executor's files are never
read, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_corpus(corpus: DataFrame, path: str) -> list[str]:
    """Write (path, doc, byte_offset, line) rows as text files named ``doc``; returns the folders that hold them.

    Each line ends in LF; a null line becomes an empty one. ``path`` must be on
    storage that all executors reach.
    """
    root = path.removeprefix("file://").removeprefix("file:").rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = FileSystem.from_uri(root)
        attempt = uuid.uuid4().hex
        current, file, copies, n_folders = None, None, Counter(), 0
        try:
            for batch in batches:
                for source, name, line in zip(*(column.to_pylist() for column in batch.columns)):
                    if file is None or source != current:
                        if file is not None:
                            file.close()
                        # Files from different places that share a name go to different folders.
                        folder = f"{base}/{attempt}/{copies[name]}"
                        if copies[name] == n_folders:
                            storage.create_dir(folder, recursive=True)
                            n_folders += 1
                        file = storage.open_output_stream(f"{folder}/{name}")
                        current = source
                        copies[name] += 1
                    file.write(f"{line or ''}\n".encode())
        finally:
            if file is not None:
                file.close()
        if copies:
            yield pa.RecordBatch.from_arrays([pa.array([f"{root}/{attempt}"])], names=["folder"])

    order = ["path", "byte_offset"]
    dealt = corpus.select(*order, "doc", "line").repartitionByRange(*order).sortWithinPartitions(*order)
    written = dealt.select("path", "doc", F.col("line")).mapInArrow(run, "folder string")
    # One short row per task.
    return sorted(row["folder"] for row in written.collect())
