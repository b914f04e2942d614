"""Text files, one for each row, written by the tasks that hold the rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from orderlens.sources.paths import make_folder


def write_text_files(files: DataFrame, folder: str) -> str:
    """Write each row's ``text`` as UTF-8, unchanged, to the file ``name`` in ``folder``.

    Spark's own text writer ends every row with a line end, so the files are written
    with Arrow's file systems: a local or mounted path, HDFS, S3 or GCS.  A file shows
    up under its name once it is whole, and a task that runs again replaces it.  Missing
    text makes an empty file.
    """
    target = "file://" + folder.removeprefix("file:") if folder.startswith("file:/") and not folder.startswith("file://") else folder

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"].to_pylist()):
                part = f"{root}/_{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    out.write((text or "").encode())
                store.move(part, f"{root}/{name}")
            yield batch.select(["name"])

    make_folder(files.sparkSession, folder)
    files.select("name", "text").mapInArrow(write, "name string").write.format("noop").mode("overwrite").save()
    return folder
