"""Files of given folders as a table, whatever their names.

Spark's own file sources leave out names that begin with a dot or an
underscore, as well as empty files. Here tasks list the folders, and other
tasks read the files that were listed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.session import ship_package
from commentflow.sources.tables import REVIEW_FILES_SCHEMA

log = logging.getLogger(__name__)

LISTED = "path string, modified_at timestamp, n_bytes bigint"
BATCH_BYTES = 16_000_000
TASKS_PER_CORE = 4


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_folders(spark: SparkSession, root: str, folders: list[str], suffix: str = "") -> DataFrame:
    """``path, modified_at, n_bytes, content`` of the files directly in ``root``'s ``folders`` that end in ``suffix``.

    ``path`` is ``root/folder/name``. A folder that doesn't exist is reported
    and skipped; with none left the table is empty. Files that vanish between
    listing and reading fail the job.
    """
    root = root.rstrip("/")
    ship_package(spark)
    store, place = open_store(root)
    found = [f for f in folders if store.get_file_info(f"{place}/{f}").type == fs.FileType.Directory]
    for missing in sorted(set(folders) - set(found)):
        log.warning("folder %s/%s does not exist; skipped", root, missing)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = open_store(root)
        for folder in (f for batch in batches for f in batch.column(0).to_pylist()):
            infos = store.get_file_info(fs.FileSelector(f"{place}/{folder}"))
            files = [x for x in infos if x.type == fs.FileType.File and x.base_name.endswith(suffix)]
            for i in range(0, len(files), 10_000):
                part = files[i : i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([f"{root}/{folder}/{x.base_name}" for x in part], pa.string()),
                        pa.array([x.mtime for x in part], pa.timestamp("us", "UTC")),
                        pa.array([x.size for x in part], pa.int64()),
                    ],
                    ["path", "modified_at", "n_bytes"],
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = open_store(root)
        for batch in batches:
            content, size, start = [], 0, 0
            for i, path in enumerate(batch.column(0).to_pylist()):
                with store.open_input_file(place + path.removeprefix(root)) as data:
                    content.append(data.read())
                size += len(content[-1])
                if size > BATCH_BYTES or i + 1 == len(batch):
                    columns = batch.slice(start, len(content)).columns
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(content, pa.binary())], [*batch.schema.names, "content"])
                    content, size, start = [], 0, i + 1

    names = spark.createDataFrame([(f,) for f in found], "folder string").repartition(max(1, len(found)), "folder")
    # A fixed number of tasks: a list of names looks small, whatever the files hold.
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return names.mapInArrow(list_files, LISTED).repartition(tasks, F.xxhash64("path")).mapInArrow(read_files, REVIEW_FILES_SCHEMA)
