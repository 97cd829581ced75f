"""Files that tasks write into the shared work folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

MOST_TASKS = 100_000


def new_file(folder: str, suffix: str) -> str:
    """A name for a file in ``folder`` that no other attempt of a task uses.

    Writers return the names of finished files as rows; only names that Spark
    kept count, so files of lost or repeated attempts are never read.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def deal_files(files: DataFrame) -> DataFrame:
    """Deal rows with a ``path`` among as many tasks as there are files.

    Spark would put all of them into one task otherwise, because the names themselves are short.
    """
    return files.repartition(max(1, min(files.count(), MOST_TASKS)), "path")


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Hadoop's schemes for S3 name the same objects as ``s3``."""
    scheme, mark, rest = path.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else path)


def open_output(path: str):
    system, inner = _locate(path)
    return system.open_output_stream(inner)


def open_input(path: str):
    system, inner = _locate(path)
    return system.open_input_stream(inner)
