"""Binary files in the folder that driver and executors share.

Tasks write each file under a temporary name and then rename it, so a task that is lost and run again leaves one whole
file. Readers map files into memory. On storage that cannot be mapped, a file is first copied to the worker's scratch
space and unlinked there at once; the mapping keeps it, and nothing stays behind.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from farebox.session import run_folder


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the session's checkpoint folder, as a URI or path that every task can open."""
    return run_folder(spark, name)


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(folder)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(folder)


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Store an array's bytes as folder/name; writing the same name again replaces it."""
    store, path = _opened(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    store.move(part, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """Map folder/name into memory, read-only; a file that was never written is an empty array."""
    store, path = _opened(folder)
    source = f"{path}/{name}"
    if not store.get_file_info(source).size:
        return np.zeros(0, dtype)
    if not isinstance(store, fs.LocalFileSystem):
        with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(source) as data:
            while block := data.read(1 << 24):
                copy.write(block)
            copy.flush()
            return np.memmap(copy.name, dtype, "r")
    return np.memmap(source, dtype, "r")


def stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that what follows does not depend on how it was made."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
