"""Direct file I/O from Spark tasks, on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cryoledger.sources.filesystem import Folder


def prepare_output_folder(spark: SparkSession, path: str) -> str:
    """Return the output folder's full URI. It must be empty, so that nothing is overwritten."""
    folder = Folder(spark, path)
    if folder.names_in("."):
        raise FileExistsError(f"{path} is not empty.")
    return folder.uri


def repartition_per_file(files: DataFrame, *partition_cols: str) -> DataFrame:
    """Range-partition to about one row per partition.

    Spark sizes partitions by bytes, but each of these rows represents a large unit of work.
    """
    return files.repartitionByRange(max(files.count(), 1), *partition_cols)


class TaskFileSystem:
    """Task-side access to a shared folder on a mounted path or any filesystem Arrow supports."""

    def __init__(self, uri: str):
        self._store, self._path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so that task retries are safe."""
        self._store.create_dir(self._path)
        temp_path = f"{self._path}/.{name}.{uuid.uuid4().hex}"
        with self._store.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            yield file
        self._store.move(temp_path, f"{self._path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access: memory-mapped if mounted, otherwise via range requests."""
        if isinstance(self._store, fs.LocalFileSystem):
            return pa.memory_map(f"{self._path}/{name}")
        return self._store.open_input_file(f"{self._path}/{name}")
