"""Memory-mapped storage in the shared directory for arrays that tasks read repeatedly.

Spark copies a cached record from the JVM to Python in every job that reads it. A record holding only file paths is
almost free to copy, and all workers on a host share the file contents through the OS page cache.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tillcast.session import get_shared_dir

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def create_mmap_dir(spark: SparkSession) -> str | None:
    """Create an empty directory under the checkpoint directory. Return None if that is not on a mounted file system."""
    get_shared_dir(spark)
    checkpoint_uri = spark.sparkContext.getCheckpointDir()
    local_path = checkpoint_uri.removeprefix("file:")
    if urlsplit(checkpoint_uri).scheme != "file" or not os.path.isdir(local_path):
        return None
    os.mkdir(mmap_dir := os.path.join(local_path, f"arrays-{uuid.uuid4().hex}"))
    return mmap_dir


def _load_mmap(path: str) -> np.ndarray:
    return np.asarray(np.load(path, mmap_mode="r"))


class FileBackedArray:
    """An array saved to a new file. It pickles as the file path and unpickles as a read-only memory-mapped array."""

    def __init__(self, folder: str, array: np.ndarray):
        self._path = os.path.join(folder, f"{uuid.uuid4().hex}.npy")
        np.save(self._path, array)

    def __reduce__(self) -> tuple:
        return _load_mmap, (self._path,)


def filed(folder: str, arrays: Iterable[np.ndarray]) -> tuple[FileBackedArray, ...]:
    """Write arrays to files and return a record that deserializes as those arrays. Task retries write new files."""
    return tuple(FileBackedArray(folder, array) for array in arrays)
