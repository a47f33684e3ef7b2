"""Files that tasks write and read in the folder the cluster shares (``spark.checkpoint.dir``).

Tasks reach the folder through Arrow's file systems.  A file appears under its final name
only when it is complete, and every attempt of a task uses a new name, so lost executors
and repeated tasks leave no half-written file that anyone reads.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from access_ledger.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared one; it is made when the first file is written."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    local = re.sub("^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, ending: str) -> Iterator[tuple[object, str]]:
    """A stream to write to and the path under which the file appears once it is complete."""
    name = uuid.uuid4().hex + ending
    system, place = _place(folder)
    system.create_dir(place, recursive=True)
    with system.open_output_stream(f"{place}/_{name}", compression=None) as stream:
        yield stream, f"{folder}/{name}"
    system.move(f"{place}/_{name}", f"{place}/{name}")


def open_file(path: str):
    """The file for reading at any offset."""
    system, place = _place(path)
    return system.open_input_file(place)


def mapped_array(path: str, kind: type) -> np.ndarray:
    """A stored array, mapped into memory: pages are read when touched and shared between workers.

    From a store that can't be mapped, the file is first copied to a nameless local file,
    which is gone when the worker ends.
    """
    system, place = _place(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(place, kind, "r")) if system.get_file_info(place).size else np.zeros(0, kind)
    copy = tempfile.TemporaryFile()
    with system.open_input_stream(place) as source:
        while part := source.read(1 << 22):
            copy.write(part)
    copy.flush()
    return np.asarray(np.memmap(copy, kind, "r")) if copy.tell() else np.zeros(0, kind)


def delete_folder(folder: str) -> None:
    """Remove a folder that :func:`new_folder` named in this run."""
    system, place = _place(folder)
    if system.get_file_info(place).type == fs.FileType.Directory:
        system.delete_dir(place)
