"""Byte files in a folder that all executors share, for formats that Spark has no writer for."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from rainfold.session import scratch_path


def new_folder(spark: SparkSession, kind: str) -> str:
    """Path of a folder not used before, in the shared folder that the cluster names."""
    return scratch_path(spark, kind, uuid.uuid4().hex)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain local path, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, with its folder."""
    system, inner = locate(path)
    system.create_dir(inner.rpartition("/")[0])
    return system.open_output_stream(inner, compression=None)


def map_file(path: str) -> pa.NativeFile:
    """Open a file for random reads, memory-mapped where the file system is local."""
    system, inner = locate(path)
    return pa.memory_map(inner) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(inner)
