"""File-system checks through Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder."""
    fs, p = _fs_and_path(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)]


def file_signature(spark: SparkSession, path: str) -> list[str]:
    """``name:size:mtime`` of every file under ``path`` (or of the file itself)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return [f"{path}:missing"]
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(out)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder or file that the caller made itself in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
