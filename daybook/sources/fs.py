"""Folder listing through Hadoop's FileSystem, so paths work on HDFS, object stores and local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible child folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith((".", "_")):
            names.append(name)
    return sorted(names)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files right under ``path``; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()) if fs.exists(jpath) else []


def file_paths(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the visible files right under ``path``, by name; of a file, its own."""
    fs, jpath = _fs_and_path(spark, path)
    paths = [s.getPath() for s in fs.listStatus(jpath) if s.isFile()]
    return [p.toString() for p in sorted(paths, key=lambda p: p.getName()) if not p.getName().startswith((".", "_"))]


def matching_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the folders that a pattern with ``*`` names."""
    fs, jpath = _fs_and_path(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(jpath) or [] if s.isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; it gets its name once it is complete. Fails if the name is taken."""
    fs, jpath = _fs_and_path(spark, path)
    draft = jpath.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(jpath) or not fs.rename(draft, jpath):
        raise FileExistsError(path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a folder tree holds at least one visible file."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False
