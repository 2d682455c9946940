"""File-system queries on the storage Spark writes to (local, HDFS or object stores), via Hadoop's FileSystem."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything in ``path`` (none when it does not exist)."""
    fs, jpath = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def make_dir(spark: SparkSession, path: str) -> None:
    """Make a folder, with those above it; one step, seen by all readers or none."""
    fs, jpath = _fs(spark, path)
    if not fs.mkdirs(jpath):
        raise OSError(f"cannot make {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all. If the file is there already, it stays as it is."""
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, os.path.join(os.path.dirname(path), f"_draft-{uuid.uuid4().hex}"))
    stream = fs.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not fs.exists(target) and not fs.rename(draft, target):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
