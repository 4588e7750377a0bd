"""File-system checks through the session's Hadoop configuration.

Works for every file system the cluster is configured for (HDFS, object
stores, local files), since it asks Hadoop's ``FileSystem`` for the path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a new name, then rename it into place.

    Readers see the old text or the new one. A stopped write leaves the old one.
    """
    fs, hpath = _fs_and_path(spark, path)
    draft = hpath.suffix(f".{uuid.uuid4().hex[:12]}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    how = gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    how[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(draft), fs.makeQualified(hpath), how)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all files in it. Callers pass only folders that they made themselves."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) and not fs.delete(hpath, True):
        raise OSError(f"{path} could not be removed")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by ``write_text_file``; None when absent.

    An empty file is damaged, not absent, and raises an error.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    if not len(data):
        raise ValueError(f"{path} is empty; it should hold the state of an earlier run")
    return bytes(data).decode("utf-8")


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as the catalog stores locations."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted; empty when nothing matches."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(str(st.getPath().toString()) for st in found)
