"""Small file operations on any storage that Spark reaches, through its Hadoop client."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    storage, target = _open(spark, path)
    return storage.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    storage, target = _open(spark, path)
    return storage.exists(target) and storage.getFileStatus(target).isFile()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`, sorted; none when it does not exist."""
    storage, target = _open(spark, path)
    if not storage.exists(target):
        return []
    return sorted(s.getPath().getName() for s in storage.listStatus(target) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    storage, target = _open(spark, path)
    stream = storage.create(target, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    storage, target = _open(spark, path)
    stream = storage.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    storage, target = _open(spark, path)
    storage.delete(target, True)
