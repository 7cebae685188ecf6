"""Small steps on the file system that Spark uses: looking, naming and publishing.

A result is written under a name of its own first and then renamed to the name
that readers look for.  The rename fails if that name is taken, so of several
writers one succeeds, and a writer that dies leaves nothing under a name that
counts.  HDFS renames in one step; a local disk looks first and renames then.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

ATTEMPTS = "_attempts"  # Spark skips names that begin with an underscore


def _path(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    at, files = _path(spark, path)
    return files.exists(at)


def names_in(spark: SparkSession, folder: str) -> dict[str, float]:
    """What a folder holds, with the time of each entry's last change in seconds; nothing if it does not exist."""
    at, files = _path(spark, folder)
    if not files.exists(at):
        return {}
    return {f.getPath().getName(): f.getModificationTime() / 1000 for f in files.listStatus(at)}


def read_text(spark: SparkSession, path: str) -> str:
    at, files = _path(spark, path)
    source = files.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def attempt_path(root: str) -> str:
    """A new name below ``root`` for something that does not count yet."""
    return os.path.join(root, ATTEMPTS, uuid.uuid4().hex)


def publish(spark: SparkSession, attempt: str, path: str) -> bool:
    """Give a finished file or folder the name ``path``; False if that is taken."""
    source, _ = _path(spark, attempt)
    target, files = _path(spark, path)
    files.mkdirs(target.getParent())
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    never_over = spark.sparkContext._gateway.new_array(getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(source, target, never_over)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True


def publish_text(spark: SparkSession, root: str, path: str, text: str) -> bool:
    """Write a file and publish it as ``path``; False if that name is taken."""
    attempt = attempt_path(root)
    at, files = _path(spark, attempt)
    out = files.create(at, False)
    out.write(bytearray(text.encode()))
    out.close()
    if publish(spark, attempt, path):
        return True
    files.delete(at, False)
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller itself made in this run."""
    at, files = _path(spark, path)
    files.delete(at, True)
