"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jpath = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def java_class(spark: SparkSession, name: str):
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def qualify(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme."""
    fs, jpath = hadoop_path(spark, path)
    return fs.makeQualified(jpath).toString()


def path_of_uri(uri: str) -> str:
    """Convert a percent-encoded file URI, as reported by Spark, to a qualified path."""
    parts = urlsplit(uri)
    authority = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{authority}{unquote(parts.path)}"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths that match ``pattern``, sorted by name."""
    fs, jpath = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jpath) or ()]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last :func:`glob` match, if any, without fetching the others from the JVM."""
    fs, jpath = hadoop_path(spark, pattern)
    matches = fs.globStatus(jpath)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, jpath = hadoop_path(spark, path)
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, jpath = hadoop_path(spark, path)
    return fs.isFile(jpath)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below ``path``."""
    fs, jpath = hadoop_path(spark, path)
    return fs.getContentSummary(jpath).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, jpath = hadoop_path(spark, path)
    fs.mkdirs(jpath)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths created by the running application."""
    fs, jpath = hadoop_path(spark, path)
    fs.delete(jpath, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, jpath = hadoop_path(spark, target)
    fs.mkdirs(jpath.getParent())
    if fs.exists(jpath) or not fs.rename(hadoop_path(spark, source)[1], jpath):
        raise OSError(f"Could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file atomically via a temporary file and a rename. Works across file systems."""
    temp_path = f"{target.rpartition('/')[0]}/_{uuid4().hex}"
    copy_args = (*hadoop_path(spark, source), *hadoop_path(spark, temp_path))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    java_class(spark, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, hadoop_conf
    )
    rename(spark, temp_path, target)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, jpath = hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, target = hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        fs.delete(temp_path, False)
        raise FileExistsError(path)
