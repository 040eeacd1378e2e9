"""Small file-system helpers on top of the Hadoop FileSystem API of the session.

They work for every scheme Spark can read (``file:``, ``hdfs:``, object stores)
and only inspect paths or create marker files; data itself always moves through
Spark readers and writers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (``/x`` becomes ``file:/x`` locally)."""
    fs, jpath = _jvm_path(spark, path)
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise when an output folder already exists (outputs are never merged)."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def is_hidden(name: str) -> bool:
    """Names Spark's file sources skip: starting with ``_`` or ``.``."""
    return name.startswith("_") or name.startswith(".")


def data_files(spark: SparkSession, root: str) -> Iterator[tuple[str, int]]:
    """``(relative path with a leading '/', length)`` of every data file under ``root``, one by one.

    Metadata only; hidden files and folders are skipped.
    """
    fs, jpath = _jvm_path(spark, root)
    base = fs.makeQualified(jpath).toUri().getPath().rstrip("/")
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        rel = status.getPath().toUri().getPath()[len(base):]
        if not any(is_hidden(part) for part in rel.split("/") if part):
            yield rel, int(status.getLen())


def list_data_files(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """The data files under ``root`` that hold something, in order of their paths."""
    return sorted(file for file in data_files(spark, root) if file[1])


def set_aside(spark: SparkSession, path: str) -> str:
    """Rename the folder ``path`` so that Spark's readers skip it, and return its new name.

    Its data stays for the storage owner to remove.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    hidden = f"{parent}/.replaced-{name}-{uuid.uuid4().hex[:12]}"
    rename(spark, path, hidden)
    return hidden


def literal_path(path: str) -> str:
    """``path`` with its ``*?[]{}\\`` escaped, since Spark's readers take them for patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def replace_file(spark: SparkSession, new: str, target: str) -> None:
    """Put the file ``new`` in the place of the file ``target``, in one step where the storage can."""
    _, source = _jvm_path(spark, new)
    _, path = _jvm_path(spark, target)
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        path.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(context.makeQualified(source), context.makeQualified(path), options)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file to ``target``, which must not exist, and make its folder where needed."""
    fs, path = _jvm_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path):
        raise FileExistsError(f"file already exists: {target}")
    rename(spark, source, target)


def create_empty(spark: SparkSession, path: str) -> str:
    """Create an empty file; an existing one is an error."""
    fs, jpath = _jvm_path(spark, path)
    fs.create(jpath, False).close()
    return path


def part_file(spark: SparkSession, folder: str) -> str | None:
    """The only data file of ``folder``, or nothing if the folder doesn't exist."""
    fs, jpath = _jvm_path(spark, folder)
    if not fs.exists(jpath):
        return None
    (found,) = [str(status.getPath()) for status in fs.listStatus(jpath) if not is_hidden(status.getPath().getName())]
    return found


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling function made itself."""
    fs, jpath = _jvm_path(spark, folder)
    fs.delete(jpath, True)


def scratch_beside(path: str) -> str:
    """A new folder name beside ``path`` that Spark's readers skip."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.new-{name}-{uuid.uuid4().hex[:12]}"


def swap_in(spark: SparkSession, new: str, target: str) -> None:
    """Put the complete folder ``new`` in the place of ``target``, which is set aside.

    If the new folder can't take the place, the old one returns to it.
    """
    old = set_aside(spark, target) if exists(spark, target) else None
    try:
        rename(spark, new, target)
    except Exception:
        if old:
            rename(spark, old, target)
        raise


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; that the storage refuses it is an error."""
    fs, path = _jvm_path(spark, source)
    if not fs.rename(path, _jvm_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file at ``path``."""
    fs, jpath = _jvm_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
