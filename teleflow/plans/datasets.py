"""Managing landing folders: list, compact, merge and copy files, and erase phones.

Data always moves through Spark readers and writers; the driver only lists,
creates and renames files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.functions.fields import canonical_phone, split_fields
from teleflow.session import scratch_path
from teleflow.sources.fs import (
    create_empty,
    data_files,
    qualified,
    refuse_existing,
    rename,
    replace_file,
    scratch_beside,
)
from teleflow.sources.landing import _relative_path, read_lines, read_lines_with_source
from teleflow.sources.lookup import bounded_broadcast
from teleflow.sources.named_files import write_named_files

# Phones to erase, and files that hold them, are sent to all tasks up to this number.
MOST_ERASED = 1_000_000
# Up to this number, files to rewrite are read by name, so that the others aren't read again.
MOST_NAMED = 1_000


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """``(path, length)`` of every data file under ``root``, recursively.

    ``path`` is relative to ``root`` with a leading ``/``.  Uses the
    ``binaryFile`` source without its ``content`` column, so no file is read;
    hidden files, names starting with ``_`` or ``.`` and empty files are not
    listed.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = qualified(spark, root).rstrip("/")
    path = F.col("path")
    rel = F.when(path.startswith(base), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)
    return files.where(F.col("length") > 0).select(rel.alias("path"), F.col("length").cast("bigint"))


def _write_folders(spark: SparkSession, src: str, dst: str, num_files: int, order: list[str]) -> None:
    """Write the direct files of every folder under ``src`` as up to ``num_files`` files there under ``dst``.

    All folders are written by one Spark job.  ``dst`` must not exist and appears
    in one step once all files are complete; the sources stay.
    """
    refuse_existing(spark, dst)
    new = scratch_beside(dst)
    lines = read_lines_with_source(spark, src).withColumnRenamed("file_path", "source")
    part = F.pmod(F.xxhash64("source", "_split_start", "_row_id"), F.lit(num_files))

    def target(path: str, number: F.Column) -> F.Column:
        return F.concat(F.regexp_extract(path, r"(?s)\A(.*)/", 1), F.format_string("/part-%05d.txt", number))

    names = file_inventory(spark, src).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(num_files - 1))))
    names = names.select(target("path", F.col("part")).alias("file_path"))
    write_named_files(lines.withColumn("file_path", target("source", part)), names, new, order, empty=False)
    rename(spark, new, dst)


def compact_files(spark: SparkSession, src: str, dst: str, num_files: int = 1) -> None:
    """Rewrite the direct files of every folder under ``src`` as at most
    ``num_files`` files in the same relative folder under ``dst``.

    Lines are spread evenly over the new files, so one large source file does
    not make one large output file.  Line order is not kept.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    _write_folders(spark, src, dst, num_files, [])


def merge_files_ordered(spark: SparkSession, src: str, dst: str) -> None:
    """Concatenate the direct files of every folder under ``src`` into one file
    per folder under ``dst``: files in byte order of name, lines in file order."""
    _write_folders(spark, src, dst, 1, ["source", "_split_start", "_row_id"])


def read_folder_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(folder, line)`` of every line under ``root``; ``folder`` relative with a leading ``/``."""
    lines = read_lines(spark, root)
    rel = _relative_path(spark, root)
    return lines.select(F.regexp_replace(rel, "/[^/]*$", "").alias("folder"), F.col("value").alias("line"))


def copy_files(spark: SparkSession, src: str, dst: str) -> None:
    """Copy every text file under ``src`` to the same relative path and name under ``dst``.

    Files keep their lines in order, each then ended by a line feed, so jobs can
    read the copy like the source.  ``dst`` may be in another storage and must
    not exist.  It appears in one step once all files are complete; a failed
    copy leaves a hidden folder ``.new-...`` beside it.
    """
    refuse_existing(spark, dst)
    new = scratch_beside(dst)
    names = file_inventory(spark, src).withColumnRenamed("path", "file_path")
    write_named_files(read_lines_with_source(spark, src), names, new, ["_split_start", "_row_id"])
    for path, length in data_files(spark, src):
        if not length:
            create_empty(spark, new + path)
    rename(spark, new, dst)


def erase_phones(spark: SparkSession, root: str, phone_field: int, phones: DataFrame) -> DataFrame:
    """Rewrite the text files under ``root`` without the lines of some phones.

    ``phones`` holds canonical numbers in column ``phone``; a line's own number
    is field ``phone_field`` in canonical form, whether or not the rest of the
    line is valid.  Other lines stay as they are and in order, and files without
    such lines are not touched.  Returns ``file_path`` and ``removed``, the
    number of lines removed from it.

    A file is replaced only by its complete new version, so a run that stops
    leaves each file either old or new, and the next run does the rest.
    """

    def read(files: list[str] | None = None) -> DataFrame:
        lines = read_lines_with_source(spark, root, files=files)
        return lines.withColumn("phone", canonical_phone(F.get(split_fields("line"), phone_field)))

    # The phones are looked up several times, so they are derived once.
    listed = scratch_path(spark, "phones")
    phones.select(F.col("phone").cast("string")).distinct().write.parquet(listed)
    phones = bounded_broadcast(spark.read.schema("phone string").parquet(listed), MOST_ERASED)
    path = scratch_path(spark, "erased")
    read().join(phones, "phone", "left_semi").groupBy("file_path").agg(F.count(F.lit(1)).alias("removed")).write.parquet(path)
    removed = spark.read.schema("file_path string, removed long").parquet(path)
    names = removed.select("file_path")
    some = [root.rstrip("/") + row.file_path for row in names.limit(MOST_NAMED + 1).collect()]
    if some:
        if len(some) <= MOST_NAMED:
            kept = read(some)
        else:
            kept = read().join(bounded_broadcast(names, MOST_ERASED), "file_path", "left_semi")
        kept = kept.join(phones, "phone", "left_anti")
        write_named_files(kept, removed, root, ["_split_start", "_row_id"], place=replace_file)
    return removed
