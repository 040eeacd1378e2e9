"""Reading folders of text files as lines, with file paths and line numbers.

Spark's text reader splits large files into byte ranges and exposes no line
numbers.  :func:`read_numbered_lines` recovers them without reading any file
whole: within one split the rows arrive in file order, so a row's position in
its split plus the line count of the file's earlier splits is its line number.
The per-split counts form a small table, so the whole computation is one scan,
one partial aggregation and one join against a table with one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teleflow.sources.fs import literal_path, qualified


def read_lines(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """Every line of every data file under ``path`` as ``value`` (the text scan).

    Hidden files and names starting with ``_`` or ``.`` are skipped, as by
    every Spark file source.  Lines end at a newline (LF); a final line
    without one is still a line.  A list of paths names single files.
    """
    if not isinstance(path, str):
        path = [literal_path(file) for file in path]
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    return reader.text(path)


def readable_path(escaped: F.Column) -> F.Column:
    """A file's path without escapes; only ``%`` starts one there, and a ``+`` is itself."""
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _relative_path(spark: SparkSession, root: str) -> F.Column:
    root_uri = qualified(spark, root).rstrip("/")
    full = readable_path(F.col("_metadata.file_path"))
    return F.when(full.startswith(root_uri), F.substring(full, len(root_uri) + 1, 1 << 30)).otherwise(full)


def read_lines_with_source(
    spark: SparkSession, root: str, recursive: bool = True, files: list[str] | None = None
) -> DataFrame:
    """Lines with ``file_path`` relative to ``root`` (leading ``/``) and the split
    coordinates ``_split_start`` and ``_row_id`` used for numbering.  With
    ``files``, only those files (full paths under ``root``) are read."""
    df = read_lines(spark, files if files else root, recursive)
    return df.select(
        _relative_path(spark, root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_row_id"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based, file order) to the output of :func:`read_lines_with_source`."""
    splits = lines.groupBy("file_path", "_split_start").agg(
        F.count(F.lit(1)).alias("_split_rows"), F.min("_row_id").alias("_first_row_id")
    )
    earlier = Window.partitionBy("file_path").orderBy("_split_start").rowsBetween(Window.unboundedPreceding, -1)
    return with_line_numbers(lines, splits).select("file_path", "line_no", "line")


def with_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines with the coordinates of :func:`read_lines_with_source`.

    ``splits`` holds, for every split of the files, ``_split_rows`` and
    ``_first_row_id``; ``lines`` may be only some of the lines.
    """
    earlier = Window.partitionBy("file_path").orderBy("_split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_lines_before", F.coalesce(F.sum("_split_rows").over(earlier), F.lit(0)))
    numbered = lines.join(
        splits.select("file_path", "_split_start", "_first_row_id", "_lines_before"),
        ["file_path", "_split_start"],
    )
    number = F.col("_lines_before") + F.col("_row_id") - F.col("_first_row_id") + 1
    return numbered.withColumn("line_no", number.cast("bigint"))


def read_numbered_lines(
    spark: SparkSession, root: str, recursive: bool = True, files: list[str] | None = None
) -> DataFrame:
    """``(file_path, line_no, line)`` for every line of every data file under ``root``
    (or of ``files`` only).

    The result is deterministic, so it can be recomputed after a lost executor.
    """
    return number_lines(read_lines_with_source(spark, root, recursive, files))
