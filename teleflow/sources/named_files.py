"""Writing text files under given names.

Spark's writers name their files themselves.  Here each file is written to a
staging folder of its own first, by one task and with its lines in order, and
then renamed to its place.  The list of names is a table that the driver reads
row by row, and no file content passes through it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.sources.fs import create_empty, move_file, part_file, remove_own

# Renames that are under way at the same time, and names read ahead.
PARALLEL_RENAMES = 16
NAMES_AHEAD = 1_000


def write_named_files(
    lines: DataFrame,
    names: DataFrame,
    root: str,
    order: Sequence[str],
    place: Callable[..., None] = move_file,
    empty: bool = True,
) -> None:
    """Write ``lines`` (``file_path``, ``line``) as one text file for each ``file_path`` in ``names``.

    ``file_path`` is relative to ``root`` with a leading ``/``; a file has its
    lines in ``order``, each ended by a line feed.  One without lines is left out
    unless ``empty``.
    ``place(spark, staged_file, path)`` brings a file to its path; by default a
    file that exists already is an error.  Files appear one by one, so write to
    a folder that readers skip where they must appear together.
    """
    spark = lines.sparkSession
    staging = f"{root.rstrip('/')}/.staged-{uuid.uuid4().hex}"
    # File names may be longer than a folder's name can be, their digests are not.
    keyed = lines.select(F.md5("file_path").alias("file"), *order, "line")
    ordered = keyed.repartition("file").sortWithinPartitions("file", *order)
    ordered.select("file", "line").write.partitionBy("file").option("compression", "none").text(staging)

    def put(row) -> None:
        staged = part_file(spark, f"{staging}/file={row.file}")
        if staged is None and empty:
            staged = create_empty(spark, f"{staging}/empty-{row.file}")
        if staged is not None:
            place(spark, staged, root.rstrip("/") + row.file_path)

    listed = names.select("file_path", F.md5("file_path").alias("file")).distinct().toLocalIterator()
    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        for some in batched(listed, NAMES_AHEAD):
            list(pool.map(put, some))
    remove_own(spark, staging)
