"""Versioned Parquet tables: replace a dataset safely, even from itself.

A table is a folder of version folders ``v=00000001``, ``v=00000002`` ...
A version counts once Spark has committed it and written its ``_SUCCESS``
marker, so readers always see one complete version - the old one until the
new one is complete - and a failed or stopped write leaves the previous
version readable.  Writing version N again (a rerun) overwrites the
incomplete or identical folder, which makes every step repeatable.

Once a new version is complete, the older ones go.  Those that this process
wrote are deleted; those of earlier runs are renamed so that readers of the
root skip them, and deleting them is left to the storage owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teleflow.sources.fs import exists, list_dirs, remove_own, set_aside

_PREFIX = "v="
# Versions that this process wrote.
_WRITTEN: set[str] = set()


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    versions = []
    for name in list_dirs(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            number = int(name[len(_PREFIX):])
            if exists(spark, f"{version_path(root, number)}/_SUCCESS"):
                versions.append(number)
    return sorted(versions)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Read ``version`` of the table (the current one by default)."""
    number = current_version(spark, root) if version is None else version
    if number is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, number))


def write_version(df: DataFrame, root: str, version: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as ``version``; the version becomes visible only once complete."""
    path = version_path(root, version)
    if not exists(df.sparkSession, path):
        _WRITTEN.add(path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def retire_before(spark: SparkSession, root: str, version: int) -> None:
    """Delete or hide all committed versions older than ``version``."""
    for number in committed_versions(spark, root):
        path = version_path(root, number)
        if number < version:
            (remove_own if path in _WRITTEN else set_aside)(spark, path)


def replace(spark: SparkSession, root: str, transform) -> DataFrame:
    """Replace the current version with ``transform(current)`` and return the new table.

    The new version is written completely before it becomes current, so reading
    from the old one while writing is safe.  Only then does the old one go.
    """
    current = current_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed version under {root}")
    new = transform(read_version(spark, root, current))
    write_version(new, root, current + 1)
    retire_before(spark, root, current + 1)
    return read_version(spark, root, current + 1)
