"""Incremental loads and in-place updates of stored tables.

* :func:`ingest_new_files` loads files not loaded before, with a ledger that
  makes every run restartable without duplicates or gaps;
* :func:`overwrite_day` rebuilds one day partition of the typed log table;
* :func:`merge_totals` adds a batch of per-phone totals into a versioned
  cumulative table exactly once per batch id;
* :func:`replace_dataset` replaces a stored dataset by a version computed from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.plans.datasets import file_inventory
from teleflow.operators.parse import LOG_LAYOUT, TOTALS_ORDER, with_validation
from teleflow.session import scratch_path
from teleflow.sources import versioned
from teleflow.sources.fs import exists, list_data_files, list_dirs, qualified, swap_in, write_marker
from teleflow.sources.landing import read_numbered_lines

LOG_COLUMNS = ("file_path", "line_no", "phone", "up_packets", "up_flow", "down_packets", "down_flow")
_RUN = "run="
FILES_AT_ONCE = 10_000


def _split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = checked.where(F.col("_reason").isNull()).select(*LOG_COLUMNS)
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", "line", F.col("_reason").alias("reason")
    )
    return valid, rejects


# ---------------------------------------------------------------- ingestion


def committed_runs(spark: SparkSession, ledger: str) -> list[int]:
    """Runs whose ledger entry is complete; only their target rows count."""
    runs = []
    for name in list_dirs(spark, ledger):
        if name.startswith(_RUN) and name[len(_RUN):].isdigit() and exists(spark, f"{ledger}/{name}/_SUCCESS"):
            runs.append(int(name[len(_RUN):]))
    return sorted(runs)


def new_files(spark: SparkSession, landing_root: str, ledger: str) -> DataFrame:
    """``file_path`` of the data files under ``landing_root`` that no committed run loaded."""
    found = file_inventory(spark, landing_root).select(F.col("path").alias("file_path"))
    runs = committed_runs(spark, ledger)
    if not runs:
        return found
    loaded = spark.read.schema("file_path string").parquet(*[f"{ledger}/{_RUN}{run}" for run in runs])
    return found.join(loaded, "file_path", "left_anti")


def ingest_new_files(spark: SparkSession, landing_root: str, target: str, quarantine: str, ledger: str) -> int | None:
    """Load every data file under ``landing_root`` that no committed run loaded.

    A run N stores the list of its files first.  It then writes the valid lines
    to ``target/run=N`` and invalid lines with their reason to
    ``quarantine/run=N``, and last copies the list to ``ledger/run=N``, which is
    the commit.  A run stopped before its commit is simply repeated under the
    same number, overwriting its partial output, so no line is loaded twice or
    lost.  Returns the run number, or ``None`` when there was nothing new.
    """
    runs = committed_runs(spark, ledger)
    path = scratch_path(spark, "new-files")
    new_files(spark, landing_root, ledger).write.parquet(path)
    new = spark.read.schema("file_path string").parquet(path)
    if new.isEmpty():
        return None
    run = (runs[-1] + 1) if runs else 1
    base = qualified(spark, landing_root).rstrip("/")
    # Spark takes the files to read as a list, so they come in blocks of a fixed size.
    files = (base + row.file_path for row in new.toLocalIterator())
    for number, block in enumerate(batched(files, FILES_AT_ONCE)):
        mode = "append" if number else "overwrite"
        # Both tables come from one reading and checking of the files.
        checked = with_validation(read_numbered_lines(spark, landing_root, files=list(block)), LOG_LAYOUT).persist()
        valid, rejects = _split_checked(checked)
        valid.write.mode(mode).parquet(f"{target}/{_RUN}{run}")
        rejects.write.mode(mode).parquet(f"{quarantine}/{_RUN}{run}")
        checked.unpersist()
    new.write.mode("overwrite").parquet(f"{ledger}/{_RUN}{run}")
    return run


def read_ingested(spark: SparkSession, target: str, ledger: str) -> DataFrame:
    """The target table as committed: rows of committed runs only."""
    runs = committed_runs(spark, ledger)
    if not runs:
        return spark.createDataFrame([], "file_path string, line_no bigint, phone string, up_packets int, "
                                     "up_flow int, down_packets int, down_flow int")
    return spark.read.parquet(*[f"{target}/{_RUN}{r}" for r in runs]).select(*LOG_COLUMNS)


# ------------------------------------------------------------ day overwrite


def day_files(spark: SparkSession, landing_root: str, day: str) -> list[str]:
    """Full paths of the files under any ``dt=<day>`` folder of ``landing_root`` (subfolders included)."""
    base = qualified(spark, landing_root).rstrip("/")
    marker = f"/dt={day}/"
    return [base + rel for rel, _ in list_data_files(spark, landing_root) if marker in rel]


def overwrite_day(spark: SparkSession, table: str, landing_root: str, day: str, quarantine: str) -> None:
    """Rebuild partition ``day=<day>`` of the typed log ``table`` from the landing
    files of that day, leaving every other day untouched.

    The new day is written completely beside the table's partitions, hidden
    from readers, and only then takes the place of the old one.  So a failed
    write leaves the old day readable, and a day without files or without
    valid lines becomes empty.  Invalid lines of the day go to
    ``quarantine/day=<day>``.
    """
    files = day_files(spark, landing_root, day)
    if files:
        lines = read_numbered_lines(spark, landing_root, files=files)
    else:
        lines = spark.createDataFrame([], "file_path string, line_no bigint, line string")
    valid, rejects = _split_checked(with_validation(lines, LOG_LAYOUT))
    staged = f"{table}/.new-day-{day}-{uuid.uuid4().hex[:12]}"
    valid.write.parquet(staged)
    rejects.write.mode("overwrite").parquet(f"{quarantine}/day={day}")
    swap_in(spark, staged, f"{table}/day={day}")


def read_day_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("day", *LOG_COLUMNS)


# ------------------------------------------------------------- totals merge


def _checked_add(a: str, b: str) -> F.Column:
    """``a + b`` with a missing side counting 0; a 64-bit overflow fails the job."""
    left = F.coalesce(F.col(a), F.lit(0).cast("bigint"))
    right = F.coalesce(F.col(b), F.lit(0).cast("bigint"))
    total = F.try_add(left, right)
    return F.when(total.isNull(), F.raise_error(F.lit("64-bit overflow in cumulative totals"))).otherwise(total)


def applied_batches(spark: SparkSession, root: str, version: int) -> set[str]:
    path = f"{versioned.version_path(root, version)}/batches"
    if not exists(spark, path):
        return set()
    return {row[0] for row in spark.read.parquet(path).toLocalIterator()}


def init_totals(spark: SparkSession, root: str, totals: DataFrame) -> int:
    """Store ``totals`` (phone + four counters) as the first version of a cumulative table."""
    path = versioned.version_path(root, 1)
    totals.select("phone", *TOTALS_ORDER).write.mode("overwrite").parquet(f"{path}/totals")
    write_marker(spark, f"{path}/_SUCCESS")
    return 1


def merge_additive(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    keys: list[str],
    values: list[str],
    batch_id: str,
) -> int:
    """Add ``batch`` (one row per key) into the versioned table at ``root``, once per ``batch_id``.

    Keys match null-safely; a side missing a key counts 0; 64-bit overflow
    fails the job.  The merge writes a complete new version (rows plus the
    set of applied batch ids) and only then marks it committed, so readers
    see the old or the new state, never a mix, and repeating a batch id
    changes nothing.  Without any version yet, the batch becomes the first.
    Returns the current version afterwards.
    """
    current = versioned.current_version(spark, root)
    applied = applied_batches(spark, root, current) if current is not None else set()
    if batch_id in applied:
        return current
    new = batch.select(*keys, *[F.col(c).cast("bigint").alias(f"_b_{c}") for c in values])
    if current is None:
        merged = new.select(*keys, *[F.col(f"_b_{c}").alias(c) for c in values])
        number = 1
    else:
        old = spark.read.parquet(f"{versioned.version_path(root, current)}/totals")
        cond = None
        for k in keys:
            eq = old[k].eqNullSafe(new[k])
            cond = eq if cond is None else cond & eq
        joined = old.join(new, cond, "full_outer")
        merged = joined.select(
            *[F.coalesce(old[k], new[k]).alias(k) for k in keys],
            *[_checked_add(c, f"_b_{c}").alias(c) for c in values],
        )
        number = current + 1
    path = versioned.version_path(root, number)
    merged.write.mode("overwrite").parquet(f"{path}/totals")
    spark.createDataFrame([(b,) for b in sorted(applied | {batch_id})], "batch_id string").write.mode(
        "overwrite"
    ).parquet(f"{path}/batches")
    write_marker(spark, f"{path}/_SUCCESS")
    versioned.retire_before(spark, root, number)
    return number


def merge_totals(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> int:
    """Add a batch of per-phone totals into the cumulative totals at ``root``
    exactly once per ``batch_id`` (see :func:`merge_additive`)."""
    return merge_additive(spark, root, batch, ["phone"], list(TOTALS_ORDER), batch_id)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    current = versioned.current_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{versioned.version_path(root, current)}/totals")


# ---------------------------------------------------------- dataset replace


def replace_dataset(spark: SparkSession, root: str, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the stored dataset at ``root`` with ``transform(current)``.

    The new version is written completely (while the current one is still
    being read) before it becomes current; a failed run leaves the current
    version readable, and a rerun computes the same result.
    """
    return versioned.replace(spark, root, transform)
