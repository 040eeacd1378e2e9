"""Tab-separated text outputs: no header, no quoting, one record per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.sources.fs import refuse_existing


def to_tsv_line(columns: Sequence[str]) -> Column:
    """One text line from ``columns`` joined by tabs.

    Fields must not be null or hold tabs or line feeds, since either would
    shift or split the record; such rows fail the write instead of corrupting it.
    """
    checks = [
        F.assert_true(
            F.col(c).isNotNull() & ~F.col(c).cast("string").rlike("[\t\n]"),
            F.lit(f"field {c} is null or holds a tab or line feed"),
        )
        for c in columns
    ]
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns])
    return F.when(F.coalesce(*checks).isNull(), line).alias("value")


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order: Sequence[Column | str] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``df`` as tab-separated lines under ``path`` and refuse an existing folder.

    With ``order``, the rows are range-sorted in parallel; part files then hold
    consecutive ranges, so reading them in name order gives the global order.
    ``single_file`` funnels the already sorted ranges (checkpointed when the
    session has a checkpoint folder) into one file with a narrow
    ``coalesce(1)`` - only the final write is a single task.
    """
    spark: SparkSession = df.sparkSession
    refuse_existing(spark, path)
    out = df
    if order is not None:
        out = out.orderBy(*order)
        if single_file:
            # Sort in parallel and keep the ordered ranges in the shared
            # checkpoint folder; the single writer then only concatenates
            # them in partition order instead of sorting every range itself.
            out = out.checkpoint(eager=True) if _has_checkpoint_dir(spark) else out
    out = out.select(to_tsv_line(columns))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def _has_checkpoint_dir(spark: SparkSession) -> bool:
    from teleflow.session import checkpoint_root

    try:
        checkpoint_root(spark)
    except RuntimeError:
        return False
    return True


def write_tsv_buckets(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    by: str = "bucket",
    order: Sequence[str] = ("phone",),
) -> None:
    """Write one ``<by>=N/`` folder per non-empty bucket, each in ``order``.

    Rows are range-partitioned on ``(by, *order)`` and then the other columns.
    So a large bucket, and also one phone with very many rows, is spread over
    many tasks, while the part files, read in name order, stay in order.
    """
    spark: SparkSession = df.sparkSession
    refuse_existing(spark, path)
    keys = list(dict.fromkeys([by, *order, *columns]))
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.select(to_tsv_line(columns), F.col(by)).write.mode("errorifexists").partitionBy(by).text(path)
