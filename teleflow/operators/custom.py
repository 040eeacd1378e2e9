"""User functions over rows and over groups.

* :func:`flat_map_rows` runs a user function that turns each row into zero
  or more rows, on Arrow batches of each partition (the mapper role).
* :func:`fold_groups` runs a user fold over the rows of every group (the
  combiner and reducer roles).  The fold is applied to Arrow batches inside
  each partition and its partial results are merged there, so only one
  partial row per key and partition is shuffled.  The partials are then
  hash-partitioned by key and merged again batch-wise, one Python call per
  Arrow batch rather than per group; the final merge sees one row per
  upstream partition for a key, never the key's raw rows.  A key holding a
  large share of all rows is therefore folded by every task in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RowFunction = Callable[[pd.DataFrame], pd.DataFrame]


def flat_map_rows(df: DataFrame, fn: RowFunction, schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every batch of rows; ``fn`` may return any number of rows
    per input row, with columns matching ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    fold: RowFunction,
    merge: RowFunction,
    state_schema: StructType | str,
    finish: RowFunction | None = None,
    output_schema: StructType | str | None = None,
    merge_every: int = 64,
) -> DataFrame:
    """Fold every group of ``keys`` with user functions, in bounded memory per task.

    ``fold(rows)`` turns a batch of input rows into partial states, one per
    key present; ``merge(states)`` combines any number of partial states of the
    same keys into one per key and must be associative; ``finish(states)``
    (optional) turns the final states into output rows.  All three take and
    return pandas DataFrames whose columns include ``keys``.
    """
    keys = list(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        for batch in batches:
            pending.append(fold(batch))
            if len(pending) >= merge_every:
                pending = [merge(pd.concat(pending, ignore_index=True))]
        if pending:
            yield merge(pd.concat(pending, ignore_index=True))

    partials = df.mapInPandas(partial, state_schema)

    # Every key's partial rows meet in one partition; merging a whole
    # partition at once is then the same as merging each key.
    return partials.repartition(*keys).mapInPandas(final_merge(merge, finish, merge_every), output_schema or state_schema)


def final_merge(merge: RowFunction, finish: RowFunction | None, merge_every: int):
    """Partition function merging all partial states of a partition (keys are co-located)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        for batch in batches:
            pending.append(batch)
            if len(pending) >= merge_every:
                pending = [merge(pd.concat(pending, ignore_index=True))]
        if pending:
            merged = merge(pd.concat(pending, ignore_index=True))
            if len(merged):
                yield finish(merged) if finish is not None else merged

    return run
