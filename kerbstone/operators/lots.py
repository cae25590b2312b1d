"""Aggregate in bounded-size buckets when a task's aggregation state would far exceed its input size."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame

from kerbstone.functions.names import column
from kerbstone.operators.tiling import SaltGrids, plan_salt_grids
from kerbstone.storage.scratch import ScratchSpace

ROWS_PER_LOT = 150_000


def plan_hot_key_grids(
    df: DataFrame, on: Sequence[str], scratch: ScratchSpace | None = None
) -> SaltGrids:
    """Plan salt grids for the hot keys of `df`. They can be reused to join a table with one row per key."""
    return plan_salt_grids(df, df.limit(0), on, scratch)


def aggregate_in_buckets(
    df: DataFrame,
    on: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    hot_key_grids: SaltGrids | None = None,
) -> DataFrame:
    """Apply a per-key aggregation to `df`, which should be cheap to scan.

    Non-skewed keys are hash-partitioned into as many buckets as needed and require no further shuffle. Rows with
    hot keys are not repartitioned, so each task partially aggregates its own share.
    """
    n_buckets = ceil(df.count() / ROWS_PER_LOT)
    if n_buckets <= 1:
        return aggregate(df)
    hot_key_grids = hot_key_grids or plan_hot_key_grids(df, on)
    n_partitions = max(n_buckets, df.sparkSession.sparkContext.defaultParallelism)
    bucketed = hot_key_grids.joined_to(df, on, "left_anti").repartition(
        n_partitions, *map(column, on)
    )
    return aggregate(bucketed).unionByName(
        aggregate(hot_key_grids.joined_to(df, on, "left_semi"))
    )
