"""Null-safe equi-joins that tolerate skewed keys.

Skew on one side is handled by adaptive query execution (AQE), which splits the skewed partition, but only if both
sides are shuffled for the join itself. A regular join to an aggregate does not qualify, because it reuses the
aggregate's partitioning. A null-safe join does, unless one side is the direct output of another null-safe join
on the same key. For keys that are skewed on both sides, see `kerbstone.operators.tiling`.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.names import column

BROADCAST_BYTES = 64 * 1024 * 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    aliases = {name: f"_right_key_{position}" for position, name in enumerate(on)}
    condition = reduce(
        and_, (column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def attach(rows: DataFrame, details: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join `details`, which must have at most one row per key. Its columns are null for unmatched rows."""
    return null_safe_join(rows, details, on, "left")


def matching(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other` (left semi join)."""
    return null_safe_join(
        rows, other.select(*map(column, on)).distinct(), on, "left_semi"
    )


def unmatched(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other` (left anti join)."""
    return null_safe_join(
        rows, other.select(*map(column, on)).distinct(), on, "left_anti"
    )


def min_key_per_member(dimension: DataFrame, on: Sequence[str], key: str) -> DataFrame:
    """Return one row per distinct dimension member, with its smallest `key`."""
    return dimension.groupBy(*map(column, on)).agg(F.min(column(key)).alias(key))


def lookup_surrogate_key(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], key: str
) -> DataFrame:
    """Add the smallest `key` among the members with the row's values, so repeated members multiply no rows."""
    return attach(rows, min_key_per_member(dimension, on, key), on)


def broadcast_if_small(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within `BROADCAST_BYTES`; otherwise the join shuffles."""
    return F.broadcast(rows) if n_bytes <= BROADCAST_BYTES else rows
