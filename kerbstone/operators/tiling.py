"""Many-to-many joins that use two-dimensional salting to distribute skewed keys across tasks.

Adaptive query execution (AQE) detects skew from input size, so it misses a key whose few thousand rows per
side produce millions of pairs. This module splits the cross product of such a key into a grid of tiles. Each
left row is replicated across one grid row and each right row across one grid column, so every pair is produced
exactly once. Tiles are bounded in both input rows and output pairs, so a key that is skewed on only one side
is also split. As in `joins`, key comparisons are null-safe.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbstone.functions.names import column
from kerbstone.functions.text import map_values
from kerbstone.operators.aggregates import count_per_table
from kerbstone.operators.joins import broadcast_if_small, matching, null_safe_join
from kerbstone.storage.scratch import ScratchSpace

PAIRS_PER_TILE = 1_000_000
ROWS_PER_SLICE = 50_000

_BYTES_PER_GRID = 64
_SMALL_GRID_COUNT = 32
_TILE_COLUMNS = ("_left", "_right")


class SaltGrids(NamedTuple):
    """A materialised table with one row per skewed key: its `_hash` and salt counts `_n_left` and `_n_right`.

    `multiplying` is true if any key needs more tiles for its output pairs than for its input rows. `few` holds
    the grids collected to the driver if there are at most `_SMALL_GRID_COUNT`.
    """

    rows: DataFrame
    n_rows: int
    multiplying: bool
    few: Sequence[Row]

    def added_to(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Add the salt counts for each row's key, or nulls if the key is not skewed."""
        if not self.few:
            return self.joined_to(df, on, "left")
        # A join would inflate the size estimate and prevent even a small DataFrame from being broadcast.
        salt_counts = {
            name: {grid["_hash"]: grid[name] for grid in self.few}
            for name in ("_n_left", "_n_right")
        }
        return df.withColumns(
            {
                name: map_values(_hash(on), counts_by_hash)
                for name, counts_by_hash in salt_counts.items()
            }
        )

    def joined_to(self, df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        """Join `df` to the salt grids on the hash of its join key."""
        skewed_keys = broadcast_if_small(self.rows, self.n_rows * _BYTES_PER_GRID)
        return (
            df.withColumn("_hash", _hash(on))
            .join(skewed_keys, "_hash", how)
            .drop("_hash")
        )


def plan_salt_grids(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    scratch: ScratchSpace | None = None,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> SaltGrids:
    """Plan a salt grid for each key that exceeds a tile's pair or row limit, in one pass over the key columns.

    Tiles are roughly square to minimise row replication. Grids only affect how work is distributed, so they can
    be planned from cheaper approximations of the two inputs.
    """
    hashes = {
        name: df.select(_hash(on).alias("_hash"))
        for name, df in {"left": left, "right": right}.items()
    }
    key_counts = count_per_table(hashes, ["_hash"])
    min_left, min_right = (
        F.greatest(F.ceil(F.col(name) / ROWS_PER_SLICE), F.lit(1)) for name in hashes
    )
    n_tiles = F.ceil(F.col("left").cast("double") * F.col("right") / pairs_per_tile)
    has_high_fanout = n_tiles > min_left * min_right
    n_left_square = F.least(
        F.floor(F.sqrt(F.try_divide("left", "right") * n_tiles)), n_tiles
    )
    n_left = F.greatest(F.when(has_high_fanout, n_left_square), min_left)
    salt_counts = n_left.alias("_n_left"), F.greatest(
        F.ceil(n_tiles / n_left), min_right
    ).alias("_n_right")
    is_skewed = F.greatest(n_tiles, min_left, min_right) > 1
    planned_grids = key_counts.filter(is_skewed).select(
        "_hash", *salt_counts, has_high_fanout.alias("_many")
    )
    skewed_keys, n_skewed = (scratch or ScratchSpace(left.sparkSession)).keep_counted(
        planned_grids
    )
    if n_skewed > _SMALL_GRID_COUNT:
        return SaltGrids(
            skewed_keys.drop("_many"),
            n_skewed,
            not skewed_keys.filter("_many").isEmpty(),
            [],
        )
    collected_grids = skewed_keys.collect() if n_skewed else []
    return SaltGrids(
        skewed_keys.drop("_many"),
        n_skewed,
        any(grid["_many"] for grid in collected_grids),
        collected_grids,
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    grids: SaltGrids | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a salted inner join, keeping one copy of the key columns. `grids` is planned from the inputs if omitted.

    `spread_by` names columns that distinguish rows and are hashed to assign salts. An input with none of them is
    hashed on all its columns, which must then be computed even if nothing else reads them.
    """
    grids = grids or plan_salt_grids(left, right, on)
    if not grids.n_rows:
        return null_safe_join(left, right, on)

    def add_salts(df: DataFrame, salt_axis: str, explode_axis: str) -> DataFrame:
        with_grids = (
            grids.joined_to(df, on, "inner")
            if grids.multiplying
            else grids.added_to(df, on)
        )
        return with_grids.select(
            *map(column, df.columns),
            _assign_salt(df, salt_axis, spread_by),
            _explode_salts(explode_axis),
        )

    salted = add_salts(left, "_left", "_right"), add_salts(right, "_right", "_left")
    if not grids.multiplying:
        # Input size reflects each tile's cost, so all keys can share one join and each side is computed once.
        return null_safe_join(*salted, [*on, *_TILE_COLUMNS]).drop(*_TILE_COLUMNS)

    spark = left.sparkSession
    salted_key = ["_key", *_TILE_COLUMNS]
    # Use an explicit partition count: tile inputs are small, so AQE would otherwise coalesce them.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    join_key = F.struct(*map(column, on))
    skewed_left, skewed_right = (
        df.withColumn("_key", join_key).repartition(n_partitions, *salted_key)
        for df in salted
    )
    skewed_joined = skewed_left.join(skewed_right.drop(*on).hint("merge"), salted_key)
    non_skewed = (grids.joined_to(df, on, "left_anti") for df in (left, right))
    return null_safe_join(*non_skewed, on).unionByName(skewed_joined.drop(*salted_key))


def tiled_semi_join(
    right: DataFrame,
    left: DataFrame,
    on: Sequence[str],
    grids: SaltGrids,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of a `tiled_join`'s right side whose key exists on the left, salting skewed keys."""
    if not grids.n_rows:
        return matching(right, left, on)
    key_columns = list(map(column, on))
    right_columns = map(column, right.columns)
    salted_right = grids.added_to(right, on).select(
        *right_columns, _assign_salt(right, "_right", spread_by)
    )
    salted_left_keys = grids.added_to(left.select(*key_columns), on).select(
        *key_columns, _explode_salts("_right")
    )
    return matching(salted_right, salted_left_keys, [*on, "_right"]).drop("_right")


def tiled_join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    grids: SaltGrids | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a `tiled_join`, adding `suffixes` to the non-key columns present on both sides."""
    shared_columns = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in shared_columns})
        for df, suffix in zip((left, right), suffixes, strict=True)
    )
    return tiled_join(left, right, on, grids, spread_by)


def _assign_salt(df: DataFrame, axis: str, spread_by: Sequence[str]) -> Column:
    """Return each row's salt, or 0 if its key has no grid. Evaluate it on rows that have their salt counts."""
    hash_columns = [name for name in spread_by if name in df.columns] or df.columns
    # Use a hash rather than a random salt so that a retried task assigns its rows to the same tiles.
    return (
        F.when(F.col(f"_n{axis}") > 1, F.pmod(_hash(hash_columns), F.col(f"_n{axis}")))
        .otherwise(0)
        .alias(axis)
    )


def _explode_salts(axis: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.coalesce(f"_n{axis}", F.lit(1)).cast("bigint") - 1)
    ).alias(axis)


def _hash(columns: Sequence[str]) -> Column:
    """Hash the columns as a string, which supports maps and ignores the width of integer types."""
    return F.xxhash64(F.struct(*map(column, columns)).cast("string"))
