"""Skew-resistant lookup joins and prefix sums, for corpora where one key accounts for many of the rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName
from kerbstone.operators.joins import attach
from kerbstone.session import create_small_dataframe
from kerbstone.storage.scratch import ScratchSpace

# A hot key has more than 1 / MAX_HOT_KEYS of all rows, so the number of hot keys stays below this limit.
MAX_HOT_KEYS = 4096
MIN_HOT_ROWS = 100


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Left join `lookup_df`, a materialised table with one narrow row per key. Unmatched rows get nulls.

    `count_col` is the column of `lookup_df` that holds each key's row count. Hot keys are resolved by a broadcast
    join, and their rows are salted so that they do not skew the shuffle join for the remaining keys.
    """
    values = F.struct(*lookup_df.drop(*on).columns)
    hot_threshold = F.greatest(
        lookup_df.agg(F.sum(count_col)).scalar() / MAX_HOT_KEYS, F.lit(MIN_HOT_ROWS)
    )
    hot_lookup = lookup_df.filter(F.col(count_col) > hot_threshold).select(
        *on, values.alias("_hot")
    )
    salt = F.when(F.isnull("_hot"), F.xxhash64(*on)).otherwise(F.xxhash64(*df.columns))
    salted = attach(df, F.broadcast(hot_lookup), on).withColumn("_slot", salt)
    shuffle_lookup = lookup_df.select(
        F.xxhash64(*on).alias("_slot"), *on, values.alias("_other")
    )
    joined = attach(salted, shuffle_lookup, ["_slot", *on]).withColumn(
        "_found", F.coalesce("_hot", "_other")
    )
    return joined.select(*df.columns, "_found.*")


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add `output_col`, the sum of the integer column `value_col` over all preceding rows.

    Rows are range-partitioned, sorted and written out, which keeps the partitions stable if an executor is lost.
    Each partition then computes its own running sum, offset by the total of the preceding partitions. Only one
    total per partition is collected to the driver.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = scratch.keep(df.orderBy(*order_by).withColumns(position_cols))
    totals = dict(sorted(sorted_df.groupBy("_range").agg(F.sum(value_col)).collect()))
    offsets = list(zip(totals, accumulate(totals.values(), initial=0), strict=False))
    with_offsets = sorted_df.join(
        F.broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, "_range int, _start bigint"
            )
        ),
        "_range",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_offsets.select(
        *df.columns,
        (F.col("_start") + F.sum(value_col).over(window) - F.col(value_col)).alias(
            output_col
        )
    )
