"""Deduplicate rows and count duplicates. All comparisons are null-safe.

Each task reduces its own rows before the shuffle, so a heavily duplicated key costs no more than
any other.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column

COPIES_PER_TASK = 100_000


def first_by(
    columns: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    among: Column | None = None,
) -> Column:
    """Aggregate to a struct of `columns` from the group's first row, considering only rows matching `among` if given."""
    sort_key = F.struct(*map(column, order_by))
    return F.min_by(
        F.struct(*map(column, columns)),
        sort_key if among is None else F.when(among, sort_key),
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`.

    Spark plans this as a group limit on both sides of the shuffle, so each task shuffles at most one row per key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*map(column, order_by))
    )
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows. Unlike `DataFrame.distinct`, this supports map columns, ignoring entry order."""
    grouped = df.groupBy(*map(column, df.columns)).agg(F.count("*").alias("_copies"))
    # With no columns this is a global aggregate, which returns a row even for empty input.
    return grouped.filter(F.col("_copies") > 0).drop("_copies")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer `key`, no matter how late a duplicate arrives.

    Unlike a batch aggregation, streaming deduplication shuffles every row. Each Arrow batch is therefore
    deduplicated first, so a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the row count `n_rows`, distinct key count `n_kept`, and their difference `n_duplicates`."""
    key_counts = df.groupBy(*map(column, keys)).agg(F.count("*").alias("_copies"))
    totals = key_counts.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_kept"),
    )
    return totals.withColumn("n_duplicates", F.col("n_rows") - F.col("n_kept"))


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct `incoming` rows not in `existing`. Columns missing from `existing` are treated as null."""
    tagged = incoming.withColumn("_stored", F.lit(False)), existing.withColumn(
        "_stored", F.lit(True)
    )
    grouped = DataFrame.unionByName(*tagged, allowMissingColumns=True).groupBy(
        *map(column, incoming.columns)
    )
    return (
        grouped.agg(F.bool_or("_stored").alias("_stored"))
        .filter(~F.col("_stored"))
        .drop("_stored")
    )


def multiset_difference(
    incoming: DataFrame, existing: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Return max(n - m, 0) copies of each row that occurs n times in `incoming` and m times in `existing`.

    `exceptAll` builds all copies of a row in one task's memory. This distributes them across tasks in chunks.
    """
    columns = list(map(column, incoming.columns))
    signed = incoming.withColumn("_sign", F.lit(1)).unionByName(
        existing.select(*columns, F.lit(-1).alias("_sign"))
    )
    net_counts = (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_copies"))
        .filter(F.col("_copies") > 0)
    )
    remaining = F.explode(F.sequence("_copies", F.lit(1), F.lit(-copies_per_task)))
    chunks = net_counts.select(*columns, remaining.alias("_remaining")).repartition(
        *columns, "_remaining"
    )
    copies = F.explode(
        F.sequence(F.lit(1), F.least("_remaining", F.lit(copies_per_task)))
    )
    return chunks.withColumn("_copy", copies).select(*columns)
