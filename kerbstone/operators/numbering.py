"""Assign consecutive row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column
from kerbstone.storage.scratch import ScratchSpace

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName] = (),
    start: int = 1,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Prepend `output_col` with consecutive numbers from `start`, replacing any existing column of that name.

    Rows are range-sorted and materialised with their partition ID and row offset. This fixes the sampled range
    boundaries, so executor loss cannot change the numbering. Each partition is then offset by the row count of
    the preceding ones. Without `order_by`, the sort is skipped and the order is arbitrary.
    """
    ordered = df.orderBy(*map(column, order_by)) if order_by else df
    indexed = (scratch or ScratchSpace(df.sparkSession)).keep(
        ordered.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_number = partition_offset + F.col("_place").bitwiseAND(
        (1 << _ROW_OFFSET_BITS) - 1
    )
    return indexed.select(
        row_number.alias(output_col),
        *(column(name) for name in df.columns if name != output_col)
    )
