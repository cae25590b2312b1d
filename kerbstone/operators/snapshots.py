"""Combine and compare snapshots of a dataset."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType

from kerbstone.errors import SchemaError
from kerbstone.functions.names import ColumnOrName, column
from kerbstone.functions.text import as_text
from kerbstone.operators.cleaning import nan_to_null
from kerbstone.operators.columns import transform_columns
from kerbstone.operators.duplicates import distinct_rows, first_by


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames whose columns differ in order, number or type.

    Missing columns are filled with null. Numeric types are widened; any other type conflict is converted to string.
    """
    if not dfs:
        raise SchemaError("There is no table to combine")
    conflicting_cols = _find_type_conflicts(dfs)

    def align_types(df: DataFrame) -> DataFrame:
        return transform_columns(
            df,
            conflicting_cols & set(df.columns),
            lambda name: as_text(name, df.schema[name].dataType),
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, dfs),
    )


def _find_type_conflicts(dfs: Sequence[DataFrame]) -> set[str]:
    column_types = defaultdict(set)
    for field in (
        field for df in dfs for field in df.schema if field.dataType != NullType()
    ):
        column_types[field.name].add(
            "number"
            if isinstance(field.dataType, NumericType)
            else field.dataType.simpleString()
        )
    return {name for name, types in column_types.items() if len(types) > 1}


def consolidate(
    snapshots: Sequence[DataFrame], ignore: Collection[str] = ()
) -> DataFrame:
    """Union and deduplicate snapshots, after dropping the `ignore` columns and replacing NaN with null."""
    return distinct_rows(
        union_by_name([nan_to_null(snapshot.drop(*ignore)) for snapshot in snapshots])
    )


def align_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return one row per key, with the `value_cols` of its first row in each snapshot as the structs `old` and `new`.

    A struct is null if the key is missing from that snapshot. A single aggregation replaces two deduplications
    and a full outer join.
    """
    combined = old.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True))
    )
    return combined.groupBy(*map(column, keys)).agg(
        first_by(value_cols, order_by, among=~F.col("_is_new")).alias("old"),
        first_by(value_cols, order_by, among=F.col("_is_new")).alias("new"),
    )


def build_version_history(
    df: DataFrame, key: str, period: str, calendar: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history from one row per key and period, merging consecutive periods with equal values.

    The `period` column of `calendar` lists every period that has a snapshot. A version is closed if its key is missing
    from one. The result has the key, `version_no`, `valid_from`, `valid_to` (the first period after the version,
    null while it is current) and the remaining columns. Group and array sizes are bounded by the number of periods.
    """
    tracked_cols = [column(name) for name in df.columns if name not in (key, period)]
    periods = calendar.agg(F.sort_array(F.collect_set(column(period)))).scalar()
    window = Window.partitionBy(column(key)).orderBy(column(period))
    with_next_period = df.withColumns(
        {"_state": F.struct(*tracked_cols), "_periods": periods}
    ).select(
        column(key),
        column(period),
        "_state",
        F.get(
            "_periods", F.array_position("_periods", column(period)).cast("int")
        ).alias("_next"),
    )
    is_same_version = (
        F.lag(F.struct("_next", "_state"))
        .over(window)
        .eqNullSafe(F.struct(column(period).alias("_next"), "_state"))
    )
    flagged = with_next_period.withColumn("_starts", ~is_same_version)
    numbered = flagged.withColumn(
        "version_no", F.count_if("_starts").over(window).cast("int")
    )
    versions = numbered.groupBy(column(key), "version_no", "_state").agg(
        F.min(column(period)).alias("valid_from"),
        F.max_by("_next", column(period)).alias("valid_to"),
    )
    return versions.select(
        column(key), "version_no", "valid_from", "valid_to", "_state.*"
    )
