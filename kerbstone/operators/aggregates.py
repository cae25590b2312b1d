"""Grouped aggregations: sums, counts, rollups, min/max, top-N and mode."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column
from kerbstone.functions.numbers import total
from kerbstone.operators.cleaning import nan_to_null
from kerbstone.operators.columns import melt, require_columns
from kerbstone.operators.duplicates import first_by
from kerbstone.operators.snapshots import union_all


def sum_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum `value` per `key`. Rows with a missing key are dropped, and a group without values sums to 0."""
    keyed_df = nan_to_null(require_columns(df, [key, value])).filter(
        column(key).isNotNull()
    )
    return keyed_df.groupBy(column(key)).agg(total(value).alias(value))


def count_per_table(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key found in any table, with a row count column named after each table.

    A single aggregation replaces a count per table and a full outer join.
    """
    tagged = union_all(
        df.select(*map(column, keys), F.lit(name).alias("_table"))
        for name, df in tables.items()
    )
    return tagged.groupBy(*map(column, keys)).agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables)
    )


def rollup_grain(levels: Sequence[str]) -> Column:
    """Return the number of levels a row is grouped by in a rollup over `levels`."""
    return len(levels) - F.bit_count(F.grouping_id())


def rollup_distinct(
    df: DataFrame, levels: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Count distinct non-null values, as `output_col`, for each `grain` and group of a rollup over `levels`.

    Spark's built-in distinct count shuffles each value once per grain. This shuffles it only once, with the set of
    its finest-grain groups. Tasks pre-aggregate these sets, and even a hot value's set is no larger than the result.
    """
    per_value = df.groupBy(column(value)).agg(
        F.collect_set(F.struct(*map(column, levels))).alias("_groups")
    )
    window = Window.partitionBy(column(value)).orderBy(*map(column, levels))
    # With a value's groups sorted, count it again only at the first level that changes and at finer grains.
    level_changes = (
        ~F.lag(level).over(window).eqNullSafe(level) for level in map(column, levels)
    )
    group_starts = F.row_number().over(window) == 1, *level_changes
    first_new_grain = F.coalesce(
        *(F.when(is_start, grain) for grain, is_start in enumerate(group_starts))
    )
    marked = per_value.select(column(value), F.inline("_groups")).withColumn(
        "_new_from", first_new_grain
    )
    n_distinct = F.count(
        F.when(F.col("_new_from") <= rollup_grain(levels), column(value))
    )
    return marked.rollup(*map(column, levels)).agg(
        rollup_grain(levels).alias("grain"), n_distinct.alias(output_col)
    )


def find_min_max_keys(
    df: DataFrame, key: str, value: str, decimals: int = 4
) -> DataFrame:
    """Return the keys with the largest and smallest value, labelled 'max' and 'min' in the `extreme` column.

    Values are compared after rounding to `decimals` places, so floating-point summation order cannot decide the
    result. Ties go to the smallest key. The result is empty if there are no non-null values.
    """
    rounded = F.round(column(value), decimals)
    extremes = df.filter(rounded.isNotNull()).agg(
        first_by([key, value], [-rounded, key]).alias("max"),
        first_by([key, value], [rounded, key]).alias("min"),
    )
    unpivoted = melt(extremes, [], {"max": "max", "min": "min"}).filter(
        F.col("value").isNotNull()
    )
    return unpivoted.select(F.col("column_name").alias("extreme"), "value.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit before the shuffle, so even a skewed group shuffles only `n` rows per task.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*map(column, keys)).orderBy(*order_by)),
    )
    return ranked.filter(column(rank_col) <= n)


def mode_from_counts(
    value: ColumnOrName, frequency: ColumnOrName, condition: Column | None = None
) -> Column:
    """Aggregate value counts (one row per value) to the most frequent non-null value. Ties go to the smallest."""
    eligible = (
        column(value).isNotNull()
        if condition is None
        else condition & column(value).isNotNull()
    )
    return F.min(
        F.when(eligible, F.struct(-column(frequency), column(value).alias("value")))
    )["value"]


def tally(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Count each `value` of each column (`column_name`) per key, as `votes`. Nulls are counted too.

    The columns must share a type. Each row counts as 1, or as `weight` if given.
    """
    weight = (F.lit(1) if weight is None else weight).alias("votes")
    unpivoted = melt(df, [*keys, weight], {name: name for name in columns})
    return unpivoted.groupBy(*map(column, keys), "column_name", "value").agg(
        F.sum("votes").alias("votes")
    )


def winners(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that compute the mode of each column from the output of `tally`."""
    return [
        mode_from_counts("value", "votes", F.col("column_name") == name).alias(name)
        for name in columns
    ]


def mode_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per key with the most frequent non-null value of each column, computed independently."""
    return (
        tally(df, keys, columns, weight)
        .groupBy(*map(column, keys))
        .agg(*winners(columns))
    )
