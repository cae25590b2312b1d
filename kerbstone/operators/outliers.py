"""Iterative sigma clipping per group."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.names import column
from kerbstone.operators.joins import attach, null_safe_join
from kerbstone.operators.snapshots import union_all
from kerbstone.storage.scratch import ScratchSpace


def sigma_clip(
    df: DataFrame,
    group: str,
    value: str,
    removed_in: str,
    sigmas: float = 3.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Add the column `removed_in` with the 1-based iteration that clips the row as an outlier, or null if none does.

    Each iteration clips the rows more than `sigmas` population standard deviations, plus `tolerance`,
    from the mean of their group's remaining rows. This repeats until no rows are clipped.

    The remaining values always form an interval, so each iteration only computes and writes bounds per group. Rows
    are neither rewritten nor collected by group, and converged groups are skipped in later iterations.
    """
    scratch = ScratchSpace(df.sparkSession)
    df = scratch.keep(df)
    values = df.select(column(group), column(value).alias("_value"))
    inliers, all_bounds = values, []
    for iteration in count(1):
        bounds, n_unconverged = scratch.keep_counted(
            _compute_next_bounds(inliers, group, sigmas, tolerance)
        )
        all_bounds.append(bounds.withColumn("_pass", F.lit(iteration)))
        if not n_unconverged:
            break
        inliers = null_safe_join(values, bounds, [group]).filter(
            F.expr("_value BETWEEN _low AND _high")
        )

    def get_iteration_if_clipped(interval: Column) -> Column:
        return F.when(
            ~column(value).between(interval["_low"], interval["_high"]),
            interval["_pass"],
        )

    group_bounds = (
        union_all(all_bounds)
        .groupBy(column(group))
        .agg(F.collect_list(F.struct("_pass", "_low", "_high")).alias("_cuts"))
    )
    first_clip_iteration = F.array_min(F.transform("_cuts", get_iteration_if_clipped))
    return (
        attach(df, group_bounds, [group])
        .withColumn(removed_in, first_clip_iteration)
        .drop("_cuts")
    )


def _compute_next_bounds(
    inliers: DataFrame, group: str, sigmas: float, tolerance: float
) -> DataFrame:
    """Compute the next iteration's clipping bounds for the groups that still contain outliers."""
    max_deviation = F.stddev_pop("_value") * sigmas + tolerance
    low = F.avg("_value") - max_deviation
    high = F.avg("_value") + max_deviation
    bounds = inliers.groupBy(column(group)).agg(
        F.greatest(low, F.min("_value")).alias("_low"),
        F.least(high, F.max("_value")).alias("_high"),
        ((F.min("_value") < low) | (F.max("_value") > high)).alias("_removes"),
    )
    return bounds.filter(F.col("_removes") & ~F.isnan("_low")).drop("_removes")
