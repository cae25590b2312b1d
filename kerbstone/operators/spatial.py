"""Exact 2D radius search that avoids all-pairs comparisons in dense areas."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import matching, null_safe_join, unmatched
from kerbstone.operators.snapshots import union_all
from kerbstone.storage.scratch import ScratchSpace

MAX_SITES_PER_CELL = 32
SPLITS_PER_AXIS = 4

Measures = Mapping[str, Callable[[str], Column]]
_CELL_COLUMNS = ["_parent", "_cell"]


def grid_cell(side: float) -> Column:
    """Return the grid cell containing the point (`x`, `y`). Cell indices are doubles to avoid overflow."""
    return _xy_struct(F.rint(F.col("x") / side), F.rint(F.col("y") / side))


def find_blocks_within_radius(
    query_points: DataFrame,
    sites: DataFrame,
    radius: float,
    measures: Measures,
    max_sites: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Group the sites within `radius` of each query point into disjoint blocks, one row per point and block.

    Both inputs must have `x` and `y` columns, and site coordinates must be unique. `measures` maps columns
    of `sites` to aggregate functions such as `F.sum` or `F.min`. The result contains the query point's
    columns and the block's measures. All sites in a block are also within `radius` of each other.

    Query points are joined to their neighbouring grid cells. In a cell with at most `max_sites` sites, each
    site is its own block. A denser cell is a single block with a bounding box: it matches as a whole if the
    search circle contains the box, and is subdivided only for partial overlaps. This bounds the join fan-out
    per query point in each iteration.
    """
    scratch = ScratchSpace(query_points.sparkSession)
    query_columns = query_points.columns
    # Make cells slightly wider than the radius so that rounding cannot put a neighbour two cells away.
    cell = grid_cell(radius * 1.001)
    query_points = query_points.withColumn("_parent", cell)
    sites = scratch.keep(sites.select("x", "y", *measures)).withColumns(
        {"_parent": cell, "_cell": cell}
    )
    matches = []
    while True:
        dense_cells, n_dense = scratch.keep_counted(
            _aggregate_dense_cells(sites, measures, max_sites)
        )
        blocks = _single_site_blocks(
            unmatched(sites, dense_cells, _CELL_COLUMNS) if n_dense else sites, measures
        )
        if n_dense:
            blocks = blocks.unionByName(
                dense_cells.drop("_cell"), allowMissingColumns=True
            )
        if not matches:
            blocks = blocks.withColumn(
                "_parent", F.explode(_neighbouring_cells(F.col("_parent")))
            )

        # Force a sort-merge join: Spark's size estimate ignores the 9x explode, so it might broadcast the blocks.
        candidates = null_safe_join(
            query_points, blocks.hint("merge"), ["_parent"]
        ).filter(_min_distance_to_bbox() <= radius)
        is_full_match = (_max_distance_to_bbox() <= radius) & (
            _bbox_diagonal() <= radius
        )
        matches.append(
            candidates.filter(is_full_match).select(*query_columns, *measures)
        )
        if not n_dense:
            return union_all(matches)

        partial_matches = candidates.filter(
            F.isnotnull("_crowd") & ~is_full_match
        ).select(*query_columns, F.col("_crowd").alias("_parent"))
        query_points, n_partial = scratch.keep_counted(partial_matches)
        if not n_partial:
            return union_all(matches)
        sites = scratch.keep(
            matching(_split(sites, dense_cells, measures), query_points, ["_parent"])
        )


def _aggregate_dense_cells(
    sites: DataFrame, measures: Measures, max_sites: int
) -> DataFrame:
    """Compute the bounding box and measures of each cell over `max_sites`, using its minimum (x, y) as its id."""
    cells = sites.groupBy(*_CELL_COLUMNS).agg(
        F.count("*").alias("_n_sites"),
        F.min(_xy_struct(F.col("x"), F.col("y"))).alias("_crowd"),
        *(F.min(axis).alias(f"_{axis}_min") for axis in "xy"),
        *(F.max(axis).alias(f"_{axis}_max") for axis in "xy"),
        *(agg_func(name).alias(name) for name, agg_func in measures.items()),
    )
    return cells.filter(F.col("_n_sites") > max_sites).drop("_n_sites")


def _single_site_blocks(sites: DataFrame, measures: Measures) -> DataFrame:
    bbox = (
        F.col(axis).alias(f"_{axis}_{bound}")
        for axis in "xy"
        for bound in ("min", "max")
    )
    return sites.select("_parent", *bbox, *measures)


def _split(sites: DataFrame, dense_cells: DataFrame, measures: Measures) -> DataFrame:
    """Assign each dense cell's sites to sub-cells of its bounding box. Sites on opposite edges are always separated."""

    def sub_cell_index(axis: str) -> Column:
        low, high = _axis_bounds(axis)
        return F.coalesce(
            F.rint(F.try_divide(F.col(axis) - low, high - low) * (SPLITS_PER_AXIS - 1)),
            F.lit(0.0),
        )

    dense_sites = null_safe_join(sites, dense_cells.drop(*measures), _CELL_COLUMNS)
    sub_cell = _xy_struct(sub_cell_index("x"), sub_cell_index("y"))
    return dense_sites.select(
        "x", "y", *measures, F.col("_crowd").alias("_parent"), sub_cell.alias("_cell")
    )


def _xy_struct(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _neighbouring_cells(cell: Column) -> Column:
    offsets = (-1, 0, 1)
    return F.array_distinct(
        F.array(
            *(
                _xy_struct(cell["x"] + dx, cell["y"] + dy)
                for dx in offsets
                for dy in offsets
            )
        )
    )


def _axis_bounds(axis: str) -> tuple[Column, Column]:
    return F.col(f"_{axis}_min"), F.col(f"_{axis}_max")


def _length(axis_distance: Callable[[Column, Column, Column], Column]) -> Column:
    """Return the Euclidean norm of `axis_distance(query coordinate, bbox min, bbox max)` over both axes."""
    dx, dy = (axis_distance(F.col(axis), *_axis_bounds(axis)) for axis in "xy")
    return F.sqrt(dx * dx + dy * dy)


def _min_distance_to_bbox() -> Column:
    return _length(
        lambda coord, low, high: F.greatest(low - coord, coord - high, F.lit(0.0))
    )


def _max_distance_to_bbox() -> Column:
    return _length(lambda coord, low, high: F.greatest(coord - low, high - coord))


def _bbox_diagonal() -> Column:
    return _length(lambda _, low, high: high - low)
