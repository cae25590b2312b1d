"""Spatial proximity and clustering reports. Terraces are deduplicated, and rows without valid coordinates excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import positive_or_null, total
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import attach
from kerbstone.operators.spatial import grid_cell, find_blocks_within_radius
from kerbstone.registers import sites, terraces
from kerbstone.sources.tables import read_table, read_tables
from kerbstone.storage.scratch import materialise

NEARBY_METRES = 50.0
ZONE_RADIUS_METRES = 25.0

_POINT_COLUMNS = ["x", "y"]


def nearby_terrace_seating(
    spark: SparkSession, source: str, radius: float = NEARBY_METRES
) -> DataFrame:
    """Count the terraces and their chairs within `radius` metres (default 50) of each premises.

    Distance is Euclidean and ignores neighbourhood boundaries. Results are computed once per distinct point,
    however many premises or terraces share it.
    """
    raw_premises_df, raw_terraces_df = read_tables(
        spark, source, "premises", "terraces"
    ).values()
    premises_df = sites.filter_valid_points(
        raw_premises_df.select("row_no", "id_local", *sites.COORDINATE_COLUMNS)
    )
    points_df = (
        sites.filter_valid_points(terraces.deduplicate(raw_terraces_df))
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.count("*").alias("n_terraces"),
            total(positive_or_null("sillas_es")).alias("sillas"),
        )
    )
    measures = {"n_terraces": F.sum, "sillas": F.sum}
    blocks_df = find_blocks_within_radius(
        premises_df.select(*_POINT_COLUMNS).distinct(), points_df, radius, measures
    )
    nearby_df = blocks_df.groupBy(*_POINT_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return (
        attach(premises_df, nearby_df, _POINT_COLUMNS)
        .drop(*_POINT_COLUMNS)
        .fillna(dict.fromkeys(measures, 0))
    )


def terrace_zones(
    spark: SparkSession, source: str, radius: float = ZONE_RADIUS_METRES
) -> DataFrame:
    """Assign each terrace to a zone, and return the zone's id (its smallest terrace id), size and area.

    A zone is a connected component of terraces at most `radius` metres (default 25) apart. Graph nodes are grid
    cells small enough that all terraces in a cell are connected, which bounds node degree regardless of density.
    """
    deduped_df = terraces.deduplicate(read_table(spark, source, "terraces"))
    cell_id = grid_cell(radius / 1.5).cast("string")
    gridded_df = materialise(
        sites.filter_valid_points(deduped_df).select(
            "id_terraza",
            *_POINT_COLUMNS,
            cell_id.alias("node"),
            terraces.known_area().alias("area")
        )
    )
    points_df = gridded_df.select(*_POINT_COLUMNS, "node").distinct()
    # All points in a block are connected to each other, so one edge per block is enough.
    edges_df = find_blocks_within_radius(
        points_df.withColumnRenamed("node", "source"),
        points_df.withColumnRenamed("node", "target"),
        radius,
        {"target": F.min},
    )
    zoned_df = attach(gridded_df, connected_components(edges_df), ["node"]).withColumn(
        "zone", F.coalesce("component", "node")
    )
    zone_stats_df = zoned_df.groupBy("zone").agg(
        F.min("id_terraza").alias("zone_id"),
        F.count("*").alias("zone_size"),
        total("area").alias("zone_area"),
    )
    return attach(zoned_df.select("id_terraza", "zone"), zone_stats_df, ["zone"]).drop(
        "zone"
    )
