"""Resolve the golden record, coordinates and establishment group of each premises."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import positive_or_null
from kerbstone.functions.text import clean_or_null
from kerbstone.operators.aggregates import tally, winners
from kerbstone.operators.columns import transform_columns, evaluate_once
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import attach, null_safe_join
from kerbstone.operators.lots import aggregate_in_buckets
from kerbstone.operators.snapshots import union_all
from kerbstone.registers import licences, sites
from kerbstone.sources.tables import read_table, read_tables

_VOTED_COLUMNS = ("rotulo", "desc_situacion_local", "desc_barrio_local")
_STREET_KEY = ("desc_barrio_local", "desc_vial_edificio")


def premises_golden_record(spark: SparkSession, source: str) -> DataFrame:
    """Build exactly one row per premises, resolving name, status and neighbourhood by vote across all three registers.

    Unlike the warehouse's premises dimension, the result can be joined to facts without fan-out.
    """
    registers = read_tables(spark, source, "premises", "terraces", "licences").values()
    combined_df = union_all(
        raw_df.select("id_local", *_VOTED_COLUMNS) for raw_df in registers
    ).dropna(subset="id_local")
    return aggregate_in_buckets(combined_df, ["id_local"], _resolve_attributes_by_vote)


def _resolve_attributes_by_vote(rows: DataFrame) -> DataFrame:
    is_name = F.col("column_name") == "rotulo"
    return (
        tally(
            transform_columns(rows, _VOTED_COLUMNS, clean_or_null),
            ["id_local"],
            _VOTED_COLUMNS,
        )
        .groupBy("id_local")
        .agg(
            *winners(_VOTED_COLUMNS),
            F.count(F.when(is_name, F.col("value"))).alias("n_names"),
            F.sum(F.when(is_name, F.col("votes"))).alias("n_rows"),
        )
    )


def fill_coordinates_from_street(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing or invalid premises coordinates from the building centroid, falling back to the street centroid.

    `origin` records the source of each row's coordinates: 'own', 'building', 'street' or 'none'.
    """
    raw_df = read_table(spark, source, "premises")
    points_df = sites.with_point(raw_df)
    address_exprs = {
        **{name: clean_or_null(name) for name in _STREET_KEY},
        "num_edificio": positive_or_null("num_edificio"),
    }
    located_df = points_df.filter(F.col("x").isNotNull())
    missing_df = points_df.filter(F.col("x").isNull())

    building_totals = (
        evaluate_once(located_df, address_exprs)
        .dropna(subset=_STREET_KEY)
        .groupBy(*address_exprs)
        .agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"))
    )
    imputed_df = evaluate_once(missing_df, address_exprs)
    for origin, join_keys in {
        "building": list(address_exprs),
        "street": list(_STREET_KEY),
    }.items():
        centroid = F.struct(
            *((F.sum(axis) / F.sum("n")).alias(axis) for axis in "xy"),
            F.lit(origin).alias("origin"),
        )
        imputed_df = attach(
            imputed_df,
            building_totals.dropna(subset=join_keys)
            .groupBy(*join_keys)
            .agg(centroid.alias(origin)),
            join_keys,
        )

    imputed_df = imputed_df.withColumn("mean", F.coalesce("building", "street")).select(
        "row_no", "id_local", "mean.*"
    )
    unchanged_df = located_df.select(
        "row_no", "id_local", "x", "y", F.lit("own").alias("origin")
    )
    return unchanged_df.unionByName(imputed_df.fillna({"origin": "none"}))


def group_premises_by_shared_licence(spark: SparkSession, source: str) -> DataFrame:
    """Group premises that are connected, directly or transitively, by shared licence references.

    The group id is the smallest premises id in the group. Premises sharing a reference are linked to the one with
    the smallest id rather than pairwise, which keeps the edge count low for widely shared references.
    """
    raw_df = read_table(spark, source, "licences").select(*licences.BUSINESS_KEY)
    valid_df = licences.filter_complete_keys(raw_df)
    id_ranges = valid_df.groupBy("ref_licencia").agg(
        F.min("id_local").alias("target"), F.max("id_local").alias("last")
    )
    shared_licences = id_ranges.filter(F.col("target") < F.col("last"))
    edges = null_safe_join(
        valid_df.withColumnRenamed("id_local", "source"),
        shared_licences,
        ["ref_licencia"],
    )

    components = connected_components(edges).withColumnRenamed("node", "id_local")
    groups = components.groupBy("component").agg(
        F.min("id_local").alias("group_id"), F.count("*").alias("group_size")
    )
    all_premises = raw_df.select("id_local").dropna().distinct()
    return attach(
        all_premises, attach(components, groups, ["component"]), ["id_local"]
    ).select(
        "id_local",
        F.coalesce("group_id", "id_local").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
