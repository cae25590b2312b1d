"""Approximate statistics from fixed-size sketches. The data is scanned once and only the sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.text import clean
from kerbstone.operators.columns import evaluate_once, melt
from kerbstone.operators.snapshots import union_all
from kerbstone.registers import licences, terraces
from kerbstone.sources.tables import read_table, read_tables

# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many ids bounds the count error at 0.05% of all rows, so a 0.75% threshold cannot miss a key with 1%.
TRACKED_PREMISES = 10_000
HOT_KEY_MIN_SHARE = 0.0075


def approx_dimension_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of premises, licence references and trade names, per licence snapshot and overall."""

    def build_sketches(dataset: str, raw_df: DataFrame) -> DataFrame:
        cleaned_df = evaluate_once(
            raw_df, {name: clean(name) for name in ("ref_licencia", "rotulo")}
        )
        # Hash the values first: the HLL sketch ignores empty strings, which must be counted here.
        sketches_df = cleaned_df.agg(
            *(
                F.struct(
                    F.count(name).alias("n_values"),
                    F.hll_sketch_agg(
                        F.when(F.isnotnull(name), F.xxhash64(name)),
                        DISTINCT_SKETCH_BITS,
                    ).alias("sketch"),
                ).alias(name)
                for name in licences.DEDUP_KEY
            )
        )
        melted_df = melt(sketches_df, [], {name: name for name in sketches_df.columns})
        return melted_df.select(
            F.explode(F.lit([dataset, "both"])).alias("dataset"),
            "column_name",
            "value.*",
        )

    snapshots = read_tables(spark, source, *licences.SNAPSHOTS)
    return (
        union_all(
            build_sketches(dataset, raw_df) for dataset, raw_df in snapshots.items()
        )
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_area_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of terrace area in each district."""
    areas_df = evaluate_once(
        read_table(spark, source, "terraces"), {"area": terraces.known_area()}
    ).dropna(subset="area")
    quantiles = F.percentile_approx("area", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return areas_df.groupBy(clean("desc_distrito_local").alias("desc_distrito")).agg(
        F.count("*").alias("n_areas"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_hot_premises(spark: SparkSession, source: str) -> DataFrame:
    """Find hot keys: premises that account for about 1% or more of all licence rows and would skew a join."""
    top_k = F.expr(
        f"approx_top_k(id_local, {int(2 / HOT_KEY_MIN_SHARE)}, {TRACKED_PREMISES})"
    )
    summary_df = (
        read_table(spark, source, "licences")
        .dropna(subset="id_local")
        .agg(top_k.alias("candidates"), F.count("*").alias("total_rows"))
    )
    candidates_df = summary_df.select(
        F.inline("candidates").alias("id_local", "approx_rows"), "total_rows"
    )
    return candidates_df.filter(
        F.col("approx_rows") >= HOT_KEY_MIN_SHARE * F.col("total_rows")
    )
