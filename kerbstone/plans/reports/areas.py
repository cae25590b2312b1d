"""Terrace area per neighbourhood. Reads the terrace register, since the fact table repeats each area per licence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbstone.functions.numbers import parse_number, safe_divide, total
from kerbstone.functions.text import clean_or_null
from kerbstone.operators.aggregates import find_min_max_keys, sum_by, top_per_group
from kerbstone.operators.columns import evaluate_once
from kerbstone.operators.duplicates import keep_first
from kerbstone.plans.cleaning.datasets import quarantine_terraces
from kerbstone.registers import terraces
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import read_table
from kerbstone.storage.target import Target

AREA_REPORT = "area_by_neighbourhood"
TOP_N = 3

_INPUT_COLUMNS = ("desc_barrio_local", "superficie_es")


def area_by_neighbourhood(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the total terrace area per neighbourhood, spelt as in the register, and quarantine unreadable areas.

    Names are not cleaned, so two spellings of a neighbourhood are two rows; `neighbourhood_area_trend` and
    `licensed_capacity_by_neighbourhood` merge them.
    """
    raw_df = read_table(spark, source, "terraces", _INPUT_COLUMNS)
    output = Target(spark, target)
    run_concurrently(
        spark,
        lambda: store_area_report(raw_df, output),
        lambda: quarantine_terraces(raw_df, output),
    )
    return output.export(AREA_REPORT).read()


def store_area_report(raw: DataFrame, target: Target) -> int:
    """Export the area totals, sorted by neighbourhood, and return the row count."""
    return target.export(AREA_REPORT).replace(
        area_totals(raw).orderBy("desc_barrio_local")
    )


def area_totals(raw: DataFrame) -> DataFrame:
    """Sum the area of valid terraces per raw neighbourhood name."""
    valid_df = terraces.screen(raw).accepted.withColumn(
        "superficie_to", terraces.total_area()
    )
    return sum_by(valid_df, "desc_barrio_local", "superficie_to")


def area_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Find the neighbourhoods with the largest and smallest total area, breaking ties by ascending name."""
    return find_min_max_keys(
        area_totals(read_table(spark, source, "terraces", _INPUT_COLUMNS)),
        "desc_barrio_local",
        "superficie_to",
    )


def neighbourhood_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the area report without exporting it or quarantining rows."""
    return area_totals(read_table(spark, source, "terraces", _INPUT_COLUMNS)).orderBy(
        "desc_barrio_local"
    )


def largest_neighbourhood(spark: SparkSession, source: str) -> DataFrame:
    """Return the neighbourhood with the largest total area."""
    return (
        area_extremes(spark, source).filter(F.col("extreme") == "max").drop("extreme")
    )


def smallest_neighbourhood(spark: SparkSession, source: str) -> DataFrame:
    """Return the neighbourhood with the smallest total area."""
    return (
        area_extremes(spark, source).filter(F.col("extreme") == "min").drop("extreme")
    )


def largest_terraces_per_neighbourhood(spark: SparkSession, source: str) -> DataFrame:
    """List the three largest terraces of each neighbourhood, with their share of its terrace area."""
    deduped_df = terraces.deduplicate(read_table(spark, source, "terraces"))
    cleaning_exprs = {
        "desc_barrio": clean_or_null("desc_barrio_local"),
        "superficie_es": terraces.known_area(),
    }
    areas_df = evaluate_once(deduped_df, cleaning_exprs).dropna(
        subset=list(cleaning_exprs)
    )
    top_n_df = top_per_group(
        areas_df,
        ["desc_barrio"],
        [F.desc("superficie_es"), F.asc("id_terraza")],
        TOP_N,
        "place",
    )
    totals_df = areas_df.groupBy("desc_barrio").agg(
        F.sum("superficie_es").alias("total")
    )
    return top_n_df.join(totals_df, "desc_barrio").select(
        "desc_barrio",
        "place",
        "id_terraza",
        "superficie_es",
        safe_divide("superficie_es", "total").alias("area_share"),
    )


def neighbourhood_area_trend(spark: SparkSession, source: str) -> DataFrame:
    """Track each neighbourhood's terrace count and total area across the snapshots in which it appears.

    Terraces are deduplicated per snapshot. `growth_factor` is the area divided by the area in `previous_month`.
    """
    dedup_key = ["snapshot_month", "id_terraza"]
    snapshots_df = read_table(spark, source, "terrace_snapshots").dropna(
        subset="id_terraza"
    )
    cleaned_df = evaluate_once(
        keep_first(snapshots_df, dedup_key, ["row_no"]),
        {"desc_barrio": clean_or_null("desc_barrio_local")},
    )
    totals_df = (
        cleaned_df.dropna(subset="desc_barrio")
        .groupBy("desc_barrio", "snapshot_month")
        .agg(
            F.count("*").alias("n_terraces"),
            total(terraces.total_area(parse_number("superficie_es"))).alias(
                "superficie_to"
            ),
        )
    )
    trend_window = Window.partitionBy("desc_barrio").orderBy("snapshot_month")
    return totals_df.withColumns(
        {
            "previous_month": F.lag("snapshot_month").over(trend_window),
            "growth_factor": safe_divide(
                "superficie_to", F.lag("superficie_to").over(trend_window)
            ),
        }
    )
