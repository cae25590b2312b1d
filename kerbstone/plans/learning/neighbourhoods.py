"""Predict neighbourhoods from coordinates, training on premises with a known neighbourhood.

The number of neighbourhoods grows with the data, so the model is a table rather than an object that every task must
hold in memory. It stores the most frequent neighbourhood in each grid cell at several resolutions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.text import clean_or_null
from kerbstone.operators.aggregates import mode_from_counts
from kerbstone.operators.joins import attach
from kerbstone.operators.spatial import grid_cell
from kerbstone.plans.learning.training import split, store_class_predictions, with_split
from kerbstone.registers import sites
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

# Each cell size is an odd multiple of the previous one, so the cells nest.
CELL_SIZES = (20.0, 60.0, 180.0, 540.0, 4860.0)


def learn_neighbourhood(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict the neighbourhood of each geolocated premises from the smallest enclosing cell with training rows.

    Falls back to the most frequent neighbourhood if no enclosing cell has training rows.
    """
    raw = read_table(spark, source, "premises")
    output = Target(spark, target)
    label = clean_or_null("desc_barrio_local").alias("known_barrio")
    with ScratchSpace(spark) as scratch:
        points = sites.filter_valid_points(raw).select(
            "row_no", label, grid_cell(CELL_SIZES[0]).alias("plot")
        )
        df = with_split(scratch.keep(points), "known_barrio")
        model = output.table("neighbourhood_model").store(
            fit_grid_model(split(df, "train"))
        )
        scored = attach(
            df, predict_neighbourhoods(model, df.select("plot").distinct()), ["plot"]
        )
        class_counts = split(df, "train").groupBy("known_barrio").count()
        majority_class = class_counts.agg(
            mode_from_counts("known_barrio", "count")
        ).scalar()
        scored = scored.withColumn(
            "predicted_barrio", F.coalesce("predicted_barrio", majority_class)
        )
        return store_class_predictions(
            scored, "known_barrio", "predicted_barrio", output, "neighbourhood"
        )


def fit_grid_model(train_df: DataFrame) -> DataFrame:
    """Return the most frequent `known_barrio` in each cell of each grid. A `plot` is a cell of the finest grid."""
    per_plot = train_df.groupBy("plot", "known_barrio").count()
    per_cell = (
        _explode_grid_cells(per_plot)
        .groupBy("grid", "cell", "known_barrio")
        .agg(F.sum("count").alias("votes"))
    )
    return per_cell.groupBy("grid", "cell").agg(
        mode_from_counts("known_barrio", "votes").alias("barrio")
    )


def predict_neighbourhoods(model: DataFrame, plots: DataFrame) -> DataFrame:
    """Return the `predicted_barrio` for each plot, using the finest grid with a matching cell in the model."""
    cells = attach(_explode_grid_cells(plots), model, ["grid", "cell"])
    finest_match = F.min_by("barrio", F.when(F.isnotnull("barrio"), F.col("grid")))
    return cells.groupBy("plot").agg(finest_match.alias("predicted_barrio"))


def _explode_grid_cells(plots: DataFrame) -> DataFrame:
    centres = plots.withColumns(
        {axis: F.col("plot")[axis] * CELL_SIZES[0] for axis in "xy"}
    )
    return centres.select(
        "*", F.posexplode(F.array(*map(grid_cell, CELL_SIZES))).alias("grid", "cell")
    )
