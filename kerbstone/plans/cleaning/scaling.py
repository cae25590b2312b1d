"""Log-scale numeric columns. Columns are selected by data type, so numeric ids are scaled too."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.cleaning import log_scale
from kerbstone.operators.columns import NUMERIC_TYPES, columns_of_type, melt
from kerbstone.operators.snapshots import union_all
from kerbstone.plans.cleaning.sparse_columns import drop_and_log_sparse_columns
from kerbstone.registers import premises, sites
from kerbstone.session import map_concurrently
from kerbstone.sources.tables import read_table
from kerbstone.storage.table import Table
from kerbstone.storage.target import Target

SCALED_DATASETS = ("terraces", "licences", "books")


def log_scale_premises(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply ln(1 + x) to the numeric premises columns, including coordinates, and write the result.

    The placeholders 0 and -1, NaN and values below -1 become null so that they are not mistaken for measurements.
    """
    raw = read_table(spark, source, "premises", premises.REQUIRED)
    output = Target(spark, target)
    dense = drop_and_log_sparse_columns(raw, "premises", premises.REQUIRED, output)
    store_scaled(premises.parse_frontage(dense), "premises", output)
    return _scaled_table("premises", output).read().select(*premises.REQUIRED)


def log_scale_datasets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write log-scaled copies of terraces, licences and books, and return one row per scaled value."""
    output = Target(spark, target)

    def scale_and_unpivot(dataset: str) -> DataFrame:
        raw = read_table(spark, source, dataset, ["row_no"])
        store_scaled(
            drop_and_log_sparse_columns(raw, dataset, (), output), dataset, output
        )
        scaled = _scaled_table(dataset, output).read()
        unpivoted = melt(
            scaled,
            ["row_no"],
            {
                name: name
                for name in columns_of_type(
                    scaled, NUMERIC_TYPES, sites.LINEAGE_COLUMNS
                )
            },
        )
        return unpivoted.select(
            F.lit(dataset).alias("dataset"),
            "row_no",
            "column_name",
            F.col("value").cast("double").alias("scaled"),
        )

    return union_all(map_concurrently(spark, scale_and_unpivot, SCALED_DATASETS))


def store_scaled(dense: DataFrame, dataset: str, target: Target) -> int:
    """Write a log-scaled copy of a dataset in its original column layout, and return the row count."""
    return _scaled_table(dataset, target).replace(
        log_scale(sites.parse_coordinates(dense), exclude=sites.LINEAGE_COLUMNS)
    )


def _scaled_table(dataset: str, target: Target) -> Table:
    return target.table(f"{dataset}_log_scaled")
