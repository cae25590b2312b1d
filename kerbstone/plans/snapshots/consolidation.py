"""Merge the snapshots of a dataset into one deduplicated table.

Columns are matched by name and values are compared without cleaning. Lineage columns are excluded because
they would make every row unique.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.snapshots import consolidate, union_all, union_by_name
from kerbstone.registers import licences
from kerbstone.registers.sites import LINEAGE_COLUMNS
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import read_tables
from kerbstone.storage.keyed_table import DistinctTable
from kerbstone.storage.target import Target


def consolidate_licences(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the licence snapshots, whose schemas differ in column order and count."""
    snapshots = read_tables(spark, source, *licences.SNAPSHOTS)
    return store_merged("licences", snapshots, Target(spark, target)).read()


def consolidate_terraces(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge all terrace snapshots, keeping one row per distinct state of each terrace."""
    snapshots = read_tables(spark, source, "terraces", "terrace_snapshots")
    return store_merged("terraces", snapshots, Target(spark, target)).read()


def consolidate_premises(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the premises snapshots. The house number (integer in one, string in the other) is widened to string."""
    snapshots = read_tables(spark, source, "premises", "premises_next")
    return store_merged("premises", snapshots, Target(spark, target)).read()


def consolidate_books(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the overlapping catalogue files, including array and struct columns in the duplicate check."""
    return store_merged(
        "books", read_tables(spark, source, "books"), Target(spark, target)
    ).read()


def union_licence_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Union both licence snapshots by column name, keeping lineage columns and duplicates."""
    return union_by_name(list(read_tables(spark, source, *licences.SNAPSHOTS).values()))


def store_merged(
    dataset: str, snapshots: Mapping[str, DataFrame], target: Target
) -> DistinctTable:
    """Store the merged table and a separate table of row counts per source."""
    merged_table = DistinctTable(target.table(f"{dataset}_merged"))
    n_rows, n_sources = run_concurrently(
        target.spark,
        lambda: merged_table.replace(
            consolidate(list(snapshots.values()), ignore=LINEAGE_COLUMNS)
        ),
        lambda: target.table(f"{dataset}_merged_sources").replace(
            _count_rows_per_source(snapshots)
        ),
    )
    target.log(
        "consolidate",
        dataset=dataset,
        snapshots=list(snapshots),
        n_sources=n_sources,
        n_rows=n_rows,
    )
    return merged_table


def _count_rows_per_source(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    def select_lineage(name: str, df: DataFrame) -> DataFrame:
        source_file = (
            F.col("source_file")
            if "source_file" in df.columns
            else F.lit(None).cast("string")
        )
        return df.select(
            F.lit(name).alias("snapshot"), source_file.alias("source_file")
        )

    lineage_df = union_all(select_lineage(name, df) for name, df in snapshots.items())
    return lineage_df.groupBy("snapshot", "source_file").agg(
        F.count("*").alias("n_rows")
    )
