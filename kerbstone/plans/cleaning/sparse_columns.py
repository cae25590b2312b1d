"""Drop columns that are less than 50% populated."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.sparsity import CompletenessProfile, profile_completeness
from kerbstone.registers.sites import LINEAGE_COLUMNS
from kerbstone.session import map_concurrently, create_small_dataframe
from kerbstone.sources.tables import read_table
from kerbstone.storage.target import Target

DATASETS = ("terraces", "premises", "licences", "books")


def drop_sparse_columns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each dataset without its sparse columns, and return each column's populated count and whether it was kept.

    A column is kept if at least half of its values are neither null nor NaN. Values are not parsed first,
    so blank strings and placeholders count as populated. No rows are removed.
    """
    output = Target(spark, target)

    def store_dense_columns(dataset: str) -> list[tuple]:
        raw = read_table(spark, source, dataset)
        profile = profile_completeness(raw, exclude=LINEAGE_COLUMNS)
        sparse_columns = profile.sparse()
        output.table(f"{dataset}_dense").replace(raw.drop(*sparse_columns))
        return [
            (dataset, name, profile.n_rows, n, name not in sparse_columns)
            for name, n in profile.n_filled.items()
        ]

    column_stats = [
        row
        for dataset_stats in map_concurrently(spark, store_dense_columns, DATASETS)
        for row in dataset_stats
    ]
    schema = "dataset string, column_name string, n_rows bigint, n_filled bigint, kept boolean"
    return create_small_dataframe(spark, column_stats, schema)


def sparse_column_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the columns and cells that would be dropped from each dataset, without writing any output."""

    def audit_dataset(dataset: str) -> tuple:
        return (
            dataset,
            *compute_sparsity_counts(
                profile_completeness(
                    read_table(spark, source, dataset), exclude=LINEAGE_COLUMNS
                )
            ).values(),
        )

    schema = (
        "dataset string, n_rows bigint, columns_dropped bigint, cells_dropped bigint"
    )
    return create_small_dataframe(
        spark, map_concurrently(spark, audit_dataset, DATASETS), schema
    )


def drop_and_log_sparse_columns(
    raw: DataFrame,
    dataset: str,
    required_columns: Collection[str],
    target: Target,
    profile: CompletenessProfile | None = None,
) -> DataFrame:
    """Drop and log the sparse columns that are not in `required_columns`. Pass a `profile` to avoid an extra scan."""
    profile = (
        profile
        or profile_completeness(raw, exclude={*required_columns, *LINEAGE_COLUMNS})
    ).without(required_columns)
    target.log(
        "drop_sparse_columns",
        dataset=dataset,
        dropped=profile.sparse(),
        **compute_sparsity_counts(profile),
    )
    return raw.drop(*profile.sparse())


def compute_sparsity_counts(profile: CompletenessProfile) -> dict[str, int]:
    """Return the number of rows, sparse columns and cells in those columns."""
    n_sparse = len(profile.sparse())
    return {
        "n_rows": profile.n_rows,
        "columns_dropped": n_sparse,
        "cells_dropped": n_sparse * profile.n_rows,
    }
