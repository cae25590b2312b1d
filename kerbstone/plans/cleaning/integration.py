"""Join the prepared terraces to the deduplicated licences of their premises."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.cleaning.datasets import quarantine_licences, quarantine_terraces
from kerbstone.plans.cleaning.sparse_columns import drop_and_log_sparse_columns
from kerbstone.registers import licences, pairs, sites, terraces
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

INTEGRATED = "licences_terraces_integrated"


def _suffix_shared_columns(columns: tuple[str, ...], suffix: str) -> list[str]:
    return [
        name + suffix if name in sites.COLUMNS else name
        for name in columns
        if name not in pairs.JOIN_KEY
    ]


CORE_COLUMNS = (
    *pairs.ROW_NUMBER_COLUMNS,
    *pairs.JOIN_KEY,
    *_suffix_shared_columns((*terraces.COLUMNS, *terraces.DERIVED_COLUMNS), "_x"),
    *_suffix_shared_columns(tuple(licences.COLUMNS), "_y"),
)


def integrate_licences_terraces(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join terraces to licences by premises, export the pairs with normalised text and return the core columns.

    Columns present in both registers are suffixed with _x for terraces and _y for licences.
    """
    raw_terraces = read_table(spark, source, "terraces", terraces.REQUIRED)
    raw_licences = read_table(spark, source, "licences", licences.REQUIRED_COLUMNS)
    output = Target(spark, target)
    run_concurrently(
        spark,
        lambda: _export_pairs(raw_terraces, raw_licences, output),
        lambda: quarantine_terraces(raw_terraces, output),
        lambda: quarantine_licences(raw_licences, output),
    )
    return output.export(INTEGRATED).read().select(*CORE_COLUMNS)


def _export_pairs(
    raw_terraces: DataFrame, raw_licences: DataFrame, target: Target
) -> None:
    """Export the pairs with their core columns and any other column that is at least 50% populated."""
    dense_dfs = run_concurrently(
        target.spark,
        lambda: drop_and_log_sparse_columns(
            raw_terraces, "terraces", terraces.REQUIRED, target
        ),
        lambda: drop_and_log_sparse_columns(
            raw_licences, "licences", licences.REQUIRED_COLUMNS, target
        ),
    )
    with ScratchSpace(target.spark) as scratch:
        target.export(INTEGRATED).replace(pairs.build_pairs(*dense_dfs, scratch))
