"""End-to-end ETL pipeline, from the landing directory to a loaded star schema."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kerbstone.errors import ConfigurationError
from kerbstone.operators.joins import matching
from kerbstone.operators.sparsity import CompletenessProfile, profile_completeness
from kerbstone.operators.tiling import plan_salt_grids
from kerbstone.plans.cleaning.datasets import (
    store_clean_books,
    store_deduplicated_licences,
    store_prepared_terraces,
)
from kerbstone.plans.cleaning.integration import INTEGRATED
from kerbstone.plans.cleaning.scaling import SCALED_DATASETS, store_scaled
from kerbstone.plans.cleaning.sparse_columns import drop_and_log_sparse_columns
from kerbstone.plans.intake.loader import FamilyLoader
from kerbstone.plans.quality.validation import store_unreadable_values
from kerbstone.plans.reports.areas import store_area_report
from kerbstone.plans.snapshots.consolidation import store_merged
from kerbstone.registers import books, licences, pairs, premises, sites, terraces
from kerbstone.session import map_concurrently, create_small_dataframe, run_concurrently
from kerbstone.sources.families import FAMILIES, LICENCES, TERRACES
from kerbstone.sources.landing import open_landing
from kerbstone.storage.database import Database, configured_database
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target
from kerbstone.warehouse import model
from kerbstone.warehouse.batch import FactBatch
from kerbstone.warehouse.relational import RelationalWarehouse
from kerbstone.warehouse.store import Warehouse

Counts = dict[str, int]

_REQUIRED_COLUMNS = {
    "terraces": terraces.REQUIRED,
    "premises": premises.REQUIRED,
    "licences": licences.REQUIRED_COLUMNS,
    "books": books.COLUMNS,
}
_WAREHOUSE_TABLES = {
    "load_dim_date": model.DATE.name,
    "load_dim_licence": model.LICENCE.name,
    "load_dim_location": model.LOCATION.name,
    "load_dim_terrace": model.TERRACE.name,
    "load_dim_premises": model.PREMISES.name,
    "load_star_schema": model.FACT_TABLE,
}


class _IngestedDataset(NamedTuple):
    """An ingested file family: its raw data, its completeness profile and its dense or required columns."""

    raw: DataFrame
    profile: CompletenessProfile
    dense: DataFrame


def etl_full_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    to_database: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Run ingestion, cleaning, integration, reporting and merging on the source files, and load the star schema.

    Each file family is parsed, profiled and prepared once, and independent steps run concurrently. Any error fails
    the run. A family with stored rows but no source file fails it before anything is written. Rerunning on the same
    target overwrites every output and preserves the dimension keys. The target can then be used as the source of
    other jobs. Returns the stored row count per job.

    With `strict`, a family with no files or a malformed line fails the run before ingestion, and an unparseable area
    or date fails it afterwards. With `to_database`, the star schema is also appended to the database configured in
    the environment. With `multiline`, quoted fields may contain line breaks.
    """
    database = configured_database(spark) if to_database else None
    if to_database and not database:
        raise ConfigurationError(
            "To load a database, set DB_HOST and DB_NAME, or DB_URL"
        )

    output = Target(spark, target)
    with ScratchSpace(spark) as scratch:
        datasets = _ingest(source, output, strict, multiline)
        if strict:
            store_unreadable_values(
                {name: dataset.raw for name, dataset in datasets.items()},
                output,
                strict=True,
            )
        integration_counts, cleaning_counts = run_concurrently(
            spark,
            lambda: _process_terraces_and_licences(datasets, output, scratch, database),
            lambda: _clean_and_merge(datasets, output),
        )
    return create_small_dataframe(
        spark,
        list((cleaning_counts | integration_counts).items()),
        "job_name string, n_rows bigint",
    )


def _ingest(
    source: str, target: Target, strict: bool, multiline: bool
) -> dict[str, _IngestedDataset]:
    def load_and_profile(loader: FamilyLoader) -> tuple[str, _IngestedDataset]:
        name = loader.family.dataset
        raw = loader.load_all()
        profile = profile_completeness(raw, exclude=sites.LINEAGE_COLUMNS)
        return name, _IngestedDataset(
            raw,
            profile,
            drop_and_log_sparse_columns(
                raw, name, _REQUIRED_COLUMNS[name], target, profile
            ),
        )

    with ScratchSpace(target.spark) as scratch:
        landing = open_landing(target.spark, source, scratch)
        loaders = [
            FamilyLoader(landing, family.with_line_breaks(multiline), target)
            for family in FAMILIES
        ]
        if Warehouse(target).fact_table.version().n_rows:
            map_concurrently(
                target.spark, landing.require_files, (TERRACES.prefix, LICENCES.prefix)
            )
        validate_files = (
            FamilyLoader.require_sound_files
            if strict
            else FamilyLoader.require_files_for_stored_rows
        )
        map_concurrently(target.spark, validate_files, loaders)
        return dict(map_concurrently(target.spark, load_and_profile, loaders))


def _clean_and_merge(datasets: dict[str, _IngestedDataset], target: Target) -> Counts:
    """Write the cleaned books, the log-scaled tables and a deduplicated copy of each dataset."""
    dense_dfs = {
        name: datasets[name].raw.drop(*datasets[name].profile.sparse())
        for name in SCALED_DATASETS
    }
    n_books, n_premises, *_ = run_concurrently(
        target.spark,
        partial(store_clean_books, datasets["books"].dense, target),
        partial(
            store_scaled,
            premises.parse_frontage(datasets["premises"].dense),
            "premises",
            target,
        ),
        *(
            partial(store_scaled, dense, name, target)
            for name, dense in dense_dfs.items()
        ),
        *(
            partial(store_merged, name, {name: dataset.raw}, target)
            for name, dataset in datasets.items()
        ),
    )
    return {"clean_books": n_books, "log_scale_premises": n_premises}


def _process_terraces_and_licences(
    datasets: dict[str, _IngestedDataset],
    target: Target,
    scratch: ScratchSpace,
    database: Database | None,
) -> Counts:
    """Prepare terraces and licences once, then write their exports, the area report and the joined outputs."""
    spark = target.spark
    terrace_dataset = datasets["terraces"]
    licence_dataset = datasets["licences"]
    prepared = map_concurrently(
        spark,
        scratch.keep,
        (
            terraces.prepare(terrace_dataset.dense),
            licences.prepare(licence_dataset.dense),
        ),
    )
    n_terraces, n_licences, n_areas, integration_counts = run_concurrently(
        spark,
        partial(store_prepared_terraces, prepared[0], terrace_dataset.raw, target),
        partial(
            store_deduplicated_licences,
            prepared[1],
            licence_dataset.raw,
            licence_dataset.profile.n_rows,
            target,
        ),
        partial(store_area_report, terrace_dataset.raw, target),
        partial(_integrate_and_load, *prepared, target, scratch, database),
    )
    return {
        "prepare_terraces": n_terraces,
        "dedup_licences": n_licences,
        "area_by_neighbourhood": n_areas,
    } | integration_counts


def _integrate_and_load(
    all_terraces: DataFrame,
    all_licences: DataFrame,
    target: Target,
    scratch: ScratchSpace,
    database: Database | None,
) -> Counts:
    terrace_side, licence_side, grids = run_concurrently(
        target.spark,
        lambda: scratch.keep(
            pairs.cleaned(matching(all_terraces, all_licences, pairs.JOIN_KEY))
        ),
        lambda: scratch.keep(
            pairs.cleaned(matching(all_licences, all_terraces, pairs.JOIN_KEY))
        ),
        lambda: plan_salt_grids(all_terraces, all_licences, pairs.JOIN_KEY, scratch),
    )
    batch = FactBatch.of_sides(terrace_side, licence_side, lambda: grids)
    n_pairs, _ = run_concurrently(
        target.spark,
        lambda: target.export(INTEGRATED).replace(
            pairs.join_sides(terrace_side, licence_side, grids)
        ),
        lambda: Warehouse(target).load(batch),
    )
    if database:
        relational_warehouse = RelationalWarehouse(database)
        relational_warehouse.create_missing_tables(batch)
        relational_warehouse.load(batch)
    warehouse_counts = {
        job: target.table(name).version().n_rows
        for job, name in _WAREHOUSE_TABLES.items()
    }
    return {"integrate_licences_terraces": n_pairs} | warehouse_counts
