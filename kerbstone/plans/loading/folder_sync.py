"""Recurring job that incrementally syncs the star schema with a folder whose files may arrive late or be removed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.errors import ConfigurationError
from kerbstone.operators.joins import matching, unmatched
from kerbstone.operators.snapshots import union_all
from kerbstone.plans.cleaning.datasets import quarantine_licences, quarantine_terraces
from kerbstone.plans.intake.loader import FamilyLoader, line_number
from kerbstone.registers import pairs
from kerbstone.session import map_concurrently
from kerbstone.sources.families import LICENCES, TERRACES
from kerbstone.sources.landing import Landing, open_landing
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.table import CommitMarkers
from kerbstone.storage.target import Target
from kerbstone.warehouse.batch import FactBatch
from kerbstone.warehouse.model import (
    DIMENSIONS,
    LIVE_FACT_TABLE,
    PREMISES,
    TERRACE,
    Dimension,
)
from kerbstone.warehouse.store import Warehouse

# Source file and line number of each fact's terrace row and licence row.
FACT_LINEAGE_COLUMNS = {
    "terrace_file": "terrace_row_no.file",
    "terrace_line_no": "terrace_row_no.line_no",
    "licence_file": "licence_row_no.file",
    "licence_line_no": "licence_row_no.line_no",
}

_FAMILIES = {"terrace": TERRACES, "licence": LICENCES}
# Facts reference these dimensions by a non-unique id, so they also store a hash that identifies the exact member.
_MEMBER_HASHES = {TERRACE: "terrace_member", PREMISES: "premises_member"}


def sync_warehouse(
    spark: SparkSession, source: str, target: str | None = None, multiline: bool = False
) -> DataFrame:
    """Update the warehouse to match a full load of the current files, parsing only new files.

    Facts are rebuilt only for premises affected by added or removed files, and are written in a single commit.
    Unreferenced dimension members are deleted; the rest keep their keys. The run is a no-op if the folder is
    unchanged, and fails before any write if a file family has stored rows but no files. Returns the stored facts
    with their dimension attributes and lineage columns.
    """
    with ScratchSpace(spark) as scratch:
        return synchronise(
            open_landing(spark, source, scratch), Target(spark, target), multiline
        )


def synchronise(landing: Landing, target: Target, multiline: bool = False) -> DataFrame:
    """Run one `sync_warehouse` pass. Completed steps are skipped, so a rerun resumes an interrupted run."""
    if target.table(LIVE_FACT_TABLE).exists():
        raise ConfigurationError(
            "A stream feeds this warehouse, and its facts would lose their members"
        )
    spark, warehouse = target.spark, Warehouse(target)
    loaders = {
        side: FamilyLoader(landing, _FAMILIES[side].with_line_breaks(multiline), target)
        for side in _FAMILIES
    }
    if warehouse.fact_table.version().n_rows:
        map_concurrently(
            spark,
            landing.require_files,
            (family.prefix for family in _FAMILIES.values()),
        )
    else:
        map_concurrently(
            spark, FamilyLoader.require_files_for_stored_rows, loaders.values()
        )
    raw_terraces, raw_licences = map_concurrently(
        spark, lambda loader: loader.load_new(withdraw=True), loaders.values()
    )

    if any(
        _get_committed_offsets(warehouse, side) != loader.progress()
        for side, loader in loaders.items()
    ):
        quarantine_terraces(raw_terraces, target)
        quarantine_licences(raw_licences, target)
        _remake_facts(warehouse, loaders, (raw_terraces, raw_licences))
    marker_folder = target.folder("pruned")
    marker_file = f"{warehouse.fact_table.version().number}.done"
    if not marker_folder.has(marker_file):
        map_concurrently(
            spark,
            lambda dimension: _prune_unreferenced_members(warehouse, dimension),
            DIMENSIONS,
        )
        marker_folder.create_text(marker_file, "")
    return warehouse.facts().drop(*_MEMBER_HASHES.values(), "load_run")


def _get_committed_offsets(warehouse: Warehouse, side: str) -> CommitMarkers:
    """Return the loader offsets committed with the facts, or an empty dict if another type of load wrote them."""
    table, prefix = warehouse.fact_table, f"{side} "
    if not table.exists() or not set(FACT_LINEAGE_COLUMNS) <= set(table.read().columns):
        return {}
    return {
        name.removeprefix(prefix): offset
        for name, offset in table.version().marks.items()
        if name.startswith(prefix)
    }


def _remake_facts(
    warehouse: Warehouse,
    loaders: Mapping[str, FamilyLoader],
    registers: tuple[DataFrame, ...],
) -> None:
    # Late-arriving files get higher row numbers, but deduplication must order by file name.
    source_position = F.struct(F.col("source_file").alias("file"), line_number())
    registers, unaffected_facts = [
        df.withColumn("row_no", source_position) for df in registers
    ], None
    extra_columns = [
        F.col(field).alias(name) for name, field in FACT_LINEAGE_COLUMNS.items()
    ]
    extra_columns += [
        F.xxhash64(*dimension.attributes).alias(name)
        for dimension, name in _MEMBER_HASHES.items()
    ]
    offsets = {
        f"{side} {name}": offset
        for side, loader in loaders.items()
        for name, offset in loader.progress().items()
    }

    with ScratchSpace(warehouse.target.spark) as scratch:
        if all(_get_committed_offsets(warehouse, side) for side in loaders):
            affected_premises = scratch.keep(
                _find_affected_premises(warehouse, loaders)
            )
            registers = [
                matching(df, affected_premises, pairs.JOIN_KEY) for df in registers
            ]
            unaffected_facts = unmatched(
                warehouse.fact_table.read(), affected_premises, pairs.JOIN_KEY
            )
        batch = FactBatch.of(*registers, scratch)
        warehouse.extend_dimensions(batch)
        staged_part = warehouse.stage_facts(
            batch, further=extra_columns, beside=unaffected_facts
        )
    warehouse.target.log(
        "sync_warehouse",
        n_rows=warehouse.fact_table.commit(staged_part, replace=True, marks=offsets),
    )


def _find_affected_premises(
    warehouse: Warehouse, loaders: Mapping[str, FamilyLoader]
) -> DataFrame:
    """Return the premises that have new rows or facts from removed files.

    Removed rows that produced no fact can be ignored, because they did not supersede any fact either.
    """
    facts, affected_dfs = warehouse.fact_table.read(), []
    for side, loader in loaders.items():
        offsets = _get_committed_offsets(warehouse, side)
        file_column = f"{side}_file"
        stale_facts = unmatched(
            facts, loader.files_kept_since(offsets).toDF(file_column), [file_column]
        )
        affected_dfs += [loader.rows_since(offsets), stale_facts]
    return union_all(df.select(*pairs.JOIN_KEY) for df in affected_dfs).distinct()


def _prune_unreferenced_members(warehouse: Warehouse, dimension: Dimension) -> None:
    join_key = dimension.key or _MEMBER_HASHES[dimension]
    members = warehouse.members(dimension)
    facts = warehouse.fact_table.read()
    keyed_members = (
        members
        if dimension.key
        else members.withColumn(join_key, F.xxhash64(*dimension.attributes))
    )
    if not unmatched(keyed_members, facts, [join_key]).isEmpty():
        warehouse.target.table(dimension.name).replace(
            matching(keyed_members, facts, [join_key]).select(*members.columns)
        )
