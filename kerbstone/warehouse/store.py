"""Store the star schema as Parquet tables in a target folder."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbstone.errors import UnresolvedFactsError
from kerbstone.functions.text import matching_condition_names
from kerbstone.operators.duplicates import find_new_rows, multiset_difference
from kerbstone.operators.joins import matching, unmatched
from kerbstone.operators.numbering import number_rows
from kerbstone.operators.snapshots import union_all
from kerbstone.session import map_concurrently
from kerbstone.storage.keyed_table import KeyedTable
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.table import StagedPart, Table
from kerbstone.storage.target import Target
from kerbstone.warehouse.batch import FactBatch
from kerbstone.warehouse.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    KEYED_DIMENSIONS,
    LIVE_FACT_TABLE,
    Dimension,
    is_unresolved,
    with_attributes,
)

LARGE_DIMENSION = 10_000_000

# Commit metadata that is preserved across compaction and member deletion.
_LOAD_RUN, _LAST_KEY = "load_run", "last_key"


class Warehouse:
    """Five dimensions and a fact table. `load_run` is the 1-based, per-table number of the load that added a row.

    Dimensions are committed before facts, so readers never see a fact with a missing dimension member.
    """

    def __init__(self, target: Target):
        self.target = target
        self.fact_table = target.table(FACT_TABLE)
        self.live_facts = KeyedTable(
            target.table(LIVE_FACT_TABLE),
            ["terrace_row_no", "licence_key"],
            ["licence_row_no"],
        )

    def members(self, dimension: Dimension) -> DataFrame:
        """Read the stored members of a dimension."""
        return self.target.table(dimension.name).read()

    def members_for(
        self, dimension: Dimension, requested_members: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Read stored members, including at least those that match `requested_members`.

        Large dimensions are filtered to the matches first, so a small batch scans the dimension without shuffling it.
        """
        if self.target.table(dimension.name).version().n_rows <= LARGE_DIMENSION:
            return self.members(dimension)
        return scratch.keep(
            matching(self.members(dimension), requested_members, dimension.attributes)
        )

    def facts(self) -> DataFrame:
        """Read the stored facts with dimension attributes in place of surrogate keys."""
        return with_attributes(self.fact_table.read(), self.members)

    def all_facts(self) -> DataFrame:
        """Union the keys and measures of the batch and streaming fact tables. Raises if neither table exists."""
        streaming_dfs = (
            [self.live_facts.read()] if self.live_facts.table.exists() else []
        )
        batch_dfs = (
            [self.fact_table.read()]
            if self.fact_table.exists() or not streaming_dfs
            else []
        )
        return union_all(
            facts.select(*FACT_COLUMNS) for facts in batch_dfs + streaming_dfs
        )

    def load(self, batch: FactBatch) -> int:
        """Overwrite the fact table with a full snapshot and return the row count."""
        self._extend_from_snapshot(batch)
        return self.fact_table.commit(self.stage_facts(batch), replace=True)

    def refresh(self, batch: FactBatch) -> int:
        """Append the facts from a full snapshot that are not yet stored and return the number added."""
        self._extend_from_snapshot(batch)
        return self.fact_table.commit(self.stage_facts(batch, beyond_stored=True))

    def publish(self, batch: FactBatch, batch_name: str) -> int:
        """Append a batch's facts if all their foreign keys resolve against the existing dimensions.

        Returns the row count. Idempotent: a batch already published under `batch_name` is not appended again.
        """
        batch_marker = f"batch {batch_name}"
        if batch_marker not in self.fact_table.version().marks:
            staged_part = self.stage_facts(batch)
            self.fact_table.commit(
                staged_part, marks={batch_marker: staged_part.n_rows}
            )
        return self.fact_table.version().marks[batch_marker]

    def extend_dimensions(
        self, batch: FactBatch, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> None:
        """Insert the batch's new members into the given dimensions concurrently."""
        map_concurrently(
            self.target.spark,
            lambda dimension: self.extend(dimension, batch.members(dimension)),
            dimensions,
        )

    def extend(
        self, dimension: Dimension, members: DataFrame, order_by: Sequence[str] = ()
    ) -> int:
        """Insert members not yet in the dimension and return the number added. `members` must be distinct."""
        table = self.target.table(dimension.name)
        table.compact()
        return table.commit(self.stage_members(dimension, members, order_by))

    def stage_members(
        self, dimension: Dimension, members: DataFrame, order_by: Sequence[str] = ()
    ) -> StagedPart:
        """Stage members not yet in the dimension, with surrogate keys continuing from the highest ever assigned.

        `order_by` lists helper columns that determine the key assignment order. They are not stored.
        """
        with ScratchSpace(self.target.spark) as scratch:
            if self.target.table(dimension.name).version().n_rows:
                members = unmatched(
                    members,
                    self.members_for(dimension, members, scratch),
                    dimension.attributes,
                )
            return self._stage_new_members(dimension, members, order_by)

    def stage_facts(
        self,
        batch: FactBatch,
        beyond_stored: bool = False,
        further: Sequence[Column] = (),
        beside: DataFrame | None = None,
    ) -> StagedPart:
        """Stage a batch's facts with keys from the stored dimensions, checking referential integrity during the write.

        `further` adds extra columns, and `beside` holds existing facts to include in the write. If any facts have
        unresolved foreign keys, they are quarantined and `UnresolvedFactsError` is raised.
        """
        pairs = batch.with_keys(self.members).pairs()
        observation = Observation()
        facts = pairs.select(*FACT_COLUMNS, *further)
        if beyond_stored and self.fact_table.exists():
            facts = multiset_difference(facts, self.fact_table.read())

        def union_and_observe(df: DataFrame) -> DataFrame:
            df = df if beside is None else df.unionByName(beside)
            return df.observe(
                observation, F.count_if(is_unresolved()).alias("n_unresolved")
            )

        staged_part = _stage_run(facts, self.fact_table, union_and_observe)
        if observation.get["n_unresolved"]:
            staged_part.folder.remove()
            raise self._refusal(pairs)
        return staged_part

    def _extend_from_snapshot(self, batch: FactBatch) -> None:
        """Like `extend_dimensions`, but for a full snapshot, which references too many stored members to prefilter.

        A single aggregation over incoming and stored members finds the new ones, shuffling each row once.
        """

        def insert_new_members(dimension: Dimension) -> None:
            table = self.target.table(dimension.name)
            table.compact()
            if table.version().n_rows:
                new_members = find_new_rows(
                    batch.mentions(dimension),
                    table.read().select(*dimension.attributes),
                )
            else:
                new_members = batch.members(dimension)
            table.commit(self._stage_new_members(dimension, new_members))

        map_concurrently(self.target.spark, insert_new_members, DIMENSIONS)

    def _stage_new_members(
        self, dimension: Dimension, members: DataFrame, order_by: Sequence[str] = ()
    ) -> StagedPart:
        table = self.target.table(dimension.name)
        current_version = table.version()
        last_key = current_version.marks.get(_LAST_KEY, current_version.n_rows)
        with ScratchSpace(self.target.spark) as scratch:
            if dimension.key:
                members = number_rows(
                    members,
                    dimension.key,
                    order_by,
                    start=last_key + 1,
                    scratch=scratch,
                )
            staged_part = _stage_run(
                dimension.with_derived(members.drop(*order_by)), table
            )
        return replace(
            staged_part,
            marks={**staged_part.marks, _LAST_KEY: last_key + staged_part.n_rows},
        )

    def _refusal(self, pairs: DataFrame) -> UnresolvedFactsError:
        unresolved_dims = matching_condition_names(
            {
                dimension.name: F.col(dimension.key).isNull()
                for dimension in KEYED_DIMENSIONS
            }
        )
        reason = F.concat(F.lit("no member in "), F.array_join(unresolved_dims, ", "))
        quarantine = self.target.quarantine(FACT_TABLE)
        return UnresolvedFactsError(
            quarantine.append(
                pairs.filter(is_unresolved()).withColumn("reason", reason)
            )
        )


def _stage_run(
    df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StagedPart:
    current_version = table.version()
    load_run = current_version.marks.get(_LOAD_RUN, current_version.number) + 1
    return replace(
        table.stage(transform(df.withColumn("load_run", F.lit(load_run)))),
        marks={_LOAD_RUN: load_run},
    )
