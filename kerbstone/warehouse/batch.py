"""Fact batches that defer the terrace-licence join as long as possible.

A single premises can join thousands of licences to several terraces. Dimension members are extracted and keys
looked up before the join, once per input row, so only narrow rows of keys and measures fan out.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from kerbstone.operators.columns import require_columns
from kerbstone.operators.joins import attach, matching
from kerbstone.operators.tiling import SaltGrids, plan_salt_grids, tiled_join
from kerbstone.registers import licences, pairs, terraces
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.warehouse.model import (
    KEYED_DIMENSIONS,
    LICENCE_COLUMN_MAPPING,
    TERRACE_COLUMN_MAPPING,
    Dimension,
    MemberSource,
)

# The premises' trade name comes from the licence; all other site attributes come from the terrace.
TERRACE_INPUT_COLUMNS = tuple(name for name in terraces.REQUIRED if name != "rotulo")
LICENCE_INPUT_COLUMNS = (
    "row_no",
    "id_local",
    *licences.DIMENSION_ATTRIBUTES,
    "fecha_dec_lic",
    "rotulo",
)


@dataclass(frozen=True)
class FactBatch:
    """Cleaned terraces and licences with at least one join match, using warehouse column names.

    `grids` returns the salt grids used to distribute the join for skewed premises keys.
    """

    terraces: DataFrame
    licences: DataFrame
    grids: Callable[[], SaltGrids]

    @classmethod
    def of(
        cls,
        raw_terraces: DataFrame,
        raw_licences: DataFrame,
        scratch: ScratchSpace | None = None,
    ) -> Self:
        """Build a batch from the raw terrace and licence registers.

        If `scratch` is given, both join inputs are eagerly materialised there for loads that reuse them.
        """
        terrace_side = clean_terraces(raw_terraces)
        if scratch:
            return cls.against(terrace_side, raw_licences, scratch)
        raw_licences = _select_licence_input(raw_licences)
        salt_grids = plan_salt_grids(raw_terraces, raw_licences, pairs.JOIN_KEY)
        return cls.of_sides(
            matching(
                terrace_side,
                licences.validate_rows(raw_licences).accepted,
                pairs.JOIN_KEY,
            ),
            pairs.prepare_licence_side(raw_licences, terrace_side, salt_grids),
            lambda: salt_grids,
        )

    @classmethod
    def against(
        cls,
        terrace_side: DataFrame,
        raw_licences: DataFrame,
        scratch: ScratchSpace,
        carry: Sequence[str] = (),
    ) -> Self:
        """Build a batch in `scratch` from raw licences and `clean_terraces` output. `carry` columns pass through."""
        raw_licences = _select_licence_input(raw_licences, carry)
        salt_grids = plan_salt_grids(
            terrace_side, raw_licences, pairs.JOIN_KEY, scratch
        )
        # Licences are by far the larger input, so prepare them once and reuse the materialised result.
        matched_licences = scratch.keep(
            pairs.prepare_licence_side(raw_licences, terrace_side, salt_grids, carry)
        )
        matched_terraces = scratch.keep(
            matching(terrace_side, matched_licences, pairs.JOIN_KEY)
        )
        return cls.of_sides(
            matched_terraces, matched_licences, lambda: salt_grids, carry
        )

    @classmethod
    def of_sides(
        cls,
        terrace_side: DataFrame,
        licence_side: DataFrame,
        grids: Callable[[], SaltGrids],
        carry: Sequence[str] = (),
    ) -> Self:
        """Build a batch from two prepared, cleaned registers in which every row has a join match."""
        return cls(
            terrace_side.select(
                *TERRACE_INPUT_COLUMNS, "superficie_to"
            ).withColumnsRenamed(TERRACE_COLUMN_MAPPING),
            licence_side.select(*LICENCE_INPUT_COLUMNS, *carry).withColumnsRenamed(
                LICENCE_COLUMN_MAPPING
            ),
            grids,
        )

    def pairs(self) -> DataFrame:
        """Join terraces to licences, returning one row per fact with all columns from both sides."""
        return tiled_join(
            self.terraces,
            self.licences,
            pairs.JOIN_KEY,
            self.grids(),
            pairs.ROW_NUMBER_COLUMNS,
        )

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the distinct dimension members referenced by the facts."""
        if len(projections := self._parts(dimension)) == 1:
            return projections[0].distinct()
        return self.mentions(dimension)

    def mentions(self, dimension: Dimension) -> DataFrame:
        """Return `members`, possibly with duplicates, to avoid a shuffle when the caller aggregates them anyway."""
        if len(projections := self._parts(dimension)) == 1:
            return projections[0]
        return tiled_join(
            *(df.distinct() for df in projections), pairs.JOIN_KEY, self.grids()
        ).select(*dimension.attributes)

    def _parts(self, dimension: Dimension) -> list[DataFrame]:
        """Select a dimension's attributes from the side that has all of them, or from both if neither does."""
        projections = [
            side.select(
                *(name for name in dimension.attributes if name in side.columns)
            )
            for side in (self.terraces, self.licences)
        ]
        return [
            df for df in projections if len(df.columns) == len(dimension.attributes)
        ][:1] or projections

    def with_keys(
        self,
        get_members: MemberSource,
        dimensions: Sequence[Dimension] = KEYED_DIMENSIONS,
    ) -> Self:
        """Add each dimension's surrogate key to the side that has its attributes. Unmatched rows get a null key.

        `get_members` must return each member only once.
        """

        def add_surrogate_keys(side: DataFrame) -> DataFrame:
            for dimension in dimensions:
                if set(dimension.attributes) <= set(side.columns):
                    lookup_df = get_members(dimension).select(
                        dimension.key, *dimension.attributes
                    )
                    side = attach(side, lookup_df, dimension.attributes)
            return side

        return replace(
            self,
            terraces=add_surrogate_keys(self.terraces),
            licences=add_surrogate_keys(self.licences),
        )


def clean_terraces(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned columns needed to build facts for all valid terraces, with or without a licence."""
    return pairs.cleaned(
        terraces.prepare(
            require_columns(raw_df, TERRACE_INPUT_COLUMNS, "terraces").select(
                *TERRACE_INPUT_COLUMNS
            )
        )
    )


def _select_licence_input(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return require_columns(raw_df, LICENCE_INPUT_COLUMNS, "licences").select(
        *LICENCE_INPUT_COLUMNS, *carry
    )
