"""Inner join of accepted terrace rows with deduplicated licences on the premises id.

The join is null-safe, so rows without a premises id match each other. Licences are deduplicated on their raw
text, before normalisation, so two spellings of one trade name produce two pairs that look like duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbstone.functions.names import column
from kerbstone.operators.cleaning import normalise_text
from kerbstone.operators.tiling import (
    SaltGrids,
    tiled_join_with_suffixes,
    plan_salt_grids,
    tiled_semi_join,
)
from kerbstone.registers import licences, sites, terraces
from kerbstone.storage.scratch import ScratchSpace

JOIN_KEY = ("id_local",)
ROW_NUMBER_COLUMNS = ("terrace_row_no", "licence_row_no")


def cleaned(prepared: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Normalise the text columns of one join side. Doing this before the join runs it once per row, not per pair."""
    return normalise_text(
        prepared, sites.MISSING_TEXT, exclude=(*sites.LINEAGE_COLUMNS, *exclude)
    )


def prepare_licence_side(
    licences_df: DataFrame,
    terrace_side: DataFrame,
    grids: SaltGrids,
    exclude: Sequence[str] = (),
    prepared: bool = False,
) -> DataFrame:
    """Prepare and normalise the licences that match a terrace. Most have no match, so the semi join runs first.

    Set `prepared` if `licences.prepare` has already been applied to `licences_df`.
    """
    matched_df = tiled_semi_join(licences_df, terrace_side, JOIN_KEY, grids, ["row_no"])
    return cleaned(matched_df if prepared else licences.prepare(matched_df), exclude)


def join_sides(
    terrace_side: DataFrame, licence_side: DataFrame, grids: SaltGrids
) -> DataFrame:
    """Return one row per terrace-licence pair. Shared columns get the suffix _x (terrace) or _y (licence)."""
    sides = zip((terrace_side, licence_side), ROW_NUMBER_COLUMNS, strict=True)
    renamed_sides = (side.withColumnRenamed("row_no", name) for side, name in sides)
    joined_df = tiled_join_with_suffixes(
        *renamed_sides, JOIN_KEY, grids, spread_by=ROW_NUMBER_COLUMNS
    )
    return joined_df.select(
        *map(
            column, dict.fromkeys((*ROW_NUMBER_COLUMNS, *JOIN_KEY, *joined_df.columns))
        )
    )


def build_pairs(
    raw_terraces: DataFrame,
    raw_licences: DataFrame,
    scratch: ScratchSpace,
    prepared: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Build terrace-licence pairs with normalised text from the two raw registers.

    If the prepared terraces and licences are already available, pass them as `prepared` to avoid recomputing them.
    """
    if prepared:
        prepared_terraces, prepared_licences = prepared
        grids = plan_salt_grids(prepared_terraces, prepared_licences, JOIN_KEY, scratch)
        # The semi join only needs the raw ids, and using them lets Spark choose the join strategy from file sizes.
        licence_side = prepare_licence_side(
            prepared_licences, raw_terraces, grids, prepared=True
        )
        return join_sides(cleaned(prepared_terraces), licence_side, grids)
    terrace_side = cleaned(terraces.prepare(raw_terraces))
    grids = plan_salt_grids(raw_terraces, raw_licences, JOIN_KEY, scratch)
    return join_sides(
        terrace_side, prepare_licence_side(raw_licences, terrace_side, grids), grids
    )
