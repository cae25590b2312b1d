"""Assign a standardised address to every row of the three registers.

1. Normalisation: clean the text, expand street types, and convert blanks and placeholders to nulls.
2. Weighted vote: take the weighted mode of each address part per premises, which corrects wrong house numbers and
   fills most nulls. The premises register breaks ties. A row without a premises id is treated as a separate place.
3. Reconciliation: places with identical coordinates and street get the same house number, if their numbers are close.
4. Imputation: fill the remaining nulls from neighbouring places, starting with the smallest grid cell.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.text import matching_condition_names, map_values
from kerbstone.operators.aggregates import mode_per_key, tally, winners
from kerbstone.operators.joins import attach, matching
from kerbstone.operators.lots import plan_hot_key_grids, aggregate_in_buckets
from kerbstone.operators.snapshots import union_all
from kerbstone.operators.spatial import grid_cell
from kerbstone.operators.tiling import tiled_join
from kerbstone.registers.addresses import (
    MAX_HOUSE_NUMBER_GAP,
    ADDRESS_PARTS,
    parse_address,
)
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import read_tables
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

# A row of the premises register outweighs one other row, but not two.
VOTE_WEIGHTS = {"premises": 3, "terraces": 2, "licences": 2}

# Address parts that can be imputed from places in the same grid cell, keyed by cell size in metres.
IMPUTABLE_PARTS_BY_CELL_SIZE = {
    4.0: ("district", "neighbourhood", "street", "house_number"),
    12.0: ("district", "neighbourhood", "street"),
    36.0: ("district", "neighbourhood", "street"),
    108.0: ("district", "neighbourhood"),
}

_PLACE_KEY = ["id_local", "loose_row"]
_CELL_KEY = ["size", "square"]


def standardise_addresses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return one row per register row with its standardised address, and write the distinct addresses.

    `address_id` is a hash of the four address parts, so it is stable across runs; it is null if any part is
    null. `filled` and `corrected` list the parts that were missing or different in the source row.
    """
    registers = read_tables(spark, source, *VOTE_WEIGHTS)
    output = Target(spark, target)
    with ScratchSpace(spark) as scratch:
        rows = scratch.keep(
            union_all(
                parse_address(raw, F.lit(name).alias("dataset"))
                for name, raw in registers.items()
            )
        )
        standardised = output.table("row_addresses").store(standardise(rows, scratch))

    by_address = standardised.dropna(subset="address_id").groupBy(
        "address_id", *ADDRESS_PARTS
    )
    addresses = by_address.agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n_rows")
    )
    metrics = standardised.agg(
        F.count_if(F.size("filled") > 0).alias("n_filled"),
        F.count_if(F.size("corrected") > 0).alias("n_corrected"),
        F.count_if(F.isnull("address_id")).alias("n_incomplete"),
    )
    n_addresses, counts = run_concurrently(
        spark, lambda: output.table("addresses").replace(addresses), metrics.first
    )
    output.log("standardise_addresses", n_addresses=n_addresses, **counts.asDict())
    return standardised


def standardise(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Standardise rows that have a `dataset` column and the columns returned by `parse_address`."""
    rows = rows.withColumn(
        "loose_row", F.when(F.isnull("id_local"), F.struct("dataset", "row_no"))
    )
    hot_key_grids = plan_hot_key_grids(rows, _PLACE_KEY, scratch)
    places = scratch.keep(
        aggregate_in_buckets(
            rows, _PLACE_KEY, _resolve_addresses_by_vote, hot_key_grids
        )
    )
    filled_parts = {
        part: F.coalesce(part, F.col("lent")[part]) for part in ADDRESS_PARTS
    }
    with_imputed = attach(
        _reconcile_house_numbers(places),
        _impute_from_neighbours(places, scratch),
        _PLACE_KEY,
    )
    places = scratch.keep(with_imputed.withColumns(filled_parts).drop("lent"))
    places = places.withColumn("house_number", F.col("house_number").cast("bigint"))

    original = F.col("own")
    is_complete = F.least(*map(F.isnotnull, ADDRESS_PARTS))
    rows = rows.select(
        "dataset", "row_no", *_PLACE_KEY, F.struct(*ADDRESS_PARTS).alias("own")
    )
    # Rows with a hot premises key are similar and compress so well that AQE would not split the skewed partition.
    return tiled_join(rows, places, _PLACE_KEY, hot_key_grids, ["row_no"]).select(
        "dataset",
        "row_no",
        "id_local",
        F.when(is_complete, F.md5(F.to_json(F.struct(*ADDRESS_PARTS)))).alias(
            "address_id"
        ),
        *ADDRESS_PARTS,
        "x",
        "y",
        matching_condition_names(
            {
                part: F.isnull(original[part]) & F.isnotnull(part)
                for part in ADDRESS_PARTS
            }
        ).alias("filled"),
        matching_condition_names(
            {part: original[part] != F.col(part) for part in ADDRESS_PARTS}
        ).alias("corrected"),
    )


def _resolve_addresses_by_vote(rows: DataFrame) -> DataFrame:
    """Return one address per place by weighted vote, with the vote total for its house number.

    All address parts are strings, and the coordinates are voted on as a pair.
    """
    point = F.concat(F.col("x").cast("string"), F.lit(" "), F.col("y").cast("string"))
    candidates = rows.withColumns(
        {"house_number": F.col("house_number").cast("string"), "point": point}
    )
    vote_columns = [*ADDRESS_PARTS, "point"]
    house_number_votes = F.when(
        (F.col("column_name") == "house_number") & F.isnotnull("value"), F.col("votes")
    )
    votes_by_place = tally(
        candidates, _PLACE_KEY, vote_columns, map_values("dataset", VOTE_WEIGHTS)
    ).groupBy(*_PLACE_KEY)
    resolved = votes_by_place.agg(
        *winners(vote_columns), F.max(house_number_votes).alias("number_votes")
    )
    coordinates = {
        axis: F.get(F.split("point", " "), index).cast("double")
        for index, axis in enumerate("xy")
    }
    return resolved.withColumns(coordinates).drop("point")


def _reconcile_house_numbers(places: DataFrame) -> DataFrame:
    """Replace each house number with the weighted mode of the places with the same coordinates and street.

    Numbers more than `MAX_HOUSE_NUMBER_GAP` from the mode are left unchanged: their coordinates are more likely
    a default value than a shared entrance.
    """
    location_key = ["x", "y", "street"]
    modes = mode_per_key(
        places.dropna(subset=[*location_key, "house_number"]),
        location_key,
        ["house_number"],
        F.col("number_votes"),
    )
    gap = F.abs(F.col("agreed").cast("double") - F.col("house_number").cast("double"))
    house_number = F.when(gap <= MAX_HOUSE_NUMBER_GAP, F.col("agreed")).otherwise(
        F.col("house_number")
    )
    with_mode = attach(
        places, modes.withColumnRenamed("house_number", "agreed"), location_key
    )
    return with_mode.withColumn("house_number", house_number).drop("agreed")


def _impute_from_neighbours(places: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return a `lent` struct of imputed values for each place with coordinates and a missing address part.

    Each value is the mode of the smallest eligible grid cell that has a non-null value for that part.
    """
    cells = F.posexplode(F.array(*map(grid_cell, IMPUTABLE_PARTS_BY_CELL_SIZE))).alias(
        *_CELL_KEY
    )
    place_cells = places.dropna(subset="x").select("*", cells)
    incomplete = scratch.keep(
        place_cells.filter(F.greatest(*map(F.isnull, ADDRESS_PARTS))).select(
            *_PLACE_KEY, *_CELL_KEY
        )
    )
    candidates = attach(
        incomplete,
        mode_per_key(
            matching(place_cells, incomplete, _CELL_KEY), _CELL_KEY, ADDRESS_PARTS
        ),
        _CELL_KEY,
    )

    def pick_from_smallest_cell(part: str) -> Column:
        size_indices = [
            index
            for index, parts in enumerate(IMPUTABLE_PARTS_BY_CELL_SIZE.values())
            if part in parts
        ]
        return F.min_by(
            part,
            F.when(F.isnotnull(part) & F.col("size").isin(size_indices), F.col("size")),
        ).alias(part)

    return candidates.groupBy(*_PLACE_KEY).agg(
        F.struct(*map(pick_from_smallest_cell, ADDRESS_PARTS)).alias("lent")
    )
