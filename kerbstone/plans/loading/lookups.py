"""Look up dimension keys for facts and find facts with unresolved keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import parse_date
from kerbstone.operators.joins import lookup_surrogate_key, unmatched
from kerbstone.plans.loading.dimensions import with_surrogate_keys
from kerbstone.plans.loading.inputs import read_batch
from kerbstone.registers import licences
from kerbstone.registers.pairs import ROW_NUMBER_COLUMNS
from kerbstone.session import map_concurrently
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target
from kerbstone.warehouse.model import (
    DATE,
    FACT_COLUMNS,
    KEYED_DIMENSIONS,
    LICENCE,
    LOCATION,
    Dimension,
    MemberSource,
)
from kerbstone.warehouse.store import Warehouse

_MISSING_FLAGS = {
    "missing_date": DATE,
    "missing_licence": LICENCE,
    "missing_location": LOCATION,
}


def find_unresolved_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the pairs in the next snapshot whose date, licence or location is missing from the base snapshot's pairs.

    These facts would cause the batch to be rejected. Three flags indicate which dimensions must be extended first.
    """
    base_batch, next_batch = map_concurrently(
        spark,
        partial(read_batch, spark, source, scratch=ScratchSpace(spark)),
        licences.SNAPSHOTS,
    )
    keyed_batch = next_batch.with_keys(
        lambda dimension: base_batch.members(dimension).withColumn(
            dimension.key, F.lit(True)
        )
    )
    flags = [
        F.col(dimension.key).isNull().alias(flag)
        for flag, dimension in _MISSING_FLAGS.items()
    ]
    return (
        keyed_batch.pairs()
        .select(*ROW_NUMBER_COLUMNS, "id_local", *flags)
        .filter(F.greatest(*_MISSING_FLAGS))
    )


def look_up_licence_keys(
    raw_licences: DataFrame, get_members: MemberSource
) -> DataFrame:
    """Return the date and licence keys for each licence row, or null where no member matches.

    Dimensions loaded with plain inserts may contain duplicate members, so the smallest key is used to avoid
    join fan-out. Rows delivered more than once are deduplicated.
    """
    df = extract_member_attributes(raw_licences)
    for dimension in (DATE, LICENCE):
        df = lookup_surrogate_key(
            df, get_members(dimension), dimension.attributes, dimension.key
        )
    return df.select("row_no", DATE.key, LICENCE.key).distinct()


def extract_member_attributes(raw_licences: DataFrame) -> DataFrame:
    """Select the row number and the date and licence attributes of each row. Unparseable dates become null."""
    return licences.select_dimension_attributes(
        raw_licences, parse_date("fecha_dec_lic").alias("fecha")
    )


def find_licences_without_member(spark: SparkSession, source: str) -> DataFrame:
    """Return the next snapshot's paired licences that are missing from the base snapshot's licence dimension."""
    paired_licences = read_batch(spark, source, "licences_next").licences
    next_licences = paired_licences.select(
        "licence_row_no", "id_local", *LICENCE.attributes
    )
    return unmatched(
        next_licences, read_batch(spark, source).members(LICENCE), LICENCE.attributes
    )


def look_up_pair_date_keys(spark: SparkSession, source: str) -> DataFrame:
    """Look up each pair's key in a newly built date dimension."""
    return _build_keyed_pairs(spark, source, [DATE]).select(
        *ROW_NUMBER_COLUMNS, DATE.key
    )


def look_up_pair_composite_keys(spark: SparkSession, source: str) -> DataFrame:
    """Look up each pair's keys in newly built licence and location dimensions.

    The composite join keys have three and seven attributes, respectively.
    """
    return _build_keyed_pairs(spark, source, [LICENCE, LOCATION]).select(
        *ROW_NUMBER_COLUMNS, LICENCE.key, LOCATION.key
    )


def build_fact_table(spark: SparkSession, source: str) -> DataFrame:
    """Build the fact table against newly built dimensions, with one row of keys and measures per pair."""
    return _build_keyed_pairs(spark, source, KEYED_DIMENSIONS).select(*FACT_COLUMNS)


def publish_fact_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the keyed dimensions with keys in attribute order, publish the facts atomically and read them back."""
    warehouse = Warehouse(Target(spark, target))
    with ScratchSpace(spark) as scratch:
        batch = read_batch(spark, source, scratch=scratch)

        def extend_dimension(dimension: Dimension) -> None:
            members = batch.members(dimension).withColumn(
                "order", F.struct(*dimension.attributes)
            )
            warehouse.extend(dimension, members, order_by=["order"])

        map_concurrently(spark, extend_dimension, KEYED_DIMENSIONS)
        warehouse.fact_table.commit(warehouse.stage_facts(batch), replace=True)
    return warehouse.fact_table.read().select(*FACT_COLUMNS)


def _build_keyed_pairs(
    spark: SparkSession, source: str, dimensions: Sequence[Dimension]
) -> DataFrame:
    batch = read_batch(spark, source, scratch=ScratchSpace(spark))
    dimension_dfs = map_concurrently(
        spark,
        lambda dimension: with_surrogate_keys(batch.members(dimension), dimension),
        dimensions,
    )
    return batch.with_keys(
        dict(zip(dimensions, dimension_dfs, strict=True)).get, dimensions
    ).pairs()
