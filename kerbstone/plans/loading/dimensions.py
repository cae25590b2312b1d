"""Load individual dimensions. Loads insert only new members and never change existing keys.

Members come from the joined terrace-licence pairs, so unmatched terraces and licences contribute none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.numbering import number_rows
from kerbstone.plans.loading.inputs import read_batch
from kerbstone.registers import licences
from kerbstone.sources.tables import read_table, read_tables
from kerbstone.storage.target import Target
from kerbstone.warehouse.model import (
    DATE,
    LICENCE,
    LOCATION,
    PREMISES,
    TERRACE,
    Dimension,
)
from kerbstone.warehouse.store import Warehouse


def load_dim_date(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each distinct decision date with its day, month and year. This is not a full calendar."""
    return _load(spark, source, target, DATE)


def load_dim_licence(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each combination of licence reference, type and status with a surrogate key."""
    return _load(spark, source, target, LICENCE)


def load_dim_location(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each combination of terrace address and coordinates with a surrogate key."""
    return _load(spark, source, target, LOCATION)


def load_dim_terrace(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the name, status, season and placement of each terrace."""
    return _load(spark, source, target, TERRACE)


def load_dim_premises(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each premises with the trade names on its licences and the statuses on its terraces."""
    return _load(spark, source, target, PREMISES)


def extend_dimension_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign gapless, sequential keys to the licence members of two snapshots, in order of first appearance."""
    warehouse = Warehouse(Target(spark, target))
    for snapshot in read_tables(spark, source, *licences.SNAPSHOTS).values():
        members = (
            licences.select_dimension_attributes(snapshot)
            .groupBy(*LICENCE.attributes)
            .agg(F.min("row_no").alias("first_row_no"))
        )
        warehouse.extend(LICENCE, members, order_by=["first_row_no"])
    return warehouse.members(LICENCE)


def build_date_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Build the date dimension from scratch, with keys in calendar order."""
    return _build_dimension(spark, source, DATE)


def build_licence_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Build the licence dimension from scratch, with keys ordered by licence reference, type and status."""
    return _build_dimension(spark, source, LICENCE)


def build_location_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Build the location dimension from scratch, with keys in address order."""
    return _build_dimension(spark, source, LOCATION)


def build_terrace_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Build the terrace dimension from scratch."""
    return _build_dimension(spark, source, TERRACE)


def build_premises_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Build the premises dimension from scratch."""
    return _build_dimension(spark, source, PREMISES)


def key_all_licence_members(spark: SparkSession, source: str) -> DataFrame:
    """Assign deterministic surrogate keys to all members of the licence register, with or without a terrace."""
    members = (
        licences.select_dimension_attributes(read_table(spark, source, "licences"))
        .select(*LICENCE.attributes)
        .distinct()
    )
    return with_surrogate_keys(members, LICENCE)


def with_surrogate_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Assign surrogate keys to distinct members in attribute order, nulls first, so the keys are deterministic."""
    return (
        number_rows(members, dimension.key, dimension.attributes)
        if dimension.key
        else members
    )


def _build_dimension(
    spark: SparkSession, source: str, dimension: Dimension
) -> DataFrame:
    return dimension.with_derived(
        with_surrogate_keys(read_batch(spark, source).members(dimension), dimension)
    )


def _load(
    spark: SparkSession, source: str, target: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse(Target(spark, target))
    warehouse.extend(dimension, read_batch(spark, source).members(dimension))
    return warehouse.members(dimension).drop("load_run")
