"""Build fact batches from a source folder."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from kerbstone.plans.cleaning.datasets import quarantine_licences, quarantine_terraces
from kerbstone.session import map_concurrently, run_concurrently
from kerbstone.sources.tables import read_tables
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target
from kerbstone.warehouse.batch import FactBatch


def read_batch(
    spark: SparkSession,
    source: str,
    snapshot: str = "licences",
    scratch: ScratchSpace | None = None,
) -> FactBatch:
    """Build a fact batch from the terraces and one licence snapshot, materialising it if `scratch` is given."""
    return FactBatch.of(
        *read_tables(spark, source, "terraces", snapshot).values(), scratch
    )


def prepare_fact_batches(
    source: str, target: Target, scratch: ScratchSpace, snapshots: Collection[str]
) -> dict[str, FactBatch]:
    """Materialise a fact batch for each licence snapshot and quarantine the rows rejected as unparseable."""
    spark = target.spark
    raw_tables = read_tables(spark, source, "terraces", *snapshots)
    batches, *_ = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark,
            lambda name: FactBatch.of(
                raw_tables["terraces"], raw_tables[name], scratch
            ),
            snapshots,
        ),
        lambda: map_concurrently(
            spark,
            lambda name: quarantine_licences(raw_tables[name], target, name),
            snapshots,
        ),
        lambda: quarantine_terraces(raw_tables["terraces"], target),
    )
    return dict(zip(snapshots, batches, strict=True))


def prepare_fact_batch(
    source: str, target: Target, scratch: ScratchSpace, snapshot: str = "licences"
) -> FactBatch:
    """Run `prepare_fact_batches` for a single snapshot."""
    return prepare_fact_batches(source, target, scratch, [snapshot])[snapshot]
