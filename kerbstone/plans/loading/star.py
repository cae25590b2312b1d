"""Load, refresh and recover the whole star schema. The fact grain is one row per terrace-licence pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.errors import UnresolvedFactsError
from kerbstone.operators.snapshots import union_all
from kerbstone.plans.loading.inputs import prepare_fact_batch, prepare_fact_batches
from kerbstone.registers import licences
from kerbstone.session import create_small_dataframe
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target
from kerbstone.warehouse.batch import FactBatch
from kerbstone.warehouse.model import KEYED_DIMENSIONS
from kerbstone.warehouse.resumable import LOAD_ORDER, ResumableLoad
from kerbstone.warehouse.store import Warehouse


def load_star_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the five dimensions, publish the facts atomically and return them with their dimension attributes."""
    warehouse = Warehouse(Target(spark, target))
    with ScratchSpace(spark) as scratch:
        warehouse.load(prepare_fact_batch(source, warehouse.target, scratch))
    return warehouse.facts().drop("load_run")


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshots: Sequence[str] = licences.SNAPSHOTS,
) -> DataFrame:
    """Refresh the warehouse from each licence snapshot in order, appending only new members and facts.

    Changed facts are appended as new rows, facts deleted at the source are retained, and replaying a snapshot
    adds nothing. Returns all stored facts with the `load_run` that added them.
    """
    warehouse = Warehouse(Target(spark, target))
    with ScratchSpace(spark) as scratch:
        batches = prepare_fact_batches(
            source, warehouse.target, scratch, set(snapshots)
        )
        for name in snapshots:
            warehouse.target.log(
                "refresh_warehouse",
                dataset=name,
                n_rows=warehouse.refresh(batches[name]),
            )
    return warehouse.facts()


def publish_facts_all_or_nothing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load dimensions from the base snapshot, then try to publish each snapshot's facts and report the outcomes.

    If any fact has an unresolved dimension key, the whole batch is rejected and the unresolved facts are quarantined.
    """
    warehouse = Warehouse(Target(spark, target))
    with ScratchSpace(spark) as scratch:
        base_batch, next_batch = prepare_fact_batches(
            source, warehouse.target, scratch, licences.SNAPSHOTS
        ).values()
        warehouse.extend_dimensions(base_batch, KEYED_DIMENSIONS)
        outcomes = [
            _try_publish_batch(warehouse, base_batch, "base"),
            _try_publish_batch(warehouse, next_batch, "next"),
        ]
    schema = "batch_name string, n_pairs bigint, n_unresolved bigint, published boolean, facts_after bigint"
    return create_small_dataframe(spark, outcomes, schema)


def _try_publish_batch(
    warehouse: Warehouse, batch: FactBatch, batch_name: str
) -> tuple[str, int, int, bool, int]:
    try:
        n_pairs, n_unresolved = warehouse.publish(batch, batch_name), 0
    except UnresolvedFactsError as error:
        n_pairs, n_unresolved = batch.pairs().count(), error.n_unresolved
    fact_table = warehouse.fact_table
    return (
        batch_name,
        n_pairs,
        n_unresolved,
        not n_unresolved,
        fact_table.read().count() if fact_table.exists() else 0,
    )


def resume_warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_id: str = "initial",
) -> DataFrame:
    """Resume the load `load_id` and report each table's row count and the attempt that committed it."""
    output = Target(spark, target)
    load = ResumableLoad(Warehouse(output), load_id)
    with ScratchSpace(spark) as scratch:
        load.finish(prepare_fact_batch(source, output, scratch))
    return union_all(
        output.table(name)
        .read()
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(load.finished_in(name)).alias("finished_in"),
        )
        for name in LOAD_ORDER
    )
